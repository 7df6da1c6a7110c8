"""Byte-level BPE encoding that deduplicates and caches words to reduce tokenizer calls."""

import json
import re
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from shelfmart.llm.arrays import binary_array, flatten_bytes, lengths_to_offsets
from shelfmart.llm.words import span_hashes

# Joinable words keep their token boundaries when concatenated. Latin words are a subset that the
# pre-tokenizer regex never splits.
_JOINABLE = r"(?s)^[ \n].*[^\p{Z}\p{Cc}\p{Cf}]$"
_LATIN_WORD = "^ [A-Za-zÀ-ÖØ-öø-ɏ]+$"
# Matches a possible word ending followed by a space, in the byte-level alphabet.
_LETTER_AND_SPACE = "(?:[A-Za-z]|[Ã-É].|^[^Ġ])Ġ"
_WORDS_PER_TEXT = 32


def _supports_word_splitting(config: dict) -> bool:
    """Return whether this is a plain byte-level BPE whose tokens never cross `_word_starts`."""
    pre_tokenizer = config["pre_tokenizer"] or {}
    added_tokens = config["added_tokens"]
    return (
        (config["model"]["type"], pre_tokenizer.get("type")) == ("BPE", "ByteLevel")
        and pre_tokenizer["use_regex"]
        and not (pre_tokenizer["add_prefix_space"] or config["normalizer"])
        and not (
            config["model"].get("ignore_merges")
            or config["model"]["end_of_word_suffix"]
        )
        and not any(
            token[flag]
            for token in added_tokens
            for flag in ("lstrip", "rstrip", "single_word")
        )
        and not any(
            re.search("[ \n.,]|^[^<[]", token["content"]) for token in added_tokens
        )
        and not any(
            re.search(_LETTER_AND_SPACE, token) for token in config["model"]["vocab"]
        )
    )


def _word_starts(data: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
    """Return safe split offsets, where the byte-level pre-tokenizer regex always splits.

    A split occurs at a space or newline after a non-whitespace character, and at a period or
    comma after an ASCII or Latin-1 letter.
    """
    padded = np.pad(data, (3, 0))
    third_last = padded[:-3]
    second_last = padded[1:-2]
    last = padded[2:-1]
    # Every non-ASCII whitespace character starts with one of these UTF-8 lead bytes.
    maybe_space = (
        (last <= 0x20) | (second_last == 0xC2) | (third_last - np.uint8(0xE1) < 3)
    )
    # All characters with lead byte 0xC3 are letters, except the multiplication and division signs.
    lower = last | 0x20
    after_letter = (lower - np.uint8(ord("a")) < 26) | (second_last == 0xC3) & (
        lower != 0xB7
    )
    is_start = np.ones(len(data) + 1, bool)
    is_start[:-1] = ((data == ord(" ")) | (data == ord("\n"))) & ~maybe_space
    is_start[:-1] |= ((data == ord(".")) | (data == ord(","))) & after_letter
    is_start[text_offsets] = True
    return np.flatnonzero(is_start)


def _ask(tokenizer: Tokenizer, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Batch-encode texts with `tokenizer` and return flattened token ids and per-text offsets."""
    strings = texts.cast(pa.large_string()).to_pylist()
    id_lists = [
        enc.ids
        for enc in tokenizer.encode_batch_fast(strings, add_special_tokens=False)
    ]
    lengths = np.fromiter(map(len, id_lists), np.int64)
    return np.fromiter(chain.from_iterable(id_lists), "<u4"), lengths_to_offsets(
        lengths
    )


class _WordCache:
    """Fixed-capacity cache of token ids by word. It stops accepting entries once full."""

    def __init__(self, max_entries: int = 2**22, size: int = 2**26):
        self._data = np.zeros(size, np.uint8)
        self._offsets = np.zeros(max_entries + 1, np.int64)
        # Each hash slot holds the entry indices of a word and its token ids. Entry 0 is empty.
        self._slots = np.zeros((max_entries, 2), np.int32)
        self._used = 1

    def _slots_of(self, words: pa.Array) -> np.ndarray:
        data, offsets = flatten_bytes(words)
        return (
            span_hashes(data, offsets[:-1], np.diff(offsets)) % len(self._slots)
        ).view(np.int64)

    def recall(self, words: pa.Array) -> tuple[np.ndarray, pa.Array]:
        """Return a cache-hit mask for `words` and the token ids of the hits."""
        entries = binary_array(self._data, self._offsets[: self._used + 1])
        word_indices, id_indices = self._slots.take(self._slots_of(words), axis=0).T
        is_cached = pc.equal(entries.take(word_indices), words).to_numpy(
            zero_copy_only=False
        )
        return is_cached, entries.take(id_indices[is_cached])

    def learn(self, words: pa.Array, ids: pa.Array) -> None:
        """Cache the words and their token ids if they fit, overwriting any colliding slots."""
        data, offsets = flatten_bytes(pa.concat_arrays([words, ids]))
        first = self._used
        last = self._used + 2 * len(words)
        start = self._offsets[self._used]
        if last < len(self._offsets) and start + len(data) <= len(self._data):
            self._data[start : start + len(data)] = data
            self._offsets[first : last + 1] = start + offsets
            self._slots[self._slots_of(words)] = np.arange(first, last).reshape(2, -1).T
            self._used = last


class WordEncoder:
    """Fast encoder that returns the same ids as `Tokenizer.encode(text, add_special_tokens=False)`.

    Truncation and padding are disabled. Tokenizers other than plain byte-level BPE fall back to
    encoding whole texts.
    """

    def __init__(self, definition: str):
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._without_pattern = Tokenizer(self._tokenizer.model)
        self._without_pattern.pre_tokenizer = ByteLevel(
            add_prefix_space=False, use_regex=False
        )
        config = json.loads(definition)
        self._by_words = _supports_word_splitting(config)
        self._memory = _WordCache()
        sizes = {
            token_id: len(token)
            for token, token_id in self._tokenizer.get_vocab().items()
        }
        sizes |= {
            token["id"]: len(token["content"].encode())
            for token in config["added_tokens"]
        }
        self._token_bytes = np.zeros(max(sizes) + 1, np.int64)
        self._token_bytes[list(sizes)] = list(sizes.values())

    def _ask_joined(self, tokenizer: Tokenizer, words: pa.Array) -> pa.Array:
        """Encode concatenated words, then split the token ids at the words' byte boundaries."""
        data, offsets = flatten_bytes(words)
        texts = binary_array(data, np.append(offsets[:-1:_WORDS_PER_TEXT], offsets[-1]))
        ids, _ = _ask(tokenizer, texts)
        return binary_array(
            ids, np.searchsorted(lengths_to_offsets(self._token_bytes[ids]), offsets)
        )

    def _encode_words(self, words: pa.Array) -> pa.Array:
        """Return the token ids of distinct words as packed bytes, encoding only cache misses."""
        is_cached, cached_ids = self._memory.recall(words)
        misses = np.flatnonzero(~is_cached)
        uncached_words = words.take(misses).cast(pa.large_string())
        is_latin, is_joinable = (
            pc.match_substring_regex(uncached_words, pattern).to_numpy(
                zero_copy_only=False
            )
            for pattern in (_LATIN_WORD, _JOINABLE)
        )
        groups = misses[is_latin], misses[is_joinable & ~is_latin], misses[~is_joinable]
        new_ids = [
            self._ask_joined(self._without_pattern, words.take(groups[0])),
            self._ask_joined(self._tokenizer, words.take(groups[1])),
            binary_array(*_ask(self._tokenizer, words.take(groups[2]))),
        ]
        self._memory.learn(
            words.take(np.concatenate(groups)), pa.concat_arrays(new_ids)
        )
        positions = np.empty(len(words), np.int64)
        positions[np.concatenate([np.flatnonzero(is_cached), *groups])] = np.arange(
            len(words)
        )
        return pa.concat_arrays([cached_ids, *new_ids]).take(positions)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the flattened token ids of all texts and the per-text offsets into them."""
        data, text_offsets = flatten_bytes(texts)
        if not self._by_words:
            return _ask(self._tokenizer, binary_array(data, text_offsets))
        starts = _word_starts(data, text_offsets)
        words = binary_array(data, starts).dictionary_encode()
        packed, offsets = flatten_bytes(
            self._encode_words(words.dictionary).take(words.indices)
        )
        return packed.view("<u4"), offsets[np.searchsorted(starts, text_offsets)] // 4
