"""SentencePiece BPE encoding and decoding, with merges vectorized across the words of a batch."""

import heapq
from functools import cache, lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from shelfmart.llm.arrays import (
    binary_array,
    flatten_bytes,
    flatten_values,
    list_array,
    lengths_to_offsets,
    expand_ranges,
    row_sums,
    row_weights,
    slice_by_weight,
)
from shelfmart.llm.columns import vectorized, sanitize_text

_SPACE_MARK = "▁"
# A merge is packed into one integer: rank in the high 32 bits, resulting piece id in the low 32.
_LOW_HALF = 2**32 - 1
_NO_MERGE = 2**62
# Each vectorized pass scans the whole word, so longer words use an equivalent heap-based merge.
_LONGEST_IN_PASSES = 128
# Batch sizes: symbols per window for the heap merge, and total word weight per vectorized batch.
_WINDOW = 4096
_MERGED_AT_ONCE = 2**23
_BAD_BYTES = dict.fromkeys(range(0xDC80, 0xDD00), "\ufffd")
# Synthetic text that any normalizer would change.
_AWKWARD_TEXT = "  Two  spaces,\ta ﬁne ① e\u0301\n\U0001f9ff "


class PieceModel:
    """Lookup tables for a BPE model with byte fallback, a dummy prefix and no normalization.

    A symbol is a piece id or, for an out-of-vocabulary character, `size` plus its code point.
    """

    def __init__(self, processor: SentencePieceProcessor):
        self.size = len(processor)
        self.begin_id = processor.bos_id()
        self.end_id = processor.eos_id()
        piece_ids = list(range(self.size))
        is_byte = np.array(processor.is_byte(piece_ids))
        self._is_control = np.array(processor.is_control(piece_ids))
        is_special = is_byte | self._is_control | processor.is_unknown(piece_ids)
        pieces = processor.id_to_piece(piece_ids)
        vocab = {
            piece: piece_id
            for piece_id, piece in enumerate(pieces)
            if not is_special[piece_id]
        }
        self._byte_ids = np.array(
            processor.piece_to_id([f"<0x{byte:02X}>" for byte in range(256)])
        )

        ranks = np.unique(
            -np.array(processor.get_score(piece_ids)), return_inverse=True
        )[1].tolist()
        merges = {
            vocab[piece[:split]] << 32
            | vocab[piece[split:]]: ranks[piece_id] << 32
            | piece_id
            for piece, piece_id in vocab.items()
            for split in range(1, len(piece))
            if piece[:split] in vocab and piece[split:] in vocab
        }
        self._pairs = pd.Index(list(merges))
        self._merges = np.array([*merges.values(), _NO_MERGE])

        text_to_id = {
            piece.replace(_SPACE_MARK, " "): piece_id
            for piece, piece_id in vocab.items()
        }
        char_ids = {
            ord(piece): piece_id
            for piece, piece_id in text_to_id.items()
            if len(piece) == 1
        }
        self._letters = pd.Index(list(char_ids))
        self._letter_ids = np.array(list(char_ids.values()))
        # Character pairs that are adjacent in some piece, indexed by the low ten bits of each.
        self._may_join = np.zeros(2**20, bool)
        for piece in text_to_id:
            for left, right in zip(piece, piece[1:]):
                self._may_join[(ord(left) & 1023) << 10 | ord(right) & 1023] = True

        surfaces = [piece.replace(_SPACE_MARK, " ").encode() for piece in pieces]
        for piece_id in np.flatnonzero(is_special).tolist():
            surface = processor.decode([piece_id]).encode()
            surfaces[piece_id] = (
                bytes.fromhex(pieces[piece_id][3:5]) if is_byte[piece_id] else surface
            )
        # Store a second form of each piece for the start of a text, without the dummy prefix.
        initial_forms = [
            s if special else s.removeprefix(b" ")
            for s, special in zip(surfaces, is_special)
        ]
        self._surfaces = pa.array(surfaces + initial_forms, pa.large_binary())

    def _merge_of(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return self._merges[self._pairs.get_indexer(left << 32 | right)]

    def _merge_from_heap(self, word: np.ndarray) -> list[int]:
        """Merge a word using a heap. Return piece ids at their start positions and -1 elsewhere."""
        symbols, end = [*word.tolist(), -1], len(word)
        prev_pos = list(range(-1, end))
        next_pos = list(range(1, end + 2))

        @cache
        def lookup_merge(left: int, right: int) -> int:
            pair = left << 32 | right
            return int(
                self._merges[self._pairs.get_loc(pair) if pair in self._pairs else -1]
            )

        def push_candidate(pos: int) -> None:
            if (
                pos >= 0
                and (merge := lookup_merge(symbols[pos], symbols[next_pos[pos]]))
                < _NO_MERGE
            ):
                heapq.heappush(heap, (merge >> 32, pos, merge))

        heap = []
        for pos in range(end):
            push_candidate(pos)
        while heap:
            _, pos, merge = heapq.heappop(heap)
            if merge == lookup_merge(symbols[pos], symbols[right := next_pos[pos]]):
                symbols[pos], symbols[right] = merge & _LOW_HALF, -1
                next_pos[pos], prev_pos[next_pos[right]] = next_pos[right], pos
                push_candidate(prev_pos[pos])
                push_candidate(pos)
        return symbols[:end]

    def _merge_in_windows(self, word: np.ndarray) -> np.ndarray:
        """Merge a word in overlapping windows, with the same result as `_merge_from_heap`.

        A piece sequence is a word's encoding if and only if each adjacent pair is the encoding of
        its own characters. A window that starts at a piece of the previous window and reproduces
        that piece is therefore a valid continuation. On a mismatch, restart with wider windows.
        """

        @lru_cache(maxsize=16)
        def merge_window(window: bytes) -> np.ndarray:
            return np.array(self._merge_from_heap(np.frombuffer(window, word.dtype)))

        pieces = np.full(len(word), -1)
        start = 0
        width = _WINDOW
        while True:
            window_pieces = merge_window(word[start : start + width].tobytes())
            is_aligned = start == 0 or window_pieces[0] == pieces[start]
            pieces[start : start + width] = window_pieces
            if is_aligned and start + width >= len(word):
                return pieces
            step = np.flatnonzero(window_pieces[: width - width // 16] >= 0)[-1]
            start, width = (
                (start + step, width) if is_aligned and step else (0, 2 * width)
            )

    def _merge_words(self, symbols: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Merge all words. Return piece ids at their start positions and -1 elsewhere.

        Each pass merges the leftmost lowest-rank pair in every word, then compacts the arrays to
        drop consumed symbols and finished words.
        """
        pieces = np.full(len(symbols), -1)
        lengths = np.diff(offsets)
        is_short = lengths <= _LONGEST_IN_PASSES
        for start, end in zip(offsets[:-1][~is_short], offsets[1:][~is_short]):
            pieces[start:end] = self._merge_in_windows(symbols[start:end])

        output_idx = expand_ranges(offsets[:-1][is_short], lengths[is_short])
        lengths = lengths[is_short]
        symbols = symbols[output_idx]
        merges = self._merge_of(symbols, np.roll(symbols, -1))
        while len(lengths):
            offsets = lengths_to_offsets(lengths)
            merges[offsets[1:] - 1] = _NO_MERGE
            best = np.minimum.reduceat(
                merges & ~_LOW_HALF | np.arange(len(merges)), offsets[:-1]
            )
            has_merge = best < _NO_MERGE
            is_active = np.repeat(has_merge, lengths)
            finished_idx = np.flatnonzero(~is_active)
            pieces[output_idx[finished_idx]] = symbols[finished_idx]

            pos = best[has_merge] & _LOW_HALF
            symbols[pos], is_active[pos + 1] = merges[pos] & _LOW_HALF, False
            active_idx = np.flatnonzero(is_active)
            symbols = symbols[active_idx]
            merges = merges[active_idx]
            output_idx = output_idx[active_idx]
            lengths = lengths[has_merge] - 1
            pos += lengths_to_offsets(lengths)[:-1] - offsets[:-1][has_merge]
            merges[pos - 1] = self._merge_of(symbols[pos - 1], symbols[pos])
            merges[pos] = self._merge_of(
                symbols[pos], symbols.take(pos + 1, mode="clip")
            )
        return pieces

    def _encode_words(self, words: pa.Array) -> pa.Array:
        """Encode UTF-32 words to piece ids, packed as 32-bit integers."""
        data, offsets = flatten_bytes(words)
        code_points = data.view("<u4").astype(np.int64)
        offsets = offsets // 4
        char_idx = self._letters.get_indexer(code_points)
        symbols = np.where(
            char_idx >= 0, self._letter_ids[char_idx], self.size + code_points
        )
        pieces = self._merge_words(symbols, offsets)

        oov_idx = np.flatnonzero(pieces >= self.size)
        repeats = (pieces >= 0).astype(np.int64)
        repeats[oov_idx] += np.searchsorted(
            [0x80, 0x800, 0x10000], code_points[oov_idx], "right"
        )
        ids = np.repeat(pieces.astype(np.int32), repeats)
        fallback_bytes = (
            code_points[oov_idx].astype("<u4").tobytes().decode("utf-32-le").encode()
        )
        ids[ids >= self.size] = self._byte_ids[np.frombuffer(fallback_bytes, np.uint8)]
        return binary_array(ids, lengths_to_offsets(row_sums(repeats, offsets)))

    def encode(self, texts: pa.Array, with_ends: bool = True) -> pa.Array:
        """Encode each text to a list of piece ids. Texts must not be null."""
        prefixed = [
            text and " " + text.replace(_SPACE_MARK, " ") for text in texts.to_pylist()
        ]
        text_offsets = lengths_to_offsets(np.fromiter(map(len, prefixed), np.int64))
        code_points = np.frombuffer("".join(prefixed).encode("utf-32-le"), "<u4")

        # Split into words at boundaries that no piece can span.
        low_bits = code_points & 1023
        is_word_start = np.ones(len(code_points) + 1, bool)
        is_word_start[1:-1] = ~self._may_join.take(low_bits[:-1] << 10 | low_bits[1:])
        is_word_start[text_offsets] = True
        starts = np.flatnonzero(is_word_start)
        words = binary_array(code_points, starts).dictionary_encode()

        batches = slice_by_weight(row_weights(words.dictionary), _MERGED_AT_ONCE)
        encoded = [self._encode_words(words.dictionary[batch]) for batch in batches]
        ids_by_word = pa.chunked_array(encoded, pa.large_binary()).combine_chunks()
        data, offsets = flatten_bytes(ids_by_word.take(words.indices))
        ids = data.view(np.int32)
        offsets = offsets[np.searchsorted(starts, text_offsets)] // 4
        if with_ends:
            bos_eos_ids = np.tile([self.begin_id, self.end_id], len(texts))
            ids = np.insert(ids, np.repeat(offsets, 2)[1:-1], bos_eos_ids)
            offsets += 2 * np.arange(len(offsets))
        return list_array(ids, offsets)

    def decode(self, lists: pa.Array) -> pa.Array:
        """Decode each list of ids to text, replacing each invalid UTF-8 byte with U+FFFD."""
        ids, offsets = flatten_values(lists)
        if not ((ids >= 0) & (ids < self.size)).all():
            raise ValueError(f"Piece ids must lie between 0 and {self.size - 1}.")
        ids = ids.astype(np.int64)
        non_control_idx = np.append(np.flatnonzero(~self._is_control[ids]), len(ids))
        first_idx = non_control_idx[np.searchsorted(non_control_idx, offsets[:-1])]
        ids[first_idx[first_idx < offsets[1:]]] += self.size
        data, piece_offsets = flatten_bytes(self._surfaces.take(ids))
        texts = binary_array(data, piece_offsets[offsets])
        try:
            return pc.cast(texts, pa.string())
        except pa.ArrowInvalid:
            escaped = (
                text.decode(errors="surrogateescape") for text in texts.to_pylist()
            )
            return pa.array(
                [text.translate(_BAD_BYTES) for text in escaped], pa.string()
            )


@cache
def load_piece_model(model_file: str) -> PieceModel:
    """Load a `.model` file, rejecting it if sample encodings differ from SentencePiece's."""
    processor = SentencePieceProcessor(model_file=model_file)
    model = PieceModel(processor)
    samples = [_AWKWARD_TEXT, *processor.id_to_piece(list(range(0, model.size, 7)))]
    samples = [f"{left}{right}" for left, right in zip(samples, samples[::-1])]
    if model.encode(pa.array(samples), with_ends=False).to_pylist() != processor.encode(
        samples
    ):
        raise ValueError(
            f"{model_file} is no BPE model with byte fallback and plain text."
        )
    return model


def _pack_ids(lists: pa.Array) -> pa.Array:
    ids, offsets = flatten_values(lists)
    return binary_array(ids.astype("<u4"), offsets).cast(pa.binary())


def _unpack_ids(packed: pa.Array) -> pa.Array:
    data, offsets = flatten_bytes(packed)
    if (offsets % 4).any():
        raise ValueError("Packed ids must take four bytes each.")
    return list_array(data.view("<u4"), offsets // 4)


def encode_pieces(
    docs: DataFrame,
    model: PieceModel,
    with_ends: bool = True,
    text: str = "text",
    packed: bool = False,
) -> DataFrame:
    """Add `ids`, matching SentencePiece's encoding without sampling, and `n_tokens`.

    `with_ends` adds the BOS and EOS ids; a null or empty text then has only those two. Rank ties
    are merged leftmost first. Texts and words are never truncated. Returns one row per input row,
    so duplicates get identical results and empty input gives empty output. Existing columns with
    the two output names are overwritten; all others are preserved. With `packed`, `ids` is a binary
    column of little-endian unsigned 32-bit integers instead of an array.
    """

    def encode(texts: pa.Array) -> pa.Array:
        lists = model.encode(texts, with_ends)
        return _pack_ids(lists) if packed else lists

    return_type, count_expr = (
        ("binary", "octet_length(ids) div 4") if packed else ("array<int>", "size(ids)")
    )
    encoded = docs.withColumn(
        "ids", vectorized(encode, return_type, 2**21)(sanitize_text(text))
    )
    return encoded.withColumn("n_tokens", F.expr(count_expr).cast("long"))


def decode_pieces(df: DataFrame, model: PieceModel, ids: str = "ids") -> DataFrame:
    """Add or overwrite `decoded`, the text that SentencePiece's `decode` returns for the ids.

    The ids may be an array or packed binary. A null or empty list decodes to an empty string. A
    null, truncated or out-of-vocabulary id raises an error.
    """
    packed = df.select(ids).dtypes[0][1] == "binary"

    def decode(lists: pa.Array) -> pa.Array:
        return model.decode(_unpack_ids(lists) if packed else lists)

    return df.withColumn("decoded", vectorized(decode, "string")(ids))
