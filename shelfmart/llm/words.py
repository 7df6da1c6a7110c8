"""Vectorized whitespace tokenization and 64-bit hashing of word n-grams."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from shelfmart.llm.arrays import flatten_bytes, lengths_to_offsets, expand_ranges

# The increment and the two multipliers of the SplitMix64 generator.
HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)

_LOW_BYTE_MASKS = np.array([256**num_bytes - 1 for num_bytes in range(9)], np.uint64)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective hash of 64-bit integers."""
    values = (values ^ (values >> 30)) * _MULTIPLIERS[0]
    values = (values ^ (values >> 27)) * _MULTIPLIERS[1]
    return values ^ (values >> 31)


def span_hashes(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Hash each byte span in 8-byte chunks. Spans must be non-empty."""
    uint64_view = np.ndarray(len(data), "<u8", np.pad(data, (0, 8)), strides=(1,))
    chunk_counts = (lengths + 7) >> 3
    offsets = lengths_to_offsets(chunk_counts)
    chunk_starts = np.repeat(starts - 8 * offsets[:-1], chunk_counts) + np.arange(
        0, 8 * offsets[-1], 8
    )
    remaining_bytes = np.repeat(starts + lengths, chunk_counts) - chunk_starts
    chunks = uint64_view[chunk_starts] & _LOW_BYTE_MASKS.take(
        remaining_bytes, mode="clip"
    )
    prefix_sums = np.cumsum(
        mix64(chunks + remaining_bytes.view(np.uint64) * HASH_MULTIPLIER)
    )
    return np.diff(prefix_sums[offsets[1:] - 1], prepend=np.uint64(0))


class Words:
    """Word spans in an array of non-null strings, split on ASCII whitespace."""

    def __init__(self, texts: pa.Array):
        padded_texts = pc.binary_join_element_wise(texts.cast(pa.string()), "", " ")
        self.data, self.byte_offsets = flatten_bytes(padded_texts)
        in_word = (self.data != 0x20) & ((self.data < 0x09) | (self.data > 0x0D))
        boundaries = np.flatnonzero(np.diff(in_word, prepend=False))
        self.starts = boundaries[::2].copy()
        self.lengths = boundaries[1::2] - boundaries[::2]
        self.offsets = np.searchsorted(self.starts, self.byte_offsets)
        self.counts = np.diff(self.offsets)

    def count_bytes(self, mask: np.ndarray) -> np.ndarray:
        """Count the bytes in each text selected by `mask`, a boolean mask over `data`."""
        return np.diff(np.searchsorted(np.flatnonzero(mask), self.byte_offsets))

    def windows(self, ngram_size: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the hashes of all word n-grams and the number of n-grams per text.

        A text with fewer than `ngram_size` words yields one n-gram, or none if it has no words.
        """
        padding = ngram_size - 1
        text_starts = self.offsets[:-1] + padding * np.arange(len(self.counts))
        padded_size = len(self.starts) + padding * len(self.counts)
        word_hashes = np.zeros(padded_size + padding, np.uint64)
        word_hashes[expand_ranges(text_starts, self.counts)] = span_hashes(
            self.data, self.starts, self.lengths
        )
        ngram_hashes = word_hashes[:padded_size].copy()
        for shift in range(1, ngram_size):
            ngram_hashes *= HASH_MULTIPLIER
            ngram_hashes += word_hashes[shift : shift + padded_size]
        ngram_counts = np.maximum(self.counts - padding, np.minimum(self.counts, 1))
        return (
            mix64(ngram_hashes[expand_ranges(text_starts, ngram_counts)]),
            ngram_counts,
        )
