"""Shingle sets, their MinHash samples, and the LSH bands and odd sketches built from the samples.

Mitzenmacher, Pagh and Pham, "Efficient Estimation for High Similarities using Odd Sketches" (2014).
Samples are hashed into bins, and a sketch stores one parity bit per bin. Samples shared by two
texts cancel in the XOR of their sketches, so its popcount reflects only the symmetric difference.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from shelfmart.llm.arrays import (
    list_array,
    lengths_to_offsets,
    expand_ranges,
    row_sums,
    struct_array,
)
from shelfmart.llm.words import Words, mix64

SIGNATURE_SCHEMA = "n_shingles long, bands array<long>, sketch array<long>"


class ShingleSets:
    """The distinct shingles of each ASCII-lowercased text, stored as sorted 64-bit hashes."""

    def __init__(self, texts: pa.Array, shingle_words: int):
        hashes, counts = Words(pc.ascii_lower(texts)).windows(shingle_words)
        offsets = lengths_to_offsets(counts)
        for start, end in zip(offsets[:-1].tolist(), offsets[1:].tolist()):
            hashes[start:end].sort()
        is_first = np.ones(len(hashes) + 1, bool)
        is_first[1:-1] = hashes[1:] != hashes[:-1]
        is_first[offsets] = True
        self.hashes = hashes[is_first[:-1]]
        self.sizes = row_sums(is_first, offsets)
        self.offsets = lengths_to_offsets(self.sizes)

    def are_similar(
        self, query: int, candidates: np.ndarray, percent: int
    ) -> np.ndarray:
        """Flag candidates with Jaccard similarity of at least `percent` to a non-empty query set."""
        query_hashes = self.hashes[self.offsets[query] : self.offsets[query + 1]]
        sizes = self.sizes[candidates]
        candidate_hashes = self.hashes[expand_ranges(self.offsets[candidates], sizes)]
        is_match = (
            query_hashes.take(
                np.searchsorted(query_hashes, candidate_hashes), mode="clip"
            )
            == candidate_hashes
        )
        overlap = row_sums(is_match, lengths_to_offsets(sizes))
        return 100 * overlap >= percent * (len(query_hashes) + sizes - overlap)


@dataclass(frozen=True)
class MinHash:
    """MinHash LSH for near duplicates: texts with shingle Jaccard similarity of `percent` or more.

    Two texts are a candidate pair if they match in any of `bands` bands of `band_samples` samples.
    With the defaults, the false negative rate is 1 in 50,000 at exactly 80% similarity and 1 in 25
    million at 85%. A lower `percent` needs more or shorter bands.
    """

    shingle_words: int = 5
    percent: int = 80
    bands: int = 36
    band_samples: int = 6
    samples: int = 512
    sketch_bits: int = 1024

    def __post_init__(self):
        if self.bands * self.band_samples > self.samples or self.sketch_bits % 64:
            raise ValueError(
                "The bands must fit in the samples, and a sketch in 64-bit words."
            )

    def similarity(self, distance: np.ndarray) -> np.ndarray:
        """Estimate Jaccard similarity from the Hamming distance between two sketches."""
        parity_bias = np.maximum(1 - 2 * distance / self.sketch_bits, 1e-9)
        return np.maximum(
            1 + self.sketch_bits / (4 * self.samples) * np.log(parity_bias), 0
        )

    @property
    def max_distance(self) -> int:
        """The distance whose similarity estimate is five standard deviations below the threshold."""
        threshold = self.percent / 100
        load = 2 * self.samples * (1 - threshold) / self.sketch_bits
        sampling_var = threshold * (1 - threshold) / self.samples
        sketch_var = (
            self.sketch_bits
            * (math.expm1(4 * load) / 4 - load)
            / (2 * self.samples) ** 2
        )
        lower_bound = threshold - 5 * math.sqrt(sampling_var + sketch_var)
        return int(
            np.flatnonzero(
                self.similarity(np.arange(self.sketch_bits + 1)) >= lower_bound
            )[-1]
        )

    def _sample(self, sets: ShingleSets) -> np.ndarray:
        """Return each text's minimum shingle per permutation, hashed with the permutation id."""
        permutation_ids = np.arange(1, self.samples + 1, dtype=np.uint64)
        values = sets.hashes.astype(np.uint32) | 1
        starts = sets.offsets[:-1][sets.sizes > 0]
        permuted = np.empty_like(values)
        min_hashes = np.zeros((self.samples, len(starts)), np.uint32)
        for multiplier, row in zip(
            mix64(permutation_ids).astype(np.uint32) | 1, min_hashes
        ):
            np.minimum.reduceat(
                np.multiply(values, multiplier, out=permuted), starts, out=row
            )
        samples = np.zeros((len(sets.sizes), self.samples), np.uint64)
        samples[sets.sizes > 0] = mix64(min_hashes.T | permutation_ids << 32)
        return samples

    def sign(self, texts: pa.Array) -> pa.Array:
        """Compute each text's signature as a struct matching `SIGNATURE_SCHEMA`."""
        sets = ShingleSets(texts, self.shingle_words)
        samples = self._sample(sets)
        banded = samples[:, : self.bands * self.band_samples].reshape(
            len(texts), self.bands, -1
        )
        bins = (samples % self.sketch_bits).view(np.int64)
        bins += self.sketch_bits * np.arange(len(texts))[:, None]
        parity = np.bincount(bins.ravel(), minlength=len(texts) * self.sketch_bits) & 1
        return struct_array(
            n_shingles=sets.sizes,
            bands=list_array(banded.sum(axis=2).view(np.int64)),
            sketch=list_array(
                np.packbits(parity > 0).view(np.int64).reshape(len(texts), -1)
            ),
        )


def hamming_distances(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Compute pairwise Hamming distances between the left and right sketches."""
    distances = np.zeros((len(left), len(right)), np.uint16)
    for left_bits, right_bits in zip(left.view(np.uint64).T, right.view(np.uint64).T):
        distances += np.bitwise_count(left_bits[:, None] ^ right_bits)
    return distances
