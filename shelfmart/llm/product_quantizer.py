"""An inverted file index with residual product quantization (IVF-PQ) for unit vectors.

Jégou, Douze and Schmid, "Product Quantization for Nearest Neighbor Search" (2011).
"""

import math
from dataclasses import dataclass

import numpy as np

_SUBSPACE_DIM = 4
_NUM_CODEWORDS = 256
_KMEANS_ITERATIONS = 8
_POINTS_PER_CENTROID = 16
# Well above float32 rounding error.
_TOLERANCE = 1e-3


def normalize_vectors(vectors: np.ndarray) -> np.ndarray:
    """L2-normalize finite, nonzero vectors in double precision."""
    scaled = vectors.astype(np.float64) / np.abs(vectors).max(axis=1, keepdims=True)
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)


def _split_subspaces(vectors: np.ndarray) -> np.ndarray:
    """Zero-pad the vectors and reshape them to (subspace, vector, component)."""
    padded = np.pad(
        vectors.astype(np.float32), ((0, 0), (0, -vectors.shape[1] % _SUBSPACE_DIM))
    )
    return np.ascontiguousarray(
        padded.reshape(len(vectors), -1, _SUBSPACE_DIM).swapaxes(0, 1)
    )


def _find_nearest_centroids(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    half_sq_norms = (centres**2).sum(axis=1) / 2
    batches = np.array_split(points, 1 + len(points) * len(centres) // 2**20)
    return np.concatenate(
        [(batch @ centres.T - half_sq_norms).argmax(axis=1) for batch in batches]
    )


def _update_centroids(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """Run one k-means iteration. Centroids of empty clusters are unchanged."""
    assignments = _find_nearest_centroids(points, centres)
    sums = centres * np.float32(_TOLERANCE)
    np.add.at(sums, assignments, points)
    counts = np.bincount(assignments, minlength=len(centres)) + _TOLERANCE
    return (sums / counts[:, None]).astype(np.float32)


def _deduplicate_directions(directions: np.ndarray, threshold: float) -> np.ndarray:
    """Drop directions close to an earlier one, so a dense cluster maps to one inverted list."""
    directions = normalize_vectors(directions).astype(np.float32)
    is_distinct = [
        (directions[:i] @ vector < threshold).all()
        for i, vector in enumerate(directions)
    ]
    return directions[is_distinct]


def _estimate_num_probes(
    points: np.ndarray, directions: np.ndarray, threshold: float, recall: float
) -> int:
    """Estimate how many lists to probe to reach `recall` for neighbors at exactly the threshold.

    Neighbors are synthesized by rotating each point along the difference of two other points, so
    the perturbations follow the variation in the data.
    """
    points = points[: max(2**22 // len(directions), 256)]
    noise = np.random.default_rng(0).normal(0, _TOLERANCE, points.shape)
    deltas = np.roll(points, 1, axis=0) - np.roll(points, 2, axis=0) + noise
    tangents = deltas - points * (deltas * points).sum(axis=1, keepdims=True)
    tangents /= np.linalg.norm(tangents, axis=1, keepdims=True) + 1e-12
    scores = (
        threshold * points + math.sqrt(1 - threshold**2) * tangents
    ) @ directions.T
    assigned_scores = np.take_along_axis(
        scores, _find_nearest_centroids(points, directions)[:, None], axis=1
    )
    return 1 + int(
        np.quantile((scores > assigned_scores).sum(axis=1), recall, method="higher")
    )


@dataclass(frozen=True)
class ProductQuantizer:
    """An index for finding vectors whose cosine similarity to a query is at least `threshold`."""

    threshold: float
    directions: np.ndarray
    centroids: np.ndarray
    codebooks: np.ndarray
    probes: int

    @classmethod
    def fit(cls, sample: np.ndarray, max_lists: int, threshold: float, recall: float):
        """Train up to `max_lists` lists on a shuffled sample and tune `probes` for `recall`."""
        points = normalize_vectors(sample).astype(np.float32)
        directions = points[
            : max(min(max_lists, len(points) // _POINTS_PER_CENTROID), 1)
        ]
        for _ in range(_KMEANS_ITERATIONS):
            directions = _deduplicate_directions(
                _update_centroids(points, directions), threshold
            )
        centroids = _update_centroids(points, directions)

        subsample = points[: _NUM_CODEWORDS * _POINTS_PER_CENTROID]
        residuals = _split_subspaces(
            subsample - centroids[_find_nearest_centroids(subsample, directions)]
        )
        codebooks = residuals[:, :_NUM_CODEWORDS]
        for _ in range(_KMEANS_ITERATIONS):
            codebooks = np.stack(list(map(_update_centroids, residuals, codebooks)))
        probes = _estimate_num_probes(points, directions, threshold, recall)
        return cls(threshold, directions, centroids, codebooks, probes)

    def encode(self, unit_vectors: np.ndarray) -> dict[str, np.ndarray]:
        """Return each vector's `probes` (assigned list first), `codes` and quantization `error`.

        A vector is `in_core` if it lies within half the threshold angle of its list's direction.
        Any two core vectors in the same list therefore meet the similarity threshold.
        """
        scores = -(unit_vectors.astype(np.float32) @ self.directions.T)
        top_k = np.argpartition(scores, self.probes - 1, axis=1)[:, : self.probes]
        probes = np.take_along_axis(
            top_k, np.take_along_axis(scores, top_k, 1).argsort(axis=1), 1
        )
        residuals = _split_subspaces(unit_vectors - self.centroids[probes[:, 0]])
        codes = np.stack(list(map(_find_nearest_centroids, residuals, self.codebooks)))
        errors = residuals - np.take_along_axis(
            self.codebooks, codes[:, :, None], axis=1
        )
        similarity = (
            unit_vectors * normalize_vectors(self.directions[probes[:, 0]])
        ).sum(axis=1)
        return {
            "probes": probes.astype(np.int32),
            "codes": codes.T.astype(np.uint8).view(np.int8),
            "error": np.sqrt((errors**2).sum(axis=(0, 2))),
            "in_core": similarity > math.sqrt((1 + self.threshold) / 2) + 1e-9,
        }

    def distance_tables(self, list_id: int, queries: np.ndarray) -> np.ndarray:
        """Compute squared residual-to-codeword distances, shaped (subspace, codeword, query)."""
        residuals = _split_subspaces(queries - self.centroids[list_id])
        tables = -2 * self.codebooks @ residuals.swapaxes(1, 2)
        tables += (self.codebooks**2).sum(axis=2)[:, :, None]
        tables += (residuals**2).sum(axis=2)[:, None, :]
        return tables

    def shortlist(
        self, tables: np.ndarray, codes: np.ndarray, errors: np.ndarray
    ) -> np.ndarray:
        """Flag the (member, query) pairs that may meet the threshold, using distance table lookups.

        The search radius grows by each member's quantization error, so there are no false negatives.
        """
        sq_distances = np.zeros((len(codes), tables.shape[2]), np.float32)
        for table, subspace_codes in zip(tables, codes.view(np.uint8).T):
            sq_distances += table.take(subspace_codes, axis=0)
        radius = math.sqrt(2 - 2 * self.threshold) + errors
        return sq_distances <= (radius**2 + _TOLERANCE)[:, None]
