"""A small convolutional network for binary text classification on raw bytes.

Texts are split into overlapping chunks so that every byte window is fully contained in a chunk.
Each filter is convolved with each chunk and max-pooled. The max and mean of the pooled activations
across a text's chunks feed a single hidden layer, followed by a sigmoid output.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view

from shelfmart.llm.arrays import flatten_bytes, lengths_to_offsets, expand_ranges

WINDOW_WIDTH = 5
WINDOWS_PER_CHUNK = 256

_CHUNK_BYTES = WINDOWS_PER_CHUNK + WINDOW_WIDTH - 1
# This byte never occurs in valid UTF-8.
_PADDING = 0xFF
# Small enough for the activations to fit in the CPU cache.
_CHUNKS_PER_PASS = 8
_BATCH_SIZE = 16
_LEARNING_RATE = 0.005
_WEIGHT_DECAY = 0.1


def chunk_texts(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a byte matrix with one row per chunk, and each text's chunk count (at least one).

    The last chunk is aligned to the end of the text. Only texts shorter than a chunk are padded.
    """
    data, offsets = flatten_bytes(texts)
    lengths = np.diff(offsets)
    last_starts = np.maximum(lengths - _CHUNK_BYTES, 0)
    counts = 1 - (-last_starts // WINDOWS_PER_CHUNK)
    chunk_indices = expand_ranges(np.zeros_like(counts), counts)
    starts = np.minimum(
        chunk_indices * WINDOWS_PER_CHUNK, np.repeat(last_starts, counts)
    )
    sliding_chunks = sliding_window_view(np.pad(data, (0, _CHUNK_BYTES)), _CHUNK_BYTES)
    chunks = sliding_chunks[starts + np.repeat(offsets[:-1], counts)]
    chunks[np.arange(_CHUNK_BYTES) >= np.repeat(lengths, counts)[:, None]] = _PADDING
    return chunks, counts


class ByteNetwork:
    """Byte-level CNN classifier, randomly initialized until `fit` is called.

    The `filters` weights have shape (offset, byte, filter).
    """

    def __init__(self, filters: int = 32, hidden: int = 32, seed: int = 0):
        self._random = np.random.default_rng(seed)
        self.weights = {
            "filters": self._random.normal(
                0, 0.05, (WINDOW_WIDTH, 256, filters)
            ).astype(np.float32),
            "hidden": self._random.normal(0, filters**-0.5, (2 * filters, hidden)),
            "hidden_bias": np.zeros(hidden),
            "output": np.zeros(hidden),
            "output_bias": np.zeros(1),
        }

    def _responses(self, chunks: np.ndarray) -> Iterator[np.ndarray]:
        """Yield convolution activations per batch of chunks, with shape (window, chunk, filter)."""
        filters = self.weights["filters"]
        for start in range(0, len(chunks), _CHUNKS_PER_PASS):
            columns = chunks[start : start + _CHUNKS_PER_PASS].T.astype(
                np.intp, order="C"
            )
            activations = filters[0].take(columns[:WINDOWS_PER_CHUNK], axis=0)
            for offset in range(1, WINDOW_WIDTH):
                activations += filters[offset].take(
                    columns[offset:][:WINDOWS_PER_CHUNK], axis=0
                )
            yield activations

    def _combine(
        self, pooled: np.ndarray, counts: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Compute each text's features, hidden layer and probability from max-pooled chunks."""
        starts = lengths_to_offsets(counts)[:-1]
        pooled = pooled.astype(np.float64)
        means = np.add.reduceat(pooled, starts) / counts[:, None]
        features = np.hstack([np.maximum.reduceat(pooled, starts), means])
        hidden = np.tanh(
            features @ self.weights["hidden"] + self.weights["hidden_bias"]
        )
        logits = hidden @ self.weights["output"] + self.weights["output_bias"]
        return features, hidden, (1 + np.tanh(logits / 2)) / 2

    def predict(self, texts: pa.Array) -> np.ndarray:
        """Return the probability of label 1 for each text."""
        chunks, counts = chunk_texts(texts)
        pooled = np.concatenate([conv.max(axis=0) for conv in self._responses(chunks)])
        # Round off floating-point noise that depends on which texts share a batch.
        return self._combine(pooled, counts)[2].round(9)

    def gradients(self, texts: pa.Array, labels: np.ndarray) -> dict[str, np.ndarray]:
        """Return the gradient of the mean cross-entropy loss for each weight array."""
        chunks, counts = chunk_texts(texts)
        batches = [
            (conv.max(axis=0), conv.argmax(axis=0)) for conv in self._responses(chunks)
        ]
        pooled, max_indices = map(np.concatenate, zip(*batches))
        features, hidden, probabilities = self._combine(pooled, counts)

        grad_logits = (probabilities - labels) / len(labels)
        grad_hidden = np.outer(grad_logits, self.weights["output"]) * (1 - hidden**2)
        grad_max, grad_mean = np.hsplit(grad_hidden @ self.weights["hidden"].T, 2)
        is_max = pooled == np.repeat(features[:, : pooled.shape[1]], counts, axis=0)
        tie_counts = np.add.reduceat(
            is_max, lengths_to_offsets(counts)[:-1], dtype=np.int64
        )
        grad_pooled = np.repeat(grad_max / tie_counts, counts, axis=0) * is_max
        grad_pooled += np.repeat(grad_mean / counts[:, None], counts, axis=0)

        grad_filters = np.zeros(self.weights["filters"].shape)
        for offset in range(WINDOW_WIDTH):
            input_bytes = np.take_along_axis(chunks, max_indices + offset, axis=1)
            np.add.at(
                grad_filters[offset],
                (input_bytes, np.arange(pooled.shape[1])),
                grad_pooled,
            )
        return {
            "filters": grad_filters,
            "hidden": features.T @ grad_hidden,
            "hidden_bias": grad_hidden.sum(axis=0),
            "output": hidden.T @ grad_logits,
            "output_bias": grad_logits.sum(keepdims=True),
        }

    def fit(self, texts: pa.Array, labels: np.ndarray, steps: int) -> "ByteNetwork":
        """Train with AdamW, using class-balanced sampling so the minority class is learned too.

        If either class is missing, every prediction is the smoothed proportion of label 1.
        """
        n_positive = labels.sum()
        n_negative = (1 - labels).sum()
        if not (n_positive and n_negative):
            self.weights["output_bias"][:] = np.log((n_positive + 1) / (n_negative + 1))
            return self
        sample_probs = (labels / n_positive + (1 - labels) / n_negative) / 2
        exp_avg = dict.fromkeys(self.weights, 0)
        exp_avg_sq = dict.fromkeys(self.weights, 0)
        for step in range(1, steps + 1):
            batch = self._random.choice(len(labels), _BATCH_SIZE, p=sample_probs)
            learning_rate = _LEARNING_RATE * min(2 * (1 - (step - 1) / steps), 1)
            for name, gradient in self.gradients(
                texts.take(batch), labels[batch]
            ).items():
                exp_avg[name] = 0.9 * exp_avg[name] + 0.1 * gradient
                exp_avg_sq[name] = 0.99 * exp_avg_sq[name] + 0.01 * gradient**2
                scale = np.sqrt(exp_avg_sq[name] / (1 - 0.99**step)) + 1e-8
                update = exp_avg[name] / (1 - 0.9**step) / scale
                self.weights[name] -= learning_rate * (
                    update + _WEIGHT_DECAY * self.weights[name]
                )
        return self
