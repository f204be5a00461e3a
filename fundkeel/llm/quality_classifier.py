"""Document quality classifier using a byte-level convolutional network over the full text.

Each text is split into overlapping chunks, which are convolved and max-pooled per filter. The mean and maximum of
the pooled activations across chunks feed a hidden layer, followed by a single probability output.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame

from fundkeel.llm.arrays import lengths_to_offsets, sigmoid, expand_runs
from fundkeel.llm.batches import per_text
from fundkeel.llm.descent import Adam, iter_minibatches
from fundkeel.llm.labels import collect_labelled_texts

CHUNK_BYTES = 256
OVERLAP_BYTES = 16

# This byte never occurs in valid UTF-8.
_PADDING = b"\xff"

# Small enough for a batch's activations to fit in the CPU cache.
_CHUNK_BATCH_SIZE = 12


def chunk_texts(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Return all chunks as rows of bytes, and the chunk count per text. Each text's last chunk aligns with its end."""
    padded = [text.ljust(CHUNK_BYTES, _PADDING) for text in texts]
    sizes = np.array([len(text) for text in padded])
    stride = CHUNK_BYTES - OVERLAP_BYTES
    chunk_counts = 1 + (sizes - CHUNK_BYTES + stride - 1) // stride
    text_indices, chunk_indices = expand_runs(chunk_counts)
    starts = lengths_to_offsets(sizes)[text_indices] + np.minimum(
        chunk_indices * stride, sizes[text_indices] - CHUNK_BYTES
    )
    return (
        sliding_window_view(np.frombuffer(b"".join(padded), np.uint8), CHUNK_BYTES)[
            starts
        ],
        chunk_counts,
    )


class ByteNetwork:
    """Byte-level CNN. ``filters[i, b]`` holds each filter's weight for byte ``b`` at window offset ``i``."""

    def __init__(
        self, filters: int = 32, width: int = 4, hidden: int = 32, seed: int = 0
    ) -> None:
        if width > OVERLAP_BYTES + 1:
            raise ValueError("Filters this wide would miss windows between two chunks")
        rng = np.random.default_rng(seed)
        self.filters = rng.normal(0, 0.1, (width, 256, filters)).astype(np.float32)
        self.hidden = rng.normal(0, filters**-0.5, (2 * filters, hidden))
        self.hidden_bias = np.zeros(hidden)
        self.output = np.zeros(hidden)
        self.output_bias = np.zeros(1)

    def probabilities(self, texts: list[bytes]) -> np.ndarray:
        """Return the predicted probability of label 1 for each text."""
        chunks, chunk_counts = chunk_texts(texts)
        pooled = np.concatenate(
            [activations.max(axis=0) for activations in self._responses(chunks)]
        )
        return self._combine(pooled, chunk_counts)[-1]

    def gradients(
        self, texts: list[bytes], labels: np.ndarray
    ) -> dict[str, np.ndarray]:
        """Compute the gradient of the mean logistic loss with respect to each weight array."""
        chunks, chunk_counts = chunk_texts(texts)
        batch_maxima = [
            (activations.max(axis=0), activations.argmax(axis=0))
            for activations in self._responses(chunks)
        ]
        pooled, max_positions = map(np.concatenate, zip(*batch_maxima))
        features, hidden, predictions = self._combine(pooled, chunk_counts)

        grad_logit = (predictions - labels) / len(labels)
        grad_hidden = np.outer(grad_logit, self.output) * (1 - hidden**2)
        grad_mean, grad_max = np.hsplit(grad_hidden @ self.hidden.T, 2)
        text_indices, _ = expand_runs(chunk_counts)
        is_maximum = pooled == np.hsplit(features, 2)[1][text_indices]
        tie_counts = np.add.reduceat(
            is_maximum, lengths_to_offsets(chunk_counts)[:-1], dtype=np.int64
        )
        grad_pooled = (grad_mean / chunk_counts[:, None])[text_indices] + (
            grad_max / tie_counts
        )[text_indices] * is_maximum
        grad_filters = np.zeros(self.filters.shape)
        for offset, grad_at_offset in enumerate(grad_filters):
            input_bytes = np.take_along_axis(chunks, max_positions + offset, axis=1)
            np.add.at(
                grad_at_offset, (input_bytes, np.arange(pooled.shape[1])), grad_pooled
            )
        return {
            "filters": grad_filters,
            "hidden": features.T @ grad_hidden,
            "hidden_bias": grad_hidden.sum(axis=0),
            "output": grad_logit @ hidden,
            "output_bias": grad_logit.sum(keepdims=True),
        }

    def _responses(self, chunks: np.ndarray) -> Iterator[np.ndarray]:
        """Yield activations shaped (position, chunk, filter). Convolving one-hot bytes is a sum of table lookups."""
        n_positions = CHUNK_BYTES - len(self.filters) + 1
        for start in range(0, len(chunks), _CHUNK_BATCH_SIZE):
            batch = chunks[start : start + _CHUNK_BATCH_SIZE].T.astype(
                np.intp, order="C"
            )
            activations = self.filters[0].take(batch[:n_positions], axis=0)
            for offset in range(1, len(self.filters)):
                activations += self.filters[offset].take(
                    batch[offset : offset + n_positions], axis=0
                )
            yield activations

    def _combine(
        self, pooled: np.ndarray, chunk_counts: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        text_offsets = lengths_to_offsets(chunk_counts)[:-1]
        means = (
            np.add.reduceat(pooled, text_offsets, dtype=np.float64)
            / chunk_counts[:, None]
        )
        features = np.hstack([means, np.maximum.reduceat(pooled, text_offsets)])
        hidden = np.tanh(features @ self.hidden + self.hidden_bias)
        return features, hidden, sigmoid(hidden @ self.output + self.output_bias)


def fit_byte_network(
    documents: DataFrame,
    labels: DataFrame,
    max_rows: int = 4_000,
    max_bytes: int = 16 << 20,
    steps: int = 300,
    seed: int = 0,
) -> ByteNetwork:
    """Fit a network to ``labels`` (``doc_id``, ``label``) on full texts, capped at ``max_rows`` and ``max_bytes`` total.

    With no labels, the network scores every text 0.5.
    """
    texts, targets = collect_labelled_texts(documents, labels, max_rows, max_bytes)
    network = ByteNetwork(seed=seed)
    optimizer = Adam(network, learning_rate=0.02, steps=steps)
    for batch_indices in iter_minibatches(
        len(texts), 24, steps, np.random.default_rng(seed)
    ):
        optimizer.step(
            network.gradients([texts[i] for i in batch_indices], targets[batch_indices])
        )
    return network


def quality_score(network: ByteNetwork, text: str | Column = "text") -> Column:
    """Return the probability that the text is high quality, using the full text and no other column.

    Null is scored as an empty text, which is a single chunk of padding.
    """
    return per_text(network.probabilities, "double", text)
