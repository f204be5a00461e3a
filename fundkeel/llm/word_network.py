"""A convolutional text classifier over hashed word embeddings, with filters of several widths and max pooling.

A word's vector is the sum of a few rows of a hashed embedding table: one for the word and one for each of its stems.
With max pooling a single word can determine the prediction, so a hash collision must not give a benign word the
embedding of a toxic one. Each row therefore stores the full hash assigned to it, and any other hash gets a zero vector.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from fundkeel.llm.arrays import (
    lengths_to_offsets,
    mark_run_starts,
    sigmoid,
    sorted_distinct,
)
from fundkeel.llm.descent import Adam, iter_minibatches
from fundkeel.llm.words import Words

STEM_BYTES = (4, 6)

# K-max pooling keeps each filter's top activations, which distinguishes one suspicious word from several.
POOLING_TOP_K = 3

# A hash seen in fewer texts gets no embedding, since the network could only use it to memorise those texts.
MIN_DOC_FREQUENCY = 3

# Prior probability that a hash is a keyword for the positive label.
KEYWORD_PRIOR = 1e-3

_PUNCTUATION_TO_SPACE = bytes(
    byte if byte > 127 or chr(byte).isalnum() else 32 for byte in range(256)
)


def hash_words(texts: list[bytes]) -> list[np.ndarray]:
    """Return each text's word and stem hashes, one row per word, ignoring case and punctuation."""
    words = Words(
        [
            text.decode(errors="replace")
            .lower()
            .encode()
            .translate(_PUNCTUATION_TO_SPACE)
            for text in texts
        ]
    )
    return words.per_text(
        np.column_stack([words.hashes(), *map(words.stem_hashes, STEM_BYTES)])
    )


class WordNetwork:
    """Text CNN. All filters share one weight matrix, and ``reach`` masks the weights beyond each filter's width."""

    def __init__(
        self,
        widths: Sequence[int] = (1, 2, 3),
        filters_per_width: int = 8,
        embedding_dim: int = 8,
        table_bits: int = 17,
        seed: int = 0,
    ) -> None:
        self.random = np.random.default_rng(seed)
        self.table_bits = table_bits
        self.span = max(widths)
        # Row 0 stays zero, for padding and out-of-vocabulary hashes.
        self.owners = np.zeros(2**table_bits + 1, np.uint64)
        self.embeddings = np.zeros((2**table_bits + 1, embedding_dim), np.float32)
        filter_widths = np.repeat(widths, filters_per_width)
        self.reach = (
            np.arange(self.span * embedding_dim)
            < filter_widths[:, None] * embedding_dim
        )
        self.filters = (
            self.random.normal(0, 0.2, self.reach.shape) * self.reach
        ).astype(np.float32)
        # The first embedding dimension is initialised to the keyword score, so every filter starts out weighting it.
        self.filters[:, 0] += 1
        self.filter_bias = np.zeros(len(filter_widths))
        self.output = np.zeros((POOLING_TOP_K, len(filter_widths)))
        self.output_bias = np.zeros(1)

    def probabilities(self, texts: list[bytes]) -> np.ndarray:
        """Predict the probability of label 1 for each text."""
        rows, offsets = self._rows(hash_words(texts))
        return self._decide(self._pool(self._windows(rows), offsets)[1])[1]

    def fit(
        self,
        texts: list[bytes],
        labels: np.ndarray,
        steps: int = 400,
        batch_size: int = 32,
    ) -> WordNetwork:
        """Train all weights. Embeddings use plain SGD, which unlike Adam keeps updates small for unimportant words."""
        if texts:
            self._assign_rows(*_score_keywords(texts, labels))
        optimizer = Adam(self, learning_rate=0.03, steps=steps)
        for batch in iter_minibatches(len(texts), batch_size, steps, self.random):
            dense_grads, rows, row_grads = self.gradients(
                hash_words([texts[i] for i in batch]), labels[batch]
            )
            optimizer.step(dense_grads)
            np.subtract.at(self.embeddings, rows, (0.05 * row_grads).astype(np.float32))
        return self

    def gradients(
        self, hashes: list[np.ndarray], labels: np.ndarray
    ) -> tuple[dict, np.ndarray, np.ndarray]:
        """Backpropagate the mean logistic loss. Return dense gradients by name, embedding rows and their gradients."""
        rows, offsets = self._rows(hashes)
        windows = self._windows(rows)
        positions, pooled = self._pool(windows, offsets)
        features, predicted = self._decide(pooled)

        logit_grads = (predicted - labels) / len(labels)
        pooled_grads = np.multiply.outer(logit_grads, self.output) * (features > 0)
        dense_grads = {
            "filters": np.einsum("tpf,tpfw->fw", pooled_grads, windows[positions])
            * self.reach,
            "filter_bias": pooled_grads.sum(axis=(0, 1)),
            "output": np.tensordot(logit_grads, features, 1),
            "output_bias": logit_grads.sum(keepdims=True),
        }
        active_rows = rows[positions[..., None] + np.arange(self.span)].ravel()
        word_grads = (pooled_grads[..., None] * self.filters).reshape(
            -1, self.embeddings.shape[1]
        )
        return (
            dense_grads,
            active_rows[active_rows > 0],
            np.repeat(word_grads, rows.shape[1], axis=0)[active_rows > 0],
        )

    def _assign_rows(
        self, hashes: np.ndarray, doc_freqs: np.ndarray, scores: np.ndarray
    ) -> None:
        """Assign embedding rows to hashes, resolving collisions by highest keyword score, then document frequency."""
        rows = self._addresses(hashes)
        order = np.lexsort((-doc_freqs, -scores.round(2), rows))
        selected = order[mark_run_starts(rows[order])]
        self.owners[rows[selected]] = hashes[selected]
        self.embeddings[rows[selected]] = self.random.normal(
            0, 0.01, (len(selected), self.embeddings.shape[1])
        )
        self.embeddings[rows[selected], 0] = scores[selected]

    def _addresses(self, hashes: np.ndarray) -> np.ndarray:
        return (hashes >> (64 - self.table_bits)).view(np.int64) + 1

    def _rows(self, hashes: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
        """Return all words' embedding row indices and the text offsets. Padding stops windows spanning two texts."""
        padding = np.zeros(
            (self.span + POOLING_TOP_K - 1, hashes[0].shape[1]), np.uint64
        )
        padded = np.concatenate(
            [part for text_hashes in hashes for part in (text_hashes, padding)]
        )
        rows = self._addresses(padded)
        return rows * (self.owners.take(rows) == padded), lengths_to_offsets(
            [len(text_hashes) + len(padding) for text_hashes in hashes]
        )

    def _windows(self, rows: np.ndarray) -> np.ndarray:
        vectors = sum(self.embeddings.take(column, axis=0) for column in rows.T)
        return sliding_window_view(vectors.ravel(), self.filters.shape[1])[
            :: vectors.shape[1]
        ].copy()

    def _pool(
        self, windows: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the positions and values of the top-k activations, indexed by text, rank and filter."""
        filter_indices = np.arange(len(self.filters))
        positions = np.empty(
            (len(offsets) - 1, POOLING_TOP_K, len(filter_indices)), np.int64
        )
        for text_positions, start, stop in zip(positions, offsets, offsets[1:]):
            activations = self.filters @ windows[start : stop - self.span + 1].T
            for rank in range(POOLING_TOP_K):
                max_indices = activations.argmax(axis=1)
                text_positions[rank], activations[filter_indices, max_indices] = (
                    start + max_indices,
                    -np.inf,
                )
        return positions, np.einsum("tpfw,fw->tpf", windows[positions], self.filters)

    def _decide(self, pooled: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        features = np.maximum(pooled + self.filter_bias, 0)
        return features, sigmoid(np.tensordot(features, self.output) + self.output_bias)


def _score_keywords(
    texts: list[bytes], labels: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the sufficiently frequent hashes, their document frequencies and their 0-to-1 keyword scores for label 1.

    Max pooling passes gradients only to the words with the highest activations, so a randomly initialised network is
    slow to find a few keywords among thousands of words, and overfits first. These scores provide a warm start.
    """
    vocabulary, doc_freqs = _count_document_frequencies(texts)
    positives = [
        np.searchsorted(vocabulary, _distinct_word_hashes(text))
        for text, label in zip(texts, labels)
        if label
    ]
    scores = np.zeros(len(vocabulary))
    if 0 < len(positives) < len(texts):
        positive_ids = np.concatenate(positives)
        sizes = [len(ids) for ids in positives]
        base_rate = labels.mean()
        neg_counts = doc_freqs - np.bincount(positive_ids, minlength=len(vocabulary))

        def compute_scores(doc_weights: np.ndarray) -> np.ndarray:
            pos_counts = np.bincount(
                positive_ids, np.repeat(doc_weights, sizes), len(vocabulary)
            )
            rate = np.clip(
                pos_counts / (pos_counts + neg_counts), base_rate, max(base_rate, 0.99)
            )
            log_likelihood_ratio = pos_counts * np.log(
                rate / base_rate
            ) + neg_counts * np.log((1 - rate) / (1 - base_rate))
            return (
                sigmoid(np.log(KEYWORD_PRIOR) + log_likelihood_ratio)
                * (rate - base_rate)
                / (1 - base_rate)
            )

        # Duplicates of a positive text make its rare words look like keywords, so down-weight texts with many keywords.
        initial_scores = compute_scores(np.ones(len(positives)))
        keyword_counts = np.array([1 + initial_scores[ids].sum() for ids in positives])
        scores = compute_scores(
            np.minimum(1, 2 * np.median(keyword_counts) / keyword_counts) ** 2
        )
    is_frequent = doc_freqs >= MIN_DOC_FREQUENCY
    return vocabulary[is_frequent], doc_freqs[is_frequent], scores[is_frequent]


def _distinct_word_hashes(text: bytes) -> np.ndarray:
    return sorted_distinct(hash_words([text])[0])


def _count_document_frequencies(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct hashes and their document frequencies, sorting in place in a single buffer."""
    buffer = bytearray()
    for text in texts:
        buffer += _distinct_word_hashes(text).tobytes()
    hashes = np.frombuffer(buffer, np.uint64)
    hashes.sort()
    run_starts = np.flatnonzero(mark_run_starts(hashes))
    return hashes[run_starts], np.diff(run_starts, append=len(hashes))
