"""Sets of word shingles and their MinHash signatures."""

from __future__ import annotations

import hashlib

import numpy as np

from fundkeel.llm.arrays import mix, mark_run_starts, sorted_distinct, expand_runs
from fundkeel.llm.words import Words

SIGNATURE_SIZE = 128
SKETCH_TYPE = "n_shingles long, digest binary, signature binary"

_PERMUTATIONS = mix(np.arange(SIGNATURE_SIZE)).astype(np.uint32)[:, None] | 1
_SHINGLE_BATCH_SIZE = 1_024


def compute_shingle_sets(texts: list[bytes], shingle_words: int) -> list[np.ndarray]:
    """Return each text's distinct shingles as sorted 64-bit hashes, after ASCII lowercasing.

    A text with fewer than ``shingle_words`` words produces one shingle of all its words, or none if it has no words.
    """
    words = Words([text.lower() for text in texts])
    weights = mix(np.arange(shingle_words)) | 1
    return [
        (
            sorted_distinct(np.correlate(hashes, weights[: len(hashes)]))
            if len(hashes)
            else hashes
        )
        for hashes in words.per_text(words.hashes())
    ]


def signature(shingles: np.ndarray) -> bytes:
    """Compute a MinHash signature, one byte per permutation. The fraction of equal bytes estimates Jaccard similarity."""
    hashes = (shingles >> 32).astype(np.uint32) | 1
    minima = np.full(SIGNATURE_SIZE, np.iinfo(np.uint32).max, np.uint32)
    for start in range(0, len(hashes), _SHINGLE_BATCH_SIZE):
        np.minimum(
            minima,
            (_PERMUTATIONS * hashes[start : start + _SHINGLE_BATCH_SIZE]).min(axis=1),
            out=minima,
        )
    # Use bits 1 to 8: the lowest bit is always set, and the high bits of a minimum are mostly zero.
    return (minima >> 1).astype(np.uint8).tobytes()


def compute_intersection_sizes(shingle_sets: list[np.ndarray]) -> np.ndarray:
    """Compute pairwise intersection sizes as a matrix product over shared shingles. Only valid off the diagonal."""
    set_indices, _ = expand_runs(np.array([len(shingles) for shingles in shingle_sets]))
    hashes = np.concatenate(shingle_sets)
    order = np.argsort(hashes)
    is_first = mark_run_starts(hashes[order])
    is_shared = ~(is_first & np.append(is_first[1:], True))
    set_indices = set_indices[order[is_shared]]
    shingle_indices = np.cumsum(is_first[is_shared]) - 1
    intersection_sizes = np.zeros((len(shingle_sets), len(shingle_sets)))
    batch_starts = np.flatnonzero(
        mark_run_starts(shingle_indices // _SHINGLE_BATCH_SIZE)
    )
    for rows, columns in zip(
        np.split(set_indices, batch_starts[1:]),
        np.split(shingle_indices, batch_starts[1:]),
    ):
        incidence_matrix = np.zeros(
            (len(shingle_sets), _SHINGLE_BATCH_SIZE), np.float32
        )
        incidence_matrix[rows, columns % _SHINGLE_BATCH_SIZE] = 1
        intersection_sizes += incidence_matrix @ incidence_matrix.T
    return intersection_sizes


def sketches(texts: list[bytes], shingle_words: int) -> list[tuple[int, bytes, bytes]]:
    """Return the size, 128-bit digest and MinHash signature of each text's shingle set."""
    return [
        (
            len(shingles),
            hashlib.blake2b(shingles.tobytes(), digest_size=16).digest(),
            signature(shingles),
        )
        for shingles in compute_shingle_sets(texts, shingle_words)
    ]
