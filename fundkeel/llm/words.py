"""Tokenization on ASCII whitespace: count words with Spark expressions, or locate and hash them within a task."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from fundkeel.llm.arrays import GOLDEN_RATIO_64, mix, lengths_to_offsets, expand_runs

WHITE_SPACE = b" \t\n\v\f\r"
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

_IS_WORD_BYTE = bytes(byte not in WHITE_SPACE for byte in range(256))
_LOW_BYTE_MASKS = np.array([256**count - 1 for count in range(9)], np.uint64)


def word_count(text: str) -> Column:
    """Count the words in a text column, returning 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD_PATTERN)), F.lit(0)).cast("long")


def factorize(values: pa.Array | np.ndarray) -> np.ndarray:
    """Encode values as zero-based integer IDs, in order of first appearance."""
    return pa.array(values).dictionary_encode().indices.to_numpy().astype(np.int64)


class Words:
    """The words of a batch of texts, in order. Text ``i`` spans words ``offsets[i]:offsets[i + 1]``."""

    def __init__(self, texts: list[bytes]) -> None:
        # Trailing padding keeps an eight-byte read in bounds from anywhere in the last word.
        self._data = b" ".join([b"", *texts, b" " * 8])
        self._in_word = np.frombuffer(self._data.translate(_IS_WORD_BYTE), bool)
        boundaries = np.flatnonzero(self._in_word[1:] != self._in_word[:-1]) + 1
        self._starts = boundaries[::2].copy()
        self.lengths = boundaries[1::2] - self._starts
        self.offsets = np.searchsorted(
            self._starts, lengths_to_offsets([len(text) + 1 for text in texts])
        )

    def per_text(self, values: np.ndarray) -> list[np.ndarray]:
        """Split per-word values into one array per text."""
        return [
            values[start:stop] for start, stop in zip(self.offsets, self.offsets[1:])
        ]

    def count(self, mask: np.ndarray) -> np.ndarray:
        """Count the words selected by ``mask`` in each text."""
        return np.diff(lengths_to_offsets(mask)[self.offsets])

    def numbers(self) -> np.ndarray:
        """Dictionary-encode the words as collision-free IDs, valid only within this batch."""
        word_bytes = np.frombuffer(self._data, np.uint8)[self._in_word]
        buffers = [
            None,
            pa.py_buffer(lengths_to_offsets(self.lengths)),
            pa.py_buffer(word_bytes),
        ]
        return factorize(
            pa.Array.from_buffers(pa.large_binary(), len(self.lengths), buffers)
        )

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word, deterministic across tasks."""
        hashes = mix(self._eight_bytes(self._starts, self.lengths)) + self.lengths.view(
            np.uint64
        )
        long_words = np.flatnonzero(self.lengths > 8)
        run_indices, block_indices = expand_runs((self.lengths[long_words] - 1) // 8)
        word_indices = long_words[run_indices]
        byte_offsets = 8 * (block_indices + 1)
        blocks = self._eight_bytes(
            self._starts[word_indices] + byte_offsets,
            self.lengths[word_indices] - byte_offsets,
        )
        np.add.at(
            hashes,
            word_indices,
            mix(mix(blocks) + byte_offsets.view(np.uint64) * GOLDEN_RATIO_64),
        )
        return mix(hashes)

    def stem_hashes(self, stem_bytes: int) -> np.ndarray:
        """Return a 64-bit hash of each word's first ``stem_bytes`` bytes, capped at eight."""
        return mix(
            self._eight_bytes(self._starts, np.minimum(self.lengths, stem_bytes))
        )

    def _eight_bytes(self, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        uint64_view = np.ndarray(len(self._data) - 7, "<u8", self._data, strides=(1,))
        return uint64_view[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)]
