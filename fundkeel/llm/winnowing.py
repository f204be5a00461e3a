"""Document fingerprinting by winnowing (Schleimer, Wilkerson and Aiken, 2003).

Every k-gram of code points is hashed, and the minimum of every ``window`` consecutive hashes is selected. A selected
hash with its position is called a *mark*. Two texts with a common substring of ``window + k - 1`` code points are
guaranteed to share a mark within it, and substrings shorter than ``k`` are never matched.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from fundkeel.llm.arrays import (
    GOLDEN_RATIO_64,
    mix,
    lengths_to_offsets,
    mark_run_starts,
)
from fundkeel.llm.batches import per_text

# Hashes are 48 bits. While winnowing a block, the 16 bits below them hold the position from the right as a tie-breaker.
_POSITION_BITS = 16
_NUM_POSITIONS = 2**_POSITION_BITS
_WINDOWS_PER_BLOCK = 8_192


class Winnower:
    """Winnowing fingerprinter. The defaults detect all shared 50-code-point passages and keep about 1 hash in 18."""

    def __init__(self, k: int = 16, window: int = 35) -> None:
        block_size = _WINDOWS_PER_BLOCK + window + k - 2
        if min(k, window) < 1 or block_size > _NUM_POSITIONS:
            raise ValueError(
                f"k and window must be positive, and together at most {_NUM_POSITIONS - _WINDOWS_PER_BLOCK}"
            )
        self.k, self.window = k, window
        self._powers = np.full(block_size, GOLDEN_RATIO_64).cumprod()
        self._inverse_powers = np.full(
            block_size, pow(int(GOLDEN_RATIO_64), -1, 2**64), np.uint64
        ).cumprod()
        self._from_right = _NUM_POSITIONS - 1 - np.arange(block_size, dtype=np.uint64)

    def marks(self, text: str) -> tuple[np.ndarray, np.ndarray]:
        """Return the selected hashes and their zero-based code point positions, ordered by position."""
        code_points = np.frombuffer(text.encode("utf-32-le"), np.uint32)
        if not text:
            return np.empty(0, np.int64), np.empty(0, np.int64)
        k = min(self.k, len(code_points))
        window = min(self.window, len(code_points) - k + 1)
        overlap = window + k - 2
        hashes = []
        positions = []
        for start in range(0, len(code_points) - overlap, _WINDOWS_PER_BLOCK):
            minima = self._minima(
                self.gram_hashes(
                    code_points[start : start + _WINDOWS_PER_BLOCK + overlap], k
                ),
                window,
            )
            hashes.append(minima >> _POSITION_BITS)
            positions.append(
                start + _NUM_POSITIONS - 1 - (minima & (_NUM_POSITIONS - 1))
            )
        hashes = np.concatenate(hashes).view(np.int64)
        positions = np.concatenate(positions).view(np.int64)
        is_new = mark_run_starts(positions)
        return hashes[is_new], positions[is_new]

    def gram_hashes(self, code_points: np.ndarray, k: int) -> np.ndarray:
        """Compute the rolling polynomial hash of each k-gram in a block, as a difference of prefix sums."""
        prefix_sums = ((code_points + 1) * self._powers[: len(code_points)]).cumsum()
        gram_sums = prefix_sums[k - 1 :].copy()
        gram_sums[1:] -= prefix_sums[:-k]
        return mix(gram_sums * self._inverse_powers[: len(gram_sums)]) >> _POSITION_BITS

    def fingerprints(self, texts: list[bytes]) -> pa.StructArray:
        """Return each text's fingerprint as a struct of ``hashes`` and ``positions`` lists."""
        hashes, positions = zip(
            *(self.marks(text.decode(errors="replace")) for text in texts)
        )
        offsets = lengths_to_offsets([len(text_hashes) for text_hashes in hashes])
        values = np.concatenate(hashes), np.concatenate(positions).astype(np.int32)
        list_arrays = [
            pa.ListArray.from_arrays(offsets, flat_values) for flat_values in values
        ]
        return pa.StructArray.from_arrays(list_arrays, ["hashes", "positions"])

    def _minima(self, hashes: np.ndarray, window: int) -> np.ndarray:
        """Return each window's rightmost minimum packed with its position, deduplicated. The span doubles each pass."""
        minima = hashes << _POSITION_BITS | self._from_right[: len(hashes)]
        span = 1
        while span < window:
            step = min(span, window - span)
            minima = np.minimum(minima[:-step], minima[step:])
            span = span + step
        return minima[mark_run_starts(minima)]


def fingerprint(text: str | Column = "text", k: int = 16, window: int = 35) -> Column:
    """Fingerprint the full text as a struct of ``hashes`` and ``positions``, independently of other rows.

    Null and empty texts have no marks. A text shorter than one window has a single mark, which covers the whole text
    if it is shorter than ``k``. Ties within a window go to the rightmost hash.
    """
    return per_text(
        Winnower(k, window).fingerprints,
        "hashes array<long>, positions array<int>",
        text,
    )


def jaccard_similarity(left: Column, right: Column) -> Column:
    """Return the Jaccard similarity of two fingerprints' hashes, or 1 if both are empty."""
    intersection = F.array_intersect(left["hashes"], right["hashes"])
    union = F.array_union(left["hashes"], right["hashes"])
    return F.coalesce(F.try_divide(F.size(intersection), F.size(union)), F.lit(1.0))


def first_match(left: Column, right: Column) -> Column:
    """Return ``position`` and ``other_position`` of the first hash in ``left`` that is also in ``right``, or null."""
    shared_hash = F.get(F.array_intersect(left["hashes"], right["hashes"]), 0)

    def get_position(marks: Column) -> Column:
        return F.get(
            marks["positions"],
            F.array_position(marks["hashes"], shared_hash).cast("int") - 1,
        )

    positions = F.struct(
        get_position(left).alias("position"),
        get_position(right).alias("other_position"),
    )
    return F.when(shared_hash.isNotNull(), positions)
