"""Batched byte-pair encoding (BPE) merges.

Each word has a priority queue of adjacent pairs, ordered by rank and then from left to right. The best pair is popped
and merged, and the pairs that the new symbol forms with its neighbours are pushed. Queues for short words are stored
as matrix columns and processed in vectorized steps; each long word uses a heap.
"""

from __future__ import annotations

import heapq
from collections.abc import Callable, Iterable, Mapping

import numpy as np

from fundkeel.llm.arrays import GOLDEN_RATIO_64, lengths_to_offsets

# Tombstone for a symbol that was merged into its predecessor. Never appears in a merge rule.
REMOVED_SYMBOL = 2**31 - 1

# Takes the positions of candidate merges and their resulting symbols, and returns a mask of the merges to skip.
SkipPredicate = Callable[[np.ndarray, np.ndarray], np.ndarray]

_MATRIX_HEIGHTS = (4, 8, 16, 64)
_COLUMN_BITS = 6
_NO_MERGE_RANK = 2**30


class PairIndex:
    """Index over a fixed list of integer pairs. Uses a sparse hash table, falling back to binary search on collision."""

    def __init__(self, pairs: Iterable[tuple[int, int]]) -> None:
        self.keys = np.array(
            [*(left << 32 | right for left, right in pairs), 2**63 - 1], np.int64
        )
        self.absent = len(self.keys) - 1
        self._order = np.argsort(self.keys)
        self._bits = len(self.keys).bit_length() + 4
        slots = self._slots(self.keys)
        self._table = np.full(2**self._bits, self.absent, np.int32)
        self._table[slots] = np.where(
            np.bincount(slots)[slots] == 1, np.arange(len(slots)), -1
        )

    def find(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the index of each pair in the list, or ``absent`` if it is not found."""
        keys = left << 32 | right
        indices = self._table.take(self._slots(keys)).astype(np.int64)
        collisions = np.flatnonzero(indices < 0)
        indices[collisions] = self._order[
            np.searchsorted(self.keys, keys[collisions], sorter=self._order)
        ]
        return np.maximum(indices, (self.keys.take(indices) != keys) * self.absent)

    def _slots(self, keys: np.ndarray) -> np.ndarray:
        return (keys.view(np.uint64) * GOLDEN_RATIO_64 >> (64 - self._bits)).view(
            np.int64
        )


class MergeRules:
    """BPE merge table mapping each symbol pair to its rank and merged symbol. Lower ranks are merged first."""

    def __init__(self, rules: Mapping[tuple[int, int], tuple[int, int]]) -> None:
        self.pairs = PairIndex(rules)
        self.priority = np.array(
            [*(rank << _COLUMN_BITS for rank, _ in rules.values()), _NO_MERGE_RANK],
            np.int32,
        )
        self.made = np.array([new_symbol for _, new_symbol in rules.values()], np.int64)
        self._by_pair = dict(rules)

    def merged(
        self,
        symbols: np.ndarray,
        lengths: np.ndarray,
        skip: SkipPredicate | None = None,
    ) -> np.ndarray:
        """Apply merges within each word. ``symbols`` holds concatenated words with the given positive ``lengths``.

        Each token is returned at the position of its first symbol, with ``REMOVED_SYMBOL`` at its other positions.
        """
        linked_symbols = _LinkedSymbols(self, symbols, lengths, skip)
        offsets = lengths_to_offsets(lengths)[:-1]
        for prev_height, height in zip((1, *_MATRIX_HEIGHTS), _MATRIX_HEIGHTS):
            words = np.flatnonzero((lengths > prev_height) & (lengths <= height))
            linked_symbols.merge_short_words(offsets[words], lengths[words], height)
        for word in np.flatnonzero(lengths > _MATRIX_HEIGHTS[-1]):
            span = slice(offsets[word], offsets[word] + lengths[word])
            linked_symbols.symbols[span] = self._merged_long_word(
                symbols[span].tolist(), span.start, skip
            )
        return linked_symbols.symbols[:-1]

    def _merged_long_word(
        self, symbols: list[int], offset: int, skip: SkipPredicate | None
    ) -> list[int]:
        symbols.append(REMOVED_SYMBOL)
        preceding = list(range(-1, len(symbols)))
        following = list(range(1, len(symbols)))
        heap = []

        def push_candidate(left: int) -> None:
            if (
                left >= 0
                and (pair := (symbols[left], symbols[following[left]])) in self._by_pair
            ):
                rank, new_symbol = self._by_pair[pair]
                heapq.heappush(heap, (rank, left, pair, new_symbol))

        for position in range(len(following)):
            push_candidate(position)
        while heap:
            _, left, pair, new_symbol = heapq.heappop(heap)
            right = following[left]
            if (symbols[left], symbols[right]) != pair or (
                skip and skip(np.array([offset + left]), new_symbol)[0]
            ):
                continue
            symbols[left], symbols[right] = new_symbol, REMOVED_SYMBOL
            following[left], preceding[following[right]] = following[right], left
            push_candidate(preceding[left])
            push_candidate(left)
        return symbols[:-1]


class _LinkedSymbols:
    """Doubly linked list of each word's symbols, tracking the merge rule for each symbol and its successor."""

    def __init__(
        self,
        rules: MergeRules,
        symbols: np.ndarray,
        lengths: np.ndarray,
        skip: SkipPredicate | None,
    ) -> None:
        self.rules, self.skip = rules, skip
        # Append a sentinel that serves as the successor of every word's last symbol.
        self.symbols = np.append(symbols.astype(np.int64), REMOVED_SYMBOL)
        self.preceding = np.arange(-1, len(symbols))
        self.following = np.arange(1, len(symbols) + 1)
        self.following[np.cumsum(lengths) - 1] = len(symbols)
        self.rule = rules.pairs.find(
            self.symbols[:-1], self.symbols.take(self.following)
        )

    def merge_short_words(
        self, offsets: np.ndarray, lengths: np.ndarray, height: int
    ) -> None:
        rows = np.arange(height, dtype=np.int32)[:, None]
        num_words = len(offsets)
        queues = (
            self.rules.priority.take(
                self.rule.take(offsets + np.minimum(rows, lengths - 1))
            )
            + rows
        )
        flat_queues = queues.reshape(-1)
        while len(
            words := np.flatnonzero((best := queues.min(axis=0)) < _NO_MERGE_RANK)
        ):
            row = (best.take(words) & (2**_COLUMN_BITS - 1)).astype(np.int64)
            offset = offsets.take(words)
            if self.skip:
                flat_queues[row * num_words + words] = _NO_MERGE_RANK
                left = offset + row
                accepted = np.flatnonzero(
                    ~self.skip(left, self.rules.made.take(self.rule.take(left)))
                )
                words = words.take(accepted)
                row = row.take(accepted)
                offset = offset.take(accepted)
            left = offset + row
            flat_queues[(self._merge(left) - offset) * num_words + words] = (
                _NO_MERGE_RANK
            )
            flat_queues[row * num_words + words] = self._renew(left) + row
            non_initial = np.flatnonzero(row)
            predecessors = self.preceding.take(left.take(non_initial))
            row = predecessors - offset.take(non_initial)
            flat_queues[row * num_words + words.take(non_initial)] = (
                self._renew(predecessors) + row
            )

    def _merge(self, left: np.ndarray) -> np.ndarray:
        """Merge the symbols at positions ``left`` with their successors and return the removed positions."""
        right = self.following.take(left)
        successors = self.following.take(right)
        self.symbols[left], self.symbols[right] = (
            self.rules.made.take(self.rule.take(left)),
            REMOVED_SYMBOL,
        )
        self.following[left], self.preceding[successors] = successors, left
        return right

    def _renew(self, left: np.ndarray) -> np.ndarray:
        """Refresh the merge rules for the pairs starting at positions ``left`` and return their priorities."""
        rule_indices = self.rules.pairs.find(
            self.symbols.take(left), self.symbols.take(self.following.take(left))
        )
        self.rule[left] = rule_indices
        return self.rules.priority.take(rule_indices)
