"""Candidate search with chosen-path trees over MinHash signatures.

Based on Christiani, Pagh and Sivertsen, "Scalable and Robust Set Similarity Join" (2018). The root of a tree contains
all sets. Each node samples ``1 / similarity`` signature positions on average and routes every set to one child per
position, keyed by the set's token at that position. Two sets at the similarity threshold therefore share one child on
average, while less similar sets quickly diverge. Paths depend only on the signature, so traversal needs no shuffle.

Sets are compared in *cells* made up of one or two blocks of a node, so no task has to hold a large node in memory.
Candidates are returned as cell memberships rather than as pairs.
"""

from __future__ import annotations

import itertools
import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fundkeel.functions import named
from fundkeel.llm.arrays import (
    bounded_slices,
    mix,
    mark_run_starts,
    uniform,
    expand_runs,
)
from fundkeel.llm.batches import rebatch_by_key
from fundkeel.llm.frames import materialize
from fundkeel.llm.minhash import SIGNATURE_SIZE
from fundkeel.operators.salting import HotKeys

# Number of node members that each set probes for a likely match.
PROBED_MEMBERS = 200

# Fixed weight per member, added to its shingle count to bound the number of short texts in a block.
MEMBER_WEIGHT = 500

_PAIR_BATCH_SIZE = 8_192


@dataclass(frozen=True)
class ForestParams:
    """Parameters for the chosen-path search.

    Trees grow by ``levels_per_step`` levels for up to ``steps`` steps. A node becomes a leaf once at most ``leaf_size``
    of its members are outside its largest class. Leaves are compared in blocks of about ``block_weight`` shingles.
    ``recall`` is the probability of finding a worst-case pair: one exactly at the ``similarity`` threshold that must be
    followed to the maximum depth. All other matching pairs are more likely to be found.
    """

    similarity: float = 0.8
    recall: float = 0.99
    leaf_size: int = 1_000
    block_weight: int = 500_000
    levels_per_step: int = 5
    steps: int = 3
    seed: int = 0

    def __post_init__(self) -> None:
        if not (0 < self.similarity <= 1 and 0 < self.recall < 1):
            raise ValueError(
                "The similarity must be above 0 and at most 1, and the recall between 0 and 1"
            )

    @property
    def least_agreement(self) -> int:
        """Minimum number of matching tokens for a candidate pair. This filter uses 0.1% of the false negative budget."""
        return int(
            np.searchsorted(
                np.cumsum(self._agreement_chances()), (1 - self.recall) / 1_000, "right"
            )
        )

    @property
    def trees(self) -> int:
        """Minimum number of independent trees needed to reach the target recall."""
        depth = self.steps * self.levels_per_step
        return next(
            num_trees
            for num_trees in itertools.count(1)
            if self.recall_at(depth, num_trees) >= self.recall
        )

    def recall_at(self, depth: int, num_trees: int) -> float:
        """Return the probability that a pair at the threshold shares a node at ``depth`` and becomes a candidate."""
        match_fractions = np.arange(SIGNATURE_SIZE + 1) / SIGNATURE_SIZE
        extra_branch_prob, num_branches = math.modf(1 / self.similarity)
        collision_prob = np.ones_like(match_fractions)
        for _ in range(depth):
            branch_collision_prob = match_fractions * collision_prob
            collision_prob = 1 - (1 - branch_collision_prob) ** num_branches * (
                1 - extra_branch_prob * branch_collision_prob
            )
        return float(
            (self._agreement_chances() * (1 - (1 - collision_prob) ** num_trees))[
                self.least_agreement :
            ].sum()
        )

    def _agreement_chances(self) -> np.ndarray:
        size, match_prob = SIGNATURE_SIZE, self.similarity
        return np.array(
            [
                math.comb(size, n) * match_prob**n * (1 - match_prob) ** (size - n)
                for n in range(size + 1)
            ]
        )


def with_root_nodes(sets: DataFrame, forest: ForestParams) -> DataFrame:
    """Add a ``nodes`` column containing the root node ID of every tree."""
    return sets.withColumn(
        "nodes",
        F.array(
            *(F.xxhash64(F.lit([forest.seed, tree])) for tree in range(forest.trees))
        ),
    )


def descend_trees(sets: DataFrame, forest: ForestParams) -> DataFrame:
    """Return ``node``, ``doc_id`` and node ``size`` one step below each set's ``nodes``, dropping singleton nodes."""
    repartitioned_df = sets.select("doc_id", "signature", "nodes").repartition("doc_id")
    members = repartitioned_df.mapInArrow(
        partial(_descend_batches, forest=forest), "node long, doc_id long"
    )
    # Materialize separately so adaptive query execution can split the join on a skewed node.
    shared_nodes = materialize(
        members.groupBy("node").agg(*named(size="count(*)")).filter("size > 1"), "nodes"
    )
    return materialize(members.join(shared_nodes, "node"), "members")


def find_unresolved_nodes(members: DataFrame, forest: ForestParams) -> DataFrame:
    """Return nodes with multiple ``class_id`` values, with the largest class as ``anchor`` and a ``crowded`` flag."""
    class_sizes = members.groupBy("node", "class_id").agg(*named(n="count(*)"))
    nodes = class_sizes.groupBy("node").agg(
        *named(anchor="min(struct(-n, class_id)).class_id", others="sum(n) - max(n)")
    )
    exceeds_leaf_size = named(crowded=f"others > {forest.leaf_size}")
    return materialize(
        nodes.filter("others > 0").select("node", "anchor", *exceeds_leaf_size), "nodes"
    )


def find_likely_candidates(members: DataFrame, forest: ForestParams) -> DataFrame:
    """Return ``cell`` and ``doc_id`` for each set and up to two likely matches, enough to cluster near-duplicates.

    In each of its nodes, a set is matched to the most similar member of its block with a lower class ID. Of those
    matches, only the most similar one and the one with the lowest ``doc_id`` are kept.
    """
    cell_id = (
        f"xxhash64(node, pmod(xxhash64(node, doc_id), ceil(size / {PROBED_MEMBERS})))"
    )
    cells = _partition_by_cell(
        members.select("*", *named(cell=cell_id, side="class_id"))
    )
    select_matches = partial(
        _select_best_matches, least_agreement=forest.least_agreement
    )
    matches = cells.mapInArrow(
        select_matches, "doc_id long, partner long, cell long, agreement long"
    )
    selected_matches = (
        "array_distinct(array(max(struct(agreement, pick)).pick, min(pick)))"
    )
    matches_per_set = (
        matches.selectExpr("*", "struct(partner, cell) AS pick")
        .groupBy("doc_id")
        .agg(*named(chosen=selected_matches))
    )
    pairs = matches_per_set.selectExpr("doc_id", "inline(chosen)")
    return pairs.selectExpr(
        "cell", "explode(array(doc_id, partner)) AS doc_id"
    ).distinct()


def find_remaining_candidates(
    leaves: DataFrame, sets: DataFrame, forest: ForestParams
) -> DataFrame:
    """Return ``cell`` and ``doc_id`` so that sets of different classes sharing a leaf and enough tokens share a cell.

    Similar sets collide in many trees, so leaves with the same anchor are merged first. Each merged leaf is split into
    blocks, and every pair of blocks forms a cell. The anchor class gets its own blocks, which are not compared with each
    other, so the cost of a very large class with a few outliers is linear in its size.
    """
    merged_leaves = leaves.groupBy("anchor", "doc_id").agg(
        *named(class_id="min(class_id)", in_core="any(class_id = anchor)")
    )
    members = materialize(
        merged_leaves.join(sets.select("doc_id", "n_shingles", "signature"), "doc_id"),
        "leaves",
    )

    def block_count_sql(condition: str) -> str:
        return f"ceil(sum(IF({condition}, n_shingles + {MEMBER_WEIGHT}, 0)) / {forest.block_weight})"

    block_counts = members.groupBy("anchor").agg(
        *named(
            core_blocks=block_count_sql("in_core"),
            mixed_blocks=block_count_sql("NOT in_core"),
        )
    )
    member_hash = "xxhash64(anchor, doc_id)"
    block_pair_cols = named(
        block=f"IF(in_core, mixed_blocks + pmod({member_hash}, core_blocks), pmod({member_hash}, mixed_blocks))",
        met="explode(sequence(0, mixed_blocks + IF(in_core, 0, core_blocks) - 1))",
    )
    block_assignments = (
        HotKeys("anchor", members)
        .lookup(members, "doc_id", block_counts, "inner")
        .select("*", *block_pair_cols)
    )
    cell_id = "xxhash64(anchor, least(block, met), greatest(block, met))"
    cells = _partition_by_cell(
        block_assignments.select(
            "*", *named(cell=cell_id, side="IF(block = met, class_id, block)")
        )
    )
    return cells.mapInArrow(
        partial(_filter_candidates, least_agreement=forest.least_agreement),
        "cell long, doc_id long",
    )


def _partition_by_cell(cells: DataFrame) -> DataFrame:
    projected_df = cells.select("cell", "side", "class_id", "doc_id", "signature")
    return projected_df.repartition("cell").sortWithinPartitions(
        "cell", "side", "doc_id"
    )


def _decode_signatures(batch: pa.RecordBatch) -> np.ndarray:
    return np.frombuffer(b"".join(batch["signature"].to_pylist()), np.uint8).reshape(
        -1, SIGNATURE_SIZE
    )


def _descend_batches(
    batches: Iterable[pa.RecordBatch], forest: ForestParams
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        signatures = _decode_signatures(batch)
        row_idx, _ = expand_runs(batch["nodes"].value_lengths().to_numpy())
        nodes = batch["nodes"].flatten().to_numpy().view(np.uint64)
        for _ in range(forest.levels_per_step):
            parent_idx, branch_idx = expand_runs(
                (1 / forest.similarity + uniform(nodes)).astype(np.int64)
            )
            row_idx = row_idx[parent_idx]
            branch_hashes = mix(nodes[parent_idx] + branch_idx.view(np.uint64))
            nodes = mix(
                branch_hashes + signatures[row_idx, branch_hashes % SIGNATURE_SIZE]
            )
        yield pa.record_batch(
            {"node": nodes.view(np.int64), "doc_id": batch["doc_id"].take(row_idx)}
        )


def _select_best_matches(
    batches: Iterable[pa.RecordBatch], least_agreement: int
) -> Iterator[pa.RecordBatch]:
    for batch in rebatch_by_key(batches, "cell"):
        best_matches = []
        for row_idx, candidate_idx, match_counts in _iter_matching_pairs(
            batch, least_agreement
        ):
            order = np.lexsort((-match_counts, row_idx))
            best_idx = order[mark_run_starts(row_idx[order])]
            best_matches.append(
                [row_idx[best_idx], candidate_idx[best_idx], match_counts[best_idx]]
            )
        row_idx, candidate_idx, match_counts = np.hstack(best_matches)
        columns = [
            batch["doc_id"].take(row_idx),
            batch["doc_id"].take(candidate_idx),
            batch["cell"].take(row_idx),
            match_counts,
        ]
        yield pa.record_batch(columns, names=["doc_id", "partner", "cell", "agreement"])


def _filter_candidates(
    batches: Iterable[pa.RecordBatch], least_agreement: int
) -> Iterator[pa.RecordBatch]:
    for batch in rebatch_by_key(batches, "cell"):
        has_match = np.zeros(len(batch), bool)
        for row_idx, candidate_idx, _ in _iter_matching_pairs(batch, least_agreement):
            has_match[row_idx] = has_match[candidate_idx] = True
        yield batch.select(["cell", "doc_id"]).filter(has_match)


def _iter_matching_pairs(
    batch: pa.RecordBatch, least_agreement: int
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield row indices, candidate indices and matching token counts in chunks.

    A row's candidates are in the same cell, on an earlier ``side`` and in a different class.
    """
    cell, side, class_id = (
        batch[name].to_numpy() for name in ("cell", "side", "class_id")
    )
    signatures = _decode_signatures(batch)
    index = np.arange(len(batch))
    cell_start = np.maximum.accumulate(index * mark_run_starts(cell))
    candidate_counts = (
        np.maximum.accumulate(index * mark_run_starts(cell, side)) - cell_start
    )
    for row_slice in bounded_slices(candidate_counts, _PAIR_BATCH_SIZE):
        row_idx, offset = expand_runs(candidate_counts[row_slice])
        row_idx, candidate_idx = (
            row_slice.start + row_idx,
            cell_start[row_slice][row_idx] + offset,
        )
        match_counts = (
            (signatures[row_idx] == signatures[candidate_idx])
            .sum(axis=1, dtype=np.uint8)
            .astype(np.int64)
        )
        is_match = (match_counts >= least_agreement) & (
            class_id[row_idx] != class_id[candidate_idx]
        )
        yield row_idx[is_match], candidate_idx[is_match], match_counts[is_match]
