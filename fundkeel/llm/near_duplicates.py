"""Near-duplicate detection using a Chosen Path similarity join on MinHash signatures.

1. Sketch every text in a single pass, and deduplicate documents with identical shingle sets.
2. Route the sets down the trees and verify a few likely pairs to form equivalence classes. A node whose members all
   share a class is resolved, so the cost of near duplicates is linear in their number rather than quadratic.
3. Keep splitting oversized nodes. All other nodes become leaves, as do nodes at the maximum depth.
4. Within each leaf, compare all pairs from different classes and verify the resulting candidates.

Every edge is verified against the full shingle sets. Only candidate texts are shuffled, once per cell, and a cell
emits no more edges than it has members.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterable, Iterator
from fractions import Fraction
from functools import partial, reduce
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fundkeel.functions import named
from fundkeel.llm import chosen_path
from fundkeel.llm.batches import as_bytes, per_text, iter_text_groups
from fundkeel.llm.chosen_path import ForestParams
from fundkeel.llm.components import connected_components, find_local_components
from fundkeel.llm.frames import materialize, split_by_bloom_filter
from fundkeel.llm.minhash import (
    SKETCH_TYPE,
    compute_intersection_sizes,
    compute_shingle_sets,
    sketches,
)
from fundkeel.operators.salting import HotKeys

# Tie-breaker for rows with the same id: the row with the highest hash represents the document.
_TEXT_HASH = "xxhash64(text)"


def find_near_duplicate_groups(
    documents: DataFrame, shingle_words: int = 5, forest: ForestParams = ForestParams()
) -> DataFrame:
    """Return one row per ``doc_id`` with ``n_shingles``, ``component_id``, ``kept`` and its row count ``n_rows``.

    Two documents are connected if the Jaccard similarity of their shingle sets is at least ``forest.similarity``.
    Each connected component is identified by its smallest id, and that document is kept.

    Null texts and texts without words never match. Rows with the same id count as one document, whose text is
    chosen by hash if they differ. Rows with a null id are dropped, and only ``doc_id`` and ``text`` are read.
    """
    valid_docs = documents.filter("doc_id IS NOT NULL").selectExpr(
        "bigint(doc_id) AS doc_id", "text"
    )
    doc_sketches = materialize(_compute_sketches(valid_docs, shingle_words), "sketches")
    grouped_sketches = doc_sketches.filter("n_shingles > 0").groupBy(
        "digest", "n_shingles", "signature"
    )
    distinct_sets = materialize(
        grouped_sketches.agg(*named(doc_id="min(doc_id)")), "sets"
    )
    classes = _with_class_id(
        distinct_sets,
        _cluster_similar_sets(distinct_sets, valid_docs, shingle_words, forest),
    ).select("digest", "class_id")
    component_expr = "coalesce(class_id, doc_id)"
    return (
        HotKeys("digest", doc_sketches)
        .lookup(doc_sketches, "doc_id", classes)
        .select(
            "doc_id",
            "n_shingles",
            *named(component_id=component_expr, kept=f"doc_id = {component_expr}"),
            "n_rows",
        )
    )


def drop_near_duplicates(
    documents: DataFrame, shingle_words: int = 5, forest: ForestParams = ForestParams()
) -> DataFrame:
    """Keep the row with the smallest ``doc_id`` in each near-duplicate group, with its columns unchanged.

    Rows with the same id are deduplicated. Rows with a null id and documents without words are retained.
    """
    groups = find_near_duplicate_groups(documents, shingle_words, forest)
    duplicates = materialize(
        groups.filter("NOT kept OR n_rows > 1").select("doc_id", "kept"), "duplicates"
    )
    candidate_docs, unaffected_docs = split_by_bloom_filter(
        documents, duplicates, "doc_id"
    )
    tie_breaker = F.expr(f"struct({_TEXT_HASH}, xxhash64(string(struct(*))))")
    deduplicated = candidate_docs.groupBy("doc_id").agg(
        F.max_by(F.struct("*"), tie_breaker).alias("document")
    )
    retained_docs = deduplicated.join(
        duplicates.filter("NOT kept"), "doc_id", "left_anti"
    )
    return unaffected_docs.union(retained_docs.select("document.*"))


def _compute_sketches(documents: DataFrame, shingle_words: int) -> DataFrame:
    sketch = per_text(
        partial(sketches, shingle_words=shingle_words), SKETCH_TYPE, "text"
    )
    row_sketches = documents.select(
        "doc_id", sketch.alias("sketch"), *named(version=_TEXT_HASH)
    )
    deduplicated = row_sketches.groupBy("doc_id").agg(
        *named(sketch="max_by(sketch, version)", n_rows="count(*)")
    )
    return deduplicated.select("doc_id", "n_rows", "sketch.*")


def _cluster_similar_sets(
    distinct_sets: DataFrame,
    documents: DataFrame,
    shingle_words: int,
    forest: ForestParams,
) -> DataFrame:
    """Cluster the distinct shingle sets, returning the same schema as ``connected_components``."""
    verify = partial(
        _confirmed,
        documents=documents,
        shingle_words=shingle_words,
        similarity=forest.similarity,
    )
    signatures = distinct_sets.select("doc_id", "signature")
    components = distinct_sets.selectExpr("doc_id AS vertex", "doc_id AS root").limit(0)
    frontier = chosen_path.with_root_nodes(signatures, forest)
    leaves = []
    for steps_left in reversed(range(forest.steps)):
        members = chosen_path.descend_trees(frontier, forest)
        likely_candidates = chosen_path.find_likely_candidates(
            members.join(_with_class_id(signatures, components), "doc_id"), forest
        )
        components = connected_components(components.union(verify(likely_candidates)))
        members = _with_class_id(members, components)
        nodes = chosen_path.find_unresolved_nodes(members, forest)
        if not steps_left or nodes.filter("crowded").isEmpty():
            leaves.append(members.join(nodes, "node"))
            break
        leaves.append(members.join(nodes.filter("NOT crowded"), "node"))
        members_to_split = members.join(nodes.filter("crowded"), "node", "left_semi")
        frontier = (
            members_to_split.groupBy("doc_id")
            .agg(*named(nodes="collect_list(node)"))
            .join(signatures, "doc_id")
        )
    remaining_candidates = chosen_path.find_remaining_candidates(
        reduce(DataFrame.unionByName, leaves), distinct_sets, forest
    )
    return connected_components(components.union(verify(remaining_candidates)))


def _with_class_id(rows: DataFrame, components: DataFrame) -> DataFrame:
    joined = rows.join(components.toDF("doc_id", "class_id"), "doc_id", "left")
    return joined.withColumn("class_id", F.coalesce("class_id", "doc_id"))


def _confirmed(
    cells: DataFrame, documents: DataFrame, shingle_words: int, similarity: float
) -> DataFrame:
    """Return edges connecting the members of each cell whose exact Jaccard similarity meets the threshold."""
    cells = materialize(cells, "candidates")
    candidate_docs, _ = split_by_bloom_filter(documents, cells, "doc_id")
    texts = candidate_docs.groupBy("doc_id").agg(
        as_bytes(F.expr(f"max_by(text, {_TEXT_HASH})")).alias("text")
    )
    cell_texts = (
        cells.join(texts, "doc_id").repartition("cell").sortWithinPartitions("cell")
    )
    verify_partition = partial(
        _verify_candidates,
        shingle_words=shingle_words,
        similarity=Fraction(str(similarity)),
    )
    return cell_texts.mapInArrow(verify_partition, "vertex long, root long")


def _verify_candidates(
    batches: Iterable[pa.RecordBatch], shingle_words: int, similarity: Fraction
) -> Iterator[pa.RecordBatch]:
    def iter_members() -> Iterator[tuple[int, int, np.ndarray]]:
        for batch in batches:
            for rows, texts in iter_text_groups(batch["text"]):
                cell_ids, doc_ids = (
                    batch[name][rows].to_pylist() for name in ("cell", "doc_id")
                )
                yield from zip(
                    cell_ids, doc_ids, compute_shingle_sets(texts, shingle_words)
                )

    def find_cell_edges(
        members: Iterable[tuple[int, int, np.ndarray]],
    ) -> pa.RecordBatch:
        _, doc_ids, shingle_sets = zip(*members)
        sizes = np.array([len(shingles) for shingles in shingle_sets])
        intersection_sizes = compute_intersection_sizes(shingle_sets)
        is_similar = (
            intersection_sizes * similarity.denominator
            >= (sizes[:, None] + sizes - intersection_sizes) * similarity.numerator
        )
        return find_local_components(
            np.take(doc_ids, np.nonzero(np.triu(is_similar, 1)))
        )

    cell_edges = (
        find_cell_edges(members)
        for _, members in itertools.groupby(iter_members(), itemgetter(0))
    )
    while edge_batches := list(itertools.islice(cell_edges, 1_000)):
        yield pa.concat_batches(edge_batches)
