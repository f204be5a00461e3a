"""Distributed connected components for arbitrarily large graphs.

Each task contracts its local edges into stars. Edges that span tasks are then resolved by the large-star and small-star
steps of Kiveris et al., "Connected Components in MapReduce and Beyond" (2014), which never increase the edge count.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fundkeel.llm.frames import materialize
from fundkeel.operators.salting import HotKeys

EDGES_PER_TASK = 500_000


def connected_components(
    edges: DataFrame, edges_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Map each non-root ``vertex`` to its ``root``, the smallest vertex in its connected component.

    ``edges`` has two integer columns, in either order. Duplicates, self-loops and rows with a null are ignored.
    """
    edges = materialize(_orient_edges(edges), "links")
    while True:
        coalesced = edges.coalesce(edges.count() // edges_per_task + 1)
        contract = partial(_contract_partition, links_at_once=edges_per_task)
        edges = materialize(
            coalesced.mapInArrow(contract, "vertex long, root long"), "links"
        )
        if _are_disjoint_stars(edges):
            return edges
        edges = materialize(
            _small_star(materialize(_large_star(edges), "links")), "links"
        )


def find_local_components(edges: np.ndarray) -> pa.RecordBatch:
    """Compute the connected components of an in-memory ``(2, n)`` edge array as ``vertex`` and ``root`` columns.

    Hooks each edge's larger root under the smaller one and compresses paths, until every edge's endpoints share a root.
    """
    vertices, endpoint_indices = np.unique(edges.ravel(), return_inverse=True)
    src, dst = endpoint_indices.reshape(edges.shape)
    root = np.arange(len(vertices))
    while (root[src] != root[dst]).any():
        np.minimum.at(
            root, np.maximum(root[src], root[dst]), np.minimum(root[src], root[dst])
        )
        while (root != root[root]).any():
            root = root[root]
    leaves = np.flatnonzero(root != np.arange(len(vertices)))
    return pa.record_batch({"vertex": vertices[leaves], "root": vertices[root[leaves]]})


def _orient_edges(edges: DataFrame) -> DataFrame:
    valid_edges = edges.toDF("one", "other").filter("one != other")
    return valid_edges.selectExpr(
        "bigint(greatest(one, other)) AS vertex", "bigint(least(one, other)) AS root"
    )


def _are_disjoint_stars(edges: DataFrame) -> bool:
    endpoints = edges.selectExpr("stack(2, vertex, true, root, false) AS (id, is_leaf)")
    return (
        endpoints.groupBy("id")
        .agg(F.expr("bool_or(is_leaf) AND count(*) > 1").alias("inner"))
        .filter("inner")
        .isEmpty()
    )


def _with_min_neighbour(edges: DataFrame, join_key: str) -> DataFrame:
    min_neighbours = edges.groupBy(F.col("vertex").alias(join_key)).agg(
        F.min("root").alias("neighbour")
    )
    return HotKeys(join_key, edges).lookup(edges, "vertex, root", min_neighbours)


def _large_star(edges: DataFrame) -> DataFrame:
    return _with_min_neighbour(edges, "root").selectExpr(
        "vertex", "coalesce(neighbour, root) AS root"
    )


def _small_star(edges: DataFrame) -> DataFrame:
    joined = _with_min_neighbour(edges, "vertex")
    return joined.selectExpr(
        "IF(root = neighbour, vertex, root) AS vertex", "neighbour AS root"
    ).distinct()


def _contract_partition(
    batches: Iterable[pa.RecordBatch], links_at_once: int
) -> Iterator[pa.RecordBatch]:
    edge_buffer = np.empty((2, 0), np.int64)
    for batch in batches:
        edge_buffer = np.hstack(
            [edge_buffer, [column.to_numpy() for column in batch.columns]]
        )
        while edge_buffer.shape[1] > links_at_once:
            yield find_local_components(edge_buffer[:, :links_at_once])
            edge_buffer = edge_buffer[:, links_at_once:]
    yield find_local_components(edge_buffer)
