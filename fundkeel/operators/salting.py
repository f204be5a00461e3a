"""Salted joins that distribute hot keys across many tasks.

Adaptive query execution (AQE) splits a skewed join by input size, and only if both sides come directly from a
shuffle and nothing downstream relies on the join's partitioning. That covers plain dimension lookups.
Salting covers the rest: fan-out joins, and joins adjacent to an aggregation on the join key.

Rows with a hot key are salted by a hash of their identifier, so the salt is deterministic across task retries.
The other side is replicated for each salt bucket (a "slice"). All other keys use a single bucket. Salting
changes only how rows are partitioned, not the join result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fundkeel.functions import aliased
from fundkeel.operators.relations import Relation, relational
from fundkeel.sources.files import checkpoint

ROWS_PER_SALT = 2_000

# For large tables, the salt bucket size is the row count divided by this value. At most this many keys can exceed
# one bucket, which limits the broadcast list of hot keys to a few megabytes.
SLICES_PER_TABLE = 100_000


class HotKeys:
    """Salt bucket counts per hot key for each side of a join. ``key`` is a column or comma-separated list of columns.

    ``left`` and ``right`` are only used to count rows per key, so pass the cheapest relations with a representative
    key distribution, usually the source tables. Each row of ``left`` counts as ``left_weight`` rows. Omit ``right``
    if it has one row per key.
    """

    def __init__(
        self,
        key: str,
        left: Relation,
        right: Relation | None = None,
        rows_per_slice: int = ROWS_PER_SALT,
        left_weight: str = "1",
    ) -> None:
        self.key = key
        self.slices = _salt_counts_sql(key, left, right, rows_per_slice, left_weight)

    def fan_out(
        self, left: Relation, left_id: str, right: Relation, right_id: str
    ) -> Relation:
        """Perform a salted many-to-many inner join on the key.

        Each (left salt, right salt) pair of a hot key is joined independently. The pairs are repartitioned across
        all shuffle partitions, because AQE would coalesce them based on their small input size, not their output.
        """
        return _salted_join_sql(
            self.key,
            self.slices,
            left,
            left_id,
            right,
            right_id,
            _shuffle_partitions(left),
        )

    def lookup(
        self,
        rows: Relation,
        row_id: str,
        table: Relation,
        how: str = "left",
        spread: bool = False,
    ) -> Relation:
        """Perform a salted left or inner join of ``rows`` to a lookup ``table`` with at most one row per key.

        Set ``spread`` to repartition across all shuffle partitions when downstream work is expensive.
        """
        return _salted_lookup_sql(
            self.key,
            self.slices,
            rows,
            row_id,
            table,
            how,
            _shuffle_partitions(rows) if spread else None,
        )

    def computed_once(self) -> HotKeys:
        """Checkpoint the salt bucket counts for reuse across joins and return ``self``."""
        self.slices = checkpoint(self.slices)
        return self


@relational
def bundled(rows: Relation, columns: str) -> str:
    """Collapse duplicates on ``columns`` into batches, each with a ``copies`` count and a ``bundle`` ID to salt on.

    Duplicates hash identically and compress so well that AQE misses the skew. A row with n copies becomes
    about sqrt(n) batches of sqrt(n) rows, so neither creating nor expanding the batches overloads a single task.
    """
    batch_size_expr = "ceil(sqrt(count))"
    return f"""
        SELECT {columns}, bundle, int(least({batch_size_expr}, count - bundle)) AS copies
        FROM (SELECT {columns}, count(*) AS count FROM {rows} GROUP BY {columns})
        LATERAL VIEW explode(sequence(0, count - 1, {batch_size_expr})) AS bundle"""


@relational
def unbundled(bundles: Relation) -> str:
    """Explode each batch created by ``bundled`` back into ``copies`` duplicate rows."""
    return f"""
        SELECT * EXCEPT (bundle, copies, copy) FROM {bundles} LATERAL VIEW explode(array_repeat(0, copies)) AS copy"""


@relational
def _salt_counts_sql(
    key: str,
    left: Relation,
    right: Relation | None,
    rows_per_slice: int,
    left_weight: str,
) -> str:
    weights_sql = (
        f"SELECT {key}, {left_weight} AS left_rows, 0 AS right_rows FROM {left}"
    )
    if right is not None:
        weights_sql += f" UNION ALL SELECT {key}, 0, 1 FROM {right}"
    sum_exprs = aliased(left_rows="sum(left_rows)", right_rows="sum(right_rows)")
    key_counts_sql = f"(SELECT {key}, {sum_exprs} FROM ({weights_sql}) GROUP BY {key})"

    def build_salt_count_expr(rows: str) -> str:
        return f"int({rows} DIV greatest({rows_per_slice}, totals.{rows} DIV {SLICES_PER_TABLE} + 1) + 1)"

    return f"""
        SELECT * FROM (
            SELECT {key}, {aliased(left_slices=build_salt_count_expr("left_rows"), right_slices=build_salt_count_expr("right_rows"))}
            FROM (SELECT *, (SELECT struct({sum_exprs}) FROM ({weights_sql})) AS totals FROM {key_counts_sql})
        ) WHERE left_slices > 1 OR right_slices > 1"""


@relational
def _salted_join_sql(
    key: str,
    slices: Relation,
    left: Relation,
    left_id: str,
    right: Relation,
    right_id: str,
    partitions: str,
) -> str:
    salted_key = f"{key}, left_slice, right_slice"
    salted_left = _add_salt_sql(
        left,
        key,
        slices,
        left_slice=_hash_salt_sql(left_id, "left"),
        right_slice=_explode_salts_sql("right"),
    )
    salted_right = _add_salt_sql(
        right,
        key,
        slices,
        left_slice=_explode_salts_sql("left"),
        right_slice=_hash_salt_sql(right_id, "right"),
    )
    return f"""
        SELECT * EXCEPT (left_slice, right_slice)
        FROM {_repartition_sql(salted_left, salted_key, partitions)} JOIN {salted_right} USING ({salted_key})"""


@relational
def _salted_lookup_sql(
    key: str,
    slices: Relation,
    rows: Relation,
    row_id: str,
    table: Relation,
    how: str,
    partitions: str | None,
) -> str:
    salted_key = f"{key}, left_slice"
    salted_rows = _add_salt_sql(
        rows, key, slices, left_slice=_hash_salt_sql(row_id, "left")
    )
    replicated_table = _add_salt_sql(
        table, key, slices, left_slice=_explode_salts_sql("left")
    )
    return f"SELECT * EXCEPT (left_slice) FROM {_repartition_sql(salted_rows, salted_key, partitions)} {how} JOIN {replicated_table} USING ({salted_key})"


def _shuffle_partitions(rows: Relation) -> str:
    spark = rows.sparkSession if isinstance(rows, DataFrame) else SparkSession.active()
    return spark.conf.get("spark.sql.shuffle.partitions")


def _repartition_sql(rows: str, cell: str, partitions: str | None) -> str:
    return (
        f"(SELECT /*+ REPARTITION({partitions}, {cell}) */ * FROM {rows})"
        if partitions
        else rows
    )


def _add_salt_sql(rows: str, key: str, slices: str, **salt_exprs: str) -> str:
    return f"""(
        SELECT /*+ BROADCAST(hot) */ * EXCEPT (left_slices, right_slices), {aliased(**salt_exprs)}
        FROM {rows} LEFT JOIN {slices} AS hot USING ({key}))"""


def _hash_salt_sql(row_id: str, side: str) -> str:
    return f"pmod(hash({row_id}), coalesce({side}_slices, 1))"


def _explode_salts_sql(side: str) -> str:
    return f"explode(sequence(0, coalesce({side}_slices, 1) - 1))"
