"""Select the latest row or the top N rows per key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from fundkeel.functions import comma_list, named


def get_latest_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_cols: Sequence[str],
    value_cols: Sequence[str] = (),
) -> DataFrame:
    """Return the row with the greatest ``order_cols`` for each key. Nulls sort lowest.

    The result contains ``keys``, ``order_cols`` and ``value_cols``. Ties are broken by the greatest ``value_cols``.
    Partial aggregation runs before the shuffle, so a hot key shuffles only one row per input partition.
    """
    latest_expr = f"max(struct({comma_list([*order_cols, *value_cols])}))"
    return df.groupBy(*keys).agg(*named(latest=latest_expr)).select(*keys, "latest.*")


def get_top_n_per_key(
    df: DataFrame, keys: Sequence[str], order_by: str, n: int, rank_col: str
) -> DataFrame:
    """Return the top ``n`` rows per key by the SQL sort order ``order_by``, with the row number in ``rank_col``.

    Spark also applies rank limits of up to 1,000 before the shuffle, so no task sorts a whole group.
    """
    row_number_expr = (
        f"row_number() OVER (PARTITION BY {comma_list(keys)} ORDER BY {order_by})"
    )
    return df.selectExpr("*", f"{row_number_expr} AS {rank_col}").filter(
        f"{rank_col} <= {int(n)}"
    )
