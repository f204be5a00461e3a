"""Compute exact ranks and medians without sorting a whole group in a single task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from fundkeel.functions import comma_list, named
from fundkeel.operators.running import running_window

# Bands are log-scale buckets, so even the full decimal range produces fewer than 200,000 of them.
BANDS_PER_LOG_UNIT = 1_024


def compute_value_ranks(
    df: DataFrame, keys: Sequence[str], value_col: str
) -> DataFrame:
    """Return rank statistics for each distinct value in each group. Keys and values must be non-null.

    ``ties`` is the value's row count, ``through`` the cumulative count up to and including it, and ``group_rows``
    the group size. Values are sorted within narrow bands; only the band counts are sorted across a group.
    """
    band_expr = (
        f"floor(signum({value_col}) * log1p(abs({value_col})) * {BANDS_PER_LOG_UNIT})"
    )
    value_counts = df.groupBy(*keys, value_col).agg(
        *named(ties="count(*)", band=band_expr)
    )
    band_offsets = (
        value_counts.groupBy(*keys, "band")
        .agg(*named(ties="sum(ties)"))
        .select(*keys, "band", "ties", *named(**histogram_rank_exprs(keys, "band")))
        .selectExpr(*keys, "band", "through - ties AS in_lower_bands", "group_rows")
    )
    cumulative_count_expr = (
        f"in_lower_bands + sum(ties) {running_window([*keys, 'band'], value_col)}"
    )
    return value_counts.join(band_offsets, [*keys, "band"]).select(
        *keys, value_col, "ties", *named(through=cumulative_count_expr), "group_rows"
    )


def histogram_rank_exprs(keys: Sequence[str], value_col: str) -> dict[str, str]:
    """Return SQL for ``through`` and ``group_rows`` over a low-cardinality histogram with counts in ``ties``."""
    return {
        "through": f"sum(ties) {running_window(keys, value_col)}",
        "group_rows": f"sum(ties) OVER (PARTITION BY {comma_list(keys)})",
    }


def median_from_ranks(value_col: str) -> str:
    """Return a SQL aggregate for the median of ranked values, averaging the middle two if the row count is even."""
    lower_median = f"min({value_col}) FILTER (WHERE 2 * through >= group_rows)"
    upper_median = f"min({value_col}) FILTER (WHERE 2 * through > group_rows)"
    return f"CAST({lower_median} + {upper_median} AS DOUBLE) / 2"
