"""Point-in-time aggregates of events, such as cumulative cash flows as of each valuation.

A range join of each point to all earlier events would cost O(points * events) per key. Instead, events
are pre-aggregated by key and time, unioned with the points, and accumulated in a single running window.
Each key's window partition is then bounded by the number of dates, regardless of its event count.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from fundkeel.functions import aliased, comma_list
from fundkeel.operators.relations import Relation, relational


def over(keys: Sequence[str], order_by: str) -> str:
    """Return a window clause partitioned by ``keys``, for offset and ranking functions."""
    return f"OVER (PARTITION BY {comma_list(keys)} ORDER BY {order_by})"


def running_window(keys: Sequence[str], order_by: str) -> str:
    """Return a window clause covering a partition's rows up to and including the current row."""
    return f"OVER (PARTITION BY {comma_list(keys)} ORDER BY {order_by} ROWS UNBOUNDED PRECEDING)"


def previous_non_null(value_expr: str, keys: Sequence[str], order_by: str) -> str:
    """Return SQL for a key's previous non-null value. Avoids ``lag ... IGNORE NULLS``, which rescans for every row."""
    frame = "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    return f"last({value_expr}, true) OVER (PARTITION BY {comma_list(keys)} ORDER BY {order_by} {frame})"


def with_running_totals(
    points: DataFrame,
    events: DataFrame,
    keys: Sequence[str],
    times: tuple[str, str],
    sums: Mapping[str, str],
    minima: Mapping[str, str] | None = None,
    maxima: Mapping[str, str] | None = None,
    net: bool = True,
) -> DataFrame:
    """Add cumulative aggregates to each point, over the events with the same key at or before its time.

    ``points`` should have few rows per key and time; otherwise use ``with_totals``. ``times`` names the time
    columns of ``points`` and ``events``. ``sums``, ``minima`` and ``maxima`` map output columns to aggregates that
    are evaluated per key and time, then accumulated with a running sum, min or max. With no matching events, sums
    are 0 and the others are null. Null keys and times never match. The result is partitioned by ``keys``.

    If no key has many events, use ``net=False`` to skip pre-aggregation. The mappings then hold row-level expressions.
    """
    return _running_totals_sql(
        points,
        points.columns,
        events,
        keys,
        times,
        sums,
        minima or {},
        maxima or {},
        net,
    )


@relational
def with_totals(
    rows: Relation,
    events: Relation,
    keys: Sequence[str],
    times: tuple[str, str],
    sums: Mapping[str, str],
    minima: Mapping[str, str] | None = None,
    maxima: Mapping[str, str] | None = None,
) -> str:
    """Add the same aggregates as ``with_running_totals``, for any number of rows per key and time.

    The window runs over distinct points only. The totals are joined back to ``rows`` with an equi-join,
    which adaptive query execution can split if it is skewed.
    """
    join_keys = [*keys, times[0]]
    points = f"(SELECT DISTINCT {comma_list(join_keys)} FROM {rows})"
    minima, maxima = minima or {}, maxima or {}
    totals = _running_totals_sql(
        points, join_keys, events, keys, times, sums, minima, maxima
    )
    output_exprs = {name: f"coalesce({name}, 0)" for name in sums} | {
        name: name for name in (*minima, *maxima)
    }
    return f"""
        SELECT * EXCEPT ({comma_list(output_exprs)}), {aliased(**output_exprs)}
        FROM {rows} LEFT JOIN {totals} USING ({comma_list(join_keys)})"""


@relational
def _running_totals_sql(
    points: Relation,
    columns: Sequence[str],
    events: Relation,
    keys: Sequence[str],
    times: tuple[str, str],
    sums: Mapping[str, str],
    minima: Mapping[str, str],
    maxima: Mapping[str, str],
    net: bool = True,
) -> str:
    point_time_col, event_time_col = times
    aggregates = {**sums, **minima, **maxima}
    event_col_map = {key: key for key in keys} | {point_time_col: event_time_col}
    window = running_window(keys, f"{point_time_col}, is_point")
    running_exprs = {name: f"coalesce(sum({name}) {window}, 0)" for name in sums}
    running_exprs |= {name: f"min({name}) {window}" for name in minima} | {
        name: f"max({name}) {window}" for name in maxima
    }
    group_by_clause = f"GROUP BY {comma_list(event_col_map.values())}" if net else ""
    timeline_sql = f"""
        SELECT {comma_list(columns)}, {aliased(**dict.fromkeys(aggregates, "NULL"))}, true AS is_point FROM {points}
        UNION ALL
        SELECT {comma_list(event_col_map.get(column, "NULL") for column in columns)}, {aliased(**aggregates)}, false
        FROM {events}
        WHERE {" AND ".join(f"{column} IS NOT NULL" for column in event_col_map.values())}
        {group_by_clause}"""
    return f"""
        SELECT * EXCEPT (is_point)
        FROM (SELECT {comma_list(columns)}, is_point, {aliased(**running_exprs)} FROM ({timeline_sql}))
        WHERE is_point"""
