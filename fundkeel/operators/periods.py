"""Forward-fill balances across periods, such as NAV between reports or capital called but unpaid.

To avoid cross joining entities with periods, each entity contributes only its deltas. These are summed per
group and period, and the much smaller set of group balances is then forward-filled over the calendar.
Periods are consecutive integers, such as day numbers, quarter indexes or years.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fundkeel.functions import named
from fundkeel.operators.running import over, running_window


def levels_to_deltas(
    balances: DataFrame,
    entity_keys: Sequence[str],
    period_col: str,
    measure_cols: Sequence[str],
) -> DataFrame:
    """Replace each measure with its delta from the entity's previous row. Expects one row per entity and period."""
    window = over(entity_keys, period_col)
    return balances.withColumns(
        {
            name: F.expr(f"{name} - coalesce(lag({name}) {window}, 0)")
            for name in measure_cols
        }
    )


def carry_forward(
    deltas: DataFrame,
    group_keys: Sequence[str],
    period_col: str,
    balance_cols: Sequence[str],
    per_period_cols: Sequence[str] = (),
    calendar: DataFrame | None = None,
) -> DataFrame:
    """Accumulate deltas and forward-fill to one row per group and period, starting at the group's first delta.

    ``balance_cols`` become running totals. ``per_period_cols`` are summed within each period and are 0 in periods
    with no activity. Without a ``calendar``, each group ends at its last delta. If given, ``calendar`` must have
    one row per period; it determines the output periods, and its other columns are included in the result.
    """
    intervals = (
        deltas.groupBy(*group_keys, period_col)
        .agg(
            *named(
                **{
                    name: f"coalesce(sum({name}), 0)"
                    for name in [*balance_cols, *per_period_cols]
                }
            )
        )
        .select(
            *group_keys,
            *per_period_cols,
            *named(
                **{
                    name: f"sum({name}) {running_window(group_keys, period_col)}"
                    for name in balance_cols
                }
            ),
            *named(
                changed_in=period_col,
                holds_through=f"lead({period_col}) {over(group_keys, period_col)} - 1",
            ),
        )
    )
    start_expr = "changed_in"
    end_expr = "coalesce(holds_through, changed_in)"
    if calendar is not None:
        calendar_bounds = calendar.selectExpr(
            f"struct(min({period_col}) AS first, max({period_col}) AS last)"
        ).scalar()
        start_expr = "greatest(changed_in, span.first)"
        end_expr = "least(holds_through, span.last)"
        intervals = intervals.withColumn("span", calendar_bounds).filter(
            f"{start_expr} <= {end_expr}"
        )
    filled_df = intervals.selectExpr(
        "*", f"explode(sequence({start_expr}, {end_expr})) AS {period_col}"
    ).select(
        *group_keys,
        period_col,
        *balance_cols,
        *named(
            **{
                name: f"if({period_col} = changed_in, {name}, 0)"
                for name in per_period_cols
            }
        ),
    )
    return filled_df if calendar is None else filled_df.join(calendar, period_col)
