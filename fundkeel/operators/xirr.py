"""Date-aware internal rates of return (XIRR) for any number of cash flow series.

Amounts are pre-aggregated by series and day before the shuffle, so a series has at most one entry per
calendar day, whether it represents one deal or the whole portfolio. Each task then solves the series
one Arrow batch at a time.
"""

from __future__ import annotations

from collections.abc import Sequence

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from fundkeel.functions import named
from fundkeel.operators import rate_search

# Pickle the solver by value so executors need NumPy and PyArrow installed, but not fundkeel.
cloudpickle.register_pickle_by_value(rate_search)


def series_entry(date_expr: str, amount_expr: str, rows: str = "0L") -> str:
    """Return SQL for one series entry. ``rows`` is the number of booked cash flows aggregated into it."""
    return f"named_struct('day', unix_date({date_expr}), 'amount', CAST({amount_expr} AS DOUBLE), 'rows', {rows})"


def build_daily_series(
    cashflows: DataFrame,
    keys: Sequence[str],
    date_col: str,
    amount_expr: str,
    rows: str = "1",
) -> DataFrame:
    """Collect each key's daily net cash flows into a date-sorted ``series`` array, excluding null dates.

    ``rows`` is summed alongside the amounts; by default it counts the cash flows.
    """
    dated_cashflows = cashflows.where(f"{date_col} IS NOT NULL")
    daily_totals = dated_cashflows.groupBy(*keys, date_col).agg(
        *named(net=f"sum({amount_expr})", rows=f"sum({rows})")
    )
    return daily_totals.groupBy(*keys).agg(
        *named(
            series=f"sort_array(collect_list({series_entry(date_col, 'net', 'rows')}))"
        )
    )


def filter_entries_by_date(
    series_expr: str, end_date: str, after: str | None = None
) -> str:
    """Return SQL for entries on or before ``end_date`` and later than ``after``, if given. A null series is empty."""
    lower_bound_clause = "" if after is None else f" AND e.day > unix_date({after})"
    return f"coalesce(filter({series_expr}, e -> e.day <= unix_date({end_date}){lower_bound_clause}), array())"


def irr(series_expr: str) -> Column:
    """Return the annual rate at which the NPV of the series changes sign, using an Actual/365 day count.

    Searches rates from -0.9999 to 100. Returns the root nearest 10% if there are several, or null if there is none.
    """
    nearest_rates = rate_search.nearest_rates

    @F.arrow_udf(DoubleType())
    def solve(days: pa.Array, amounts: pa.Array) -> pa.Array:
        rates = nearest_rates(
            days.value_lengths().to_numpy(),
            days.flatten().to_numpy(),
            amounts.flatten().to_numpy(),
        )
        return pa.array(rates, from_pandas=True)

    return solve(
        F.expr(f"({series_expr}).day"), F.expr(f"({series_expr}).amount")
    ).alias("irr")
