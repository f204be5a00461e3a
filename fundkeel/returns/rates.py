"""IRR calculations. Each job builds dated series of cash flows and a terminal value for the XIRR operator to solve."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from fundkeel.functions import comma_list, fraction, named, quarter_index
from fundkeel.investors.stakes import POSITION_KEYS, fund_totals, get_positive_stakes
from fundkeel.models.valuations import (
    filter_valid_dates,
    get_latest_asset_values,
    get_latest_valuations,
)
from fundkeel.operators.latest import get_latest_per_key
from fundkeel.operators.salting import HotKeys
from fundkeel.operators.xirr import (
    build_daily_series,
    filter_entries_by_date,
    series_entry,
    irr,
)
from fundkeel.performance.scorecards import GROUP_LEVEL

_SERIES_ROW_COUNT = "aggregate(series, 0L, (rows, e) -> rows + e.rows)"


def _compute_irr_since_inception(
    valuations: DataFrame, value_col: str, *columns: str
) -> DataFrame:
    """Truncate each ``series`` at its valuation date, append ``value_col`` as the terminal value, and compute IRR."""
    flows_to_date = filter_entries_by_date("series", "valuation_date")
    terminal_flow = filter_entries_by_date(
        f"array({series_entry('valuation_date', value_col)})", "valuation_date"
    )
    series_df = valuations.selectExpr(
        *columns, f"concat({flows_to_date}, {terminal_flow}) AS series"
    )
    return series_df.select(
        *columns, *named(flow_rows=_SERIES_ROW_COUNT), irr("series")
    )


def compute_fund_irr(fact_nav: DataFrame, fact_cashflows: DataFrame) -> DataFrame:
    """Compute the since-inception IRR at every fund valuation.

    Each fund's cash flow history is shuffled once as a single array, then filtered per valuation within the task.
    The solver is expensive relative to the row size, so valuations are distributed across all tasks.
    """
    histories = build_daily_series(
        fact_cashflows, ["fund_id"], "cashflow_date", "amount_chf"
    )
    valuations = HotKeys("fund_id", fact_nav).lookup(
        fact_nav, "nav_id", histories, spread=True
    )
    return _compute_irr_since_inception(
        valuations, "nav_amount_chf", "nav_id", "fund_id", "valuation_date"
    )


def compute_asset_irr(
    fact_asset_values: DataFrame, fact_cashflows: DataFrame
) -> DataFrame:
    """Compute each asset's gross IRR at its latest valuation. IRR is undefined for a total loss."""
    histories = build_daily_series(
        fact_cashflows.filter("asset_id IS NOT NULL"),
        ["asset_id"],
        "cashflow_date",
        "amount_chf",
    )
    valuations = get_latest_asset_values(fact_asset_values, "fair_value_chf").join(
        histories, "asset_id", "left"
    )
    return _compute_irr_since_inception(
        valuations, "fair_value_chf", "asset_id", "valuation_date"
    )


def compute_horizon_irr(
    fact_nav: DataFrame, fact_cashflows: DataFrame, horizons: Sequence[int]
) -> DataFrame:
    """Compute each fund's trailing IRR per horizon (in years), using the opening quarter's NAV as the initial outflow."""
    valuations = filter_valid_dates(fact_nav).selectExpr(
        "*", f"{quarter_index('valuation_date')} AS quarter"
    )
    lookback_quarters = comma_list(str(4 * int(years)) for years in horizons)
    periods = (
        get_latest_per_key(
            valuations,
            ["fund_id", "quarter"],
            ["valuation_date", "nav_id"],
            ["nav_amount_chf"],
        )
        .selectExpr(
            "*",
            "max(struct(quarter, valuation_date, nav_amount_chf)) OVER (PARTITION BY fund_id) AS last",
        )
        .filter(f"last.quarter - quarter IN ({lookback_quarters})")
        .join(
            build_daily_series(
                fact_cashflows, ["fund_id"], "cashflow_date", "amount_chf"
            ),
            "fund_id",
            "left",
        )
    )
    initial_flow = series_entry("valuation_date", "-nav_amount_chf")
    terminal_flow = series_entry("last.valuation_date", "last.nav_amount_chf")
    interim_flows = filter_entries_by_date(
        "series", "last.valuation_date", after="valuation_date"
    )
    return periods.select(
        "fund_id",
        *named(
            horizon_years="int((last.quarter - quarter) DIV 4)",
            start_date="valuation_date",
            end_date="last.valuation_date",
        ),
        irr(f"concat(array({initial_flow}), {interim_flows}, array({terminal_flow}))"),
    )


def _build_holding_events(
    holdings: DataFrame,
    cashflows: DataFrame,
    join_keys: Sequence[str],
    group_keys: Sequence[str],
) -> DataFrame:
    """Union each holding's terminal ``value`` with its cash flows up to the valuation date.

    Returns ``group_keys``, ``day``, ``amount`` and ``holdings``, which is 1 for a terminal value and 0 for a cash flow.
    """
    daily_flows = (
        cashflows.groupBy(*join_keys, "cashflow_date")
        .agg(*named(amount_chf="sum(amount_chf)"))
        .join(holdings, list(join_keys))
    )
    return holdings.selectExpr(
        *group_keys, "valuation_date AS day", "value AS amount", "1 AS holdings"
    ).union(
        daily_flows.filter("cashflow_date <= valuation_date").selectExpr(
            *group_keys, "cashflow_date", "amount_chf", "0"
        )
    )


def compute_pooled_irr(
    fact_nav: DataFrame, fact_cashflows: DataFrame, dim_fund: DataFrame
) -> DataFrame:
    """Compute IRR from pooled cash flows by strategy and vintage, by strategy, and for the whole portfolio."""
    group_keys = ["strategy", "vintage_year"]
    funds = get_latest_valuations(fact_nav, "nav_amount_chf").join(dim_fund, "fund_id")
    holdings = funds.selectExpr(
        "fund_id", *group_keys, "valuation_date", "nav_amount_chf AS value"
    )
    agg_exprs = named(amount="sum(amount)", holdings="sum(holdings)")
    daily_totals = (
        _build_holding_events(holdings, fact_cashflows, ["fund_id"], group_keys)
        .groupBy(*group_keys, "day")
        .agg(*agg_exprs)
    )
    grouping_sets = [["day", *group_keys], ["day", "strategy"], ["day"]]
    rolled_up = daily_totals.groupingSets(grouping_sets, "day", *group_keys).agg(
        *agg_exprs, *named(group_level=GROUP_LEVEL)
    )
    series = build_daily_series(
        rolled_up, ["group_level", *group_keys], "day", "amount", rows="holdings"
    )
    return series.select(
        "group_level", *group_keys, *named(fund_count=_SERIES_ROW_COUNT), irr("series")
    )


def compute_investor_irr(
    fact_nav: DataFrame, fact_commitments: DataFrame, fact_investor_cashflows: DataFrame
) -> DataFrame:
    """Compute each investor's IRR across all valued funds it has a stake in, using each fund's latest valuation."""
    stakes = get_positive_stakes(fact_commitments)
    funds = get_latest_valuations(fact_nav, "nav_amount_chf").join(
        fund_totals(stakes), "fund_id"
    )
    # Use a decimal so that offsetting cash flows on the same day net to exactly zero.
    nav_share_expr = (
        f"CAST({fraction('nav_amount_chf * stake', 'all_stakes')} AS DECIMAL(30,12))"
    )
    holdings = (
        HotKeys("fund_id", fact_commitments)
        .lookup(stakes, "investor_id", funds, "inner")
        .selectExpr(*POSITION_KEYS, "valuation_date", f"{nav_share_expr} AS value")
    )
    events = _build_holding_events(
        holdings, fact_investor_cashflows, POSITION_KEYS, ["investor_id"]
    )
    series = build_daily_series(
        events, ["investor_id"], "day", "amount", rows="holdings"
    )
    return series.select(
        "investor_id", *named(fund_count=_SERIES_ROW_COUNT), irr("series")
    )
