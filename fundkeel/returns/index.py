"""Time-weighted returns, which unlike an IRR can be benchmarked against the index of another asset class."""

from __future__ import annotations

from pyspark.sql import DataFrame

from fundkeel.functions import named, total
from fundkeel.models.valuations import DATE_JOIN_KEYS, filter_valid_dates
from fundkeel.operators.latest import get_latest_per_key
from fundkeel.operators.running import over, running_window, with_running_totals

# The quarterly return is null when average invested capital is at or below this threshold.
MIN_CAPITAL_CHF = 0.01


def compute_quarterly_gains(
    fact_nav: DataFrame, fact_cashflows: DataFrame
) -> DataFrame:
    """Compute ``gain``, ``opening`` and ``withdrawn`` for each fund quarter with an opening and a closing valuation.

    ``withdrawn`` weights each cash flow by the fraction of the period remaining (the modified Dietz method). It is
    derived from differences in running sums of amount and amount times day number, avoiding a join of flows to quarters.
    """
    valuations = filter_valid_dates(fact_nav).selectExpr(
        "*", "trunc(valuation_date, 'quarter') AS quarter_start"
    )
    closing_navs = get_latest_per_key(
        valuations,
        ["fund_id", "quarter_start"],
        ["valuation_date", "nav_id"],
        ["nav_amount_chf"],
    )
    sums = {
        "net": total("amount_chf"),
        "moment": total("amount_chf * unix_date(cashflow_date)"),
    }
    snapshot_struct = (
        "struct(quarter_start, valuation_date, nav_amount_chf, net, moment)"
    )
    day_weighted_flows = (
        "(net - before.net) * unix_date(valuation_date) - (moment - before.moment)"
    )
    return (
        with_running_totals(
            closing_navs, fact_cashflows, ["fund_id"], DATE_JOIN_KEYS, sums
        )
        .select(
            "*",
            *named(
                before=f"lag({snapshot_struct}) {over(['fund_id'], 'valuation_date')}"
            ),
        )
        .filter("add_months(before.quarter_start, 3) = quarter_start")
        .select(
            "fund_id",
            "quarter_start",
            *named(
                gain="nav_amount_chf - before.nav_amount_chf + net - before.net",
                opening="before.nav_amount_chf",
                withdrawn=f"double({day_weighted_flows}) / datediff(valuation_date, before.valuation_date)",
            ),
        )
    )


def compute_return_index(
    dim_fund: DataFrame, fact_nav: DataFrame, fact_cashflows: DataFrame
) -> DataFrame:
    """Chain-link pooled quarterly CHF returns into a base-100 index per strategy and for all funds in ``dim_fund``.

    The index is unchanged in quarters whose return is null or at most -100%.
    """
    cumulative_window = running_window(["group_level", "strategy"], "quarter_start")
    cumulative_log_return = f"sum(log1p(if(quarterly_return > -1, quarterly_return, 0))) {cumulative_window}"
    return (
        compute_quarterly_gains(fact_nav, fact_cashflows)
        .join(dim_fund.select("fund_id", "strategy"), "fund_id")
        .groupingSets(
            [["strategy", "quarter_start"], ["quarter_start"]],
            "strategy",
            "quarter_start",
        )
        .agg(
            *named(
                group_level="if(grouping(strategy) = 1, 'total', 'strategy')",
                fund_count="count(*)",
                gain_chf=total("gain"),
                capital="double(sum(opening)) - sum(withdrawn)",
            )
        )
        .select(
            "group_level",
            "strategy",
            "quarter_start",
            "fund_count",
            "gain_chf",
            *named(
                quarterly_return=f"if(capital > {MIN_CAPITAL_CHF}D, double(gain_chf) / capital, NULL)"
            ),
        )
        .select("*", *named(index_level=f"100 * exp({cumulative_log_return})"))
    )
