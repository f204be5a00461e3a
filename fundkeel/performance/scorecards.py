"""Fund-level and pooled scorecards.

Pooled multiples are ratios of sums, never averages of ratios. NAV is semi-additive: it is summed across funds,
never over time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from fundkeel.functions import (
    CHF_FLOWS,
    breaks_even,
    multiples,
    named,
    quarter_index,
    total,
)
from fundkeel.models.valuations import (
    DATE_ID_JOIN_KEYS,
    filter_valid_dates,
    get_latest_positions,
)
from fundkeel.operators.latest import get_latest_per_key
from fundkeel.operators.periods import levels_to_deltas, carry_forward
from fundkeel.operators.running import with_running_totals

# Labels each row's aggregation level in a cube over strategy and vintage.
GROUP_LEVEL = "element_at(array('strategy_vintage', 'strategy', 'vintage', 'total'), int(grouping_id()) + 1)"


def fund_scorecard(
    fact_nav: DataFrame, fact_cashflows: DataFrame, dim_fund: DataFrame
) -> DataFrame:
    """Return each fund's mart row at its latest valuation, using an undated one only if no dated one exists.

    The valuation is selected first, so cash flows are aggregated once per fund rather than once per quarter.
    """
    latest = get_latest_per_key(
        fact_nav,
        ["fund_id"],
        ["valuation_date", "nav_id"],
        ["date_id", "nav_amount_chf"],
    )
    positions = with_running_totals(
        latest, fact_cashflows, ["fund_id"], DATE_ID_JOIN_KEYS, CHF_FLOWS
    )
    return positions.join(dim_fund, "fund_id", "left").select(
        "fund_id",
        "fund_name",
        "valuation_date",
        *named(
            cumulative_paid_in_chf="paid_in_chf",
            cumulative_distributions_chf="distributions_chf",
            nav_amount_chf="nav_amount_chf",
            total_value_chf="nav_amount_chf + distributions_chf",
            **multiples(),
            break_even_flag=f"int({breaks_even()})",
        ),
    )


def build_pooled_scorecard(
    fact_nav: DataFrame, fact_cashflows: DataFrame, dim_fund: DataFrame
) -> DataFrame:
    """Aggregate the latest positions of the funds in ``dim_fund`` by strategy, by vintage, by both and overall."""
    count_aggs = {
        "fund_count": "count(*)",
        "break_even_funds": f"count_if({breaks_even()})",
    }
    amount_aggs = {name: total(name) for name in [*CHF_FLOWS, "nav_amount_chf"]}
    pools = (
        get_latest_positions(fact_nav, fact_cashflows)
        .join(dim_fund, "fund_id")
        .cube("strategy", "vintage_year")
        .agg(*named(group_level=GROUP_LEVEL, **count_aggs, **amount_aggs))
    )
    return pools.select(
        "group_level",
        "strategy",
        "vintage_year",
        *count_aggs,
        *amount_aggs,
        *named(**multiples()),
    )


def build_quarterly_overview(
    fact_nav: DataFrame,
    fact_cashflows: DataFrame,
    dim_fund: DataFrame,
    dim_date: DataFrame,
) -> DataFrame:
    """Return each strategy's pooled position at every quarter end in ``dim_date``.

    A fund with no valuation in a quarter is forward-filled from its last one and counted in ``stale_funds``.
    """
    balance_cols = ["nav_amount_chf", "unfunded_commitment_chf"]
    level_cols = ["fund_count", *balance_cols, *CHF_FLOWS]
    valuations = filter_valid_dates(fact_nav).selectExpr(
        "*", f"{quarter_index('valuation_date')} AS quarter"
    )
    closing_valuations = get_latest_per_key(
        valuations, ["fund_id", "quarter"], ["date_id", "nav_id"], balance_cols
    )
    positions = (
        with_running_totals(
            closing_valuations,
            fact_cashflows,
            ["fund_id"],
            DATE_ID_JOIN_KEYS,
            CHF_FLOWS,
        )
        .join(dim_fund.select("fund_id", "strategy"), "fund_id")
        .selectExpr("*", "1 AS fund_count", "1 AS reporting_funds")
    )
    quarter_ends = dim_date.filter(
        "full_date = last_day(full_date) AND month(full_date) % 3 = 0"
    ).select(*named(quarter=quarter_index("full_date"), quarter_end_date="full_date"))
    deltas = levels_to_deltas(positions, ["fund_id"], "quarter", level_cols)
    return carry_forward(
        deltas, ["strategy"], "quarter", level_cols, ["reporting_funds"], quarter_ends
    ).selectExpr(
        "strategy",
        "quarter_end_date",
        "fund_count",
        "fund_count - reporting_funds AS stale_funds",
        *balance_cols,
        *CHF_FLOWS,
        f"{multiples()['tvpi']} AS tvpi",
    )


def summarize_by_manager_year(
    fact_commitments: DataFrame,
    fact_cashflows: DataFrame,
    fact_nav: DataFrame,
    dim_fund: DataFrame,
    dim_date: DataFrame,
) -> DataFrame:
    """Aggregate commitments, cash flows and closing NAV per manager and calendar year.

    Each fact table is first keyed by fund and year, and the results are unioned rather than joined to
    avoid join fan-out.
    """
    keys = ["fund_id", "calendar_year"]
    commitments, cashflows, valuations = (
        fact.join(dim_date.select("date_id", "calendar_year"), "date_id")
        for fact in (fact_commitments, fact_cashflows, fact_nav)
    )
    combined_facts = (
        commitments.selectExpr(*keys, "investor_id", "commitment_amount_chf")
        .unionByName(
            cashflows.groupBy(*keys).agg(*named(**CHF_FLOWS)), allowMissingColumns=True
        )
        .unionByName(
            get_latest_per_key(
                valuations, keys, ["date_id", "nav_id"], ["nav_amount_chf"]
            ),
            allowMissingColumns=True,
        )
    )
    return (
        combined_facts.join(dim_fund.select("fund_id", "manager"), "fund_id", "left")
        .groupBy("manager", "calendar_year")
        .agg(
            *named(
                committed_chf=total("commitment_amount_chf"),
                committing_investors="count(DISTINCT investor_id)",
                **{name: total(name) for name in CHF_FLOWS},
                valued_funds="count(nav_id)",
                closing_nav_chf=total("nav_amount_chf"),
            )
        )
    )
