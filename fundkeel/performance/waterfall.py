"""The investors' preferred return and the manager's carried interest, in the fund's native currency."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fundkeel.functions import (
    as_total,
    clean_code,
    fraction,
    named,
    total,
    total_distributed,
    total_paid_in,
)
from fundkeel.models.valuations import get_current_valuations, get_latest_valuations
from fundkeel.operators.running import over, running_window

# Commitments on these fee terms, usually the manager's own, are exempt from carried interest.
CARRY_FREE_TERMS = ("Fee free",)

_NATIVE_FLOW_AGGS = {
    "paid_in": total_paid_in("amount"),
    "distributions": total_distributed("amount"),
}
_COMMITMENT_AGGS = {
    "committed": total("commitment_amount"),
    "carry_free": total("commitment_amount", where="is_free"),
}


def hurdle_cover(
    dim_fund: DataFrame, fact_nav: DataFrame, fact_cashflows: DataFrame
) -> DataFrame:
    """Check whether each fund's latest NAV plus compounded distributions covers its compounded paid-in.

    Cash flows compound at the preferred return rate. A rate of -100% or less is not meaningful and yields nulls.
    """
    funds = get_latest_valuations(fact_nav, "nav_amount").join(dim_fund, "fund_id")
    daily_cashflows = fact_cashflows.groupBy("fund_id", "cashflow_date").agg(
        *named(**_NATIVE_FLOW_AGGS)
    )
    growth_factor = (
        "pow(1 + preferred_return_rate, datediff(valuation_date, cashflow_date) / 365)"
    )

    def build_compounded_sum(column: str) -> str:
        sum_expr = f"sum(if(cashflow_date <= valuation_date AND {column} > 0, {column} * {growth_factor}, 0))"
        return f"if(preferred_return_rate > -1, {sum_expr}, NULL)"

    return (
        funds.join(daily_cashflows, "fund_id", "left")
        .groupBy("fund_id", "valuation_date", "nav_amount", "preferred_return_rate")
        .agg(
            *named(
                **{
                    f"compounded_{column}": build_compounded_sum(column)
                    for column in _NATIVE_FLOW_AGGS
                }
            )
        )
        .select(
            "*",
            *named(
                hurdle_cover=fraction(
                    "nav_amount + compounded_distributions", "compounded_paid_in"
                ),
                hurdle_met="hurdle_cover >= 1",
            ),
        )
    )


def _aggregate_by_fund_day(
    fact_nav: DataFrame,
    fact_cashflows: DataFrame,
    fact_commitments: DataFrame,
    carry_free_terms: Sequence[str],
) -> DataFrame:
    """Aggregate cash flows, commitments and valuations to one row per fund and date key; ``day`` holds the date."""
    is_carry_free = F.expr(clean_code("fee_terms_bucket")).isin(
        [terms.strip().upper() for terms in carry_free_terms]
    )
    commitments = fact_commitments.filter("commitment_date IS NOT NULL").withColumn(
        "is_free", is_carry_free
    )
    valuation_cols = ["nav_id", "nav_amount", "fx_rate_to_chf"]
    event_dfs = [
        get_current_valuations(
            fact_nav, "date_id", *valuation_cols[1:]
        ).withColumnRenamed("valuation_date", "day"),
        fact_cashflows.selectExpr(
            "fund_id", "date_id", "cashflow_date AS day", "amount"
        ),
        commitments.selectExpr(
            "fund_id",
            "date_id",
            "commitment_date AS day",
            "commitment_amount",
            "is_free",
        ),
    ]
    return (
        reduce(partial(DataFrame.unionByName, allowMissingColumns=True), event_dfs)
        .groupBy("fund_id", "date_id", "day")
        .agg(
            *named(
                **{name: f"max({name})" for name in valuation_cols},
                **_NATIVE_FLOW_AGGS,
                **_COMMITMENT_AGGS,
            )
        )
    )


def _with_preferred_return(daily_totals: DataFrame) -> DataFrame:
    """Add ``preferred_return``, the cumulative interest accrued on the balance owed to investors.

    The balance compounds at the preferred rate, rises with capital calls, falls with distributions and is floored
    at zero. Discounted to the fund's first date, it equals a running sum minus its running minimum (capped at
    zero), so window functions replace a day-by-day loop. Rows with an invalid date key accrue no interest and
    leave the balance unchanged.
    """
    cumulative_window = running_window(["fund_id"], "date_id")
    lag_window = over(["fund_id"], "date_id")
    elapsed_years = (
        f"datediff(max(day) {cumulative_window}, min(day) {cumulative_window}) / 365"
    )
    column_exprs = {
        "growth": f"pow(1 + greatest(preferred_return_rate, 0), {elapsed_years})",
        "discounted": f"sum(if(day IS NULL, 0, double(paid_in - distributions)) / growth) {cumulative_window}",
        "owed_discounted": f"discounted - least(min(discounted) {cumulative_window}, 0)",
        "interest": f"lag(owed_discounted) {lag_window} * (growth - lag(growth) {lag_window})",
        "preferred_return": f"try_cast(coalesce(sum(interest) {cumulative_window}, 0) AS DECIMAL(38,2))",
    }
    return reduce(
        lambda df, name: df.selectExpr("*", f"{column_exprs[name]} AS {name}"),
        column_exprs,
        daily_totals,
    )


def compute_carried_interest(
    dim_fund: DataFrame,
    fact_nav: DataFrame,
    fact_cashflows: DataFrame,
    fact_commitments: DataFrame,
    carry_free_terms: Sequence[str] = CARRY_FREE_TERMS,
) -> DataFrame:
    """Compute accrued carry at each current valuation of the funds in ``dim_fund``, assuming liquidation at NAV.

    Applies a whole-fund waterfall to ``total_value`` (NAV plus distributions, assumed to be gross of carry).
    Investors first receive their paid-in capital, then the preferred return. The manager then receives a full
    catch-up until its share of the profit equals the carry rate, and takes that rate of the remainder.
    ``waterfall_tier`` is the highest tier reached. Only ``carry_bearing_share`` of the fund, based on
    commitments to date, pays carry. ``investor_value`` and ``accrued_carry`` always sum to ``total_value``.

    Paid-in and distributions match the mart: a cash flow with an invalid date key is included from that key
    onward. It has no date to compound from, so it neither increases nor reduces the preferred return.
    """
    terms = dim_fund.selectExpr(
        "fund_id",
        "preferred_return_rate",
        "least(greatest(carry_rate, 0), 1) AS carry_rate",
    )
    daily_totals = _aggregate_by_fund_day(
        fact_nav, fact_cashflows, fact_commitments, carry_free_terms
    ).join(terms, "fund_id")
    cumulative_window = running_window(["fund_id"], "date_id")
    running_totals = {
        name: F.expr(f"sum({name}) {cumulative_window}")
        for name in _NATIVE_FLOW_AGGS | _COMMITMENT_AGGS
    }
    carry_free_share = (
        f"least(greatest({fraction('carry_free', 'greatest(committed, 0)')}, 0), 1)"
    )
    allocations = (
        _with_preferred_return(daily_totals)
        .withColumns(running_totals)
        .filter("nav_id IS NOT NULL")
        .select(
            "nav_id",
            "fund_id",
            *named(valuation_date="day"),
            "nav_amount",
            *_NATIVE_FLOW_AGGS,
            *named(
                total_value="nav_amount + distributions",
                profit="total_value - paid_in",
                preferred_return="preferred_return",
                waterfall_tier="""CASE WHEN profit <= 0 THEN 'RETURN_OF_CAPITAL'
                                       WHEN profit - preferred_return >= carry_rate * profit THEN 'FULL_CARRY'
                                       WHEN profit > preferred_return THEN 'CATCH_UP'
                                       ELSE 'PREFERRED_RETURN' END""",
                carry_bearing_share=f"CAST(1 - {carry_free_share} AS DECIMAL(11,10))",
                accrued_carry=as_total(
                    """carry_bearing_share * CASE waterfall_tier WHEN 'FULL_CARRY' THEN carry_rate * profit
                                                                 WHEN 'CATCH_UP' THEN profit - preferred_return
                                                                 ELSE 0 END"""
                ),
                accrued_carry_chf=as_total("accrued_carry * fx_rate_to_chf"),
                investor_value="total_value - accrued_carry",
            ),
        )
    )
    change_expr = f"accrued_carry - coalesce(lag(accrued_carry) {over(['fund_id'], 'valuation_date')}, 0)"
    return allocations.selectExpr("*", f"{change_expr} AS carry_change")
