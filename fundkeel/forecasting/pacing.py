"""Capital call pacing: drawdown rates and next-year call forecasts."""

from __future__ import annotations

from pyspark.sql import DataFrame

from fundkeel.forecasting.regression import clip, fit_mean, build_ramp_features
from fundkeel.functions import fraction, named
from fundkeel.models.valuations import get_current_valuations
from fundkeel.operators.latest import get_latest_per_key
from fundkeel.operators.periods import levels_to_deltas, carry_forward
from fundkeel.sources.files import checkpoint


def fit_drawdown_rates(fact_nav: DataFrame, dim_fund: DataFrame) -> DataFrame:
    """Fit an exponential decay per strategy to the funds' unfunded share over their investment periods.

    The least-squares model is ``ln(unfunded / size) = intercept - yearly_drawdown * years since first close``.
    """
    funds = dim_fund.filter("first_close_date IS NOT NULL AND fund_size > 0")
    observations = (
        get_current_valuations(fact_nav, "unfunded_commitment")
        .join(funds, "fund_id")
        .selectExpr("*", "datediff(valuation_date, first_close_date) / 365 AS age")
        .filter(
            "unfunded_commitment > 0 AND age >= 0 AND age <= investment_period_years"
        )
        .selectExpr(
            "strategy",
            "fund_id",
            "age",
            f"ln({fraction('unfunded_commitment', 'fund_size')}) AS undrawn",
        )
    )
    fits = observations.groupBy("strategy").agg(
        *named(
            observations="count(*)",
            fund_count="count(DISTINCT fund_id)",
            intercept="if(min(age) < max(age), regr_intercept(undrawn, age), NULL)",
            yearly_drawdown="if(min(age) < max(age), -regr_slope(undrawn, age), NULL)",
        )
    )
    return fits.selectExpr(
        "*",
        "if(yearly_drawdown > 0.000001, ln(2) / yearly_drawdown, NULL) AS half_life_years",
    )


def _share_of_fund_size(amount: str) -> str:
    return fraction(amount, "fund_size_chf_final_close")


def _call_features() -> list[str]:
    """Build the year-end feature expressions. Calls are mostly an age-dependent fraction of undrawn capital."""
    age = "double(year) - vintage_year"
    undrawn_share = clip(
        f"if(reports > 0, {_share_of_fund_size('unfunded')}, 1 - {_share_of_fund_size('called_to_date')})",
        0,
        1,
    )
    called_share = clip(_share_of_fund_size("called"), 0, 1)
    investing_years_left = f"investment_period_years - ({age})"
    fee_rate = clip(
        f"if({investing_years_left} > 0, mgmt_fee_rate_ip, mgmt_fee_rate_post_ip)",
        0,
        0.1,
    )
    lifecycle_ramps = [
        *build_ramp_features(age, [0, 1, 2, 3, 5, 8]),
        *build_ramp_features(investing_years_left, [-1, 0, 1, 2, 4]),
    ]
    return [
        undrawn_share,
        called_share,
        f"{undrawn_share} * {undrawn_share}",
        f"{undrawn_share} * {called_share}",
        clip(_share_of_fund_size("nav"), 0, 2),
        f"if({age} < fund_life_years AND called > 0, {fee_rate}, 0)",
        *(f"{undrawn_share} * {ramp}" for ramp in lifecycle_ramps),
    ]


def _build_year_end_snapshots(
    funds: DataFrame, calls: DataFrame, fact_nav: DataFrame, last_year: int
) -> DataFrame:
    """Build point-in-time year-end snapshots for each fund, from its first activity through ``last_year``."""
    valuations = fact_nav.selectExpr(
        "*",
        "year(valuation_date) AS year",
        "nav_amount_chf AS nav",
        "unfunded_commitment_chf AS unfunded",
    ).filter(f"year <= {last_year}")
    year_end_values = get_latest_per_key(
        valuations, ["fund_id", "year"], ["date_id", "nav_id"], ["nav", "unfunded"]
    )
    historical_calls = calls.filter(f"year <= {last_year}").selectExpr(
        "*", "called AS called_to_date"
    )
    deltas = (
        levels_to_deltas(year_end_values, ["fund_id"], "year", ["nav", "unfunded"])
        .selectExpr("*", "1 AS reports")
        .unionByName(historical_calls, allowMissingColumns=True)
        .unionByName(
            funds.selectExpr("fund_id", f"{last_year} AS year"),
            allowMissingColumns=True,
        )
    )
    snapshots = carry_forward(
        deltas,
        ["fund_id"],
        "year",
        ["nav", "unfunded", "reports", "called_to_date"],
        ["called"],
    )
    return snapshots.join(funds, "fund_id").filter("year >= vintage_year")


def forecast_capital_calls(
    dim_fund: DataFrame, fact_cashflows: DataFrame, fact_nav: DataFrame, last_year: int
) -> DataFrame:
    """Return each fund's predicted and actual calls in the year after ``last_year``, as a share of fund size.

    The model trains on all earlier year-end snapshots of all funds and uses no data dated after ``last_year``.
    """
    last_year = int(last_year)
    funds = dim_fund.filter(
        f"vintage_year <= {last_year} AND fund_size_chf_final_close > 0"
    ).select(
        "fund_id",
        "vintage_year",
        "fund_size_chf_final_close",
        "investment_period_years",
        "fund_life_years",
        "mgmt_fee_rate_ip",
        "mgmt_fee_rate_post_ip",
    )
    contributions = fact_cashflows.filter("amount_chf < 0")
    calls = contributions.selectExpr(
        "fund_id", "year(cashflow_date) AS year", "-amount_chf AS called"
    )
    history = checkpoint(
        _build_year_end_snapshots(funds, calls, fact_nav, last_year).selectExpr(
            "*", "lead(called) OVER (PARTITION BY fund_id ORDER BY year) AS called_next"
        )
    )
    label = clip(_share_of_fund_size("called_next"), 0, 1)
    prediction_expr = fit_mean(
        history.filter(f"year < {last_year}"),
        _call_features(),
        label,
        default=_share_of_fund_size("called"),
    )
    actual_calls = (
        calls.filter(f"year = {last_year + 1}")
        .groupBy("fund_id")
        .agg(*named(outcome="sum(called)"))
    )
    return (
        history.filter(f"year = {last_year}")
        .join(actual_calls, "fund_id", "left")
        .select(
            "fund_id",
            *named(
                previous_share=_share_of_fund_size("called"),
                actual_share=_share_of_fund_size("coalesce(outcome, 0)"),
                predicted_share=f"greatest({prediction_expr}, 0)",
            ),
        )
    )
