"""Fund performance over time: J-curve milestones, cohort curves, break-even and the NAV bridge."""

from __future__ import annotations

from pyspark.sql import DataFrame

from fundkeel.functions import (
    CHF_FLOWS,
    as_total,
    breaks_even,
    exact_product,
    fraction,
    named,
    quarter_index,
    total,
)
from fundkeel.models.intermediate import jcurves
from fundkeel.models.valuations import (
    DATE_JOIN_KEYS,
    get_current_positions,
    get_current_valuations,
)
from fundkeel.operators.running import over, running_window, with_running_totals

_VALUATION_WINDOW = over(["fund_id"], "valuation_date")


def compute_jcurve_milestones(fact_cashflows: DataFrame) -> DataFrame:
    """Find the trough of each fund's native-currency J-curve and the first later date on which it recovers to zero.

    Undated cash flows are included in the opening balance but do not appear as points on the curve.
    """
    curve_points = (
        jcurves(fact_cashflows)
        .filter("cashflow_date IS NOT NULL")
        .selectExpr(
            "fund_id", "cashflow_date AS day", "cumulative_net_cashflow AS level"
        )
        .selectExpr(
            "*", "min(struct(level, day)) OVER (PARTITION BY fund_id) AS trough"
        )
    )
    return curve_points.groupBy("fund_id").agg(
        *named(
            first_flow_date="min(day)",
            trough_date="min(trough.day)",
            trough_amount="min(level)",
            recovery_date="min(if(trough.level < 0 AND day > trough.day AND level >= 0, day, NULL))",
            days_to_recovery="datediff(recovery_date, first_flow_date)",
            final_amount="max_by(level, day)",
        )
    )


def compute_cohort_jcurves(fact_cashflows: DataFrame, dim_fund: DataFrame) -> DataFrame:
    """Compute the pooled CHF J-curve for each strategy and vintage, by quarters since each fund's first close."""
    cohort_keys = ["strategy", "vintage_year"]
    funds = dim_fund.filter("first_close_date IS NOT NULL")
    cohort_sizes = funds.groupBy(*cohort_keys).agg(
        *named(cohort_size="sum(fund_size_chf_final_close)")
    )
    cashflows_by_age = (
        fact_cashflows.filter("cashflow_date IS NOT NULL")
        .groupBy("fund_id", *named(flow_quarter=quarter_index("cashflow_date")))
        .agg(*named(net="sum(amount_chf)"))
        .join(funds, "fund_id")
        .groupBy(
            *cohort_keys,
            *named(age_quarter=f"flow_quarter - {quarter_index('first_close_date')}"),
        )
        .agg(*named(active_funds="count(*)", net_cashflow_chf=total("net")))
    )
    curves = cashflows_by_age.selectExpr(
        "*",
        f"sum(net_cashflow_chf) {running_window(cohort_keys, 'age_quarter')} AS cumulative_net_chf",
    )
    share_cols = named(
        share_of_cohort_size=fraction("cumulative_net_chf", "cohort_size")
    )
    return curves.join(cohort_sizes, cohort_keys).select(*curves.columns, *share_cols)


def compute_break_even_history(
    fact_nav: DataFrame, fact_cashflows: DataFrame
) -> DataFrame:
    """Return each fund's first break-even date, number of drops below break-even, and current streak start date."""
    positions = get_current_positions(fact_nav, fact_cashflows).selectExpr(
        "*", f"{breaks_even()} AS even"
    )
    transitions = positions.selectExpr(
        "*", f"lag(even, 1, false) {_VALUATION_WINDOW} AS was_even"
    )
    last_recovery_expr = "max(if(even AND NOT was_even, valuation_date, NULL))"
    return transitions.groupBy("fund_id").agg(
        *named(
            valuations="count(*)",
            first_break_even_date="min(if(even, valuation_date, NULL))",
            relapses="count_if(was_even AND NOT even)",
            break_even_since=f"if(max_by(even, valuation_date), {last_recovery_expr}, NULL)",
        )
    )


def compute_nav_movements(fact_nav: DataFrame, fact_cashflows: DataFrame) -> DataFrame:
    """Compute the NAV bridge between consecutive valuations.

    Opening NAV + paid-in - distributions + currency effect + gain = closing NAV.
    The currency effect revalues the opening native-currency NAV at the closing FX rate. The gain is the residual.
    """
    valuations = get_current_valuations(
        fact_nav, "nav_amount", "fx_rate_to_chf", "nav_amount_chf"
    )
    lag_cols = [
        "valuation_date",
        "nav_amount",
        "fx_rate_to_chf",
        "nav_amount_chf",
        *CHF_FLOWS,
    ]
    periods = with_running_totals(
        valuations, fact_cashflows, ["fund_id"], DATE_JOIN_KEYS, CHF_FLOWS
    ).select(
        "*",
        *named(
            **{f"last_{name}": f"lag({name}) {_VALUATION_WINDOW}" for name in lag_cols}
        ),
    )
    nav_at_closing_rate = exact_product("last_nav_amount", "fx_rate_to_chf")
    nav_at_opening_rate = exact_product("last_nav_amount", "last_fx_rate_to_chf")
    movements = periods.select(
        "fund_id",
        "valuation_date",
        *named(
            previous_date="last_valuation_date",
            opening_nav_chf="coalesce(last_nav_amount_chf, 0)",
            **{name: f"{name} - coalesce(last_{name}, 0)" for name in CHF_FLOWS},
            currency_effect_chf=as_total(
                f"coalesce({nav_at_closing_rate} - {nav_at_opening_rate}, 0)"
            ),
            closing_nav_chf="nav_amount_chf",
        ),
    )
    gain_expr = "closing_nav_chf - opening_nav_chf - paid_in_chf + distributions_chf - currency_effect_chf"
    return movements.selectExpr(
        "* EXCEPT (closing_nav_chf)", f"{gain_expr} AS gain_chf", "closing_nav_chf"
    )
