"""Consistency checks of the built models against their inputs and against each other."""

from __future__ import annotations

from pyspark.sql import DataFrame

from fundkeel.functions import CHF_FLOWS, chf_flows, multiples, named, total
from fundkeel.models.intermediate import ACTUAL_CASHFLOW, TERMINAL_NAV
from fundkeel.models.valuations import DATE_JOIN_KEYS, DATE_ID_JOIN_KEYS
from fundkeel.operators.running import previous_non_null, over, with_totals

# Each multiple is rounded to six decimals independently, so TVPI = DPI + RVPI can be off by one in the last place.
IDENTITY_TOLERANCE = "0.000001"
_IDENTITY_DIFF = "abs(tvpi - (dpi + rvpi))"


def check_jcurve_days(curves: DataFrame, cashflows: DataFrame) -> DataFrame:
    """Compare J-curve points with cash flows for each fund and date present in either input.

    ``points`` counts the curve points, and ``is_right`` flags whether the net amount and running total are correct.
    """
    group_keys = ["fund_id", "cashflow_date"]
    points = curves.selectExpr(
        *group_keys,
        "net_cashflow_amount AS net",
        "cumulative_net_cashflow AS running",
        "1 AS point",
    )
    curve_aggs = named(points="count(point)", net="max(net)", running="max(running)")
    window_args = (["fund_id"], "cashflow_date NULLS FIRST")
    return (
        points.unionByName(
            cashflows.selectExpr(*group_keys, "amount", "1 AS event"),
            allowMissingColumns=True,
        )
        .groupBy(*group_keys)
        .agg(*curve_aggs, *named(events="count(event)", booked="sum(amount)"))
        .select(
            "*",
            *named(
                position=f"row_number() {over(*window_args)}",
                previous=previous_non_null("running", *window_args),
            ),
        )
        .select(
            "*",
            *named(
                is_right="net <=> booked AND running <=> coalesce(previous, 0) + net"
            ),
        )
    )


def build_jcurve_report(curves: DataFrame, cashflows: DataFrame) -> DataFrame:
    """Report whether each fund's J-curve matches its cash flows at every point and starts below zero."""
    daily_checks = check_jcurve_days(curves, cashflows)
    report = daily_checks.groupBy("fund_id").agg(
        *named(
            event_rows="sum(events)",
            event_total=total("booked"),
            curve_points="sum(points)",
            first_cumulative="min_by(running, if(points > 0, position, NULL))",
            last_cumulative="max_by(running, if(points > 0, position, NULL))",
            starts_negative="coalesce(first_cumulative < 0, false)",
            bad_points="sum(if(points > 0 AND is_right, points - 1, points))",
        )
    )
    return report.selectExpr(
        "*",
        "starts_negative AND bad_points = 0 AND last_cumulative = event_total AS passed",
    )


def profile_irr_series(stg_nav: DataFrame, stg_cashflows: DataFrame) -> DataFrame:
    """Profile each valuation's IRR series, including whether it has the positive and negative amounts an IRR requires.

    Running aggregates avoid expanding the series, which would repeat every cash flow for each later valuation.
    A ``nav_id`` that was loaded twice appears as a series with two terminal rows.
    """
    valuations = stg_nav.groupBy("nav_id", "fund_id", "valuation_date").agg(
        *named(
            terminal_rows="count(*)",
            terminal_total="sum(nav_amount_chf)",
            ends_negative="any(nav_amount_chf < 0)",
            ends_positive="any(nav_amount_chf > 0)",
        )
    )
    profile = with_totals(
        valuations,
        stg_cashflows,
        ["fund_id"],
        DATE_JOIN_KEYS,
        sums={"flows": "count(*)", **CHF_FLOWS},
        minima={"first_flow_date": "min(cashflow_date)"},
        maxima={"last_flow_date": "max(cashflow_date)"},
    )
    return profile.selectExpr(
        "nav_id",
        "fund_id",
        "valuation_date",
        "terminal_rows",
        "flows * terminal_rows AS flow_rows",
        "first_flow_date",
        "last_flow_date",
        "(distributions_chf - paid_in_chf) * terminal_rows + terminal_total AS series_total_chf",
        "(paid_in_chf > 0 OR ends_negative) AND (distributions_chf > 0 OR ends_positive) AS has_both_signs",
    )


def profile_built_irr_series(irr_inputs: DataFrame) -> DataFrame:
    """Compute the ``profile_irr_series`` report from the ``int_fund_irr_inputs`` rows that consumers receive."""
    # Project before aggregating so the row type is constant-folded in each branch of the view.
    row_type_flags = named(
        is_terminal=f"irr_row_type = '{TERMINAL_NAV}'",
        is_flow=f"irr_row_type = '{ACTUAL_CASHFLOW}'",
    )
    flagged_inputs = irr_inputs.select("*", *row_type_flags)
    flow_date = "if(is_flow, irr_event_date, NULL)"
    return flagged_inputs.groupBy("nav_id", "fund_id", "valuation_date").agg(
        *named(
            terminal_rows="count_if(is_terminal)",
            flow_rows="count_if(is_flow)",
            first_flow_date=f"min({flow_date})",
            last_flow_date=f"max({flow_date})",
            series_total_chf=total("irr_cashflow_amount_chf"),
            has_both_signs="bool_or(irr_cashflow_amount_chf < 0) AND bool_or(irr_cashflow_amount_chf > 0)",
        )
    )


def build_identity_report(mart: DataFrame) -> DataFrame:
    """Summarize the mart's deviations from the identity TVPI = DPI + RVPI per fund."""
    diffs = mart.selectExpr("fund_id", f"{_IDENTITY_DIFF} AS gap")
    return diffs.groupBy("fund_id").agg(
        *named(
            snapshots="count(*)",
            checked_snapshots="count(gap)",
            inexact_snapshots="count_if(gap > 0)",
            violations=f"count_if(gap > {IDENTITY_TOLERANCE})",
            max_gap="max(gap)",
        )
    )


def find_identity_violations(mart: DataFrame) -> DataFrame:
    """Return valuations whose TVPI differs from DPI + RVPI beyond the rounding tolerance. Expected to be empty."""
    diffs = mart.selectExpr(
        "nav_id",
        "fund_id",
        "valuation_date",
        "dpi",
        "rvpi",
        "tvpi",
        f"{_IDENTITY_DIFF} AS gap",
    )
    return diffs.filter(f"gap > {IDENTITY_TOLERANCE}")


def find_mart_differences(fact_nav: DataFrame, fact_cashflows: DataFrame) -> DataFrame:
    """Return valuations that differ between the current mart (compares date keys) and the legacy mart (compares dates).

    Valid date keys sort in date order, so a single pass in key order computes both sets of totals.
    """
    sums = chf_flows("mart_") | chf_flows("dated_", where="cashflow_date IS NOT NULL")
    metrics = {}
    for name in CHF_FLOWS:
        metrics[f"mart_{name}"] = f"mart_{name}"
        metrics[f"legacy_{name}"] = f"if(valuation_date IS NULL, 0, dated_{name})"
    for version in ("mart", "legacy"):
        metrics[f"{version}_tvpi"] = multiples(
            paid=f"{version}_paid_in_chf", returned=f"{version}_distributions_chf"
        )["tvpi"]
    return (
        with_totals(fact_nav, fact_cashflows, ["fund_id"], DATE_ID_JOIN_KEYS, sums)
        .select("nav_id", "fund_id", *named(valuation_date_key="date_id", **metrics))
        .filter(" OR ".join(f"mart_{name} <> legacy_{name}" for name in CHF_FLOWS))
    )
