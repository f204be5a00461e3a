"""Fund performance reports over a folder of raw tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fundkeel.models.star import Star
from fundkeel.performance import fees, peers, scorecards, trajectories, waterfall
from fundkeel.plans.warehouse import load_star_schema


def latest_snapshot_per_fund(
    spark: SparkSession, location: str, warehouse: str | None = None
) -> DataFrame:
    """Return each fund's latest paid-in, distributions, NAV and multiples, ordered by fund ID.

    If ``warehouse`` points to a built warehouse, read its materialized fact tables.
    """
    star = load_star_schema(spark, location, warehouse)
    return scorecards.fund_scorecard(
        star.fact_nav, star.fact_cashflows, star.dim_fund
    ).orderBy("fund_id")


def scorecard_by_strategy_vintage(spark: SparkSession, location: str) -> DataFrame:
    """Return pooled DPI, RVPI and TVPI by strategy, by vintage, by both and overall."""
    star = Star.at(spark, location)
    return scorecards.build_pooled_scorecard(
        star.fact_nav, star.fact_cashflows, star.dim_fund
    )


def portfolio_overview_by_quarter(spark: SparkSession, location: str) -> DataFrame:
    """Return each strategy's NAV, unfunded commitment and TVPI at every quarter end."""
    star = Star.at(spark, location)
    return scorecards.build_quarterly_overview(
        star.fact_nav, star.fact_cashflows, star.dim_fund, star.dim_date
    )


def drill_across_facts(spark: SparkSession, location: str) -> DataFrame:
    """Return commitments, cash flows and closing NAV per manager and year."""
    star = Star.at(spark, location)
    return scorecards.summarize_by_manager_year(
        star.fact_commitments,
        star.fact_cashflows,
        star.fact_nav,
        star.dim_fund,
        star.dim_date,
    )


def vintage_peer_ranks(spark: SparkSession, location: str) -> DataFrame:
    """Return each fund's TVPI rank and quartile within its strategy and vintage."""
    star = Star.at(spark, location)
    return peers.compute_peer_ranks(star.fact_nav, star.fact_cashflows, star.dim_fund)


def approx_tvpi_benchmarks(spark: SparkSession, location: str) -> DataFrame:
    """Return approximate TVPI quartiles by strategy and fund age, for benchmarking a fund over time."""
    star = Star.at(spark, location)
    return peers.estimate_tvpi_benchmarks(
        star.fact_nav, star.fact_cashflows, star.dim_fund
    )


def jcurve_milestones(spark: SparkSession, location: str) -> DataFrame:
    """Return each fund's J-curve trough and the date the curve recovered to zero."""
    return trajectories.compute_jcurve_milestones(
        Star.at(spark, location).fact_cashflows
    )


def cohort_jcurves(spark: SparkSession, location: str) -> DataFrame:
    """Return pooled J-curves by fund age, normalized by cohort size so that vintages can be compared."""
    star = Star.at(spark, location)
    return trajectories.compute_cohort_jcurves(star.fact_cashflows, star.dim_fund)


def break_even_timing(spark: SparkSession, location: str) -> DataFrame:
    """Report when each fund's total value first covered its paid-in, and whether it later fell below it."""
    star = Star.at(spark, location)
    return trajectories.compute_break_even_history(star.fact_nav, star.fact_cashflows)


def nav_bridge(spark: SparkSession, location: str) -> DataFrame:
    """Break down each change in a fund's CHF NAV into cash flows, currency effect and investment gain."""
    star = Star.at(spark, location)
    return trajectories.compute_nav_movements(star.fact_nav, star.fact_cashflows)


def gross_to_net_multiples(spark: SparkSession, location: str) -> DataFrame:
    """Return each fund's latest multiple, gross and net of fees and expenses."""
    star = Star.at(spark, location)
    return fees.compute_cost_drag(star.fact_nav, star.fact_cashflows)


def management_fee_check(spark: SparkSession, location: str) -> DataFrame:
    """Reconcile booked management fees against the contractual rates, per fund and year."""
    star = Star.at(spark, location)
    return fees.reconcile_management_fees(star.dim_fund, star.fact_cashflows)


def preferred_return_test(spark: SparkSession, location: str) -> DataFrame:
    """Check whether each fund has met its preferred return hurdle at its latest valuation."""
    star = Star.at(spark, location)
    return waterfall.hurdle_cover(star.dim_fund, star.fact_nav, star.fact_cashflows)


def carried_interest_accrual(spark: SparkSession, location: str) -> DataFrame:
    """Allocate each fund's value between investors and manager at every valuation, using a whole-fund waterfall."""
    star = Star.at(spark, location)
    return waterfall.compute_carried_interest(
        star.dim_fund, star.fact_nav, star.fact_cashflows, star.fact_commitments
    )
