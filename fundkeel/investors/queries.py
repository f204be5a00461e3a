"""Investor reports over a folder of raw tables."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from fundkeel.investors import activity, allocation, fundraising, statements
from fundkeel.investors.stakes import build_stake_history
from fundkeel.models.star import Star
from fundkeel.session import run_concurrently
from fundkeel.sources.files import new_scratch_folder, spooled
from fundkeel.sources.stored import StoredTable

log = logging.getLogger(__name__)


def allocate_to_investors(
    spark: SparkSession, location: str, output: str | None = None
) -> DataFrame:
    """Allocate fund cash flows to investors, reconciled to the cent, and return the written allocations.

    Overwrites the ``allocations`` and ``unallocated_cashflows`` tables in ``output`` (a scratch folder by default).
    """
    star = Star.at(spark, location)
    output = output or new_scratch_folder(spark, "allocation")
    allocations_table, unallocated_table = (
        StoredTable(spark, f"{output}/{name}")
        for name in ("allocations", "unallocated_cashflows")
    )
    with (
        spooled(build_stake_history(star.fact_commitments)) as stakes,
        spooled(allocation.with_total_stakes(star.fact_cashflows, stakes)) as flows,
        spooled(allocation.compute_rounded_allocations(flows, stakes)) as rounded,
    ):
        allocations, unallocated_count = run_concurrently(
            spark,
            [
                lambda: allocations_table.replace(
                    allocation.apply_rounding_residuals(
                        rounded, allocation.compute_rounding_residuals(rounded)
                    )
                ),
                lambda: unallocated_table.replace(
                    allocation.get_unallocated_flows(flows)
                ).count(),
            ],
        )
    log.info(
        "%d flows could not be allocated; they are listed in %s",
        unallocated_count,
        unallocated_table.path,
    )
    return allocations


def unallocated_cashflows(spark: SparkSession, location: str) -> DataFrame:
    """Return fund cash flows that cannot be allocated because they have no date or the fund had no investors yet."""
    star = Star.at(spark, location)
    stakes = build_stake_history(star.fact_commitments)
    return allocation.get_unallocated_flows(
        allocation.with_total_stakes(star.fact_cashflows, stakes)
    )


def investor_performance(spark: SparkSession, location: str) -> DataFrame:
    """Return DPI, RVPI and TVPI per investor, fund and valuation."""
    star = Star.at(spark, location)
    return statements.compute_position_performance(
        star.fact_nav, star.fact_commitments, star.fact_investor_cashflows
    )


def investor_yearly_statement(spark: SparkSession, location: str) -> DataFrame:
    """Return each investor's yearly paid-in capital and distributions in its base currency."""
    star = Star.at(spark, location)
    return statements.build_yearly_statements(
        star.fact_investor_cashflows, star.dim_investor, star.raw["fx_rates"]
    )


def commitment_pacing(spark: SparkSession, location: str) -> DataFrame:
    """Return each investor's yearly commitments, capital calls, distributions and unfunded commitment."""
    star = Star.at(spark, location)
    return statements.compute_commitment_pacing(
        star.fact_commitments, star.fact_investor_cashflows
    )


def investor_lookthrough_exposure(spark: SparkSession, location: str) -> DataFrame:
    """Return each investor's share of its funds' current holdings, by sector and country."""
    star = Star.at(spark, location)
    return statements.compute_lookthrough_exposure(
        star.fact_commitments, star.fact_asset_values, star.listed_assets
    )


def investor_concentration(spark: SparkSession, location: str) -> DataFrame:
    """Return investor concentration metrics for each fund."""
    return fundraising.compute_concentration(Star.at(spark, location).fact_commitments)


def top_investors_by_strategy(
    spark: SparkSession, location: str, count: int = 10
) -> DataFrame:
    """Return the top ``count`` investors per strategy by CHF committed."""
    star = Star.at(spark, location)
    return fundraising.get_largest_investors(
        star.fact_commitments, star.dim_fund, star.dim_investor, count
    )


def fundraising_by_round(spark: SparkSession, location: str) -> DataFrame:
    """Return fundraising metrics per fund and closing round."""
    star = Star.at(spark, location)
    return fundraising.summarize_closings(star.fact_commitments, star.dim_fund)


def approx_call_size_quantiles(spark: SparkSession, location: str) -> DataFrame:
    """Return approximate payment size quantiles by investor type and year, for liquidity planning."""
    star = Star.at(spark, location)
    return activity.compute_payment_size_stats(
        star.fact_investor_cashflows, star.dim_investor
    )


def approx_active_investors(spark: SparkSession, location: str) -> DataFrame:
    """Return the approximate number of investors with cash flows per strategy, both by quarter and cumulatively."""
    star = Star.at(spark, location)
    return activity.active_investors(star.fact_investor_cashflows, star.dim_fund)
