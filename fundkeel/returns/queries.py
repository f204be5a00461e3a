"""Query entry points that compute rates of return from a directory of raw tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from fundkeel.models.star import Star
from fundkeel.returns import index, rates


def xirr_by_snapshot(spark: SparkSession, location: str) -> DataFrame:
    """Compute each fund's since-inception IRR at every valuation."""
    star = Star.at(spark, location)
    return rates.compute_fund_irr(star.fact_nav, star.fact_cashflows)


def xirr_pooled(spark: SparkSession, location: str) -> DataFrame:
    """Compute the pooled IRR by strategy and vintage, by strategy, and for the whole portfolio."""
    star = Star.at(spark, location)
    return rates.compute_pooled_irr(star.fact_nav, star.fact_cashflows, star.dim_fund)


def xirr_by_investor(spark: SparkSession, location: str) -> DataFrame:
    """Compute each investor's IRR across its funds."""
    star = Star.at(spark, location)
    return rates.compute_investor_irr(
        star.fact_nav, star.fact_commitments, star.fact_investor_cashflows
    )


def xirr_by_asset(spark: SparkSession, location: str) -> DataFrame:
    """Compute the gross IRR of each deal."""
    star = Star.at(spark, location)
    return rates.compute_asset_irr(star.fact_asset_values, star.fact_cashflows)


def xirr_by_horizon(
    spark: SparkSession, location: str, horizons: Sequence[int] = (1, 3, 5)
) -> DataFrame:
    """Compute each fund's trailing IRR over the given ``horizons`` (one, three and five years by default)."""
    star = Star.at(spark, location)
    return rates.compute_horizon_irr(star.fact_nav, star.fact_cashflows, horizons)


def strategy_return_index(spark: SparkSession, location: str) -> DataFrame:
    """Chain-link quarterly time-weighted CHF returns into an index per strategy and for the whole portfolio."""
    star = Star.at(spark, location)
    return index.compute_return_index(star.dim_fund, star.fact_nav, star.fact_cashflows)
