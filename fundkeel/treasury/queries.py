"""Cash and currency reports over a folder of raw tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fundkeel.models.star import Star
from fundkeel.treasury import currency as translation
from fundkeel.treasury import settlement


def cashflows_by_date_role(spark: SparkSession, location: str) -> DataFrame:
    """Return monthly cash flows per strategy by payment date, notice date and due date."""
    star = Star.at(spark, location)
    return settlement.aggregate_flows_by_date_role(
        star.fact_cashflows, star.dim_date, star.dim_fund
    )


def settlement_timeliness(spark: SparkSession, location: str) -> DataFrame:
    """Return notice period and late payment statistics per fund and cash flow type."""
    return settlement.compute_timeliness(Star.at(spark, location).fact_cashflows)


def open_calls_by_day(spark: SparkSession, location: str) -> DataFrame:
    """Return called but unpaid capital per day and currency."""
    star = Star.at(spark, location)
    return settlement.open_calls(star.fact_cashflows, star.dim_date)


def fx_convert_cashflows(spark: SparkSession, location: str) -> DataFrame:
    """Convert each cash flow to CHF at the market rate on its payment date and compare it with the booked amount."""
    star = Star.at(spark, location)
    return translation.revalue_flows_at_market_rates(
        star.fact_cashflows, star.raw["fx_rates"]
    )


def currency_exposure(spark: SparkSession, location: str) -> DataFrame:
    """Return the portfolio's NAV and unfunded commitments per currency, as booked and at the latest rate."""
    star = Star.at(spark, location)
    return translation.compute_currency_exposure(star.fact_nav, star.raw["fx_rates"])


def performance_in_other_currency(
    spark: SparkSession, location: str, currency: str = "USD"
) -> DataFrame:
    """Restate fund performance in the given reporting currency."""
    star = Star.at(spark, location)
    return translation.restate_performance(
        star.fact_nav, star.fact_cashflows, star.raw["fx_rates"], currency
    )
