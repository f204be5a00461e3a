"""Query entry points that build each model from a directory of raw tables.

Materialized models are written to ``warehouse`` and read back. A temporary directory is used if none is given.
Previews read from a built ``warehouse`` if one is given, and are otherwise computed from the raw tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fundkeel.models import calendar, intermediate, mart, previews
from fundkeel.models.star import Star
from fundkeel.plans.warehouse import MART, Warehouse, load_star_schema


def _build_model(
    model_name: str, spark: SparkSession, location: str, warehouse: str | None
) -> DataFrame:
    return Warehouse.over(spark, location, warehouse).write([model_name])[model_name]


def stg_funds(spark: SparkSession, location: str) -> DataFrame:
    """Return the fund master with integer date keys converted to dates."""
    return Star.at(spark, location).stg_funds


def stg_cashflows(spark: SparkSession, location: str) -> DataFrame:
    """Return the staged cash flows with payment, notice and due dates and their date keys."""
    return Star.at(spark, location).stg_cashflows


def stg_nav(spark: SparkSession, location: str) -> DataFrame:
    """Return the staged fund valuations with the valuation date and its date key."""
    return Star.at(spark, location).stg_nav


def dim_fund(
    spark: SparkSession, location: str, warehouse: str | None = None
) -> DataFrame:
    """Stage the fund master and write the fund dimension."""
    return _build_model("dim_fund", spark, location, warehouse)


def dim_date(
    spark: SparkSession, location: str, warehouse: str | None = None
) -> DataFrame:
    """Write the date dimension."""
    return _build_model("dim_date", spark, location, warehouse)


def dim_investor(
    spark: SparkSession, location: str, warehouse: str | None = None
) -> DataFrame:
    """Write the investor dimension."""
    return _build_model("dim_investor", spark, location, warehouse)


def dim_asset(
    spark: SparkSession, location: str, warehouse: str | None = None
) -> DataFrame:
    """Write the asset dimension, including a row for every asset referenced by the fact tables."""
    return _build_model("dim_asset", spark, location, warehouse)


def fact_cashflows(
    spark: SparkSession, location: str, warehouse: str | None = None
) -> DataFrame:
    """Stage the cash flows and write the transaction fact table."""
    return _build_model("fact_cashflows", spark, location, warehouse)


def fact_nav(
    spark: SparkSession, location: str, warehouse: str | None = None
) -> DataFrame:
    """Stage the valuations and write the NAV snapshot fact table."""
    return _build_model("fact_nav", spark, location, warehouse)


def fact_commitments(
    spark: SparkSession, location: str, warehouse: str | None = None
) -> DataFrame:
    """Write the commitments fact table, which links investors to funds."""
    return _build_model("fact_commitments", spark, location, warehouse)


def fact_investor_cashflows(
    spark: SparkSession, location: str, warehouse: str | None = None
) -> DataFrame:
    """Write the fact table of booked investor allocations, which links cash flows to the investor dimension."""
    return _build_model("fact_investor_cashflows", spark, location, warehouse)


def int_fund_cashflows(spark: SparkSession, location: str) -> DataFrame:
    """Return the cash flows enriched with fund name and vintage."""
    star = Star.at(spark, location)
    return intermediate.int_fund_cashflows(star.stg_cashflows, star.stg_funds)


def int_fund_cashflows_cumulative(spark: SparkSession, location: str) -> DataFrame:
    """Return each fund's J-curve: daily net cash flow and its running total."""
    star = Star.at(spark, location)
    return intermediate.int_fund_cashflows_cumulative(
        star.stg_cashflows, star.stg_funds
    )


def int_fund_performance_snapshots(spark: SparkSession, location: str) -> DataFrame:
    """Return paid-in capital, distributions and net cash flow as of each valuation, in native currency and CHF."""
    star = Star.at(spark, location)
    return intermediate.int_fund_performance_snapshots(
        star.stg_nav, star.stg_cashflows, star.stg_funds
    )


def int_fund_irr_inputs(spark: SparkSession, location: str) -> DataFrame:
    """Return the IRR inputs for each valuation: the fund's cash flows to date and the NAV as a terminal inflow."""
    star = Star.at(spark, location)
    return intermediate.int_fund_irr_inputs(
        star.stg_nav, star.stg_cashflows, star.stg_funds
    )


def mart_fund_quarterly_performance(
    spark: SparkSession, location: str, warehouse: str | None = None, prefix: str = ""
) -> DataFrame:
    """Write the reporting mart's four upstream star schema tables and publish the mart as a view over them."""
    return Warehouse.over(spark, location, warehouse).build([MART], prefix)[MART]


def mart_fund_performance_legacy(spark: SparkSession, location: str) -> DataFrame:
    """Return the legacy mart, which reads the intermediate layer instead of the star schema."""
    return mart.mart_fund_performance_legacy(
        int_fund_performance_snapshots(spark, location)
    )


def calendar_extension(spark: SparkSession, location: str) -> DataFrame:
    """Return the days to add to the date dimension so that it covers every fact date and the year ahead."""
    star = Star.at(spark, location)
    return calendar.find_missing_days(
        star.dim_date, star.fact_cashflows, star.fact_nav, star.fact_commitments
    )


def jcurve_preview(
    spark: SparkSession, location: str, rows: int = 1_000, warehouse: str | None = None
) -> DataFrame:
    """Return the first J-curve rows, ordered by fund and date."""
    star = load_star_schema(spark, location, warehouse)
    jcurves = intermediate.int_fund_cashflows_cumulative(
        star.fact_cashflows, star.dim_fund
    )
    return previews.preview_jcurves(jcurves, rows)


def total_value_preview(
    spark: SparkSession, location: str, rows: int = 50, warehouse: str | None = None
) -> DataFrame:
    """Return the first rows of the performance mart, including total value for checking TVPI."""
    star = load_star_schema(spark, location, warehouse)
    return previews.preview_performance(
        star.fact_nav, star.fact_cashflows, star.dim_fund, rows
    )


def performance_preview_full_precision(
    spark: SparkSession, location: str, rows: int = 1_000, warehouse: str | None = None
) -> DataFrame:
    """Return the first rows of the performance mart without rounding."""
    return total_value_preview(spark, location, rows, warehouse).drop("total_value_chf")


def performance_preview(
    spark: SparkSession, location: str, rows: int = 1_000, warehouse: str | None = None
) -> DataFrame:
    """Return the first rows of the performance mart, rounded to two decimal places."""
    return previews.round_for_display(
        performance_preview_full_precision(spark, location, rows, warehouse)
    )


def irr_inputs_one_fund(
    spark: SparkSession,
    location: str,
    fund_id: int = 1,
    rows: int = 10_000,
    warehouse: str | None = None,
) -> DataFrame:
    """Return the first IRR input rows of a single fund for inspection."""
    star = load_star_schema(spark, location, warehouse)
    return previews.preview_irr_inputs(
        star.fact_nav, star.fact_cashflows, star.dim_fund, fund_id, rows
    )
