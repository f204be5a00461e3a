"""Conformed dimensions shared by all fact tables."""

from __future__ import annotations

from pyspark.sql import DataFrame

from fundkeel.functions import named
from fundkeel.models.staging import with_dates

# Asset master columns included in the asset dimension.
ASSET_COLUMNS = """
    asset_id asset_code fund_id asset_name asset_type investment_type sector sub_sector asset_region country currency
    entry_date exit_date entry_cost entry_cost_chf realization_status gross_moic_target esg_theme sponsor_type
""".split()


def dim_fund(stg_funds: DataFrame) -> DataFrame:
    """One row per fund: descriptive attributes, size, closing dates and fee terms."""
    return stg_funds.withColumnRenamed("status", "fund_status")


def dim_date(date_dim: DataFrame) -> DataFrame:
    """One row per calendar day. Source attributes pass through unchanged, and flags remain strings."""
    return with_dates(date_dim).withColumnsRenamed(
        {"date_key": "date_id", "date": "full_date"}
    )


def dim_investor(investors: DataFrame) -> DataFrame:
    """One row per investor in the master data, with or without commitments."""
    return investors.withColumnRenamed("investor_region", "region")


def listed_assets(asset_master: DataFrame) -> DataFrame:
    """One row per asset in the master data, with its entry and exit dates."""
    return with_dates(asset_master).selectExpr(*ASSET_COLUMNS)


def dim_asset(
    assets: DataFrame, cashflows: DataFrame, fact_asset_values: DataFrame
) -> DataFrame:
    """One row per asset in the master data, plus an inferred member for each asset found only in the facts.

    This ensures that joining either fact table on a non-null ``asset_id`` neither drops nor duplicates rows.
    """
    ref_columns = ["asset_id", "asset_code", "fund_id"]
    asset_refs = cashflows.select(ref_columns).union(
        fact_asset_values.select(ref_columns)
    )
    inferred = (
        asset_refs.filter("asset_id IS NOT NULL")
        .distinct()
        .join(assets, "asset_id", "left_anti")
        .groupBy("asset_id")
        .agg(
            *named(
                asset_code="min(asset_code)", fund_id="min(fund_id)", is_inferred="true"
            )
        )
    )
    return assets.selectExpr("*", "false AS is_inferred").unionByName(
        inferred, allowMissingColumns=True
    )
