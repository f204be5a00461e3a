"""Query entry points that run data quality checks and reconciliations on a directory of raw tables.

Model checks read the persisted fact tables of a built ``warehouse`` when one is provided.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from fundkeel.display import show
from fundkeel.models import intermediate
from fundkeel.models.mart import valuation_performance
from fundkeel.models.star import Star
from fundkeel.plans.warehouse import load_star_schema
from fundkeel.quality import (
    fund_checks,
    ledger,
    lookup_checks,
    model_checks,
    raw_checks,
    reconciliation,
)
from fundkeel.session import run_concurrently
from fundkeel.sources.files import qualify_path, new_scratch_folder
from fundkeel.sources.raw import RawTables
from fundkeel.sources.schemas import RAW_SCHEMAS


def raw_row_counts(
    spark: SparkSession, location: str, expected: Mapping[str, int] | None = None
) -> DataFrame:
    """Count the rows in the ten raw tables, raising an error that lists any missing tables.

    Pass ``expected`` to compare against the counts reported by the data provider. Also displays ten sample rows
    each from the fund master and the two cash flow tables.
    """
    raw = RawTables(spark, location)
    raw.require(RAW_SCHEMAS)
    run_concurrently(
        spark,
        [
            partial(show, f"Some rows of {table}", raw[table])
            for table in raw_checks.SAMPLED_TABLES
        ],
    )
    return raw_checks.count_rows(raw, expected)


def raw_control_totals(spark: SparkSession, location: str) -> DataFrame:
    """Compute row, null, character and amount totals per raw table, to compare across a migration or reload."""
    return raw_checks.compute_control_totals(RawTables(spark, location))


def check_nulls(spark: SparkSession, location: str) -> DataFrame:
    """Count nulls in each raw column and check the not-null constraints."""
    return raw_checks.count_nulls(RawTables(spark, location))


def check_keys(spark: SparkSession, location: str) -> DataFrame:
    """Count duplicate primary keys and grain keys in each raw table."""
    return raw_checks.check_key_uniqueness(RawTables(spark, location))


def check_references(spark: SparkSession, location: str) -> DataFrame:
    """Find foreign keys that reference missing funds, investors, assets, cash flows or dates."""
    return raw_checks.find_orphaned_foreign_keys(RawTables(spark, location))


def check_date_keys(spark: SparkSession, location: str) -> DataFrame:
    """Count invalid date keys and date serial mismatches in each date column."""
    return raw_checks.profile_date_keys(RawTables(spark, location))


def check_fx_amounts(spark: SparkSession, location: str) -> DataFrame:
    """Find booked CHF amounts that differ from native amount times FX rate by more than CHF 0.50."""
    return raw_checks.find_fx_conversion_errors(RawTables(spark, location))


def check_fx_rates(spark: SparkSession, location: str) -> DataFrame:
    """Report FX rate gaps, corrections, unusable rows and the largest rate change per currency and year."""
    return lookup_checks.check_rate_coverage(RawTables(spark, location)["fx_rates"])


def check_calendar(spark: SparkSession, location: str) -> DataFrame:
    """For each source calendar attribute, count the days on which it is inconsistent with the date."""
    return lookup_checks.count_calendar_errors(Star.at(spark, location).dim_date)


def check_cashflow_bookings(spark: SparkSession, location: str) -> DataFrame:
    """Find cash flows whose sign, currency or date conflicts with their type or fund, distorting the multiples."""
    star = Star.at(spark, location)
    return fund_checks.find_suspicious_cashflows(star.fact_cashflows, star.dim_fund)


def check_commitments(spark: SparkSession, location: str) -> DataFrame:
    """Check that each fund's commitments sum to the fund size and that their declared shares are correct."""
    star = Star.at(spark, location)
    return fund_checks.check_commitment_totals(star.dim_fund, star.fact_commitments)


def check_nav_sequence(spark: SparkSession, location: str) -> DataFrame:
    """Report missing, duplicate and misnumbered quarterly valuations per fund."""
    return fund_checks.check_valuation_sequence(Star.at(spark, location).fact_nav)


def check_jcurve(
    spark: SparkSession, location: str, warehouse: str | None = None
) -> DataFrame:
    """Build the J-curves and validate each against the raw cash flows."""
    star = load_star_schema(spark, location, warehouse)
    return model_checks.build_jcurve_report(
        intermediate.jcurves(star.fact_cashflows), star.stg_cashflows
    )


def check_irr_inputs(
    spark: SparkSession, location: str, warehouse: str | None = None
) -> DataFrame:
    """Report whether each valuation's IRR series is well formed and has the sign change an IRR requires."""
    star = load_star_schema(spark, location, warehouse)
    return model_checks.profile_irr_series(star.fact_nav, star.fact_cashflows)


def check_built_irr_inputs(
    spark: SparkSession, location: str, warehouse: str | None = None
) -> DataFrame:
    """Compute the ``check_irr_inputs`` report from the expanded rows that a BI tool receives."""
    star = load_star_schema(spark, location, warehouse)
    irr_inputs = intermediate.int_fund_irr_inputs(
        star.fact_nav, star.fact_cashflows, star.dim_fund
    )
    return model_checks.profile_built_irr_series(irr_inputs)


def check_tvpi_identity(
    spark: SparkSession, location: str, warehouse: str | None = None
) -> DataFrame:
    """Check TVPI = DPI + RVPI in the mart for each fund. See ``tvpi_identity_violations`` for the failing rows."""
    star = load_star_schema(spark, location, warehouse)
    return model_checks.build_identity_report(
        valuation_performance(star.fact_nav, star.fact_cashflows)
    )


def tvpi_identity_violations(
    spark: SparkSession, location: str, warehouse: str | None = None
) -> DataFrame:
    """Return the valuations that ``check_tvpi_identity`` counts as violations, with the size of each deviation."""
    star = load_star_schema(spark, location, warehouse)
    return model_checks.find_identity_violations(
        valuation_performance(star.fact_nav, star.fact_cashflows)
    )


def mart_legacy_differences(spark: SparkSession, location: str) -> DataFrame:
    """Return the valuations whose metrics would change when migrating from the legacy mart to the current one."""
    star = Star.at(spark, location)
    return model_checks.find_mart_differences(star.fact_nav, star.fact_cashflows)


def reconcile_allocations(spark: SparkSession, location: str) -> DataFrame:
    """Reconcile each fund cash flow with the sum of its investor allocations."""
    star = Star.at(spark, location)
    return reconciliation.compare_flows_to_allocations(
        star.fact_cashflows, star.fact_investor_cashflows
    )


def reconcile_investor_shares(spark: SparkSession, location: str) -> DataFrame:
    """Reconcile each investor's share of a fund's capital calls and distributions with its commitment share."""
    star = Star.at(spark, location)
    return reconciliation.compare_allocations_to_shares(
        star.fact_commitments, star.fact_investor_cashflows
    )


def reconcile_nav_to_assets(spark: SparkSession, location: str) -> DataFrame:
    """Reconcile each fund's NAV with the total fair value of its assets on the same date."""
    star = Star.at(spark, location)
    return reconciliation.compare_nav_to_assets(star.fact_nav, star.fact_asset_values)


def reconcile_unfunded(spark: SparkSession, location: str) -> DataFrame:
    """Reconcile the reported unfunded commitment with commitments minus paid-in capital."""
    star = Star.at(spark, location)
    return reconciliation.compare_unfunded_to_ledger(
        star.fact_nav, star.fact_commitments, star.fact_cashflows
    )


def reconcile_asset_flows(spark: SparkSession, location: str) -> DataFrame:
    """Find asset valuations whose cumulative invested amount or proceeds do not match the booked cash flows."""
    star = Star.at(spark, location)
    return reconciliation.compare_asset_totals_to_ledger(
        star.fact_asset_values, star.fact_cashflows
    )


def clean_cashflow_ledger(
    spark: SparkSession, location: str, output: str | None = None
) -> DataFrame:
    """Write a ledger free of duplicates, reversed bookings and mistyped dates, and return each cash flow's outcome."""
    star = Star.at(spark, location)
    output = output or new_scratch_folder(spark, "ledger")
    if qualify_path(spark, output) == qualify_path(spark, location):
        raise ValueError(
            "The cleaned ledger would hide the raw cash flows; write it to a folder of its own"
        )
    return ledger.write_clean_ledger(
        star.raw["cashflows"], star.dim_date, output
    ).select(
        "cashflow_id",
        "fund_id",
        "source_rows",
        "cashflow_date",
        "date_repaired",
        "amount",
        "amount_chf",
        "paired_cashflow_id",
        "outcome",
    )
