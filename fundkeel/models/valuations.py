"""Valuation deduplication and the two as-of join conventions for matching cash flows to valuations."""

from __future__ import annotations

from pyspark.sql import DataFrame

from fundkeel.functions import CHF_FLOWS
from fundkeel.operators.latest import get_latest_per_key
from fundkeel.operators.running import with_running_totals

# As-of join columns: (valuation, cash flow). Reported multiples compare integer date keys, so a cash flow with the
# invalid key 20190631 still counts from July 2019 on. Time-based metrics compare parsed dates, which excludes it.
DATE_ID_JOIN_KEYS = ("date_id", "date_id")
DATE_JOIN_KEYS = ("valuation_date", "cashflow_date")


def filter_valid_dates(valuations: DataFrame) -> DataFrame:
    """Return the fund or asset valuations whose date key parses to a valid date."""
    return valuations.filter("valuation_date IS NOT NULL")


def get_current_valuations(fact_nav: DataFrame, *columns: str) -> DataFrame:
    """Deduplicate valuations by fund and date, keeping the latest record, which restates earlier ones."""
    return get_latest_per_key(
        filter_valid_dates(fact_nav), ["fund_id", "valuation_date"], ["nav_id"], columns
    )


def get_latest_valuations(fact_nav: DataFrame, *columns: str) -> DataFrame:
    """Return the latest record for each fund's most recent valuation date."""
    return get_latest_per_key(
        filter_valid_dates(fact_nav), ["fund_id"], ["valuation_date", "nav_id"], columns
    )


def get_latest_asset_values(fact_asset_values: DataFrame, *columns: str) -> DataFrame:
    """Return the latest record for each asset's most recent valuation date."""
    return get_latest_per_key(
        filter_valid_dates(fact_asset_values),
        ["asset_id"],
        ["valuation_date", "asset_snapshot_id"],
        columns,
    )


def get_current_positions(fact_nav: DataFrame, fact_cashflows: DataFrame) -> DataFrame:
    """Return current valuations with ``nav_amount_chf`` and cumulative ``paid_in_chf`` and ``distributions_chf``."""
    valuations = get_current_valuations(fact_nav, "date_id", "nav_amount_chf")
    return with_running_totals(
        valuations, fact_cashflows, ["fund_id"], DATE_ID_JOIN_KEYS, CHF_FLOWS
    )


def get_latest_positions(fact_nav: DataFrame, fact_cashflows: DataFrame) -> DataFrame:
    """Return positions as in ``get_current_positions``, for each fund's latest valuation only."""
    valuations = get_latest_valuations(fact_nav, "date_id", "nav_amount_chf")
    return with_running_totals(
        valuations, fact_cashflows, ["fund_id"], DATE_ID_JOIN_KEYS, CHF_FLOWS
    )
