"""Fact tables. Each keeps every source row, with its date key as ``date_id`` even if it is not a valid date."""

from __future__ import annotations

from pyspark.sql import DataFrame

from fundkeel.functions import distributed, paid_in
from fundkeel.models.staging import with_dates

# Native and CHF amounts are split by sign independently, since a booking error can give them different signs.
FLOW_DIRECTION_COLUMNS = [
    f"{amount_fn(f'amount{suffix}')} AS {name}_amount{suffix}"
    for suffix in ("", "_chf")
    for name, amount_fn in (("paid_in", paid_in), ("distribution", distributed))
]


def fact_cashflows(stg_cashflows: DataFrame) -> DataFrame:
    """One row per fund cash flow, with three role-playing dates and the amount split into paid-in and distribution."""
    date_roles = [
        "cashflow_date_key AS date_id",
        "notice_date_key AS notice_date_id",
        "due_date_key AS due_date_id",
    ]
    return stg_cashflows.selectExpr(
        "cashflow_id",
        "cashflow_ref",
        "fund_id",
        *date_roles,
        "asset_id",
        "asset_code",
        "cashflow_date",
        "notice_date",
        "due_date",
        "cashflow_type",
        "cashflow_category",
        "amount",
        "currency",
        "fx_rate_to_chf",
        "amount_chf",
        *FLOW_DIRECTION_COLUMNS,
        "amount AS signed_amount",
        "amount_chf AS signed_amount_chf",
        "quarter",
        "status",
        "batch_id",
    )


def fact_nav(stg_nav: DataFrame) -> DataFrame:
    """One row per reported fund valuation, including restatements. Semi-additive: sum across funds, never over time."""
    return stg_nav.drop("fund_code").withColumnRenamed("valuation_date_key", "date_id")


def fact_commitments(commitments: DataFrame) -> DataFrame:
    """One row per capital commitment; top-ups and reductions are separate rows."""
    staged = with_dates(commitments).drop("fund_code", "investor_code")
    return staged.withColumnRenamed("commitment_date_key", "date_id")


def fact_investor_cashflows(investor_cashflows: DataFrame) -> DataFrame:
    """One row per investor allocation of a fund cash flow, as booked by the administrator."""
    staged = with_dates(investor_cashflows, {"date_key": "cashflow_date_key"}).drop(
        "fund_code", "investor_code"
    )
    return staged.withColumnRenamed("cashflow_date_key", "date_id").selectExpr(
        "*", *FLOW_DIRECTION_COLUMNS
    )


def fact_asset_values(asset_snapshots: DataFrame) -> DataFrame:
    """One row per reported asset valuation, including restatements."""
    return (
        with_dates(asset_snapshots)
        .drop("fund_code")
        .withColumnRenamed("valuation_date_key", "date_id")
    )
