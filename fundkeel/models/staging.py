"""Staging models: one row per raw row, with dates parsed from integer date keys."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame

from fundkeel.functions import date_from_key
from fundkeel.operators.relations import Relation, select_columns
from fundkeel.sources.schemas import RAW_SCHEMAS


def _build_date_projection(
    source_cols: Iterable[str],
    renames: Mapping[str, str] | None,
    keep_keys: bool = True,
) -> list[str]:
    select_exprs = []
    for source_col in source_cols:
        target_col = (renames or {}).get(source_col, source_col)
        if target_col.endswith("date_serial"):
            continue
        if keep_keys or not target_col.endswith("date_key"):
            select_exprs.append(f"{source_col} AS {target_col}")
        if target_col.endswith("date_key"):
            select_exprs.append(
                f"{date_from_key(source_col)} AS {target_col.removesuffix('_key')}"
            )
    return select_exprs


def with_dates(
    raw_df: DataFrame, renames: Mapping[str, str] | None = None
) -> DataFrame:
    """Add a parsed date after each ``*date_key`` column and drop the spreadsheet serial date columns.

    The date key is the source of truth; a serial date can disagree with it. ``renames`` is applied first.
    """
    return raw_df.selectExpr(*_build_date_projection(raw_df.columns, renames))


def stg_funds(funds: Relation) -> Relation:
    """Stage the fund master, converting date keys to dates."""
    return select_columns(
        funds, _build_date_projection(RAW_SCHEMAS["funds"].names, None, keep_keys=False)
    )


def stg_cashflows(cashflows: Relation) -> Relation:
    """Stage the cash flows with payment, notice and due dates and their date keys."""
    renames = {"date_key": "cashflow_date_key", "quarter_label": "quarter"}
    return select_columns(
        cashflows, _build_date_projection(RAW_SCHEMAS["cashflows"].names, renames)
    )


def stg_nav(fund_navs: Relation) -> Relation:
    """Stage the valuations with date key and date, ordering columns as period, native amounts, CHF amounts."""
    select_exprs = [
        "nav_id",
        "fund_id",
        "fund_code",
        "valuation_date_key",
        f"{date_from_key('valuation_date_key')} AS valuation_date",
        "quarter_end",
        "quarter_sequence",
        "nav_amount",
        "unfunded_commitment",
        "currency",
        "fx_rate_to_chf",
        "nav_amount_chf",
        "unfunded_commitment_chf",
        "valuation_status",
    ]
    return select_columns(fund_navs, select_exprs)
