"""Declared schemas of the fund administrators' exports: column order, types and nullability."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql.types import (
    DataType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

ID = DATE_KEY = COUNT = LongType()
INT = DATE_SERIAL = IntegerType()
TEXT = StringType()
MONEY = DecimalType(19, 2)
FX = MULTIPLE = DecimalType(18, 6)
SHARE = DecimalType(18, 10)
RATE = DecimalType(10, 6)


class Nullable(NamedTuple):
    """Marks a column as nullable. Columns are non-nullable by default."""

    data_type: DataType


def _table(**columns: DataType | Nullable) -> StructType:
    return StructType(
        [
            (
                StructField(name, spec.data_type, True)
                if isinstance(spec, Nullable)
                else StructField(name, spec, False)
            )
            for name, spec in columns.items()
        ]
    )


def _optional_text_columns(*names: str) -> dict[str, Nullable]:
    """Define a nullable string column for each name."""
    return dict.fromkeys(names, Nullable(TEXT))


def _date_columns(name: str) -> dict[str, DataType]:
    """Define the two columns of a date: a spreadsheet serial number, followed by the authoritative date key."""
    return {f"{name}_serial": DATE_SERIAL, f"{name}_key": DATE_KEY}


_FUND_COLUMNS = {"fund_id": ID, "fund_code": TEXT}
_INVESTOR_COLUMNS = {"investor_id": ID, "investor_code": TEXT}
_PAYMENT_COLUMNS = {
    "cashflow_type": TEXT,
    "cashflow_category": TEXT,
    "amount": MONEY,
    "currency": TEXT,
    "fx_rate_to_chf": FX,
    "amount_chf": MONEY,
}

# The ten raw tables. The first column of each is its primary key.
RAW_SCHEMAS: dict[str, StructType] = {
    "funds": _table(
        **_FUND_COLUMNS,
        fund_name=TEXT,
        vintage_year=INT,
        strategy=TEXT,
        **_optional_text_columns("sub_strategy", "geography", "sector_focus"),
        base_currency=TEXT,
        reporting_currency=TEXT,
        fund_size=MONEY,
        fund_size_fx_date_key=DATE_KEY,
        fund_size_fx_rate_to_chf=FX,
        fund_size_chf_final_close=MONEY,
        **_date_columns("first_close_date"),
        **_date_columns("final_close_date"),
        investment_period_years=INT,
        fund_life_years=INT,
        mgmt_fee_rate_ip=RATE,
        mgmt_fee_rate_post_ip=RATE,
        carry_rate=RATE,
        preferred_return_rate=RATE,
        **_optional_text_columns(
            "commitment_style", "manager", "domicile", "status", "esg_article"
        ),
    ),
    "investors": _table(
        **_INVESTOR_COLUMNS,
        investor_name=TEXT,
        **_optional_text_columns(
            "investor_type", "investor_channel", "investor_region", "country"
        ),
        **_optional_text_columns("base_currency", "commitment_bucket"),
        relationship_start_year=Nullable(INT),
        **_optional_text_columns(
            "onboarding_office", "esg_preference", "tax_status", "investor_status"
        ),
    ),
    "commitments": _table(
        commitment_id=ID,
        commitment_ref=TEXT,
        **_FUND_COLUMNS,
        **_INVESTOR_COLUMNS,
        **_date_columns("commitment_date"),
        commitment_amount=MONEY,
        commitment_currency=TEXT,
        fx_rate_to_chf=FX,
        commitment_amount_chf=MONEY,
        commitment_pct_of_fund=SHARE,
        **_optional_text_columns("closing_round", "commitment_status"),
        **_optional_text_columns(
            "side_letter_flag", "most_favored_nation_flag", "co_investment_rights_flag"
        ),
        **_optional_text_columns("fee_terms_bucket", "record_source"),
    ),
    "cashflows": _table(
        cashflow_id=ID,
        cashflow_ref=TEXT,
        **_FUND_COLUMNS,
        asset_id=Nullable(ID),
        asset_code=Nullable(TEXT),
        **_date_columns("date"),
        **_date_columns("notice_date"),
        **_date_columns("due_date"),
        **_PAYMENT_COLUMNS,
        **_optional_text_columns("quarter_label", "status", "batch_id"),
    ),
    "fund_navs": _table(
        nav_id=ID,
        **_FUND_COLUMNS,
        **_date_columns("valuation_date"),
        quarter_end=Nullable(TEXT),
        nav_amount=MONEY,
        currency=TEXT,
        fx_rate_to_chf=FX,
        nav_amount_chf=MONEY,
        unfunded_commitment=MONEY,
        unfunded_commitment_chf=MONEY,
        valuation_status=Nullable(TEXT),
        quarter_sequence=Nullable(INT),
    ),
    "date_dim": _table(
        date_key=DATE_KEY,
        date_serial=DATE_SERIAL,
        day_number=INT,
        day_name=TEXT,
        day_of_week_iso=INT,
        week_of_year=INT,
        month_number=INT,
        month_name=TEXT,
        month_short=TEXT,
        quarter_label=TEXT,
        quarter_number=INT,
        calendar_year=INT,
        year_quarter=TEXT,
        year_month=TEXT,
        **{
            f"{period}_{boundary}_flag": TEXT
            for period in ("month", "quarter", "year")
            for boundary in ("start", "end")
        },
        is_weekend_flag=TEXT,
    ),
    "asset_master": _table(
        asset_id=ID,
        asset_code=TEXT,
        **_FUND_COLUMNS,
        asset_name=TEXT,
        **_optional_text_columns(
            "asset_type",
            "investment_type",
            "sector",
            "sub_sector",
            "asset_region",
            "country",
        ),
        currency=TEXT,
        **_date_columns("entry_date"),
        entry_fx_rate_to_chf=FX,
        entry_cost=MONEY,
        entry_cost_chf=MONEY,
        reserved_follow_on=Nullable(MONEY),
        exit_date_serial=Nullable(DATE_SERIAL),
        exit_date_key=Nullable(DATE_KEY),
        realization_status=Nullable(TEXT),
        gross_moic_target=Nullable(MULTIPLE),
        **_optional_text_columns("esg_theme", "sponsor_type"),
    ),
    "asset_snapshots": _table(
        asset_snapshot_id=ID,
        asset_id=ID,
        asset_code=TEXT,
        **_FUND_COLUMNS,
        **_date_columns("valuation_date"),
        **_optional_text_columns("quarter_end", "asset_status"),
        cumulative_invested=MONEY,
        cumulative_invested_chf=MONEY,
        cumulative_proceeds=MONEY,
        cumulative_proceeds_chf=MONEY,
        fair_value=MONEY,
        fair_value_chf=MONEY,
        currency=TEXT,
        fx_rate_to_chf=FX,
    ),
    "fx_rates": _table(
        fx_rate_id=ID,
        date_key=DATE_KEY,
        date_serial=DATE_SERIAL,
        from_currency=TEXT,
        to_currency=TEXT,
        fx_rate_type=Nullable(TEXT),
        fx_rate=FX,
        inverse_rate=DecimalType(18, 10),
        month_end_flag=TEXT,
        quarter_end_flag=TEXT,
        source_note=Nullable(TEXT),
    ),
    "investor_cashflows": _table(
        investor_cashflow_id=ID,
        investor_cashflow_ref=TEXT,
        cashflow_id=ID,
        cashflow_ref=TEXT,
        **_FUND_COLUMNS,
        **_INVESTOR_COLUMNS,
        **_date_columns("date"),
        **_PAYMENT_COLUMNS,
        commitment_share_pct=SHARE,
        **_optional_text_columns("status", "allocation_method"),
    ),
}

# CSV deliveries awaiting ingestion: the file manifest and the raw lines.
DELIVERY_SCHEMAS: dict[str, StructType] = {
    "extract_files": _table(
        file_id=ID,
        source_table=TEXT,
        file_name=TEXT,
        delivered_at=TimestampNTZType(),
        expected_rows=Nullable(COUNT),
    ),
    "extract_lines": _table(file_id=ID, line_no=COUNT, line_text=TEXT),
}

SCHEMAS = RAW_SCHEMAS | DELIVERY_SCHEMAS

# Some managers append their reported gross MOIC as the last column of the asset snapshots. Loads preserve it.
WIDEST_SCHEMAS = SCHEMAS | {
    "asset_snapshots": StructType(
        [*RAW_SCHEMAS["asset_snapshots"], *_table(gross_moic=Nullable(MULTIPLE))]
    )
}

# The raw tables that administrators send as CSV deliveries.
DELIVERED_TABLES = ("funds", "investors", "commitments", "cashflows", "fund_navs")
