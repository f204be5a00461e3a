from __future__ import annotations

from decimal import Decimal

import pytest

from fundkeel.treasury.queries import (
    fx_convert_cashflows,
    performance_in_other_currency,
)
from tests.books import flow, nav, write_raw_tables


def quote(date_key: int, rate: str, **overrides) -> dict:
    return {"date_key": date_key, "from_currency": "eur ", "fx_rate": rate} | overrides


def test_uses_latest_valid_rate_as_of_cashflow_date(spark, tmp_path):
    expected_rates = {
        20191231: None,
        20200101: "1.2",
        20200615: "1.2",
        20210101: "0.9",
        99991231: "0.9",
        20200230: None,
    }
    raw_path = write_raw_tables(
        tmp_path,
        fx_rates=[
            quote(20200101, "1.1"),
            quote(20200101, "1.2"),
            quote(20200101, "0"),
            quote(20200231, "7"),
            quote(20200301, "8", to_currency="USD"),
            quote(20210101, "0.9"),
        ],
        cashflows=[flow(date_key, 10, currency="EUR") for date_key in expected_rates],
    )
    actual_rates = [
        row.reference_rate
        for row in fx_convert_cashflows(spark, raw_path)
        .orderBy("cashflow_id")
        .collect()
    ]
    assert actual_rates == [rate and Decimal(rate) for rate in expected_rates.values()]


def test_converts_cashflows_and_navs_at_rates_for_their_dates(spark, tmp_path):
    raw_path = write_raw_tables(
        tmp_path,
        fx_rates=[quote(20200101, "2"), quote(20201231, "1")],
        cashflows=[flow(20200101, -100)],
        fund_navs=[nav(20201231, 100)],
    )
    eur_row, chf_row = (
        performance_in_other_currency(spark, raw_path, currency).first()
        for currency in ("EUR", "chf")
    )
    assert (
        eur_row.paid_in_eur,
        eur_row.nav_eur,
        eur_row.tvpi_eur,
        chf_row.tvpi_chf,
    ) == (50, 100, 2, 1)
    with pytest.raises(ValueError, match="three letters"):
        performance_in_other_currency(spark, raw_path, "US dollar")
