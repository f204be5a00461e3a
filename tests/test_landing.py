"""Test loading deliveries into the landing zone. The invalid lines are intentional."""

from __future__ import annotations

from decimal import Decimal

import pytest

from fundkeel.landing import queries
from fundkeel.landing.zone import LandingZone
from fundkeel.sources.raw import RawTables
from tests.books import format_csv_line, make_delivery, write_raw_tables


def make_cashflow_line(cashflow_id: int = 1, **raw_fields: str) -> str:
    return format_csv_line("cashflows", {"cashflow_id": cashflow_id}, **raw_fields)


def test_rejected_lines_report_first_reason_and_leftmost_column(spark, tmp_path):
    expected_rejects = {
        "": ("MALFORMED", None),
        make_cashflow_line() + ",": ("MALFORMED", None),
        make_cashflow_line(status='"open'): ("MALFORMED", None),
        make_cashflow_line(status='say "no"'): ("MALFORMED", None),
        make_cashflow_line(batch_id='"closed" '): ("MALFORMED", None),
        make_cashflow_line(fund_id="n/a", currency='""', amount_chf=""): (
            "MISSING_VALUE",
            "currency",
        ),
        make_cashflow_line(asset_id=" 1", amount="1e3"): ("BAD_NUMBER", "asset_id"),
        make_cashflow_line(amount="12'500.00"): ("BAD_NUMBER", "amount"),
        make_cashflow_line(amount="0.001"): ("BAD_NUMBER", "amount"),
        make_cashflow_line(amount="1" + "0" * 17): ("BAD_NUMBER", "amount"),
        make_cashflow_line(date_serial="2147483648"): ("BAD_NUMBER", "date_serial"),
        make_cashflow_line(date_key="1.0"): ("BAD_NUMBER", "date_key"),
    }
    raw_path = write_raw_tables(
        tmp_path,
        **make_delivery(
            1, "a.csv", "cashflows", make_cashflow_line(), *expected_rejects
        ),
    )
    rejects = queries.extract_rejects(spark, raw_path).collect()
    assert {
        row.line_text: (row.reason, row.column_name) for row in rejects
    } == expected_rejects


def test_valid_lines_are_unquoted_and_otherwise_unchanged(spark, tmp_path):
    long_text = ' a\\,"' * 50_000
    line = format_csv_line(
        "cashflows",
        {"cashflow_ref": long_text},
        fund_id='"-007"',
        amount="1.500",
        status='""',
        batch_id=" B\\ ",
    )
    raw_path = write_raw_tables(
        tmp_path, **make_delivery(1, "a.csv", "cashflows", line)
    )
    (row,) = queries.land_cashflow_extracts(spark, raw_path).collect()
    assert row.cashflow_ref == long_text
    assert (row.fund_id, row.amount, row.status, row.batch_id) == (
        -7,
        Decimal("1.50"),
        None,
        " B\\ ",
    )


@pytest.fixture
def land(spark, tmp_path):
    """Provide a function that lands one cash flow delivery in a shared zone and returns the raw table's ids."""

    def land_delivery(file_id: int, file_name: str, *lines: str) -> list[int]:
        raw_path = write_raw_tables(
            tmp_path / f"sent{file_id}",
            **make_delivery(file_id, file_name, "cashflows", *lines),
        )
        landed_df = queries.land_cashflow_extracts(
            spark, raw_path, str(tmp_path / "zone")
        )
        return sorted(row.cashflow_id for row in landed_df.collect())

    return land_delivery


def test_new_delivery_replaces_only_rows_from_same_file(spark, tmp_path, land):
    assert land(2, "a.csv", make_cashflow_line(1), make_cashflow_line(2)) == [1, 2]
    assert land(
        3, "b.csv", make_cashflow_line(7), make_cashflow_line(7), "cut short"
    ) == [1, 2, 7, 7]
    assert land(
        3, "b.csv", make_cashflow_line(7), make_cashflow_line(7), "cut short"
    ) == [1, 2, 7, 7]
    assert land(4, "a.csv", make_cashflow_line(3)) == [3, 7, 7]
    assert land(1, "a.csv", make_cashflow_line(9)) == [3, 7, 7]

    zone = LandingZone(spark, str(tmp_path / "zone"), ["cashflows"])
    assert [row.line_text for row in zone.quarantine.read().collect()] == ["cut short"]
    audit_df = zone.audit().select(
        "file_id", "accepted_rows", "rejected_rows", "load_status"
    )
    assert sorted(audit_df.collect()) == [(3, 2, 1, "SHORT"), (4, 1, 0, "OK")]


def test_interrupted_load_keeps_previous_delivery_visible_until_retry(
    spark, tmp_path, land, stop_before_writing
):
    land(1, "a.csv", make_cashflow_line(1))
    stop_before_writing("deliveries")
    with pytest.raises(InterruptedError):
        land(2, "a.csv", make_cashflow_line(2))
    assert [
        row.cashflow_id
        for row in LandingZone(spark, str(tmp_path / "zone"))["cashflows"].collect()
    ] == [1]
    assert land(2, "a.csv", make_cashflow_line(2)) == [2]


def test_landing_one_table_leaves_other_tables_unchanged(spark, tmp_path):
    def write_nav_delivery(file_id: int) -> str:
        line = format_csv_line("fund_navs", {"nav_id": file_id})
        return write_raw_tables(
            tmp_path / str(file_id),
            **make_delivery(file_id, "navs.csv", "fund_navs", line),
        )

    def land_all_tables(raw_path: str) -> None:
        zone.land(
            RawTables(spark, raw_path)["extract_files"],
            RawTables(spark, raw_path)["extract_lines"],
        )

    zone = LandingZone(spark, str(tmp_path / "zone"))
    land_all_tables(write_nav_delivery(1))
    queries.land_cashflow_extracts(spark, write_nav_delivery(2), zone.location)
    assert [row.nav_id for row in zone["fund_navs"].collect()] == [1]
    land_all_tables(write_nav_delivery(2))
    assert [row.nav_id for row in zone["fund_navs"].collect()] == [2]


def test_skips_already_landed_delivery(land):
    assert (
        land(1, "a.csv", make_cashflow_line(1))
        == land(1, "a.csv", make_cashflow_line(1), make_cashflow_line(2))
        == [1]
    )
