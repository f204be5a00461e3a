"""Test the version history of delivered records. The malformed line is intentional."""

from __future__ import annotations

import datetime as dt

import pytest

from fundkeel.landing.history import RecordHistory
from fundkeel.landing.queries import extract_record_history
from fundkeel.sources.raw import RawTables
from tests.books import format_csv_line, make_delivery, write_raw_tables
from tests.comparison import assert_same_rows
from tests.duck import expected


def day(day_of_month: int) -> dt.datetime:
    return dt.datetime(2026, 1, day_of_month)


def test_history_tracks_updates_deletes_and_reinserts(spark, tmp_path):
    def make_nav_line(nav_id: int, amount: str) -> str:
        return format_csv_line("fund_navs", {"nav_id": nav_id}, nav_amount=amount)

    deliveries = [
        make_delivery(
            1, "a.csv", "fund_navs", make_nav_line(1, "10"), make_nav_line(2, "20")
        ),
        make_delivery(
            2,
            "a.csv",
            "fund_navs",
            make_nav_line(2, "20"),
            make_nav_line(1, '"10.00"'),
            make_nav_line(2, "21"),
            "cut short",
        ),
        make_delivery(3, "a.csv", "fund_navs"),
        make_delivery(4, "a.csv", "fund_navs", make_nav_line(1, "10")),
        make_delivery(5, "a.csv", "investors", format_csv_line("investors")),
    ]
    files = [
        delivery["extract_files"][0] | {"delivered_at": day(n)}
        for n, delivery in enumerate(deliveries, 1)
    ]
    lines = [line for delivery in deliveries for line in delivery["extract_lines"]]
    raw_path = write_raw_tables(tmp_path, extract_files=files, extract_lines=lines)
    versions_df = extract_record_history(spark, raw_path, str(tmp_path / "history"))
    assert sorted(versions_df.drop("file_name").collect()) == [
        ("fund_navs", 1, 1, 2, day(1), day(3), 2, "DROPPED"),
        ("fund_navs", 1, 4, 2, day(4), day(5), 1, "DROPPED"),
        ("fund_navs", 2, 1, 3, day(1), day(2), 1, "CHANGED"),
        ("fund_navs", 2, 2, 4, day(2), day(3), 1, "DROPPED"),
        ("investors", 1, 5, 2, day(5), None, 1, None),
    ]
    history = RecordHistory(spark, str(tmp_path / "history"))
    snapshots = [
        dict(
            history.as_of("fund_navs", day(n)).select("nav_id", "nav_amount").collect()
        )
        for n in (1, 2, 3, 4)
    ]
    assert snapshots == [{1: 10, 2: 20}, {1: 10, 2: 21}, {}, {1: 10}]
    assert [row.line_text for row in history.quarantine.read().collect()] == [
        "cut short"
    ]


def test_incremental_loads_with_interruption_and_replay_match_full_load(
    spark, medium_books, tmp_path, stop_before_writing
):
    files_df, lines_df = (
        RawTables(spark, medium_books)[table]
        for table in ("extract_files", "extract_lines")
    )
    initial_files_df = files_df.join(
        files_df.groupBy("file_name").min("file_id").toDF("name", "file_id"),
        "file_id",
        "left_semi",
    )
    assert initial_files_df.count() < files_df.count()
    history = RecordHistory(spark, str(tmp_path))
    history.add(initial_files_df, lines_df)
    stop_before_writing("history/cashflows")
    with pytest.raises(InterruptedError):
        history.add(files_df, lines_df)
    history.add(files_df, lines_df)
    history.add(initial_files_df, lines_df)
    assert_same_rows(
        history.versions(), expected(medium_books, "extract_record_history")
    )
    assert_same_rows(
        history.quarantine.read(), expected(medium_books, "extract_rejects")
    )

    with pytest.raises(ValueError, match="older than the stored history"):
        history.add(files_df.withColumn("file_id", -1 - files_df.file_id), lines_df)
