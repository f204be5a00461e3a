"""Streaming results must match the batch query despite out-of-order input, replays, restarts and failures."""

from __future__ import annotations

import datetime as dt
import random
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from fundkeel.sources.bucketed import BucketedTable
from fundkeel.sources.raw import MissingTablesError, RawTables
from fundkeel.sources.schemas import SCHEMAS
from fundkeel.streaming import queries
from fundkeel.streaming.funds import JCurveSink
from fundkeel.streaming.runner import read_stream, start
from tests.books import (
    make_commitment,
    format_csv_line,
    make_delivery,
    flow,
    nav,
    read_rows,
    write_parquet_file,
)
from tests.comparison import assert_same_rows
from tests.duck import expected


def write_to_inbox(inbox: Path, table: str, file_stem: str, rows: list[dict]) -> None:
    write_parquet_file(inbox / f"{table}.parquet" / f"{file_stem}.parquet", table, rows)


@pytest.mark.parametrize(
    ("job", "streamed", "last_table"),
    [
        (queries.stream_nav_extracts, ["extract_lines"], "quarantine"),
        (queries.stream_fact_investor_cashflows, ["investor_cashflows"], "fact"),
        (queries.stream_jcurve, ["cashflows"], "quarantine"),
        (queries.stream_fund_scorecard, ["cashflows", "fund_navs"], "scorecard"),
        (queries.stream_overdrawn_commitments, ["investor_cashflows"], "alerts"),
    ],
)
def test_stream_matches_batch_despite_reordering_replays_and_restarts(
    spark, awkward_books, tmp_path, stop_before_writing, job, streamed, last_table
):
    inbox = tmp_path / "inbox"
    output_dir = str(tmp_path / "output")
    rows = {table: read_rows(awkward_books, table) for table in SCHEMAS}
    for table in SCHEMAS:
        random.Random(5).shuffle(rows[table])
        write_to_inbox(
            inbox,
            table,
            "first",
            rows[table][0::3] if table in streamed else rows[table],
        )
    job(spark, str(inbox), output_dir)

    for table in streamed:
        write_to_inbox(inbox, table, "second", rows[table][1::3])
    stop_before_writing(last_table)
    with pytest.raises(StreamingQueryException, match="stopped for the test"):
        job(spark, str(inbox), output_dir)

    for table in streamed:
        write_to_inbox(
            inbox, table, "third_with_replay", rows[table][2::3] + rows[table][0::6]
        )
    assert_same_rows(
        job(spark, str(inbox), output_dir), expected(awkward_books, job.__name__)
    )


def test_running_stream_updates_later_months_and_quarantines_invalid_dates(
    spark, tmp_path
):
    write_to_inbox(
        tmp_path,
        "cashflows",
        "first",
        [flow(20200115, -10), flow(20200315, -20), flow(20200230, -99)],
    )
    write_to_inbox(
        tmp_path,
        "cashflows",
        "second",
        [flow(20200201, 5, cashflow_id=4), flow(20200230, -99, cashflow_id=3)],
    )
    sink = JCurveSink(spark, str(tmp_path / "output"))
    query = start(
        read_stream(spark, str(tmp_path), "cashflows", files_per_batch=1),
        sink,
        every="100 milliseconds",
    )
    try:
        query.processAllAvailable()
    finally:
        query.stop()
    curve = (
        sink.read()
        .orderBy("month_start")
        .select("month_start", "cumulative_net_chf")
        .collect()
    )
    assert curve == [
        (dt.date(2020, 1, 1), -10),
        (dt.date(2020, 2, 1), -5),
        (dt.date(2020, 3, 1), -25),
    ]
    assert [row.cashflow_id for row in sink.quarantine.read().collect()] == [3]


def test_later_delivery_supersedes_previously_streamed_rows(spark, tmp_path):
    for file_id in (1, 2):
        line = format_csv_line("fund_navs", {"nav_id": file_id})
        for table, rows in make_delivery(
            file_id, "navs.csv", "fund_navs", line
        ).items():
            write_to_inbox(tmp_path, table, str(file_id), rows)
        landed_df = queries.stream_nav_extracts(
            spark, str(tmp_path), str(tmp_path / "output")
        )
        assert [row.nav_id for row in landed_df.collect()] == [file_id]


def test_alert_is_updated_by_late_call_and_cleared_after_commitment_increase(
    spark, tmp_path
):
    def ingest_and_get_alerts(flow_id: int, date_key: int, amount: int) -> list[tuple]:
        write_to_inbox(
            tmp_path,
            "investor_cashflows",
            str(flow_id),
            [flow(date_key, amount, investor_cashflow_id=flow_id)],
        )
        alerts_df = queries.stream_overdrawn_commitments(
            spark, str(tmp_path), str(tmp_path / "output")
        )
        return alerts_df.select("excess_amount", "breach_date").collect()

    write_to_inbox(tmp_path, "commitments", "signed", [make_commitment(1, 100)])
    assert ingest_and_get_alerts(1, 20220101, -101) == [(1, dt.date(2022, 1, 1))]
    assert ingest_and_get_alerts(2, 20200101, -150) == [(151, dt.date(2020, 1, 1))]
    write_to_inbox(
        tmp_path, "commitments", "top_up", [make_commitment(1, 900, commitment_id=2)]
    )
    assert ingest_and_get_alerts(3, 20230101, -1) == []


def test_missing_source_raises_and_loaded_table_can_be_streamed(
    spark, small_books, tmp_path
):
    with pytest.raises(MissingTablesError, match="cashflows"):
        queries.stream_jcurve(spark, str(tmp_path))
    RawTables(spark, str(tmp_path)).replace(
        "cashflows", RawTables(spark, small_books)["cashflows"].repartition(3)
    )
    curves_df = queries.stream_jcurve(
        spark, str(tmp_path), str(tmp_path / "output"), files_per_batch=2
    )
    assert_same_rows(curves_df, expected(small_books, "stream_jcurve"))
    assert len(list(tmp_path.glob("output/flows/*"))) == 2


@pytest.mark.parametrize(
    ("job", "streamed"),
    [
        (queries.stream_jcurve, "cashflows"),
        (queries.stream_fund_scorecard, "cashflows"),
        (queries.stream_overdrawn_commitments, "investor_cashflows"),
    ],
)
def test_single_fund_batch_reads_and_rewrites_only_its_bucket(
    spark, tmp_path, monkeypatch, job, streamed
):
    inbox = tmp_path / "inbox"
    output_dir = tmp_path / "output"
    fund_ids = range(1, 41)
    write_to_inbox(inbox, "commitments", "first", [])
    write_to_inbox(
        inbox,
        "fund_navs",
        "first",
        [nav(20201231, 5, fund_id=fund_id) for fund_id in fund_ids],
    )
    write_to_inbox(
        inbox,
        streamed,
        "first",
        [flow(20200115, -10, fund_id=fund_id) for fund_id in fund_ids],
    )
    job(spark, str(inbox), str(output_dir))

    original_folders = BucketedTable.folders
    requested_buckets = []

    def folders_spy(table, buckets=None):
        requested_buckets.append(buckets)
        return original_folders(table, buckets)

    monkeypatch.setattr(BucketedTable, "folders", folders_spy)
    write_to_inbox(
        inbox,
        streamed,
        "second",
        [flow(20200215, -1, **{SCHEMAS[streamed].names[0]: 99})],
    )
    assert {
        row.fund_id for row in job(spark, str(inbox), str(output_dir)).collect()
    } == set(fund_ids)
    (rewritten_bucket,) = {
        path.parent.name for path in output_dir.glob("*/bucket=*/version=2")
    }
    assert {
        f"bucket={bucket_id}"
        for buckets in requested_buckets[:-1]
        for bucket_id in buckets
    } == {rewritten_bucket}
