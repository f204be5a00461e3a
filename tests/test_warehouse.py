from __future__ import annotations

import datetime as dt
import re
from decimal import Decimal
from pathlib import Path

import pytest

from fundkeel.landing.reload import reload_raw
from fundkeel.models import queries as models
from fundkeel.performance.queries import latest_snapshot_per_fund
from fundkeel.plans.queries import extracts_to_scorecard, warehouse_build
from fundkeel.plans.warehouse import MART, Warehouse
from fundkeel.sources.stored import StoredTable
from tests.books import format_csv_line, flow, nav, write_raw_tables, write_extract
from tests.comparison import assert_same_rows
from tests.duck import expected


def write_single_fund_tables(raw_dir: Path, nav_amount: int = 90) -> str:
    return write_raw_tables(
        raw_dir,
        funds=[{"fund_size": 400, "fund_size_chf_final_close": 0}],
        cashflows=[flow(20190631, -100), flow(20191231, 30), flow(20200101, -999)],
        fund_navs=[nav(20190331, 5), nav(20191231, nav_amount)],
    )


def test_mart_matches_worked_example(spark, tmp_path):
    raw_dir = write_single_fund_tables(tmp_path)
    before_flows, year_end = (
        models.mart_fund_quarterly_performance(spark, raw_dir)
        .orderBy("nav_id")
        .collect()
    )
    assert (
        before_flows.cumulative_paid_in,
        before_flows.tvpi,
        before_flows.break_even_flag,
    ) == (0, None, 0)
    assert (year_end.dpi, year_end.rvpi, year_end.tvpi) == (
        Decimal("0.3"),
        Decimal("0.9"),
        Decimal("1.2"),
    )
    assert (year_end.value_creation_chf, year_end.break_even_flag) == (20, 1)
    assert (
        year_end.paid_in_pct_of_fund_size,
        year_end.paid_in_pct_of_fund_size_chf,
    ) == (Decimal("0.25"), None)

    legacy_row = (
        models.mart_fund_performance_legacy(spark, raw_dir).filter("nav_id = 2").first()
    )
    assert (
        legacy_row.cumulative_paid_in,
        legacy_row.tvpi,
        legacy_row.value_creation_chf,
    ) == (0, None, None)


def test_another_session_sees_reloads_and_rewritten_facts_without_attaching(
    spark, tmp_path
):
    raw_dir = write_single_fund_tables(tmp_path / "raw")
    warehouse_dir = str(tmp_path / "warehouse")
    reader_session = spark.newSession()

    def read_staged_nav_and_tvpi() -> tuple:
        subqueries = f"(SELECT max(nav_amount) FROM live_staging.stg_nav), (SELECT max(tvpi) FROM live_mart.{MART})"
        return reader_session.sql(f"SELECT {subqueries}").first()

    models.mart_fund_quarterly_performance(
        spark, raw_dir, warehouse_dir, prefix="live_"
    )
    assert read_staged_nav_and_tvpi() == (90, Decimal("1.2"))
    write_extract(
        tmp_path / "restated.csv",
        "fund_navs",
        [format_csv_line("fund_navs", nav(20191231, 170))],
    )
    reload_raw(spark, str(tmp_path), raw_dir, {"fund_navs": "restated.csv"})
    models.fact_nav(spark, raw_dir, str(tmp_path / "another_warehouse"))
    assert read_staged_nav_and_tvpi() == (170, Decimal("1.2"))
    models.fact_nav(spark.newSession(), raw_dir, warehouse_dir)
    assert read_staged_nav_and_tvpi() == (170, 2)
    written_paths = sorted(
        str(path.relative_to(warehouse_dir))
        for path in Path(warehouse_dir).glob("*/*/*")
    )
    assert written_paths == [
        *(
            f"mart/{table}/00000001-full"
            for table in ("dim_date", "dim_fund", "fact_cashflows", "fact_nav")
        ),
        "mart/fact_nav/00000002-full",
    ]


def test_failed_overwrite_leaves_previous_version_readable(spark, tmp_path):
    warehouse = Warehouse.over(
        spark, write_single_fund_tables(tmp_path), str(tmp_path / "warehouse")
    )
    warehouse.build(["fact_nav"], prefix="failing_")
    with pytest.raises(Exception, match="stopped"):
        warehouse.replace(
            "fact_nav",
            warehouse["fact_nav"].filter("assert_true(nav_id = 1, 'stopped') IS NULL"),
        )
    assert spark.newSession().table("failing_mart.fact_nav").count() == 2


def test_date_range_prunes_year_partitions(spark, medium_books, tmp_path, capsys):
    warehouse = Warehouse.over(spark, medium_books, str(tmp_path))
    flows_df = warehouse.write(["fact_cashflows"])["fact_cashflows"]
    filtered_df = warehouse.between(
        "fact_cashflows", dt.date(2020, 7, 1), dt.date(2021, 6, 30)
    )
    assert_same_rows(
        filtered_df,
        flows_df.filter("cashflow_date BETWEEN DATE'2020-07-01' AND DATE'2021-06-30'"),
    )
    filtered_df.explain("formatted")
    assert re.search(r"PartitionFilters: .*>= 2020.*<= 2021", capsys.readouterr().out)


def test_pipeline_rerun_after_interruption_produces_expected_tables(
    spark, small_books, tmp_path, stop_before_writing
):
    stop_before_writing("dim_fund")
    with pytest.raises(InterruptedError):
        extracts_to_scorecard(spark, small_books, str(tmp_path))
    scorecard_df = extracts_to_scorecard(spark, small_books, str(tmp_path))
    assert_same_rows(scorecard_df, expected(small_books, "extracts_to_scorecard"))

    audit_df = StoredTable(spark, f"{tmp_path}/reports/load_audit").read()
    expected_audit_df = spark.createDataFrame(
        expected(small_books, "extract_load_audit")
    )
    assert_same_rows(audit_df, expected_audit_df.filter("load_status <> 'SUPERSEDED'"))
    fact_df = StoredTable(spark, f"{tmp_path}/mart/fact_cashflows").read()
    assert fact_df.count() == expected(small_books, "land_cashflow_extracts").num_rows


def test_display_reports_return_rows_in_expected_order(spark, awkward_books):
    for job in (
        models.performance_preview,
        models.irr_inputs_one_fund,
        latest_snapshot_per_fund,
    ):
        assert (
            job(spark, awkward_books).toArrow().to_pylist()
            == expected(awkward_books, job.__name__).to_pylist()
        )


@pytest.mark.parametrize("rows", [1, 12, 30])
def test_short_irr_preview_is_prefix_of_longer_preview(spark, awkward_books, rows):
    preview = (
        models.irr_inputs_one_fund(spark, awkward_books, rows=rows)
        .toArrow()
        .to_pylist()
    )
    assert preview == expected(awkward_books, "irr_inputs_one_fund").to_pylist()[:rows]


def test_calendar_extension_is_capped_at_year_9999(spark, tmp_path):
    raw_dir = write_raw_tables(
        tmp_path,
        fund_navs=[nav(99990630, 1), nav(0, 1)],
        date_dim=[{"date_key": 99990101}],
    )
    summary_df = models.calendar_extension(spark, raw_dir).selectExpr(
        "count(*)", "min(full_date)", "max(date_id)"
    )
    assert summary_df.first() == (364, dt.date(9999, 1, 2), 99991231)
