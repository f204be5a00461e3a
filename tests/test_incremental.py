"""Test that incremental tables match a full rebuild regardless of batching, order, replays and interruptions."""

from __future__ import annotations

import pytest

from fundkeel.incremental.cashflow_fact import CashflowFact
from fundkeel.incremental.performance_table import PerformanceTable
from fundkeel.incremental.restatements import CurrentValuations
from fundkeel.models.star import Star
from fundkeel.sources.raw import RawTables
from tests.books import flow, nav, write_raw_tables
from tests.comparison import assert_same_rows
from tests.duck import run_sql


def test_merge_inserts_each_cashflow_once_with_first_load_number(
    spark, awkward_books, tmp_path, stop_before_writing
):
    cashflows_df = RawTables(spark, awkward_books)["cashflows"]
    fact = CashflowFact(spark, str(tmp_path / "fact"))
    fact.merge(cashflows_df.filter("cashflow_id >= 200"), 1)
    stop_before_writing("fact")
    with pytest.raises(InterruptedError):
        fact.merge(cashflows_df.filter("cashflow_id < 250"), 2)
    assert fact.merge(cashflows_df.filter("cashflow_id < 250"), 2).count() == 200
    assert fact.merge(cashflows_df, 3).count() == 0
    reference_sql = "SELECT DISTINCT cashflow_id, amount, 1 + (cashflow_id < 200)::INT AS load_number FROM cashflows"
    assert_same_rows(
        fact.read().select("cashflow_id", "amount", "load_number"),
        run_sql(awkward_books, reference_sql),
    )


@pytest.mark.parametrize("order", [(0, 1, 2, 0), (2, 0, 2, 1)])
def test_restatements_are_order_independent(
    spark, awkward_books, tmp_path, stop_before_writing, order
):
    batches = [
        RawTables(spark, awkward_books)["fund_navs"].filter(f"nav_id DIV 60 = {batch}")
        for batch in range(3)
    ]
    valuations = CurrentValuations(spark, str(tmp_path))
    stop_before_writing("current")
    with pytest.raises(InterruptedError):
        valuations.apply(batches[1])
    for batch in order:
        valuations.apply(batches[batch])

    reference_sql = """
        SELECT fund_id, valuation_date, max(nav_id) AS nav_id,
               arg_max_null(valuation_status, nav_id) AS valuation_status, min(nav_id) AS first_nav_id,
               arg_max(nav_amount_chf, nav_id) - arg_min(nav_amount_chf, nav_id) AS restated_by_chf
        FROM navs() WHERE valuation_date IS NOT NULL GROUP BY ALL"""
    expected_rows = run_sql(awkward_books, reference_sql)
    assert_same_rows(
        valuations.read().select(expected_rows.column_names), expected_rows
    )
    undated_rows = run_sql(
        awkward_books, "SELECT nav_id FROM navs() WHERE valuation_date IS NULL"
    )
    assert_same_rows(valuations.quarantine.read().select("nav_id"), undated_rows)


@pytest.mark.parametrize("overtaken", [False, True])
def test_incremental_refreshes_match_full_rebuild(
    spark, awkward_books, tmp_path, stop_before_writing, overtaken
):
    star = Star.at(spark, awkward_books)
    first_df, second_df, third_df = (
        star.fact_cashflows.filter(f"cashflow_id DIV 110 = {batch}")
        for batch in range(3)
    )
    performance = PerformanceTable(spark, str(tmp_path / "performance"))
    performance.build(star.fact_nav, first_df)
    stop_before_writing("performance")
    with pytest.raises(InterruptedError):
        performance.refresh(second_df)
    if overtaken:
        performance.refresh(third_df)
    performance.refresh(second_df)
    performance.refresh(third_df)
    assert performance.refresh(second_df.union(first_df)).isEmpty()

    reference_sql = "SELECT nav_id, paid_chf AS paid_in_chf, returned_chf AS distributions_chf, tvpi FROM positions()"
    expected_rows = run_sql(awkward_books, reference_sql)
    assert_same_rows(
        performance.read().select(expected_rows.column_names), expected_rows
    )


def test_backdated_cashflow_updates_only_later_valuations_and_rewrites_one_bucket(
    spark, tmp_path
):
    navs = [
        nav(key, 100, fund_id=fund_id)
        for fund_id in range(1, 9)
        for key in (20191231, 20201231, 20211231)
    ]
    star = Star.at(
        spark,
        write_raw_tables(
            tmp_path,
            fund_navs=navs,
            cashflows=[flow(20190101, -50), flow(20200601, -50)],
        ),
    )
    performance = PerformanceTable(spark, str(tmp_path / "tables"))
    performance.build(star.fact_nav, star.fact_cashflows.filter("cashflow_id = 1"))
    folders_before = set(performance.table.folders())
    changes_df = performance.refresh(star.fact_cashflows.filter("cashflow_id = 2"))
    assert sorted(changes_df.select("nav_id", "old_tvpi", "new_tvpi").collect()) == [
        (2, 2, 1),
        (3, 2, 1),
    ]
    assert (
        len(folders_before - set(performance.table.folders()))
        == 1
        < len(folders_before)
    )


def test_build_and_refresh_are_idempotent_and_keep_duplicates_within_a_batch(
    spark, tmp_path
):
    cashflows = [flow(20190101, -50), *[flow(20200601, -25, cashflow_id=2)] * 2]
    star = Star.at(
        spark,
        write_raw_tables(tmp_path, fund_navs=[nav(20201231, 100)], cashflows=cashflows),
    )
    initial_df, late_df = (
        star.fact_cashflows.filter(f"cashflow_id = {cashflow_id}")
        for cashflow_id in (1, 2)
    )
    performance = PerformanceTable(spark, str(tmp_path / "tables"))
    with pytest.raises(FileNotFoundError):
        performance.refresh(late_df)
    for _ in range(2):
        performance.build(star.fact_nav, initial_df)
        assert performance.refresh(late_df).select(
            "old_paid_in_chf", "new_paid_in_chf"
        ).collect() == [(50, 100)]
        assert performance.read().first().paid_in_chf == 100
    assert (
        performance.refresh(late_df).isEmpty()
        and performance.read().first().paid_in_chf == 100
    )
