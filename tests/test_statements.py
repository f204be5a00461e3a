"""Tests for investor multiples in small funds that fit one partition and large funds salted across many."""

from __future__ import annotations

import datetime as dt
from collections import Counter

import pytest

from fundkeel.investors.queries import investor_performance
from fundkeel.operators.salting import ROWS_PER_SALT
from tests.books import make_commitment, flow, to_date_key, nav, write_raw_tables
from tests.comparison import assert_same_rows
from tests.duck import expected

DAYS = [to_date_key(dt.date(2015, 1, 1) + dt.timedelta(30 * i)) for i in range(100)]


@pytest.mark.parametrize("broadcast_limit", ["-1", "10m"])
def test_cashflows_are_shuffled_once_and_results_are_not_shuffled(
    spark, tmp_path, cost_of, broadcast_limit
):
    positions = [(fund, investor) for fund in range(4) for investor in range(10)]
    cashflows = [
        flow(day, -1, fund_id=fund, investor_id=investor)
        for fund, investor in positions
        for day in DAYS
    ]
    raw_path = write_raw_tables(
        tmp_path,
        commitments=[
            make_commitment(investor, 100, fund_id=fund) for fund, investor in positions
        ],
        fund_navs=[
            nav(day, 50, fund_id=fund) for fund in range(4) for day in DAYS[::2]
        ],
        investor_cashflows=cashflows,
    )
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", broadcast_limit)
    expected_rows = expected(raw_path, "investor_performance")
    metrics = cost_of(
        lambda: assert_same_rows(investor_performance(session, raw_path), expected_rows)
    )
    assert len(cashflows) <= metrics.rows_shuffled < 1.25 * len(cashflows)


def test_fund_with_many_cashflows_is_distributed_across_partitions(spark, tmp_path):
    raw_path = write_raw_tables(
        tmp_path,
        commitments=[make_commitment(1, 100)],
        fund_navs=[nav(day, 50) for day in DAYS],
        investor_cashflows=[
            flow(day, -1, investor_id=investor)
            for investor in range(30)
            for day in DAYS
        ],
    )
    assert (
        investor_performance(spark, raw_path)
        .selectExpr("spark_partition_id()")
        .distinct()
        .count()
        > 4
    )


@pytest.mark.parametrize("padding", [0, ROWS_PER_SALT])
def test_duplicates_and_null_keys_give_same_results_with_and_without_salting(
    spark, tmp_path, padding
):
    commitments = [
        make_commitment(1, 30),
        make_commitment(1, 30),
        make_commitment(None, 40),
        make_commitment(2, -5),
        make_commitment(3, None),
    ]
    navs = [nav(20200631, 100, nav_id=1)] * 2 + [
        nav(None, 10, nav_id=2),
        nav(20200101, None, nav_id=None),
    ]
    cashflows = [flow(20200101, -10, investor_cashflow_id=1)] * 2 + [
        flow(20200631, 5),
        flow(20200701, 9),
    ]
    cashflows += [
        flow(None, -7),
        flow(20200101, None),
        flow(20200101, -3, investor_id=None),
    ]
    tables = {
        table: [row | {"fund_id": fund} for fund in (1, 2, None) for row in rows]
        for table, rows in {
            "commitments": commitments,
            "fund_navs": navs,
            "investor_cashflows": cashflows,
        }.items()
    }
    tables["investor_cashflows"] += [
        flow(20200101, 0, fund_id=fund) for fund in (2, None)
    ] * padding

    # Valuations with a null fund ID or date key produce no output rows.
    valuation_date = dt.date(2020, 1, 1)
    no_cashflow_metrics = (0, 0, None, None, None)
    expected_per_fund = [
        (1, 1, None, 60, 20, 5, 0.25, 3, 3.25),
        (1, None, None, 40, *no_cashflow_metrics),
    ] * 2 + [
        (None, 1, valuation_date, None, 20, 0, 0, None, None),
        (None, None, valuation_date, None, *no_cashflow_metrics),
    ]
    rows = investor_performance(spark, write_raw_tables(tmp_path, **tables)).collect()
    assert Counter(rows) == Counter(
        (*row[:2], fund, *row[2:]) for fund in (1, 2) for row in expected_per_fund
    )
