"""Tests for carried interest against worked examples and an iterative reference implementation."""

from __future__ import annotations

from collections import Counter, defaultdict
from decimal import Decimal

import pytest

from fundkeel.performance.queries import carried_interest_accrual
from tests.books import (
    make_commitment,
    parse_date_key,
    flow,
    to_date_key,
    nav,
    read_rows,
    write_raw_tables,
)
from tests.comparison import assert_same_rows
from tests.duck import run_sql

TERMS = {"carry_rate": "0.2", "preferred_return_rate": "0.08"}


def test_accrues_carry_for_each_waterfall_tier(spark, tmp_path):
    nav_by_fund = {1: 900, 2: 1_050, 3: 1_090, 4: 1_500, 5: 1_500}
    raw_dir = write_raw_tables(
        tmp_path,
        funds=[TERMS] * len(nav_by_fund),
        cashflows=[flow(20210101, -1_000, fund_id=fund_id) for fund_id in nav_by_fund],
        fund_navs=[
            nav(20220101, amount, fund_id=fund_id)
            for fund_id, amount in nav_by_fund.items()
        ],
        commitments=[
            make_commitment(1, 750, fund_id=5),
            make_commitment(2, 250, fund_id=5, fee_terms_bucket=" fee free"),
        ],
    )
    rows = carried_interest_accrual(spark, raw_dir).orderBy("fund_id").collect()
    assert {row.preferred_return for row in rows} == {80}
    assert [
        (row.waterfall_tier, row.accrued_carry, row.investor_value) for row in rows
    ] == [
        ("RETURN_OF_CAPITAL", 0, 900),
        ("PREFERRED_RETURN", 0, 1_050),
        ("CATCH_UP", 10, 1_080),
        ("FULL_CARRY", 100, 1_400),
        ("FULL_CARRY", 75, 1_425),
    ]


def test_preferred_return_stops_after_repayment_and_carry_can_decrease(spark, tmp_path):
    raw_dir = write_raw_tables(
        tmp_path,
        funds=[TERMS],
        cashflows=[flow(20210101, -1_000), flow(20220101, 1_200)],
        fund_navs=[nav(20220101, 999), nav(20220101, 300), nav(20250101, 0)],
    )
    rows = carried_interest_accrual(spark, raw_dir).orderBy("valuation_date").collect()
    assert [
        (row.preferred_return, row.accrued_carry, row.carry_change) for row in rows
    ] == [
        (80, 100, 100),
        (80, 40, -60),
    ]


def test_call_with_invalid_date_counts_as_paid_in_not_profit(spark, tmp_path):
    capital_calls = [flow(20190101, -100), flow(20190631, -900)]
    raw_dir = write_raw_tables(
        tmp_path, funds=[TERMS], cashflows=capital_calls, fund_navs=[nav(20200101, 800)]
    )
    (row,) = carried_interest_accrual(spark, raw_dir).collect()
    assert (row.paid_in, row.profit, row.preferred_return, row.accrued_carry) == (
        1_000,
        -200,
        8,
        0,
    )


def test_capital_matches_mart_and_carry_accrues_only_on_gains(spark, large_books):
    accruals_df = carried_interest_accrual(spark, large_books)
    mart_sql = "SELECT nav_id, paid AS paid_in, returned AS distributions FROM positions() SEMI JOIN funds USING (fund_id)"
    expected_table = run_sql(large_books, f"{mart_sql} WHERE is_current")
    assert_same_rows(accruals_df.select(expected_table.column_names), expected_table)
    assert accruals_df.filter(
        "accrued_carry > 0 AND nav_amount + distributions <= paid_in"
    ).isEmpty()


def test_accrual_matches_iterative_reference(spark, books):
    funds_by_id = {fund["fund_id"]: fund for fund in read_rows(books, "funds")}
    net_by_date = defaultdict(Counter)
    net_by_date_key = defaultdict(Counter)
    for row in read_rows(books, "cashflows"):
        net_by_date_key[row["fund_id"]][row["date_key"]] += row["amount"]
        net_by_date[row["fund_id"]][parse_date_key(row["date_key"])] += row["amount"]
    valuation_keys = {
        (row["fund_id"], parse_date_key(row["valuation_date_key"]))
        for row in read_rows(books, "fund_navs")
    }

    rows = carried_interest_accrual(spark, books).collect()
    assert sorted((row.fund_id, row.valuation_date) for row in rows) == sorted(
        (fund_id, day)
        for fund_id, day in valuation_keys
        if day and fund_id in funds_by_id
    )
    for row in rows:
        fund, flows = funds_by_id[row.fund_id], net_by_date[row.fund_id]
        days = sorted(
            {day for day in flows if day and day <= row.valuation_date}
            | {row.valuation_date}
        )
        growth_factor = 1 + max(float(fund["preferred_return_rate"]), 0)
        balance = 0.0
        preferred_return = 0.0
        for previous_day, day in zip(days[:1] + days, days):
            interest = balance * (
                growth_factor ** ((day - previous_day).days / 365) - 1
            )
            balance = max(balance + interest - float(flows[day]), 0)
            preferred_return = preferred_return + interest
        tolerance = 0.01 + float(row.paid_in + row.distributions) * 1e-12
        assert float(row.preferred_return) == pytest.approx(
            preferred_return, rel=1e-9, abs=tolerance
        )

        flows_to_date = (
            net
            for key, net in net_by_date_key[row.fund_id].items()
            if key <= to_date_key(row.valuation_date)
        )
        profit = row.nav_amount + sum(flows_to_date)
        carry = max(
            min(
                min(max(fund["carry_rate"], 0), 1) * profit,
                profit - row.preferred_return,
            ),
            0,
        )
        assert row.profit == profit
        assert abs(row.accrued_carry - carry * row.carry_bearing_share) <= Decimal(
            "0.01"
        )
        assert row.investor_value + row.accrued_carry == row.total_value
