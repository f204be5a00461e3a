"""Tests comparing the IRR jobs with reference series built in plain Python and solved by a fine grid search."""

from __future__ import annotations

from collections import Counter, defaultdict

import numpy as np
import pytest

from fundkeel.returns import queries
from tests.books import parse_date_key, read_rows

RATE_GRID = np.expm1(np.linspace(np.log(0.0001), np.log(101), 3_000))


def grid_search_irr(series) -> float | None:
    net_by_day = defaultdict(int)
    for day, amount in series:
        net_by_day[day] += amount
    days = sorted(day for day in net_by_day if net_by_day[day])
    years = np.array([(day - days[0]).days / 365 for day in days])
    amounts = np.array([float(net_by_day[day]) for day in days])

    def is_npv_positive(rates):
        return np.exp(-np.outer(np.log1p(rates), years)) @ amounts > 0

    signs = is_npv_positive(RATE_GRID)
    sign_changes = np.flatnonzero(signs[:-1] != signs[1:])
    low = RATE_GRID[sign_changes]
    high = RATE_GRID[sign_changes + 1]
    for _ in range(45):
        midpoint = (low + high) / 2
        same_sign_as_low = is_npv_positive(midpoint) == signs[sign_changes]
        low = np.where(same_sign_as_low, midpoint, low)
        high = np.where(same_sign_as_low, high, midpoint)
    return min(low, key=lambda rate: abs(rate - 0.1), default=None)


def group_flows_by(raw_path, table, *key_cols):
    flows = defaultdict(list)
    for row in read_rows(raw_path, table):
        if parse_date_key(row["date_key"]):
            flows[tuple(row[col] for col in key_cols)].append(
                (parse_date_key(row["date_key"]), row["amount_chf"])
            )
    return flows


def get_daily_values(raw_path, table, key_col, id_col, value_col):
    """Return each key's (date, value) pairs in date order, keeping the record with the highest ID per day."""
    values = defaultdict(dict)
    for row in sorted(
        read_rows(raw_path, table),
        key=lambda row: (row["valuation_date_key"], row[id_col]),
    ):
        if parse_date_key(row["valuation_date_key"]):
            values[row[key_col]][parse_date_key(row["valuation_date_key"])] = row[
                value_col
            ]
    return {key: list(value_by_day.items()) for key, value_by_day in values.items()}


def get_fund_navs(raw_path):
    return get_daily_values(
        raw_path, "fund_navs", "fund_id", "nav_id", "nav_amount_chf"
    )


def through(flows, cutoff_date):
    return [
        (day, amount) for day, amount in flows if cutoff_date and day <= cutoff_date
    ]


def assert_rates(result_df, series_by_key):
    rates = {tuple(row[:-1]): row.irr for row in result_df.collect()}
    assert rates.keys() == series_by_key.keys()
    assert any(rate is not None for rate in rates.values())
    for key, series in series_by_key.items():
        expected = grid_search_irr(series)
        assert rates[key] == (
            None if expected is None else pytest.approx(expected, rel=1e-7, abs=1e-10)
        ), key


def test_xirr_by_snapshot_matches_reference(spark, books):
    flows = group_flows_by(books, "cashflows", "fund_id")
    expected = {}
    for row in read_rows(books, "fund_navs"):
        day = parse_date_key(row["valuation_date_key"])
        history = through(flows[row["fund_id"],], day)
        expected[row["nav_id"], row["fund_id"], day, len(history)] = history + through(
            [(day, row["nav_amount_chf"])], day
        )
    assert_rates(queries.xirr_by_snapshot(spark, books), expected)


def test_xirr_by_asset_matches_reference(spark, books):
    flows = group_flows_by(books, "cashflows", "asset_id")
    expected = {}
    for asset_id, values in get_daily_values(
        books, "asset_snapshots", "asset_id", "asset_snapshot_id", "fair_value_chf"
    ).items():
        history = through(flows[asset_id,], values[-1][0])
        expected[asset_id, values[-1][0], len(history)] = history + values[-1:]
    assert_rates(queries.xirr_by_asset(spark, books), expected)


def test_xirr_by_horizon_matches_reference(spark, books):
    flows = group_flows_by(books, "cashflows", "fund_id")
    expected = {}
    for fund_id, navs in get_fund_navs(books).items():
        end_date = navs[-1][0]
        last_nav_by_quarter = {
            (day.year, (day.month - 1) // 3): (day, value) for day, value in navs
        }
        for years in (1, 3, 5):
            if opening_nav := last_nav_by_quarter.get(
                (end_date.year - years, (end_date.month - 1) // 3)
            ):
                period_flows = [
                    (day, amount)
                    for day, amount in flows[fund_id,]
                    if opening_nav[0] < day <= end_date
                ]
                expected[fund_id, years, opening_nav[0], end_date] = [
                    (opening_nav[0], -opening_nav[1]),
                    *period_flows,
                    navs[-1],
                ]
    assert_rates(queries.xirr_by_horizon(spark, books), expected)


def test_xirr_pooled_matches_reference(spark, books):
    flows = group_flows_by(books, "cashflows", "fund_id")
    navs = get_fund_navs(books)
    pools, fund_counts = defaultdict(list), Counter()
    for fund in read_rows(books, "funds"):
        if fund["fund_id"] in navs:
            closing_nav = navs[fund["fund_id"]][-1]
            cohort = ("strategy_vintage", fund["strategy"], fund["vintage_year"])
            for pool in (
                cohort,
                ("strategy", fund["strategy"], None),
                ("total", None, None),
            ):
                pools[pool] += [
                    *through(flows[fund["fund_id"],], closing_nav[0]),
                    closing_nav,
                ]
                fund_counts[pool] += 1
    assert_rates(
        queries.xirr_pooled(spark, books),
        {(*pool, fund_counts[pool]): series for pool, series in pools.items()},
    )


def test_xirr_by_investor_matches_reference(spark, books):
    flows = group_flows_by(books, "investor_cashflows", "fund_id", "investor_id")
    navs = get_fund_navs(books)
    commitments = defaultdict(Counter)
    portfolios = defaultdict(list)
    fund_counts = Counter()
    for row in read_rows(books, "commitments"):
        commitments[row["fund_id"]][row["investor_id"]] += row["commitment_amount"]
    for fund_id in commitments.keys() & navs.keys():
        (day, value), positive_commitments = navs[fund_id][-1], +commitments[fund_id]
        for investor_id, commitment in positive_commitments.items():
            portfolios[investor_id] += [
                *through(flows[fund_id, investor_id], day),
                (day, value * commitment / positive_commitments.total()),
            ]
            fund_counts[investor_id] += 1
    expected = {
        (investor_id, fund_counts[investor_id]): series
        for investor_id, series in portfolios.items()
    }
    assert_rates(queries.xirr_by_investor(spark, books), expected)
