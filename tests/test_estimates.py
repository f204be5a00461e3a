"""Test the estimates in sketch-based reports against exact values."""

from __future__ import annotations

from fundkeel.investors import queries as investors
from fundkeel.investors.activity import active_investors
from fundkeel.performance import queries as performance
from tests.duck import expected


def compute_exact_groups(raw_path, query_name: str) -> dict:
    return {
        tuple(row.values())[:2]: row
        for row in expected(raw_path, query_name).to_pylist()
    }


def assert_rank(estimate, values, quantile, tolerance):
    epsilon = abs(estimate) / 10**12
    assert (
        sum(value < estimate - epsilon for value in values) / len(values)
        <= quantile + tolerance
    )
    assert (
        sum(value <= estimate + epsilon for value in values) / len(values)
        >= quantile - tolerance
    )


def test_tvpi_quartiles_are_within_rank_tolerance(spark, books):
    groups = compute_exact_groups(books, "tvpi_by_strategy_and_age")
    for row in performance.approx_tvpi_benchmarks(spark, books).collect():
        values = groups.pop(row[:2])["multiples"]
        assert row.valuations == len(values)
        for estimate, quantile in zip(row[3:], (0.25, 0.5, 0.75)):
            assert_rank(estimate, values, quantile, 0.01)
    assert not groups


def test_payment_quantiles_are_within_rank_tolerance(spark, books):
    groups = compute_exact_groups(books, "payment_sizes_by_type_and_year")
    for row in investors.approx_call_size_quantiles(spark, books).collect():
        values = groups.pop(row[:2])["sizes"]
        assert (row.payments, row.max_chf) == (len(values), max(values))
        assert row.p50_chf <= row.p90_chf <= row.p99_chf <= row.max_chf
        for estimate, quantile in zip(row[4:], (0.5, 0.9, 0.99)):
            assert_rank(estimate, values, quantile, 0.001)
    assert not groups


def test_active_investor_estimates_are_close_to_exact_counts(spark, books):
    groups = compute_exact_groups(books, "investors_by_strategy_and_quarter")
    seen_by_strategy = {}
    for row in sorted(investors.approx_active_investors(spark, books).collect()):
        exact = groups.pop(row[:2])
        seen_by_strategy.setdefault(row.strategy, set()).update(exact["investors"])
        assert row.flow_rows == exact["flow_rows"]
        for estimate, count in zip(
            row[3:], (len(exact["investors"]), len(seen_by_strategy[row.strategy]))
        ):
            assert abs(estimate - count) <= max(2, 0.05 * count)
    assert not groups


def test_high_cardinality_investor_estimates_ignore_duplicates(spark):
    cashflows_df = spark.range(60_000).selectExpr(
        "id AS investor_id",
        "1L AS fund_id",
        "1 AS amount",
        "make_date(2020, id % 6 + 1, 1) AS cashflow_date",
    )
    funds_df = spark.createDataFrame([(1, "Buyout")], "fund_id BIGINT, strategy STRING")
    baseline, with_duplicates = (
        sorted(active_investors(df, funds_df).drop("flow_rows").collect())
        for df in (
            cashflows_df.coalesce(1),
            cashflows_df.union(cashflows_df).repartition(5),
        )
    )
    assert baseline == with_duplicates
    assert abs(baseline[0].active_investors - 30_000) < 1_500
    assert abs(baseline[1].investors_to_date - 60_000) < 3_000
