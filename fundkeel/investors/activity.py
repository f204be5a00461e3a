"""Approximate aggregates over investor cash flows, the largest table, using sketches mergeable across partitions."""

from __future__ import annotations

from pyspark.sql import DataFrame

from fundkeel.functions import named
from fundkeel.operators.running import running_window

# At this accuracy, the quantile sketch has a relative rank error of at most 0.0002.
QUANTILE_ACCURACY = 5_000

# A HyperLogLog (HLL) sketch with 2^14 registers has a standard error of 0.8%.
SKETCH_BITS = 14


def compute_payment_size_stats(
    fact_investor_cashflows: DataFrame, dim_investor: DataFrame
) -> DataFrame:
    """Compute the count, maximum and approximate quantiles of paid-in amounts per investor type and year."""
    payments = fact_investor_cashflows.filter(
        "amount_chf < 0 AND cashflow_date IS NOT NULL"
    ).selectExpr(
        "investor_id", "year(cashflow_date) AS calendar_year", "-amount_chf AS size"
    )
    sketch = (
        f"percentile_approx(double(size), array(0.5, 0.9, 0.99), {QUANTILE_ACCURACY})"
    )
    # Cap at the exact maximum: the sketch uses floating point, which can round very large amounts above it.
    quantiles = {
        name: f"least(try_cast(quantiles[{index}] AS DECIMAL(19,2)), max_chf)"
        for index, name in enumerate(["p50_chf", "p90_chf", "p99_chf"])
    }
    return (
        payments.join(dim_investor, "investor_id", "left")
        .groupBy("investor_type", "calendar_year")
        .agg(*named(payments="count(*)", max_chf="max(size)", quantiles=sketch))
        .select("*", *named(**quantiles))
        .drop("quantiles")
    )


def active_investors(
    fact_investor_cashflows: DataFrame, dim_fund: DataFrame
) -> DataFrame:
    """Estimate the number of distinct investors with cash flows per strategy, both by quarter and cumulatively.

    The cumulative count merges the quarterly HLL sketches, so the cash flows are scanned only once.
    """

    def estimate_distinct_count(sketch: str) -> str:
        # A merged sketch is estimated from its registers alone, so row order and duplicates do not affect the result.
        return f"hll_sketch_estimate(hll_union({sketch}, {sketch}))"

    return (
        fact_investor_cashflows.filter("amount <> 0 AND cashflow_date IS NOT NULL")
        .selectExpr(
            "fund_id", "investor_id", "trunc(cashflow_date, 'quarter') AS quarter_start"
        )
        .join(dim_fund, "fund_id")
        .groupBy("strategy", "quarter_start")
        .agg(
            *named(
                flow_rows="count(*)",
                in_quarter=f"hll_sketch_agg(investor_id, {SKETCH_BITS})",
            )
        )
        .selectExpr(
            "*",
            f"hll_union_agg(in_quarter) {running_window(['strategy'], 'quarter_start')} AS to_date",
        )
        .select(
            "strategy",
            "quarter_start",
            "flow_rows",
            *named(
                active_investors=estimate_distinct_count("in_quarter"),
                investors_to_date=estimate_distinct_count("to_date"),
            ),
        )
    )
