"""Peer group rankings and TVPI benchmarks for funds."""

from __future__ import annotations

from pyspark.sql import DataFrame

from fundkeel.functions import fraction, multiples, named
from fundkeel.models.valuations import get_current_positions, get_latest_positions
from fundkeel.operators.ranks import median_from_ranks, compute_value_ranks
from fundkeel.sources.files import checkpoint

# At this accuracy, ``percentile_approx`` has a relative rank error of at most 0.001.
BENCHMARK_ACCURACY = 1_000


def compute_peer_ranks(
    fact_nav: DataFrame, fact_cashflows: DataFrame, dim_fund: DataFrame
) -> DataFrame:
    """Compute each fund's rank and quartile by latest TVPI within its strategy and vintage. Ties share a rank."""
    peer_keys = ["strategy", "vintage_year"]
    fund_tvpis = checkpoint(
        get_latest_positions(fact_nav, fact_cashflows)
        .filter("paid_in_chf > 0")
        .join(dim_fund, "fund_id")
        .select("fund_id", *peer_keys, *named(tvpi=multiples()["tvpi"]))
    )
    tvpi_ranks = compute_value_ranks(fund_tvpis, peer_keys, "tvpi")
    peer_medians = tvpi_ranks.groupBy(*peer_keys).agg(
        *named(peer_median_tvpi=median_from_ranks("tvpi"))
    )
    return fund_tvpis.join(
        tvpi_ranks.join(peer_medians, peer_keys), [*peer_keys, "tvpi"]
    ).selectExpr(
        "fund_id",
        *peer_keys,
        "tvpi",
        "group_rows AS peer_count",
        "group_rows - through + 1 AS peer_rank",
        "int(4 * (peer_rank - 1) DIV peer_count) + 1 AS quartile",
        "peer_median_tvpi",
    )


def estimate_tvpi_benchmarks(
    fact_nav: DataFrame, fact_cashflows: DataFrame, dim_fund: DataFrame
) -> DataFrame:
    """Estimate TVPI quartiles by strategy and fund age in years, over all valuations with positive paid-in capital."""
    tvpi_expr = fraction("nav_amount_chf + distributions_chf", "paid_in_chf")
    quartiles_expr = (
        f"percentile_approx({tvpi_expr}, array(0.25, 0.5, 0.75), {BENCHMARK_ACCURACY})"
    )
    return (
        get_current_positions(fact_nav, fact_cashflows)
        .filter("paid_in_chf > 0")
        .join(dim_fund, "fund_id")
        .groupBy("strategy", *named(age_years="year(valuation_date) - vintage_year"))
        .agg(*named(valuations="count(*)", quartiles=quartiles_expr))
        .select(
            "*",
            *named(
                tvpi_p25="quartiles[0]",
                tvpi_p50="quartiles[1]",
                tvpi_p75="quartiles[2]",
            ),
        )
        .drop("quartiles")
    )
