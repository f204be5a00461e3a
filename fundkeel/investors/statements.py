"""Investor statements: performance, yearly cash flows, commitment pacing and look-through exposure."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fundkeel.functions import (
    CHF_FLOWS,
    as_total,
    clean_code,
    comma_list,
    distributed,
    divide_to_cents,
    fraction,
    multiples,
    named,
    paid_in,
    total,
    total_distributed,
    total_paid_in,
)
from fundkeel.investors.stakes import POSITION_KEYS, compute_ownership
from fundkeel.models.valuations import DATE_ID_JOIN_KEYS, get_latest_asset_values
from fundkeel.operators.periods import carry_forward
from fundkeel.operators.running import with_running_totals
from fundkeel.operators.salting import HotKeys
from fundkeel.sources.files import checkpoint
from fundkeel.treasury.currency import convert_from_chf, with_rate_to_chf

# Keep the salted join slices small: each position-valuation pair costs four high-precision divisions.
_ROWS_PER_SLICE = 250

_HOLDING_COLUMNS = [
    "nav_id",
    "investor_id",
    "fund_id",
    "valuation_date",
    "nav_share_chf",
    *CHF_FLOWS,
]
_NAV_SHARE = (
    f"CAST({divide_to_cents('nav_amount_chf * stake', 'all_stakes')} AS DECIMAL(19,2))"
)


def compute_position_performance(
    fact_nav: DataFrame, fact_commitments: DataFrame, fact_investor_cashflows: DataFrame
) -> DataFrame:
    """Compute each investor's NAV share, cumulative cash flows and multiples at every fund valuation.

    Salting a fund across tasks shuffles its flows and its results twice each, so only skewed funds are salted.
    """
    dated_navs = fact_nav.filter("date_id IS NOT NULL")
    valuations = dated_navs.select(
        "fund_id", "date_id", "nav_id", "valuation_date", "nav_amount_chf"
    )
    flows = fact_investor_cashflows.select(*POSITION_KEYS, "date_id", "amount_chf")
    inputs = valuations, checkpoint(compute_ownership(fact_commitments)), flows
    is_skewed = F.col("fund_id").isin(_find_skewed_funds(*inputs))
    regular_holdings = _compute_holdings_by_fund(
        *(df.filter(~is_skewed) for df in inputs)
    )
    skewed_holdings = _compute_sliced_holdings(*(df.filter(is_skewed) for df in inputs))
    return regular_holdings.union(skewed_holdings).select(
        "*", *named(**multiples(value="nav_share_chf"))
    )


def _find_skewed_funds(
    valuations: DataFrame, stakes: DataFrame, flows: DataFrame
) -> list[int]:
    """Return the IDs of funds whose combined input and output rows exceed one slice.

    The slice size scales with the tables, which bounds the length of the collected list.
    """
    row_indicators = (
        valuations.selectExpr("fund_id", "1 AS valuations", "0 AS stakes")
        .union(stakes.selectExpr("fund_id", "0", "1"))
        .union(flows.selectExpr("fund_id", "0", "0"))
        .filter("fund_id IS NOT NULL")
    )
    row_counts = checkpoint(
        row_indicators.groupBy("fund_id").agg(
            *named(size="count(*) + sum(valuations) * sum(stakes)")
        )
    )
    return [
        fund.fund_id
        for fund in HotKeys("fund_id", row_counts, left_weight="size").slices.collect()
    ]


def _compute_holdings_by_fund(
    valuations: DataFrame, stakes: DataFrame, flows: DataFrame
) -> DataFrame:
    """Compute holdings, repartitioning each input by fund once for both the join and the running totals."""
    # Double the usual partition count, since each partition holds both stakes and unaggregated flows.
    num_partitions = 2 * int(
        flows.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    valuations, stakes, flows = (
        df.repartition(num_partitions, "fund_id") for df in (valuations, stakes, flows)
    )
    # Alias the join key, or Spark misses that the join result and flows are co-partitioned and shuffles their union.
    columns = named(fund_id="valued_fund", nav_share_chf=_NAV_SHARE)
    nav_shares = (
        valuations.withColumnRenamed("fund_id", "valued_fund")
        .join(stakes.hint("shuffle_hash"), F.expr("valued_fund = fund_id"))
        .select("investor_id", "date_id", "nav_id", "valuation_date", *columns)
    )
    flow_exprs = {
        "paid_in_chf": as_total(paid_in("amount_chf")),
        "distributions_chf": as_total(distributed("amount_chf")),
    }
    return with_running_totals(
        nav_shares, flows, POSITION_KEYS, DATE_ID_JOIN_KEYS, flow_exprs, net=False
    ).select(_HOLDING_COLUMNS)


def _compute_sliced_holdings(
    valuations: DataFrame, stakes: DataFrame, flows: DataFrame
) -> DataFrame:
    """Compute running totals once per position and valuation date, then join the valuations, including restatements.

    Both joins fan out, so both are salted for keys that are large on either side.
    """
    valuations = checkpoint(valuations)
    stakes = checkpoint(stakes)
    fund_day_keys = ["fund_id", "date_id"]
    fund_days = valuations.select(fund_day_keys).distinct()
    position_days = HotKeys("fund_id", stakes, fund_days, _ROWS_PER_SLICE).fan_out(
        stakes, "investor_id", fund_days, "date_id"
    )
    positions = with_running_totals(
        position_days, flows, POSITION_KEYS, DATE_ID_JOIN_KEYS, CHF_FLOWS
    )

    positions_per_day = fund_days.join(stakes.groupBy("fund_id").count(), "fund_id")
    hot_days = HotKeys(
        comma_list(fund_day_keys),
        positions_per_day,
        valuations,
        _ROWS_PER_SLICE,
        left_weight="count",
    )
    holdings = hot_days.fan_out(positions, "investor_id", valuations, "nav_id")
    return holdings.select("*", *named(nav_share_chf=_NAV_SHARE)).select(
        _HOLDING_COLUMNS
    )


def build_yearly_statements(
    fact_investor_cashflows: DataFrame, dim_investor: DataFrame, fx_rates: DataFrame
) -> DataFrame:
    """Sum each investor's cash flows by year in its base currency (default CHF), using the FX rate on each flow's date.

    Cash flows without a rate are excluded from the totals and counted in ``untranslated_rows``.
    """
    flows = fact_investor_cashflows.filter("cashflow_date IS NOT NULL")
    currencies = dim_investor.selectExpr(
        "investor_id", f"{clean_code('base_currency')} AS base_currency"
    )
    flows_with_currency = (
        HotKeys("investor_id", fact_investor_cashflows)
        .lookup(flows, "investor_cashflow_id", currencies)
        .selectExpr("*", "coalesce(base_currency, 'CHF') AS statement_currency")
    )
    return (
        with_rate_to_chf(
            flows_with_currency, fx_rates, "statement_currency", "cashflow_date"
        )
        .select("*", *named(translated=convert_from_chf("amount_chf")))
        .groupBy(
            "investor_id",
            *named(calendar_year="year(cashflow_date)"),
            "statement_currency",
        )
        .agg(
            *named(
                flow_rows="count(*)",
                untranslated_rows="count_if(rate IS NULL)",
                paid_in=total_paid_in("translated"),
                distributions=total_distributed("translated"),
            )
        )
    )


def compute_commitment_pacing(
    fact_commitments: DataFrame, fact_investor_cashflows: DataFrame
) -> DataFrame:
    """Compute yearly commitments, cash flows and running balances from each investor's first to last active year."""
    commitments = fact_commitments.selectExpr(
        "investor_id", "commitment_date AS day", "commitment_amount_chf"
    )
    flows = fact_investor_cashflows.selectExpr(
        "investor_id", "cashflow_date AS day", "amount_chf"
    )
    yearly_exprs = {
        "committed_chf": total("commitment_amount_chf", where="amount_chf IS NULL"),
        **CHF_FLOWS,
    }
    balance_exprs = {
        "unfunded_chf": "committed_chf - paid_in_chf",
        "cumulative_net_chf": "distributions_chf - paid_in_chf",
    }
    yearly_changes = (
        commitments.unionByName(flows, allowMissingColumns=True)
        .filter("day IS NOT NULL")
        .groupBy("investor_id", *named(calendar_year="year(day)"))
        .agg(*named(**yearly_exprs, **balance_exprs))
    )
    pacing = carry_forward(
        yearly_changes,
        ["investor_id"],
        "calendar_year",
        list(balance_exprs),
        list(yearly_exprs),
    )
    return pacing.select("investor_id", "calendar_year", *yearly_exprs, *balance_exprs)


def compute_lookthrough_exposure(
    fact_commitments: DataFrame, fact_asset_values: DataFrame, assets: DataFrame
) -> DataFrame:
    """Compute each investor's share of its funds' current holdings, by sector and country.

    Assets are pre-aggregated by fund, sector and country before the join to investors.
    """
    segment_keys = ["sector", "country"]
    holdings = (
        get_latest_asset_values(fact_asset_values, "fund_id", "fair_value_chf")
        .filter("fair_value_chf > 0")
        .join(assets.select("asset_id", *segment_keys), "asset_id", "left")
        .groupBy("fund_id", *segment_keys)
        .agg(*named(assets="count(*)", fair_value="double(sum(fair_value_chf))"))
    )
    shares = compute_ownership(fact_commitments).selectExpr(
        *POSITION_KEYS, f"{fraction('stake', 'all_stakes')} AS share"
    )
    exposures = (
        HotKeys("fund_id", fact_commitments)
        .fan_out(shares, "investor_id", holdings, "sector, country")
        .groupBy("investor_id", *segment_keys)
        .agg(*named(asset_count="sum(assets)", exposure_chf="sum(fair_value * share)"))
    )
    portfolio_total = "sum(exposure_chf) OVER (PARTITION BY investor_id)"
    return exposures.selectExpr(
        "*", f"exposure_chf / {portfolio_total} AS portfolio_share"
    )
