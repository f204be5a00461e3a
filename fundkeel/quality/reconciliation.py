"""Reconciliations of figures reported independently by two sources."""

from __future__ import annotations

from pyspark.sql import DataFrame

from fundkeel.functions import (
    as_total,
    divide_to_cents,
    fraction,
    named,
    total_distributed,
    total_paid_in,
)
from fundkeel.investors.stakes import POSITION_KEYS
from fundkeel.models.valuations import (
    DATE_JOIN_KEYS,
    get_current_valuations,
    filter_valid_dates,
)
from fundkeel.operators.latest import get_latest_per_key
from fundkeel.operators.running import with_totals
from fundkeel.operators.salting import HotKeys
from fundkeel.sources.files import checkpoint

# Fund administrators round each investor allocation to a whole currency unit.
TOLERANCE_PER_ALLOCATION = "0.5"


def compare_flows_to_allocations(
    fact_cashflows: DataFrame, fact_investor_cashflows: DataFrame
) -> DataFrame:
    """Check that each fund cash flow has investor allocations that sum to its amount. Duplicate rows count once."""
    flows = fact_cashflows.groupBy("cashflow_id").agg(*named(fund_amount="max(amount)"))
    allocations = (
        fact_investor_cashflows.select(
            "investor_cashflow_id", "cashflow_id", "investor_id", "amount"
        )
        .distinct()
        .groupBy("cashflow_id")
        .agg(
            *named(
                rows="count(*)",
                investors="count(DISTINCT investor_id)",
                amount="sum(amount)",
            )
        )
    )
    return flows.join(allocations, "cashflow_id", "full").select(
        "cashflow_id",
        "fund_amount",
        *named(
            pieces="coalesce(rows, 0)",
            investor_count="coalesce(investors, 0)",
            allocated_amount=as_total("coalesce(amount, 0)"),
            gap="allocated_amount - fund_amount",
            match_status=f"""CASE WHEN fund_amount IS NULL THEN 'ORPHAN'
                                  WHEN pieces = 0 THEN 'UNALLOCATED'
                                  WHEN abs(gap) <= {TOLERANCE_PER_ALLOCATION} * pieces THEN 'MATCHED'
                                  ELSE 'BROKEN' END""",
        ),
    )


def compare_allocations_to_shares(
    fact_commitments: DataFrame, fact_investor_cashflows: DataFrame
) -> DataFrame:
    """Compute paid-in and distributions in excess of the pro rata share per fund and investor, in native currency.

    A cash flow's allocations can sum correctly and still go to the wrong investors. The excess amounts are what an
    equalization between investors would have to transfer. They are null for a fund with no positive commitment.
    """
    flow_aggs = {
        "paid_in": total_paid_in("amount"),
        "distributions": total_distributed("amount"),
    }
    allocations = fact_investor_cashflows.select(
        "investor_cashflow_id", *POSITION_KEYS, "amount"
    ).distinct()
    positions = checkpoint(
        allocations.unionByName(
            fact_commitments.select(*POSITION_KEYS, "commitment_amount"),
            allowMissingColumns=True,
        )
        .groupBy(*POSITION_KEYS)
        .agg(*named(stake=as_total("greatest(sum(commitment_amount), 0)"), **flow_aggs))
    )
    fund_totals = positions.groupBy("fund_id").agg(
        *named(**{f"fund_{name}": f"sum({name})" for name in ["stake", *flow_aggs]})
    )
    excess_exprs = {
        f"excess_{name}": f"{name} - {divide_to_cents(f'fund_{name} * stake', 'fund_stake')}"
        for name in flow_aggs
    }
    with_fund_totals = HotKeys("fund_id", positions).lookup(
        positions, "investor_id", fund_totals
    )
    return with_fund_totals.select(*positions.columns, *named(**excess_exprs))


def compare_nav_to_assets(
    fact_nav: DataFrame, fact_asset_values: DataFrame
) -> DataFrame:
    """Compare each fund's NAV with the total fair value of its assets on the same date, after restatements."""
    join_keys = ["fund_id", "valuation_date"]
    latest_asset_values = get_latest_per_key(
        filter_valid_dates(fact_asset_values),
        ["asset_id", "valuation_date"],
        ["asset_snapshot_id"],
        ["fund_id", "fair_value_chf"],
    )
    holdings = latest_asset_values.groupBy(*join_keys).agg(
        *named(assets="count(*)", held="sum(fair_value_chf)")
    )
    return (
        get_current_valuations(fact_nav, "nav_amount_chf")
        .join(holdings, join_keys, "full")
        .select(
            *join_keys,
            "nav_amount_chf",
            *named(
                asset_count="coalesce(assets, 0)",
                fair_value_chf=as_total("coalesce(held, 0)"),
                gap_chf="nav_amount_chf - fair_value_chf",
                gap_share=fraction("gap_chf", "nav_amount_chf"),
            ),
        )
    )


def compare_unfunded_to_ledger(
    fact_nav: DataFrame, fact_commitments: DataFrame, fact_cashflows: DataFrame
) -> DataFrame:
    """Compare each dated valuation's unfunded commitment with commitments minus paid-in to date, in native currency."""
    commitments = fact_commitments.selectExpr(
        "fund_id", "commitment_date AS day", "commitment_amount"
    )
    contributions = fact_cashflows.selectExpr(
        "fund_id", "cashflow_date AS day", "amount"
    ).filter("amount < 0")
    events = commitments.unionByName(contributions, allowMissingColumns=True)
    sums = {
        "committed_to_date": "sum(commitment_amount)",
        "paid_in_to_date": total_paid_in("amount"),
    }
    return with_totals(
        filter_valid_dates(fact_nav),
        events,
        ["fund_id"],
        ("valuation_date", "day"),
        sums,
    ).select(
        "nav_id",
        "fund_id",
        "valuation_date",
        *sums,
        *named(
            computed_unfunded="committed_to_date - paid_in_to_date",
            reported_unfunded="unfunded_commitment",
            gap="reported_unfunded - computed_unfunded",
        ),
    )


def compare_asset_totals_to_ledger(
    fact_asset_values: DataFrame, fact_cashflows: DataFrame
) -> DataFrame:
    """Return asset valuations whose cumulative invested amount or proceeds differ from the asset's booked flows."""
    flows = fact_cashflows.filter("asset_id IS NOT NULL").select(
        "cashflow_id", "asset_id", "cashflow_date", "amount"
    )
    sums = {
        "ledger_invested": total_paid_in("amount"),
        "ledger_proceeds": total_distributed("amount"),
    }
    return (
        with_totals(
            filter_valid_dates(fact_asset_values),
            flows.distinct(),
            ["asset_id"],
            DATE_JOIN_KEYS,
            sums,
        )
        .selectExpr(
            "asset_snapshot_id",
            "asset_id",
            "valuation_date",
            "cumulative_invested AS reported_invested",
            "ledger_invested",
            "cumulative_proceeds AS reported_proceeds",
            "ledger_proceeds",
        )
        .filter(
            "reported_invested <> ledger_invested OR reported_proceeds <> ledger_proceeds"
        )
        .dropDuplicates(["asset_snapshot_id"])
    )
