"""Pro rata allocation of fund cash flows to investors, based on their stakes as of each cash flow date."""

from __future__ import annotations

from pyspark.sql import DataFrame

from fundkeel.functions import divide_to_cents, exact_share, named
from fundkeel.operators.running import with_totals
from fundkeel.operators.salting import HotKeys

_CASHFLOW_COLUMNS = [
    "cashflow_id",
    "fund_id",
    "date_id",
    "cashflow_date",
    "amount",
    "amount_chf",
]
_ALLOCATION_COLUMNS = ["cashflow_id", "investor_id", "fund_id", "cashflow_date"]


def with_total_stakes(fact_cashflows: DataFrame, stake_history: DataFrame) -> DataFrame:
    """Deduplicate cash flows and add ``all_stakes``, the sum of the fund's positive stakes as of the cash flow date."""
    flows = fact_cashflows.select(_CASHFLOW_COLUMNS).distinct()
    aggregations = {"all_stakes": "sum(total_change)"}
    return with_totals(
        flows, stake_history, ["fund_id"], ("cashflow_date", "since"), aggregations
    )


def get_unallocated_flows(flows: DataFrame) -> DataFrame:
    """Return the cash flows from ``with_total_stakes`` that cannot be allocated, with a reason code."""
    reason = "if(cashflow_date IS NULL, 'UNREAL_DATE', 'NO_INVESTORS')"
    return flows.filter("all_stakes = 0").selectExpr(
        *_CASHFLOW_COLUMNS, f"{reason} AS reason"
    )


def compute_rounded_allocations(
    flows: DataFrame, stake_history: DataFrame
) -> DataFrame:
    """Allocate each flow from ``with_total_stakes`` to investors as ``piece`` and ``piece_chf``, rounded to the cent.

    Exact division dominates the cost of allocation, so materialize the result instead of computing it twice.
    """
    stakes = stake_history.filter("stake > 0").drop("total_change")
    hot_funds = HotKeys("fund_id", flows, stakes).computed_once()
    flow_stakes = hot_funds.fan_out(
        flows.filter("all_stakes > 0"), "cashflow_id", stakes, "investor_id"
    )
    return flow_stakes.filter(
        "since <= cashflow_date AND (until IS NULL OR cashflow_date < until)"
    ).select(
        *_ALLOCATION_COLUMNS,
        "stake",
        "amount",
        "amount_chf",
        *named(
            commitment_share=exact_share("stake", "all_stakes"),
            piece=divide_to_cents("amount * stake", "all_stakes"),
            piece_chf=divide_to_cents("amount_chf * stake", "all_stakes"),
        ),
    )


def compute_rounding_residuals(allocations: DataFrame) -> DataFrame:
    """Return the residual of each cash flow whose ``compute_rounded_allocations`` rows do not sum to its amount.

    ``taker`` is the investor that absorbs it: the one with the largest stake, with ties going to the lowest ``investor_id``.
    """
    aggregations = named(
        left_over="max(amount) - sum(piece)",
        left_over_chf="max(amount_chf) - sum(piece_chf)",
        taker="min(struct(-stake, investor_id)).investor_id",
    )
    return (
        allocations.groupBy("cashflow_id")
        .agg(*aggregations)
        .filter("left_over != 0 OR left_over_chf != 0")
    )


def apply_rounding_residuals(allocations: DataFrame, residuals: DataFrame) -> DataFrame:
    """Add each residual to its assigned investor's allocation so totals reconcile in both native currency and CHF.

    The join key (cash flow, investor) is unique on both sides, so cash flows with many investors do not cause skew.
    """
    investor_residuals = residuals.withColumnRenamed("taker", "investor_id")
    return allocations.join(
        investor_residuals, ["cashflow_id", "investor_id"], "left"
    ).select(
        *_ALLOCATION_COLUMNS,
        "commitment_share",
        *named(
            amount="CAST(piece + coalesce(left_over, 0) AS DECIMAL(19,2))",
            amount_chf="CAST(piece_chf + coalesce(left_over_chf, 0) AS DECIMAL(19,2))",
            residual="CAST(coalesce(left_over, 0) AS DECIMAL(19,2))",
        ),
    )
