"""Fund ownership. A stake is the sum of an investor's commitments to a fund; only positive stakes count."""

from __future__ import annotations

from pyspark.sql import DataFrame

from fundkeel.functions import named
from fundkeel.operators.running import over, running_window
from fundkeel.operators.salting import HotKeys

POSITION_KEYS = ["fund_id", "investor_id"]


def get_positive_stakes(
    fact_commitments: DataFrame, amount_column: str = "commitment_amount"
) -> DataFrame:
    """Return one row per fund and investor with a positive ``stake``, regardless of commitment date or status."""
    return (
        fact_commitments.groupBy(*POSITION_KEYS)
        .agg(*named(stake=f"sum({amount_column})"))
        .filter("stake > 0")
    )


def fund_totals(stakes: DataFrame) -> DataFrame:
    """Sum the stakes per fund as ``all_stakes``, the denominator for ownership shares."""
    return stakes.groupBy("fund_id").agg(*named(all_stakes="sum(stake)"))


def compute_ownership(fact_commitments: DataFrame) -> DataFrame:
    """Return the positive stakes joined to their fund's total, ``all_stakes``."""
    stakes = get_positive_stakes(fact_commitments)
    return HotKeys("fund_id", fact_commitments).lookup(
        stakes, "investor_id", fund_totals(stakes), "inner"
    )


def build_stake_history(fact_commitments: DataFrame) -> DataFrame:
    """Build the stake history, with one row per fund, investor and non-null commitment date.

    ``stake`` is valid from ``since`` (inclusive) to ``until`` (exclusive, or null if open-ended). ``total_change``
    is the row's net change to the sum of the fund's positive stakes.
    """
    daily_commitments = (
        fact_commitments.filter("commitment_date IS NOT NULL")
        .groupBy(*POSITION_KEYS, *named(since="commitment_date"))
        .agg(*named(added="sum(commitment_amount)"))
    )
    stakes = daily_commitments.select(
        "*",
        *named(
            stake=f"sum(added) {running_window(POSITION_KEYS, 'since')}",
            until=f"lead(since) {over(POSITION_KEYS, 'since')}",
        ),
    )
    return stakes.selectExpr(
        *POSITION_KEYS,
        "since",
        "until",
        "stake",
        "greatest(stake, 0) - greatest(stake - added, 0) AS total_change",
    )
