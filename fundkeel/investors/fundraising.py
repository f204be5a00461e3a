"""Fundraising metrics: investor concentration, top investors and closing rounds."""

from __future__ import annotations

from pyspark.sql import DataFrame

from fundkeel.functions import fraction, is_yes, named, total
from fundkeel.investors.stakes import get_positive_stakes
from fundkeel.operators.latest import get_top_n_per_key
from fundkeel.operators.running import over, running_window


def compute_concentration(fact_commitments: DataFrame) -> DataFrame:
    """Compute each fund's Herfindahl index and the CHF shares of its largest investor and top five investors."""
    stakes = get_positive_stakes(fact_commitments, "commitment_amount_chf")
    fund_stats = stakes.groupBy("fund_id").agg(
        *named(
            investor_count="count(*)",
            committed_chf=total("stake"),
            squares="sum(pow(stake, 2))",
        )
    )
    top_investor_stats = (
        get_top_n_per_key(stakes, ["fund_id"], "stake DESC, investor_id", 5, "place")
        .groupBy("fund_id")
        .agg(
            *named(
                largest_investor_id="min_by(investor_id, place)",
                largest="max(stake)",
                top_five="sum(stake)",
            )
        )
    )
    return fund_stats.join(top_investor_stats, "fund_id").select(
        "fund_id",
        "investor_count",
        "committed_chf",
        "largest_investor_id",
        *named(
            largest_share=fraction("largest", "committed_chf"),
            top_five_share=fraction("top_five", "committed_chf"),
            hhi="squares / pow(committed_chf, 2)",
        ),
    )


def get_largest_investors(
    fact_commitments: DataFrame,
    dim_fund: DataFrame,
    dim_investor: DataFrame,
    count: int,
) -> DataFrame:
    """Return the top ``count`` investors per strategy by CHF committed, with their shares of the strategy total."""
    investor_totals = (
        fact_commitments.groupBy("fund_id", "investor_id")
        .agg(*named(amount="sum(commitment_amount_chf)"))
        .join(dim_fund, "fund_id")
        .groupBy("strategy", "investor_id")
        .agg(*named(fund_count="count(*)", committed_chf=total("amount")))
        .filter("committed_chf > 0")
    )
    strategy_totals = investor_totals.groupBy("strategy").agg(
        *named(strategy_total="sum(committed_chf)")
    )
    return (
        get_top_n_per_key(
            investor_totals,
            ["strategy"],
            "committed_chf DESC, investor_id",
            count,
            "investor_rank",
        )
        .join(strategy_totals, "strategy")
        .join(dim_investor, "investor_id", "left")
        .select(
            "strategy",
            "investor_rank",
            "investor_id",
            "investor_name",
            "investor_type",
            "fund_count",
            "committed_chf",
            *named(share_of_strategy=fraction("committed_chf", "strategy_total")),
        )
    )


def summarize_closings(fact_commitments: DataFrame, dim_fund: DataFrame) -> DataFrame:
    """Summarize each fund's closings in date order: capital raised, new investors, side letters and share of fund size."""
    # Wrap the closing round in an array to make it a null-safe join key.
    commitments = fact_commitments.selectExpr("*", "array(closing_round) AS label")
    investor_rounds = commitments.groupBy("fund_id", "label", "investor_id").agg(
        *named(
            first_date="min(commitment_date)",
            side_letters=f"count_if({is_yes('side_letter_flag')})",
            amount="sum(commitment_amount)",
        )
    )
    order_by = "round_date NULLS LAST, label[0] NULLS LAST"
    rounds = (
        investor_rounds.groupBy("fund_id", "label")
        .agg(
            *named(round_date="min(first_date)", investor_count="count(*)"),
            *named(side_letters="sum(side_letters)", raised_amount=total("amount")),
        )
        .select(
            "*",
            *named(
                round_number=f"row_number() {over(['fund_id'], order_by)}",
                cumulative_raised=f"sum(raised_amount) {running_window(['fund_id'], order_by)}",
            ),
        )
    )
    new_investor_counts = (
        commitments.join(
            rounds.select("fund_id", "label", "round_number"), ["fund_id", "label"]
        )
        .groupBy("fund_id", "investor_id")
        .agg(*named(round_number="min(round_number)"))
        .groupBy("fund_id", "round_number")
        .count()
    )
    return (
        rounds.join(dim_fund, "fund_id", "left")
        .join(new_investor_counts, ["fund_id", "round_number"], "left")
        .selectExpr(
            "fund_id",
            "round_number",
            "label[0] AS closing_round",
            "round_date",
            "investor_count",
            "coalesce(count, 0) AS new_investors",
            "side_letters",
            "raised_amount",
            "cumulative_raised",
            f"{fraction('cumulative_raised', 'fund_size')} AS share_of_fund_size",
        )
    )
