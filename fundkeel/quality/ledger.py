"""Cash flow ledger cleaning: deduplication, reversal matching and repair of invalid date keys."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fundkeel.functions import (
    chf_flows,
    clean_code,
    date_from_key,
    key_from_date,
    named,
    serial_from_date,
)
from fundkeel.operators.ranks import compute_value_ranks
from fundkeel.session import run_concurrently
from fundkeel.sources.files import checkpoint, spooled
from fundkeel.sources.raw import RawTables
from fundkeel.sources.stored import StoredTable


def write_clean_ledger(
    cashflows: DataFrame, dim_date: DataFrame, output_dir: str
) -> DataFrame:
    """Deduplicate and classify the cash flows, and return them with their outcomes.

    Overwrites these tables under ``output_dir``:

    - ``outcomes``: the returned DataFrame.
    - ``cashflows``: the valid cash flows, as a raw table with repaired date keys.
    - ``quarantine``: all other cash flows.
    - ``fund_totals``: each fund's CHF paid-in and distributions before and after cleaning.
    """
    spark = cashflows.sparkSession
    with spooled(
        _deduplicate_and_resolve_dates(cashflows, dim_date)
    ) as deduplicated_df:
        outcomes = StoredTable(spark, f"{output_dir}/outcomes").replace(
            _with_outcomes(deduplicated_df)
        )
    valid_df = outcomes.filter("outcome = 'KEPT'").withColumn(
        "date_key", F.expr(key_from_date("cashflow_date"))
    )
    combined_df = cashflows.selectExpr("fund_id", "amount_chf", "true AS is_raw").union(
        valid_df.selectExpr("fund_id", "amount_chf", "false")
    )
    totals = combined_df.groupBy("fund_id").agg(
        *named(**chf_flows("before_", "is_raw"), **chf_flows("after_", "NOT is_raw"))
    )
    run_concurrently(
        spark,
        [
            partial(
                RawTables(spark, output_dir).replace,
                "cashflows",
                valid_df.select(cashflows.columns),
            ),
            partial(
                StoredTable(spark, f"{output_dir}/quarantine").replace,
                outcomes.filter("outcome <> 'KEPT'"),
            ),
            partial(StoredTable(spark, f"{output_dir}/fund_totals").replace, totals),
        ],
    )
    return outcomes


def _deduplicate_and_resolve_dates(
    cashflows: DataFrame, dim_date: DataFrame
) -> DataFrame:
    """Drop exact duplicates. For an invalid ``date_key``, fall back to ``date_serial`` if it matches ``dim_date``."""
    date_lookup = dim_date.select(
        "full_date", *named(date_serial=serial_from_date("full_date"))
    )
    parsed_date = date_from_key("date_key")
    return (
        cashflows.groupBy(*cashflows.columns)
        .agg(*named(source_rows="count(*)"))
        .join(date_lookup, "date_serial", "left")
        .select(
            *cashflows.columns,
            "source_rows",
            *named(
                cashflow_date=f"coalesce({parsed_date}, full_date)",
                date_repaired=f"{parsed_date} IS NULL AND full_date IS NOT NULL",
                is_reversal=f"{clean_code('status')} <=> 'REVERSAL'",
            ),
        )
    )


def _with_outcomes(cashflows: DataFrame) -> DataFrame:
    outcome = """CASE WHEN paired_cashflow_id IS NOT NULL THEN 'CANCELLED'
                      WHEN is_reversal THEN 'UNMATCHED_REVERSAL'
                      WHEN cashflow_date IS NULL THEN 'UNDATED'
                      ELSE 'KEPT' END"""
    return (
        cashflows.join(_match_reversals(cashflows), "cashflow_id", "left")
        .select("*", *named(outcome=outcome))
        .drop("is_reversal")
    )


def _match_reversals(cashflows: DataFrame) -> DataFrame:
    """Pair the nth reversal with the nth original cash flow for each booking key, ordered by ``cashflow_id``.

    Matching by rank avoids pairwise row comparisons.
    """
    booking_key = "struct(fund_id, asset_id, cashflow_type, if(is_reversal, -amount, amount) AS amount)"
    bookings = cashflows.filter("amount <> 0").select(
        "cashflow_id", "is_reversal", *named(booking=booking_key)
    )
    # Rank only bookings that have a reversal. Checkpointing their keys lets Spark split skewed join partitions.
    reversed_bookings = checkpoint(
        bookings.filter("is_reversal").select("booking").distinct()
    )
    candidates = bookings.join(reversed_bookings, "booking", "left_semi")
    return (
        compute_value_ranks(candidates, ["booking", "is_reversal"], "cashflow_id")
        .groupBy("booking", "through")
        .agg(*named(one="min(cashflow_id)", other="max(cashflow_id)"))
        .filter("one < other")
        .selectExpr(
            "stack(2, one, other, other, one) AS (cashflow_id, paired_cashflow_id)"
        )
    )
