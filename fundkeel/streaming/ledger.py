"""Persistent streaming state: the cash flows already processed and their daily totals."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession

from fundkeel.functions import comma_list, named
from fundkeel.sources.bucketed import BucketedTable
from fundkeel.sources.stored import StoredTable


class Ledger:
    """Deduplicates flows across loads. Booked flows are immutable, so rows with the same ``id_col`` are duplicates."""

    def __init__(self, spark: SparkSession, location: str, id_col: str) -> None:
        self.flows = StoredTable(spark, f"{location}/flows", [id_col])

    def admit(self, flows: DataFrame, load_id: str) -> DataFrame:
        """Insert and return the flows not seen in an earlier load. Retrying a load returns the same flows."""
        return self.flows.insert_missing(flows.distinct(), load_id)


class DailyTotals:
    """Maintains the ``flows`` count and the monetary aggregates ``sums`` per day and ``key_cols``, e.g. per fund."""

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        key_cols: Sequence[str],
        sums: Mapping[str, str],
    ) -> None:
        self.day = [*key_cols, "cashflow_date"]
        self.aggregates = {"flows": "count(*)", **sums}
        column_defs = [
            *(f"{name} BIGINT" for name in key_cols),
            "cashflow_date DATE",
            "flows BIGINT",
        ]
        column_defs += [f"{name} DECIMAL(38,2)" for name in sums]
        self.table = BucketedTable(
            spark, f"{location}/days", key_cols, comma_list(column_defs)
        )

    def add(self, new_flows: DataFrame, load_id: str) -> None:
        """Add new, deduplicated flows to the daily totals, skipping those without a date."""
        dated_flows = new_flows.filter("cashflow_date IS NOT NULL")
        increments = dated_flows.groupBy(*self.day).agg(*named(**self.aggregates))
        sum_exprs = named(**{name: f"sum({name})" for name in self.aggregates})
        self.table.update(
            dated_flows,
            lambda df: df.unionByName(increments).groupBy(*self.day).agg(*sum_exprs),
            load_id,
        )

    def history(self, keys_df: DataFrame) -> DataFrame:
        """Return all daily totals for the given keys, reading only their buckets."""
        return self.table.read(keys_df)
