"""Incremental loading of the cash flow fact table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fundkeel.models.facts import FLOW_DIRECTION_COLUMNS, fact_cashflows
from fundkeel.models.staging import stg_cashflows
from fundkeel.sources.stored import StoredTable


class CashflowFact:
    """Fact table with one row per ``cashflow_id``, tagged with the number of the load that inserted it."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.table = StoredTable(spark, path, ["cashflow_id"])

    def merge(self, cashflows: DataFrame, load_number: int) -> DataFrame:
        """Insert the raw ``cashflows`` missing from the table, regardless of age, and return the inserted rows.

        Booked cash flows are immutable, so duplicates, replays and retries of an interrupted load add no extra rows.
        """
        booking_columns = [
            "cashflow_id",
            "fund_id",
            "date_id",
            "cashflow_date",
            "amount",
            "amount_chf",
        ]
        flows = (
            fact_cashflows(stg_cashflows(cashflows))
            .select(*booking_columns, "batch_id")
            .distinct()
        )
        rows = flows.selectExpr(
            *booking_columns,
            *FLOW_DIRECTION_COLUMNS,
            "batch_id",
            f"{int(load_number)} AS load_number",
        )
        return self.table.insert_missing(rows)

    def read(self) -> DataFrame:
        """Return the current contents of the fact table."""
        return self.table.read()
