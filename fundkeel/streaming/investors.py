"""Investor-level tables fed by a stream of ``investor_cashflows``. Master data is read anew for every micro-batch."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fundkeel.functions import named, total
from fundkeel.models.facts import fact_investor_cashflows
from fundkeel.operators.running import running_window
from fundkeel.sources.bucketed import BucketedTable
from fundkeel.sources.raw import Tables
from fundkeel.sources.stored import StoredTable
from fundkeel.streaming.ledger import DailyTotals, Ledger

_POSITION_KEYS = ["investor_id", "fund_id"]


class InvestorFactSink:
    """Appends each investor cash flow to a fact table exactly once, enriched with the investor type."""

    def __init__(self, spark: SparkSession, location: str, raw: Tables) -> None:
        self.location = location
        self.raw = raw
        self.fact = StoredTable(
            spark,
            f"{location}/fact",
            ["investor_cashflow_id"],
            """investor_cashflow_id BIGINT, cashflow_id BIGINT, fund_id BIGINT, investor_id BIGINT,
               investor_type STRING, date_id BIGINT, cashflow_date DATE, cashflow_type STRING,
               amount DECIMAL(19,2), amount_chf DECIMAL(19,2),
               paid_in_amount_chf DECIMAL(19,2), distribution_amount_chf DECIMAL(19,2)""",
        )

    def absorb(self, batch_df: DataFrame, load_id: str) -> None:
        investors = self.raw["investors"].select("investor_id", "investor_type")
        columns = [
            *self.fact.key,
            "cashflow_id",
            *_POSITION_KEYS,
            "date_key",
            "cashflow_type",
            "amount",
            "amount_chf",
        ]
        flows = fact_investor_cashflows(batch_df.select(columns).distinct()).join(
            investors, "investor_id", "left"
        )
        self.fact.insert_missing(flows.select(self.fact.read().columns), load_id)

    def read(self) -> DataFrame:
        return self.fact.read()


class OverdraftSink:
    """Maintains one alert per investor and fund whose paid-in capital exceeds the commitment.

    A position is re-evaluated whenever it receives a capital call, so a late-arriving call can move its breach date
    earlier, and an alert is removed if an additional commitment has since resolved the breach.
    """

    def __init__(self, spark: SparkSession, location: str, raw: Tables) -> None:
        self.location = location
        self.raw = raw
        self.ledger = Ledger(spark, location, "investor_cashflow_id")
        self.days = DailyTotals(
            spark, location, _POSITION_KEYS, {"called": total("-amount")}
        )
        self.alerts = BucketedTable(
            spark,
            f"{location}/alerts",
            _POSITION_KEYS,
            """investor_id BIGINT, fund_id BIGINT, committed_amount DECIMAL(38,2),
               paid_in_amount DECIMAL(38,2), excess_amount DECIMAL(38,2), breach_date DATE""",
        )

    def absorb(self, batch_df: DataFrame, load_id: str) -> None:
        calls = fact_investor_cashflows(batch_df).filter("amount < 0")
        new_calls = self.ledger.admit(
            calls.select(
                "investor_cashflow_id", *_POSITION_KEYS, "cashflow_date", "amount"
            ),
            load_id,
        )
        self.days.add(new_calls, load_id)
        self.alerts.update(
            new_calls,
            lambda _: self._alerts_for(new_calls.select(_POSITION_KEYS).distinct()),
            load_id,
        )

    def read(self) -> DataFrame:
        return self.alerts.read()

    def _alerts_for(self, positions: DataFrame) -> DataFrame:
        commitments = self.raw["commitments"].join(
            positions, _POSITION_KEYS, "left_semi"
        )
        commitment_totals = commitments.groupBy(*_POSITION_KEYS).agg(
            *named(committed=total("commitment_amount"))
        )
        return (
            self.days.history(positions)
            .selectExpr(
                "*",
                f"sum(called) {running_window(_POSITION_KEYS, 'cashflow_date')} AS called_to_date",
            )
            .join(commitment_totals, _POSITION_KEYS, "left")
            .groupBy(*_POSITION_KEYS, *named(committed_amount="coalesce(committed, 0)"))
            .agg(
                *named(
                    paid_in_amount=total("called"),
                    breach_date="min(if(called_to_date > coalesce(committed, 0), cashflow_date, NULL))",
                )
            )
            .selectExpr(
                "* EXCEPT (breach_date)",
                "paid_in_amount - committed_amount AS excess_amount",
                "breach_date",
            )
            .filter("breach_date IS NOT NULL")
        )
