"""Fund-level streaming sinks: landed valuations, J-curves and the scorecard."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from fundkeel.functions import CHF_FLOWS, multiples, named, total
from fundkeel.landing.zone import LandingZone
from fundkeel.models.staging import stg_cashflows, stg_nav
from fundkeel.models.valuations import get_latest_valuations
from fundkeel.operators.running import running_window
from fundkeel.session import run_concurrently
from fundkeel.sources.bucketed import BucketedTable
from fundkeel.sources.raw import Tables
from fundkeel.sources.stored import StoredTable
from fundkeel.streaming.ledger import DailyTotals, Ledger

_FLOW_COLUMNS = [
    "cashflow_id",
    "fund_id",
    "cashflow_date_key",
    "cashflow_date",
    "amount_chf",
]
_VALUATION_COLUMNS = ["fund_id", "valuation_date", "nav_id", "nav_amount_chf"]


class LandingSink:
    """Ingests a stream of ``extract_lines`` into one raw table and quarantines rejected lines.

    ``extract_files`` is reloaded for every micro-batch, so a delivery must be listed there before its lines are sent.
    """

    def __init__(
        self, spark: SparkSession, location: str, delivered: Tables, table: str
    ) -> None:
        self.location = location
        self.delivered = delivered
        self.table = table
        self.zone = LandingZone(spark, location, [table])

    def absorb(self, batch_df: DataFrame, load_id: str) -> None:
        self.zone.land(self.delivered["extract_files"], batch_df, all_lines=False)

    def read(self) -> DataFrame:
        return self.zone.rows(self.table)


class JCurveSink:
    """Maintains each fund's monthly CHF J-curve from a stream of ``cashflows``. Undated flows are quarantined."""

    def __init__(self, spark: SparkSession, location: str) -> None:
        self.spark = spark
        self.location = location
        self.ledger = Ledger(spark, location, "cashflow_id")
        self.quarantine = StoredTable(spark, f"{location}/quarantine")
        self.curves = BucketedTable(
            spark,
            f"{location}/curves",
            ["fund_id"],
            """fund_id BIGINT, month_start DATE, flow_count BIGINT,
               net_cashflow_chf DECIMAL(38,2), cumulative_net_chf DECIMAL(38,2)""",
        )

    def absorb(self, batch_df: DataFrame, load_id: str) -> None:
        new_flows = self.ledger.admit(
            stg_cashflows(batch_df).select(_FLOW_COLUMNS), load_id
        )
        dated_flows = new_flows.filter("cashflow_date IS NOT NULL")
        run_concurrently(
            self.spark,
            [
                lambda: self.curves.update(
                    dated_flows, partial(self._revised_curves, dated_flows), load_id
                ),
                lambda: self.quarantine.append(
                    new_flows.filter("cashflow_date IS NULL"), load_id
                ),
            ],
        )

    def read(self) -> DataFrame:
        return self.curves.read()

    @staticmethod
    def _revised_curves(new_flows: DataFrame, existing_curves: DataFrame) -> DataFrame:
        """Merge new flows into the existing monthly totals and recompute each fund's cumulative net cash flow."""
        increments = new_flows.selectExpr(
            "fund_id",
            "trunc(cashflow_date, 'month') AS month_start",
            "1L AS flow_count",
            "amount_chf AS net_cashflow_chf",
        )
        return (
            increments.unionByName(existing_curves.drop("cumulative_net_chf"))
            .groupBy("fund_id", "month_start")
            .agg(
                *named(
                    flow_count="sum(flow_count)",
                    net_cashflow_chf=total("net_cashflow_chf"),
                )
            )
            .select(
                "*",
                *named(
                    cumulative_net_chf=f"sum(net_cashflow_chf) {running_window(['fund_id'], 'month_start')}"
                ),
            )
        )


class ScorecardSink:
    """Maintains each fund's latest multiples and its NAV adjusted for cash flows after the valuation date."""

    def __init__(self, spark: SparkSession, location: str) -> None:
        self.spark = spark
        self.location = location
        self.ledger = Ledger(spark, location, "cashflow_id")
        self.days = DailyTotals(spark, location, ["fund_id"], CHF_FLOWS)
        self.scorecard = BucketedTable(
            spark,
            f"{location}/scorecard",
            ["fund_id"],
            """fund_id BIGINT, valuation_date DATE, nav_id BIGINT, nav_amount_chf DECIMAL(19,2),
               paid_in_chf DECIMAL(38,2), distributions_chf DECIMAL(38,2),
               dpi DECIMAL(38,6), rvpi DECIMAL(38,6), tvpi DECIMAL(38,6),
               later_flows BIGINT, adjusted_nav_chf DECIMAL(38,2)""",
        )

    @staticmethod
    def events(fund_navs: DataFrame, cashflows: DataFrame) -> DataFrame:
        """Union both streams into this sink's input stream, so that they share a single checkpoint."""
        flows = stg_cashflows(cashflows).select(_FLOW_COLUMNS)
        return (
            stg_nav(fund_navs)
            .select(_VALUATION_COLUMNS)
            .unionByName(flows, allowMissingColumns=True)
        )

    def absorb(self, batch_df: DataFrame, load_id: str) -> None:
        new_flows = self.ledger.admit(
            batch_df.filter("cashflow_id IS NOT NULL").select(_FLOW_COLUMNS), load_id
        )
        self.days.add(new_flows, load_id)
        self.scorecard.update(
            batch_df, partial(self._revised_scorecard, batch_df), load_id
        )

    def read(self) -> DataFrame:
        return self.scorecard.read().drop("nav_id")

    def _revised_scorecard(
        self, batch_df: DataFrame, existing_df: DataFrame
    ) -> DataFrame:
        latest_navs = get_latest_valuations(
            batch_df.select(_VALUATION_COLUMNS).union(
                existing_df.select(_VALUATION_COLUMNS)
            ),
            "nav_amount_chf",
        )
        is_after_valuation = "cashflow_date > valuation_date"
        positions = (
            latest_navs.join(self.days.history(batch_df), "fund_id", "left")
            .groupBy(*_VALUATION_COLUMNS)
            .agg(
                *named(
                    **{
                        name: total(f"if({is_after_valuation}, 0, {name})")
                        for name in CHF_FLOWS
                    },
                    later_flows=f"sum(if({is_after_valuation}, flows, 0))",
                    later_net=total(
                        f"if({is_after_valuation}, distributions_chf - paid_in_chf, 0)"
                    ),
                )
            )
        )
        metrics = named(
            **multiples(),
            later_flows="later_flows",
            adjusted_nav_chf="nav_amount_chf - later_net",
        )
        return positions.select(*_VALUATION_COLUMNS, *CHF_FLOWS, *metrics)
