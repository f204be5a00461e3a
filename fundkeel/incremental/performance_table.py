"""A persisted performance table, refreshed incrementally with new and backdated cash flows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fundkeel.functions import CHF_FLOWS, chf_flows, multiples, named, total
from fundkeel.operators.running import with_running_totals, with_totals
from fundkeel.sources.bucketed import BucketedTable
from fundkeel.sources.stored import StoredTable

_FUND_DAY_KEYS = ["fund_id", "valuation_date_key"]
_VALUATION_COLUMNS = ["nav_id", *_FUND_DAY_KEYS, "nav_amount_chf"]
_DATE_JOIN_KEYS = ("valuation_date_key", "date_id")
_METRIC_COLUMNS = [*CHF_FLOWS, "tvpi"]
_SCHEMA = """nav_id BIGINT, fund_id BIGINT, valuation_date_key BIGINT, nav_amount_chf DECIMAL(19,2),
             paid_in_chf DECIMAL(38,2), distributions_chf DECIMAL(38,2), tvpi DECIMAL(38,6)"""


class PerformanceTable:
    """Stores CHF paid-in, distributions and TVPI per valuation, the underlying flows, and the last refresh's changes.

    Cash flows arrive daily and are applied by ``refresh``. Valuations arrive quarterly and require a full ``build``.
    """

    def __init__(self, spark: SparkSession, location: str) -> None:
        self.table = BucketedTable(
            spark, f"{location}/performance", ["fund_id"], _SCHEMA
        )
        self.flows = StoredTable(spark, f"{location}/flows", ["cashflow_id"])
        self.changes = StoredTable(spark, f"{location}/changes")

    def build(self, fact_nav: DataFrame, fact_cashflows: DataFrame) -> None:
        """Rebuild the table from all valuations and the given cash flows, discarding earlier refreshes."""
        flows = self.flows.replace(
            _aggregate_versioned_flows(fact_cashflows, after_version="NULL")
        )
        valuations = fact_nav.withColumnRenamed("date_id", "valuation_date_key")
        totals = with_totals(valuations, flows, ["fund_id"], _DATE_JOIN_KEYS, CHF_FLOWS)
        self.table.replace(
            totals.select(
                *_VALUATION_COLUMNS, *CHF_FLOWS, *named(tvpi=multiples()["tvpi"])
            )
        )

    def refresh(self, delivered_flows: DataFrame) -> DataFrame:
        """Apply new cash flows and return the affected valuations with their old and new metrics.

        Duplicates within a delivery are summed, as in a rebuild. A ``cashflow_id`` from an earlier delivery is treated
        as a replay and ignored. Totals are additive, so earlier flows are not aggregated again.
        """
        version = self.table.version()
        if not version:
            raise FileNotFoundError(
                f"No performance table has been built at {self.table.path}"
            )
        self.flows.insert_missing(
            _aggregate_versioned_flows(delivered_flows, after_version=version)
        )
        # Also picks up flows that an interrupted refresh recorded but never applied.
        pending_flows = self.flows.read().filter(f"after_version = {version}")
        changes = self.changes.replace(
            _compute_changes(self.table.read(pending_flows), pending_flows)
        )
        updated_rows = changes.select(
            *_VALUATION_COLUMNS,
            *named(**{name: f"new_{name}" for name in _METRIC_COLUMNS}),
        )
        self.table.update(
            changes,
            lambda existing: existing.join(changes, "nav_id", "left_anti").unionByName(
                updated_rows
            ),
        )
        return changes.drop("nav_amount_chf")

    def read(self) -> DataFrame:
        """Return the current performance metrics."""
        return self.table.read()


def _aggregate_versioned_flows(flows: DataFrame, after_version: int | str) -> DataFrame:
    """Sum duplicates into one row per cash flow, tagged with the table version that does not yet include it."""
    aggregations = named(
        amount_chf=total("amount_chf"), after_version=f"int({after_version})"
    )
    return flows.groupBy("cashflow_id", "fund_id", "date_id").agg(*aggregations)


def _compute_changes(existing: DataFrame, flows: DataFrame) -> DataFrame:
    delta_exprs = chf_flows("added_")
    deltas = with_running_totals(
        existing.select(_FUND_DAY_KEYS).distinct(),
        flows,
        ["fund_id"],
        _DATE_JOIN_KEYS,
        delta_exprs,
    )
    new_exprs = {name: f"({name} + added_{name})" for name in CHF_FLOWS}
    new_exprs["tvpi"] = multiples("nav_amount_chf", *new_exprs.values())["tvpi"]
    diff_columns = [
        column
        for name in _METRIC_COLUMNS
        for column in (f"{name} AS old_{name}", f"{new_exprs[name]} AS new_{name}")
    ]
    nonzero_deltas = deltas.filter(" OR ".join(f"{name} > 0" for name in delta_exprs))
    return existing.join(nonzero_deltas, _FUND_DAY_KEYS).selectExpr(
        *_VALUATION_COLUMNS, *diff_columns
    )
