"""Multi-step jobs over the tables in a folder. Output goes to a scratch folder unless a path is given."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fundkeel.plans.end_to_end import run_scorecard_pipeline
from fundkeel.plans.warehouse import Warehouse, build_report
from fundkeel.sources.files import new_scratch_folder
from fundkeel.sources.raw import RawTables


def warehouse_build(
    spark: SparkSession,
    location: str,
    warehouse: str | None = None,
    prefix: str = "",
    ledger: str | None = None,
) -> DataFrame:
    """Build and publish the fourteen core models by layer, validate the mart, and report each model's row count.

    ``ledger`` is the output of ``clean_cashflow_ledger``, to be read in place of the raw cash flows.
    """
    return build_report(
        Warehouse.over(spark, location, warehouse, ledger).build(prefix=prefix)
    )


def extracts_to_scorecard(
    spark: SparkSession, location: str, warehouse: str | None = None
) -> DataFrame:
    """Ingest the source extracts, build the star schema and mart, and report each fund's latest multiples."""
    return run_scorecard_pipeline(
        spark,
        RawTables(spark, location),
        warehouse or new_scratch_folder(spark, "warehouse"),
    )
