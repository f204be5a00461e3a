"""Streaming jobs that process all available files in ``location``, ``files_per_batch`` at a time, and then stop.

A job rerun with the same ``output`` resumes from its checkpoint. Without ``output``, it starts in a scratch folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fundkeel.sources.files import new_scratch_folder
from fundkeel.sources.raw import RawTables
from fundkeel.streaming.funds import JCurveSink, LandingSink, ScorecardSink
from fundkeel.streaming.investors import InvestorFactSink, OverdraftSink
from fundkeel.streaming.runner import FILES_PER_BATCH, process_available, read_stream


def stream_nav_extracts(
    spark: SparkSession,
    location: str,
    output: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Ingest NAV extract lines as they arrive; a newer delivery of a file replaces the older one."""
    sink = LandingSink(
        spark,
        output or new_scratch_folder(spark, "stream"),
        RawTables(spark, location),
        "fund_navs",
    )
    return process_available(
        read_stream(spark, location, "extract_lines", files_per_batch), sink
    )


def stream_fact_investor_cashflows(
    spark: SparkSession,
    location: str,
    output: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Load each investor cash flow into the fact table exactly once."""
    sink = InvestorFactSink(
        spark, output or new_scratch_folder(spark, "stream"), RawTables(spark, location)
    )
    return process_available(
        read_stream(spark, location, "investor_cashflows", files_per_batch), sink
    )


def stream_jcurve(
    spark: SparkSession,
    location: str,
    output: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Incrementally update each fund's monthly J-curve; a late-arriving flow also updates all subsequent months."""
    sink = JCurveSink(spark, output or new_scratch_folder(spark, "stream"))
    return process_available(
        read_stream(spark, location, "cashflows", files_per_batch), sink
    )


def stream_fund_scorecard(
    spark: SparkSession,
    location: str,
    output: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Incrementally update each fund's multiples and cash-adjusted NAV from valuations and cash flows."""
    sink = ScorecardSink(spark, output or new_scratch_folder(spark, "stream"))
    streams = (
        read_stream(spark, location, table, files_per_batch)
        for table in ("fund_navs", "cashflows")
    )
    return process_available(sink.events(*streams), sink)


def stream_overdrawn_commitments(
    spark: SparkSession,
    location: str,
    output: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Emit an alert for each investor and fund whose capital calls exceed the commitment."""
    sink = OverdraftSink(
        spark, output or new_scratch_folder(spark, "stream"), RawTables(spark, location)
    )
    return process_available(
        read_stream(spark, location, "investor_cashflows", files_per_batch), sink
    )
