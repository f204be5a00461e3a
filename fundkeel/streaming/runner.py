"""Helpers for reading raw tables as streams and writing streams to sinks."""

from __future__ import annotations

from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from fundkeel.sources.raw import RawTables
from fundkeel.sources.schemas import SCHEMAS

# Maximum files per micro-batch, which limits how much of a backlog is reprocessed after a failure.
FILES_PER_BATCH = 1_000


class Sink(Protocol):
    """Writes micro-batches to tables stored under ``location``."""

    location: str

    def absorb(self, batch_df: DataFrame, load_id: str) -> None:
        """Process one micro-batch. After a failure, the call is retried with the same rows and ``load_id``."""

    def read(self) -> DataFrame:
        """Return the sink's current output."""


def read_stream(
    spark: SparkSession,
    location: str,
    table: str,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Stream a raw table, usually a growing folder, with its declared schema. Fails if the table does not exist."""
    folder, _, name = RawTables(spark, location).current_path(table).rpartition("/")
    # By default Spark skips files over a week older than the newest one, such as copies with preserved timestamps.
    reader = spark.readStream.schema(SCHEMAS[table]).options(
        maxFileAge="36500d", maxFilesPerTrigger=files_per_batch
    )
    # The file source requires a directory unless the path is a glob, so use a glob that matches only this name.
    return reader.parquet(f"{folder}/{{{name}}}")


def start(stream_df: DataFrame, sink: Sink, every: str | None = None) -> StreamingQuery:
    """Start writing to the sink with trigger interval ``every``, e.g. ``"5 minutes"``, or ``availableNow`` if omitted.

    The checkpoint is stored alongside the sink's tables, because batch IDs are only meaningful for the two together.
    """
    writer = stream_df.writeStream.option(
        "checkpointLocation", f"{sink.location}/checkpoint"
    )
    writer = (
        writer.trigger(availableNow=True)
        if every is None
        else writer.trigger(processingTime=every)
    )
    return writer.foreachBatch(
        lambda batch_df, batch_id: sink.absorb(batch_df, f"batch{batch_id}")
    ).start()


def process_available(stream_df: DataFrame, sink: Sink) -> DataFrame:
    """Process all data that has arrived since the last run and return the sink's output."""
    start(stream_df, sink).awaitTermination()
    return sink.read()
