"""SCD Type 2 history built from full snapshot deliveries: when each record was inserted, updated or deleted."""

from __future__ import annotations

import datetime as dt
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession

from fundkeel.functions import comma_list, named
from fundkeel.landing import lines
from fundkeel.landing.zone import get_quarantine_table
from fundkeel.operators.latest import get_latest_per_key
from fundkeel.operators.running import over, running_window
from fundkeel.session import run_concurrently
from fundkeel.sources.bucketed import BucketedTable
from fundkeel.sources.files import spooled
from fundkeel.sources.schemas import DELIVERED_TABLES, SCHEMAS
from fundkeel.sources.stored import StoredTable

_RECORD_KEYS = ["file_name", "record_id"]
_VERSION_COLUMNS = {
    "file_name": "STRING",
    "record_id": "BIGINT",
    "file_id": "BIGINT",
    "line_no": "BIGINT",
    "valid_from": "TIMESTAMP_NTZ",
    "valid_to": "TIMESTAMP_NTZ",
    "deliveries": "BIGINT",
    "end_reason": "STRING",
}


class RecordHistory:
    """Maintains a history table per source table, a quarantine for invalid lines, and a log of ingested deliveries.

    A version stays open while consecutive deliveries of a file contain the record with the same typed values. It is
    closed as CHANGED or DROPPED, and a record that reappears starts a new version. Records are deduplicated within a
    delivery by keeping the last line.
    """

    def __init__(self, spark: SparkSession, location: str) -> None:
        self.spark = spark
        self.location = location
        self.deliveries = StoredTable(
            spark, f"{location}/deliveries", ["file_id"], SCHEMAS["extract_files"]
        )
        self.quarantine = get_quarantine_table(spark, location)

    def table(self, name: str) -> BucketedTable:
        """Return the history table for one source table, including its typed value columns."""
        column_types = {
            column.name: column.dataType.simpleString() for column in SCHEMAS[name]
        }
        schema = comma_list(
            f"{column} {data_type}"
            for column, data_type in (_VERSION_COLUMNS | column_types).items()
        )
        return BucketedTable(
            self.spark, f"{self.location}/history/{name}", ["file_name"], schema
        )

    def add(self, extract_files: DataFrame, extract_lines: DataFrame) -> None:
        """Ingest new deliveries. Each must be later than all stored deliveries of the same file.

        Earlier deliveries are not read again. New deliveries are logged last and the version merge is idempotent,
        so an interrupted run is safe to retry.
        """
        with spooled(self._numbered(extract_files)) as deliveries:
            late_delivery = deliveries.filter("is_new AND precedes_stored").first()
            if late_delivery is not None:
                raise ValueError(
                    f"Delivery {late_delivery.file_id} is older than the stored history of {late_delivery.file_name}"
                )
            new_deliveries = deliveries.filter("is_new")
            with spooled(
                lines.compact(lines.validate_lines(new_deliveries, extract_lines)),
                "source_table",
            ) as parsed:

                def update_history(table: str) -> None:
                    records = lines.accepted_rows(parsed, table)
                    self.table(table).update(
                        new_deliveries,
                        partial(
                            _merge_versions, records, deliveries, SCHEMAS[table].names
                        ),
                    )

                quarantine_rejected = partial(
                    self.quarantine.insert_missing, lines.get_rejected_lines(parsed)
                )
                run_concurrently(
                    self.spark,
                    [
                        *(partial(update_history, table) for table in DELIVERED_TABLES),
                        quarantine_rejected,
                    ],
                )
            self.deliveries.append(
                new_deliveries.select(SCHEMAS["extract_files"].names)
            )

    def versions(self) -> DataFrame:
        """Return the version metadata for all tables, without the record values."""
        first_column, *other_columns = _VERSION_COLUMNS
        tables = (
            self.table(table)
            .read()
            .select(first_column, *named(source_table=f"'{table}'"), *other_columns)
            for table in DELIVERED_TABLES
        )
        return reduce(DataFrame.union, tables)

    def as_of(self, table: str, timestamp: dt.datetime) -> DataFrame:
        """Return a snapshot of the table as of a timezone-naive timestamp, including deliveries at that exact time."""
        cutoff = f"TIMESTAMP_NTZ'{timestamp.isoformat()}'"
        snapshot = (
            self.table(table)
            .read()
            .filter(
                f"valid_from <= {cutoff} AND (valid_to IS NULL OR {cutoff} < valid_to)"
            )
        )
        return snapshot.select(SCHEMAS[table].names)

    def _numbered(self, extract_files: DataFrame) -> DataFrame:
        """Union the stored and new deliveries and add ``turn``, a sequence number per file name."""
        existing = self.deliveries.read()
        file_window = over(["file_name"], "file_id")
        new_deliveries = extract_files.join(
            existing, "file_id", "left_anti"
        ).selectExpr("*", "true AS is_new")
        return new_deliveries.unionByName(
            existing.selectExpr("*", "false AS is_new")
        ).select(
            "*",
            *named(
                turn=f"bigint(row_number() {file_window})",
                precedes_stored=f"NOT lead(is_new) {file_window}",
            ),
        )


def _merge_versions(
    records: DataFrame, deliveries: DataFrame, columns: list[str], versions: DataFrame
) -> DataFrame:
    """Merge new records into the stored versions using gaps-and-islands grouping.

    Both are ranges of delivery sequence numbers. Adjacent or overlapping ranges with equal values become one version.
    """
    record_expr = f"struct({comma_list(columns)}) AS record"
    packed_records = records.selectExpr(
        "file_id", f"{columns[0]} AS record_id", "line_no", record_expr
    )
    ranges = (
        get_latest_per_key(
            packed_records, ["file_id", "record_id"], ["line_no"], ["record"]
        )
        .selectExpr("*", "1L AS deliveries")
        .unionByName(
            versions.selectExpr(
                "file_id", "record_id", "line_no", record_expr, "deliveries"
            )
        )
        .join(deliveries, "file_id")
        .selectExpr("*", "turn + deliveries AS end_turn")
    )
    window_args = (_RECORD_KEYS, "turn, end_turn")
    prev_max_end = f"max(end_turn) {over(_RECORD_KEYS, 'turn, end_turn ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING')}"
    merged = (
        ranges.select(
            "*",
            *named(
                continues=f"record <=> lag(record) {over(*window_args)} AND turn <= {prev_max_end}"
            ),
        )
        .select(
            "*",
            *named(version=f"count_if(NOT continues) {running_window(*window_args)}"),
        )
        .select(
            "*",
            *named(
                ends=f"max(end_turn) OVER (PARTITION BY {comma_list(_RECORD_KEYS)}, version)"
            ),
        )
        .filter("NOT continues")
        .select("*", *named(is_changed=f"lead(turn) {over(*window_args)} <=> ends"))
    )
    end_timestamps = deliveries.selectExpr(
        "file_name", "turn AS ends", "delivered_at AS valid_to"
    )
    return merged.join(end_timestamps, ["file_name", "ends"], "left").select(
        *_RECORD_KEYS,
        "file_id",
        "line_no",
        "valid_to",
        "record.*",
        *named(
            valid_from="delivered_at",
            deliveries="ends - turn",
            end_reason="CASE WHEN is_changed THEN 'CHANGED' WHEN valid_to IS NOT NULL THEN 'DROPPED' END",
        ),
    )
