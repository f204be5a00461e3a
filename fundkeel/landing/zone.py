"""The landing zone: raw tables loaded incrementally from file deliveries."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from fundkeel.landing import lines
from fundkeel.session import run_concurrently
from fundkeel.sources.files import spooled
from fundkeel.sources.schemas import DELIVERED_TABLES, SCHEMAS
from fundkeel.sources.stored import StoredTable

_LINE_KEYS = ["file_id", "line_no"]
_MANIFEST_COLUMNS = ["file_id", "listed_for", "all_lines"]
_MANIFEST_SCHEMA = (
    StructType(list(SCHEMAS["extract_files"]))
    .add("listed_for", "string")
    .add("all_lines", "boolean")
)
_QUARANTINE_SCHEMA = "file_id BIGINT, line_no BIGINT, source_table STRING, reason STRING, column_name STRING, line_text STRING"


def get_quarantine_table(spark: SparkSession, location: str) -> StoredTable:
    """Return the table that stores rejected lines under ``location``."""
    return StoredTable(spark, f"{location}/quarantine", _LINE_KEYS, _QUARANTINE_SCHEMA)


class LandingZone:
    """Stores accepted rows for each of ``tables``, a quarantine table for rejected lines, and a delivery manifest.

    A raw table consists of the rows from each file's latest delivery in the manifest. Registering a new delivery
    therefore supersedes the old one atomically, without rewriting the table, and old rows are retained for audits.
    Lines are keyed by file ID and line number, so loads are idempotent. Deliveries are registered per
    table, so loading one table does not affect others in the same location.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        tables: Sequence[str] = DELIVERED_TABLES,
    ) -> None:
        self.spark = spark
        self.location = location
        self.tables = list(tables)
        self.deliveries = StoredTable(
            spark, f"{location}/deliveries", _MANIFEST_COLUMNS, _MANIFEST_SCHEMA
        )
        self.quarantine = get_quarantine_table(spark, location)

    def __getitem__(self, table: str) -> DataFrame:
        """Return a raw table without its lineage columns, as read by the warehouse."""
        return self.rows(table).drop(*_LINE_KEYS)

    def rows(self, table: str) -> DataFrame:
        """Return a raw table with each row's source file ID and line number."""
        return (
            self._accepted(table)
            .read()
            .join(self._current([table]), "file_id", "left_semi")
        )

    def land(
        self, extract_files: DataFrame, extract_lines: DataFrame, all_lines: bool = True
    ) -> None:
        """Parse the latest deliveries once, storing valid lines as rows and quarantining the rest.

        Deliveries already loaded with ``all_lines`` are skipped. The manifest is written last, so rows from an
        interrupted load are not visible until it is rerun.
        """
        completed_files = self.deliveries.read().filter(
            "all_lines AND listed_for = source_table"
        )
        pending_files = lines.get_latest_deliveries(extract_files).join(
            completed_files, "file_id", "left_anti"
        )
        with spooled(
            lines.compact(
                lines.validate_lines(pending_files, extract_lines, self.tables)
            ),
            "source_table",
        ) as validated_df:
            targets = [
                (self._accepted(table), lines.accepted_rows(validated_df, table))
                for table in self.tables
            ]
            targets.append((self.quarantine, lines.get_rejected_lines(validated_df)))
            run_concurrently(
                self.spark,
                [partial(target.insert_missing, df) for target, df in targets],
            )
        manifest_cols = {
            "listed_for": F.explode(F.lit(self.tables)),
            "all_lines": F.lit(all_lines),
        }
        self.deliveries.insert_missing(extract_files.withColumns(manifest_cols))

    def audit(self) -> DataFrame:
        """Reconcile loaded and expected row counts for each current delivery."""
        accepted_dfs = [
            self._accepted(table).read().selectExpr("file_id", "NULL")
            for table in self.tables
        ]
        validation_results = reduce(
            DataFrame.union,
            accepted_dfs,
            self.quarantine.read().select("file_id", "reason"),
        )
        return lines.load_audit(self._current(self.tables), validation_results)

    def _current(self, tables: Sequence[str]) -> DataFrame:
        manifest_df = self.deliveries.read().filter(F.col("listed_for").isin(*tables))
        return lines.get_latest_deliveries(manifest_df, "listed_for").filter(
            "source_table = listed_for"
        )

    def _accepted(self, table: str) -> StoredTable:
        schema = StructType([*SCHEMAS["extract_lines"][:2], *SCHEMAS[table]])
        return StoredTable(
            self.spark, f"{self.location}/accepted/{table}", _LINE_KEYS, schema
        )
