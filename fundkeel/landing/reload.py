"""Full reload: overwrite every raw table from its CSV extract."""

from __future__ import annotations

import logging
from collections.abc import Mapping, Sequence
from functools import partial

from py4j.protocol import Py4JJavaError
from pyspark import cloudpickle
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from fundkeel.functions import named
from fundkeel.landing import batches
from fundkeel.landing.records import csv_records, find_multiline_files
from fundkeel.session import run_concurrently
from fundkeel.sources import files
from fundkeel.sources.csv_format import build_record_patterns, split_fields
from fundkeel.sources.raw import MissingTablesError, RawTables
from fundkeel.sources.schemas import RAW_SCHEMAS, WIDEST_SCHEMAS

log = logging.getLogger(__name__)

# These tables have user-entered names and notes, so embedded line breaks are expected. The others contain codes.
_FREE_TEXT_TABLES = ("funds", "investors", "asset_master", "fx_rates")

# Pickle by value so executors need only NumPy and PyArrow installed, not this library.
cloudpickle.register_pickle_by_value(batches)


def parse_records(records: DataFrame, table: str) -> DataFrame:
    """Parse ``csv_records`` output into the table's schema by position. Evaluating an invalid record fails the job.

    Optional trailing columns are null for files that omit them.
    """
    schemas_by_field_count = {
        len(schema): schema for schema in (RAW_SCHEMAS[table], WIDEST_SCHEMAS[table])
    }
    if len(schemas_by_field_count) > 1:
        _require_one_layout_per_file(records)
    schema = WIDEST_SCHEMAS[table]
    expected_field_counts = " or ".join(map(str, schemas_by_field_count))
    layout = batches.RecordLayout(
        table,
        to_arrow_schema(schema),
        expected_field_counts,
        *build_record_patterns(schemas_by_field_count.values()),
    )
    return records.mapInArrow(
        partial(batches.typed_batches, layout), schema.toNullable()
    )


def reload_raw(
    spark: SparkSession,
    extract_folder: str,
    raw_location: str,
    file_names: Mapping[str, str] | None = None,
) -> RawTables:
    """Overwrite each raw table from ``<extract_folder>/<table>.csv``, creating the table if it does not exist.

    An extract is a single file of any size or a folder of files. ``file_names`` overrides the file name per table and
    limits the load to those tables. A table keeps its previous contents if its extract is rejected or its load is
    interrupted, so the reload is always safe to rerun.

    Only free-text extracts are scanned for multiline records up front. Other loads are retried with multiline
    handling if they encounter one.
    """
    file_names = file_names or {table: f"{table}.csv" for table in RAW_SCHEMAS}
    paths = {table: f"{extract_folder}/{name}" for table, name in file_names.items()}
    missing_files = [
        file_names[table]
        for table, path in paths.items()
        if not files.exists(spark, path)
    ]
    if missing_files:
        raise MissingTablesError(extract_folder, missing_files)
    raw_tables = RawTables(spark, raw_location)

    def overwrite_table(
        table: str, multiline_files: Sequence[str] | None = None
    ) -> None:
        with csv_records(spark, paths[table], multiline_files) as records:
            raw_tables.replace(table, parse_records(records, table))

    def load_table(table: str) -> None:
        if table in _FREE_TEXT_TABLES:
            overwrite_table(table)
            return
        try:
            overwrite_table(table, multiline_files=[])
        except (PySparkException, Py4JJavaError):
            # A fragment of a multiline record can cause any error, so re-raise only if there are no such records.
            multiline_files = find_multiline_files(spark, paths[table])
            if not multiline_files:
                raise
            log.warning(
                "Loading %s again, as %s has line breaks inside quotes",
                table,
                paths[table],
            )
            overwrite_table(table, multiline_files)

    run_concurrently(spark, [partial(load_table, table) for table in paths])
    return raw_tables


def _require_one_layout_per_file(records: DataFrame) -> None:
    """Raise if a file has inconsistent field counts, since a truncated record could match the narrower schema."""
    comma_count = "octet_length(record) - octet_length(replace(record, ','))"
    field_count = f"""if(contains(record, '"'), size({split_fields("record")}), {comma_count} + 1)"""
    field_counts_df = records.select("file", *named(width=field_count))
    mismatch = (
        field_counts_df.groupBy("file")
        .agg(*named(least="min(width)", most="max(width)"))
        .where("least < most")
        .first()
    )
    if mismatch is not None:
        raise ValueError(
            f"{mismatch.file} has records of {mismatch.least} and of {mismatch.most} soundly quoted fields"
        )
