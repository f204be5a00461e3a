"""Validate the lines of delivered CSV files and cast them to their table's schema.

Lines are independent of each other, so a very large file can be parsed by many tasks. Lines from all
tables are validated in a single pass, each against its own table's schema.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StringType

from fundkeel.functions import comma_list, named
from fundkeel.operators.latest import get_latest_per_key
from fundkeel.sources.csv_format import (
    is_fully_parsed,
    is_plain_record,
    parse_value,
    split_fields,
    unquote_fields,
)
from fundkeel.sources.schemas import DELIVERED_TABLES, RAW_SCHEMAS

REJECT_COLUMNS = [
    "file_id",
    "line_no",
    "source_table",
    "reason",
    "column_name",
    "line_text",
]


def get_latest_deliveries(extract_files: DataFrame, *partition_cols: str) -> DataFrame:
    """Return the latest delivery for each file name, which fully supersedes earlier deliveries."""
    return get_latest_per_key(
        extract_files,
        [*partition_cols, "file_name"],
        ["file_id"],
        ["source_table", "expected_rows"],
    )


def _case_by_table(expressions: Mapping[str, str]) -> str:
    branches = " ".join(
        f"WHEN '{table}' THEN {expression}" for table, expression in expressions.items()
    )
    return f"CASE source_table {branches} END"


def _get_numeric_types(tables: Sequence[str]) -> list[DataType]:
    types = dict.fromkeys(
        column.dataType for table in tables for column in RAW_SCHEMAS[table]
    )
    return [data_type for data_type in types if not isinstance(data_type, StringType)]


def _column_specs_sql(tables: Sequence[str]) -> str:
    """Build SQL for the column specs of a line's table: name, required flag, and numeric type index (or -1)."""
    type_indices = {
        data_type: index for index, data_type in enumerate(_get_numeric_types(tables))
    }

    def build_column_structs(table: str) -> str:
        return comma_list(
            f"named_struct('name', '{column.name}', 'required', {not column.nullable}, "
            f"'kind', {type_indices.get(column.dataType, -1)})"
            for column in RAW_SCHEMAS[table]
        )

    return _case_by_table(
        {table: f"array({build_column_structs(table)})" for table in tables}
    )


def _field_error_code_sql(tables: Sequence[str]) -> str:
    """Build SQL that checks ``field`` against ``spec``: 1 if required but empty, 2 if an invalid number, else 0."""
    numeric_checks = " ".join(
        f"WHEN spec.kind = {index} THEN if({parse_value('field', data_type)} IS NULL, 2, 0)"
        for index, data_type in enumerate(_get_numeric_types(tables))
    )
    return f"CASE WHEN field IS NULL THEN int(spec.required) WHEN spec.kind < 0 THEN 0 {numeric_checks} END"


def validate_lines(
    extract_files: DataFrame,
    extract_lines: DataFrame,
    tables: Sequence[str] = DELIVERED_TABLES,
) -> DataFrame:
    """Validate the data lines of the listed files for ``tables``, adding parsed ``fields`` and a rejection ``reason``.

    The reason is the first match among MALFORMED (invalid quoting or wrong field count), MISSING_VALUE
    and BAD_NUMBER, or null for a valid line. ``column_name`` is the leftmost column with that error.
    """
    selected_files = extract_files.filter(F.col("source_table").isin(*tables)).select(
        "file_id", "source_table"
    )
    lines_df = extract_lines.filter("line_no <> 1").join(selected_files, "file_id")

    column_specs = _column_specs_sql(tables)
    is_plain = _case_by_table(
        {table: is_plain_record("line_text", RAW_SCHEMAS[table]) for table in tables}
    )
    is_well_formed = f"size(pieces) = size({column_specs}) AND {is_fully_parsed('pieces', 'line_text')}"
    field_errors = f"zip_with({unquote_fields('pieces')}, {column_specs}, (field, spec) -> {_field_error_code_sql(tables)})"
    # Only lines that fail the fast-path check are validated field by field. Malformed lines get null `faults`.
    intermediate_cols = {
        "pieces": f"if({is_plain}, NULL, {split_fields('line_text')})",
        "faults": f"CASE WHEN pieces IS NULL THEN array() WHEN {is_well_formed} THEN {field_errors} END",
    }
    for name, expression in intermediate_cols.items():
        # Exploding a one-element array stops Spark from inlining the expression into every downstream filter.
        lines_df = lines_df.selectExpr("*", f"explode(array({expression})) AS {name}")

    error_position = "coalesce(nullif(array_position(faults, 1), 0), nullif(array_position(faults, 2), 0))"
    validation_cols = named(
        reason="""CASE WHEN faults IS NULL THEN 'MALFORMED'
                       WHEN array_contains(faults, 1) THEN 'MISSING_VALUE'
                       WHEN array_contains(faults, 2) THEN 'BAD_NUMBER' END""",
        column_name=f"element_at({column_specs}, int({error_position})).name",
    )
    fields = named(fields=unquote_fields(split_fields("line_text")))
    return lines_df.select(
        "file_id", "line_no", "source_table", *validation_cols, "line_text", *fields
    )


def compact(validated_df: DataFrame) -> DataFrame:
    """Null out ``line_text`` on valid lines before spooling, since only their parsed fields are needed."""
    return validated_df.withColumn(
        "line_text", F.expr("if(reason IS NULL, NULL, line_text)")
    )


def accepted_rows(validated_df: DataFrame, table: str) -> DataFrame:
    """Return one table's valid lines as ``file_id``, ``line_no`` and the table's typed columns."""
    cast_exprs = [
        f"try_cast(get(fields, {position}) AS {column.dataType.simpleString()}) AS {column.name}"
        for position, column in enumerate(RAW_SCHEMAS[table])
    ]
    return validated_df.filter(
        f"source_table = '{table}' AND reason IS NULL"
    ).selectExpr("file_id", "line_no", *cast_exprs)


def get_rejected_lines(validated_df: DataFrame) -> DataFrame:
    """Return the invalid lines with their original text and rejection reason."""
    return validated_df.filter("reason IS NOT NULL").select(REJECT_COLUMNS)


def load_audit(extract_files: DataFrame, validation_results: DataFrame) -> DataFrame:
    """Reconcile each delivery's accepted and rejected line counts against the sender's expected row count.

    ``validation_results`` has ``file_id`` and ``reason`` for every data line, with a null reason for accepted lines.
    """
    counts = validation_results.groupBy("file_id").agg(
        *named(data_lines="count(*)", rejected_rows="count(reason)")
    )
    latest_files = (
        extract_files.groupBy("file_name")
        .agg(*named(file_id="max(file_id)", is_newest="true"))
        .drop("file_name")
    )
    return (
        extract_files.join(counts, "file_id", "left")
        .join(latest_files, "file_id", "left")
        .select(
            "file_id",
            "file_name",
            "source_table",
            "expected_rows",
            *named(
                data_lines="coalesce(data_lines, 0)",
                accepted_rows="coalesce(data_lines - rejected_rows, 0)",
                rejected_rows="coalesce(rejected_rows, 0)",
                load_status="""CASE WHEN is_newest IS NULL THEN 'SUPERSEDED'
                                    WHEN expected_rows IS NULL THEN 'NO_EXPECTATION'
                                    WHEN accepted_rows < expected_rows THEN 'SHORT'
                                    WHEN accepted_rows > expected_rows THEN 'OVER'
                                    ELSE 'OK' END""",
            ),
        )
    )


def build_audit_input(extract_files: DataFrame, extract_lines: DataFrame) -> DataFrame:
    """Build the ``load_audit`` input from raw lines. Lines of tables outside ``DELIVERED_TABLES`` count as rejected."""
    unknown_table_files = extract_files.filter(
        ~F.col("source_table").isin(*DELIVERED_TABLES)
    )
    unknown_table_lines = extract_lines.filter("line_no <> 1").join(
        unknown_table_files, "file_id", "left_semi"
    )
    validated_df = validate_lines(extract_files, extract_lines).select(
        "file_id", "reason"
    )
    return validated_df.union(
        unknown_table_lines.selectExpr("file_id", "'UNKNOWN_TABLE'")
    )
