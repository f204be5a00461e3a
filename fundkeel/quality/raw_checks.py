"""Structural checks for the raw tables, whose primary and foreign key constraints are not enforced."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.types import DecimalType, StringType

from fundkeel.functions import (
    comma_list,
    date_from_key,
    exact_product,
    named,
    serial_from_date,
)
from fundkeel.sources.raw import Tables
from fundkeel.sources.schemas import RAW_SCHEMAS

# Grain (natural key) of each table that has one in addition to its primary key.
GRAINS = {
    "commitments": ["fund_id", "investor_id", "commitment_date_key"],
    "fund_navs": ["fund_id", "valuation_date_key"],
    "asset_snapshots": ["asset_id", "valuation_date_key"],
    "fx_rates": ["date_key", "from_currency", "to_currency"],
    "investor_cashflows": ["cashflow_id", "investor_id"],
}

# Table -> {foreign key column: parent table}.
FOREIGN_KEYS = {
    "commitments": {
        "fund_id": "funds",
        "investor_id": "investors",
        "commitment_date_key": "date_dim",
    },
    "cashflows": {"fund_id": "funds", "asset_id": "asset_master"}
    | dict.fromkeys(["date_key", "notice_date_key", "due_date_key"], "date_dim"),
    "fund_navs": {"fund_id": "funds", "valuation_date_key": "date_dim"},
    "asset_master": {"fund_id": "funds"},
    "asset_snapshots": {"fund_id": "funds", "asset_id": "asset_master"},
    "investor_cashflows": {
        "fund_id": "funds",
        "investor_id": "investors",
        "cashflow_id": "cashflows",
        "date_key": "date_dim",
    },
}

# CHF columns that are booked as the native amount times the FX rate in the same row.
CONVERTED_AMOUNT_COLUMNS = {
    "funds": ["fund_size_chf_final_close"],
    "commitments": ["commitment_amount_chf"],
    "cashflows": ["amount_chf"],
    "fund_navs": ["nav_amount_chf", "unfunded_commitment_chf"],
    "asset_master": ["entry_cost_chf"],
    "asset_snapshots": ["fair_value_chf"],
    "investor_cashflows": ["amount_chf"],
}

# Fund administrators round booked amounts to whole francs.
FX_CONVERSION_TOLERANCE = "0.5"

# The tables in which misaligned columns are easiest to spot.
SAMPLED_TABLES = ("funds", "cashflows", "investor_cashflows")


def _union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    return reduce(DataFrame.union, dfs)


def _get_id_column(table: str) -> str:
    return RAW_SCHEMAS[table].names[0]


def _explode_records(records: Iterable[Mapping[str, str]]) -> str:
    """Build an ``inline`` expression that emits one row per record, so a single table scan covers all columns."""
    structs = (
        comma_list(f"'{name}', {value}" for name, value in record.items())
        for record in records
    )
    return (
        f"inline(array({comma_list(f'named_struct({fields})' for fields in structs)}))"
    )


def count_rows(raw: Tables, expected: Mapping[str, int] | None = None) -> DataFrame:
    """Count the rows in each raw table, adding ``expected_rows`` and ``passed`` if ``expected`` is provided."""
    unknown_tables = sorted(set(expected or {}) - set(RAW_SCHEMAS))
    if unknown_tables:
        raise ValueError(f"Expected counts for unknown tables: {unknown_tables}")

    def count_table_rows(table: str) -> DataFrame:
        columns = [f"'{table}' AS table_name", "count(*) AS row_count"]
        if expected is not None:
            expected_count = f"CAST({int(expected[table]) if table in expected else 'NULL'} AS BIGINT)"
            columns += [
                f"{expected_count} AS expected_rows",
                f"count(*) = {expected_count} AS passed",
            ]
        return raw[table].selectExpr(*columns)

    return _union_all(map(count_table_rows, RAW_SCHEMAS))


def compute_control_totals(raw: Tables) -> DataFrame:
    """Compute row, null, character and amount totals per table to detect data lost or altered during a load."""

    def compute_table_totals(table: str) -> DataFrame:
        schema = RAW_SCHEMAS[table]
        null_flags = [f"int({column.name} IS NULL)" for column in schema]
        string_lengths = [
            f"coalesce(length({c.name}), 0L)"
            for c in schema
            if isinstance(c.dataType, StringType)
        ]
        decimal_sums = [
            f"CAST(coalesce(sum({column.name}), 0) AS DECIMAL(37,10))"
            for column in schema
            if isinstance(column.dataType, DecimalType)
        ]
        # Cast back to the same type after each addition to preserve all ten decimal places.
        decimal_total = reduce(
            lambda acc, expr: f"CAST({acc} + {expr} AS DECIMAL(37,10))",
            decimal_sums,
            "0",
        )
        return raw[table].selectExpr(
            f"'{table}' AS table_name",
            "count(*) AS row_count",
            f"coalesce(sum({' + '.join(null_flags)}), 0) AS null_cells",
            f"coalesce(sum({' + '.join(string_lengths)}), 0) AS text_chars",
            f"CAST({decimal_total} AS DECIMAL(38,10)) AS decimal_total",
        )

    return _union_all(map(compute_table_totals, RAW_SCHEMAS))


def count_nulls(raw: Tables) -> DataFrame:
    """Count nulls in each column of every raw table and flag not-null constraint violations."""

    def count_non_nulls(table: str) -> DataFrame:
        schema = RAW_SCHEMAS[table]
        counts = raw[table].selectExpr(
            "count(*) AS row_count",
            *(f"count({name}) AS {name}" for name in schema.names),
        )
        column_stats = (
            {
                "column_name": f"'{column.name}'",
                "required": str(not column.nullable),
                "filled": column.name,
            }
            for column in schema
        )
        return counts.selectExpr(
            f"'{table}' AS table_name", "row_count", _explode_records(column_stats)
        )

    return _union_all(map(count_non_nulls, RAW_SCHEMAS)).select(
        "table_name",
        "column_name",
        "required",
        "row_count",
        *named(
            null_count="row_count - filled", passed="NOT required OR filled = row_count"
        ),
    )


def check_key_uniqueness(raw: Tables) -> DataFrame:
    """Count the duplicated values of each table's primary key and grain."""
    keys = [(table, "id", [_get_id_column(table)]) for table in RAW_SCHEMAS]
    keys += [(table, "grain", columns) for table, columns in GRAINS.items()]
    reports = (
        raw[table]
        .groupBy(*columns)
        .count()
        .selectExpr(
            f"'{table}' AS table_name",
            f"'{key_kind}' AS key_kind",
            "coalesce(sum(count), 0) AS row_count",
            "count(*) AS distinct_keys",
            "count_if(count > 1) AS repeated_keys",
            "coalesce(max(count), 0) AS max_rows_per_key",
        )
        for table, key_kind, columns in keys
    )
    return _union_all(reports).selectExpr("*", "repeated_keys = 0 AS passed")


def find_orphaned_foreign_keys(raw: Tables) -> DataFrame:
    """Return the foreign key values missing from their parent table, with a row count for each.

    Values are aggregated before the anti join, so a hot fund or date key is a single row and cannot cause skew.
    """
    # Identify each foreign key by its index in this list, which is cheaper to group by than table and column names.
    foreign_keys = [
        (table, column, parent)
        for table, keys in FOREIGN_KEYS.items()
        for column, parent in keys.items()
    ]

    def unpivot_foreign_keys(table: str) -> DataFrame:
        records = (
            {"link": str(i), "missing_value": fk[1]}
            for i, fk in enumerate(foreign_keys)
            if fk[0] == table
        )
        return raw[table].selectExpr(_explode_records(records))

    labels = {
        label: f"array({comma_list(map(repr, names))})[link]"
        for label, names in zip(
            ["table_name", "column_name", "parent_table"], zip(*foreign_keys)
        )
    }
    value_counts = (
        _union_all(map(unpivot_foreign_keys, FOREIGN_KEYS))
        .filter("missing_value IS NOT NULL")
        .groupBy("link", "missing_value")
        .agg(*named(row_count="count(*)", **labels))
    )
    parent_keys = _union_all(
        raw[parent].selectExpr(
            f"{_get_id_column(parent)} AS missing_value", f"'{parent}' AS parent_table"
        )
        for parent in sorted({parent for _, _, parent in foreign_keys})
    )
    return value_counts.join(
        parent_keys.distinct(), ["missing_value", "parent_table"], "left_anti"
    ).select("table_name", "column_name", "missing_value", "parent_table", "row_count")


def profile_date_keys(raw: Tables) -> DataFrame:
    """Report invalid keys, date serial mismatches and the range of valid dates for each date key column."""

    def build_profile_exprs(table: str, key: str) -> dict[str, str]:
        date = key.removesuffix("_key")
        serial = key.replace("date_key", "date_serial")
        has_serial = serial in RAW_SCHEMAS[table].names
        mismatch = (
            f"{date} IS NOT NULL AND NOT ({serial} <=> {serial_from_date(date)})"
            if has_serial
            else "false"
        )
        return {
            "table_name": f"'{table}'",
            "column_name": f"'{key}'",
            "filled_rows": f"count({key})",
            "unreal_rows": f"count({key}) - count({date})",
            "serial_mismatches": f"count_if({mismatch})",
            "first_date": f"min({date})",
            "last_date": f"max({date})",
        }

    date_keys = {
        table: [name for name in RAW_SCHEMAS[table].names if name.endswith("date_key")]
        for table in RAW_SCHEMAS
    }
    return _union_all(
        raw[table]
        .selectExpr(
            "*",
            *(f"{date_from_key(key)} AS {key.removesuffix('_key')}" for key in columns),
        )
        .selectExpr(
            _explode_records(build_profile_exprs(table, key) for key in columns)
        )
        for table, columns in date_keys.items()
        if columns
    )


def find_fx_conversion_errors(raw: Tables) -> DataFrame:
    """Return booked CHF amounts that differ from native amount times FX rate by more than the rounding tolerance."""

    def unpivot_conversions(table: str) -> DataFrame:
        rate = next(
            name for name in RAW_SCHEMAS[table].names if name.endswith("fx_rate_to_chf")
        )
        amounts = (
            {
                "column_name": f"'{name}'",
                "booked_chf": name,
                "expected_chf": exact_product(name.split("_chf")[0], rate),
            }
            for name in CONVERTED_AMOUNT_COLUMNS[table]
        )
        return raw[table].selectExpr(
            f"'{table}' AS table_name",
            f"{_get_id_column(table)} AS row_id",
            _explode_records(amounts),
        )

    diffs = _union_all(map(unpivot_conversions, CONVERTED_AMOUNT_COLUMNS)).selectExpr(
        "* EXCEPT (expected_chf)",
        "CAST(expected_chf AS DECIMAL(38,8)) AS expected_chf",
        "booked_chf - expected_chf AS gap_chf",
    )
    return diffs.filter(f"abs(gap_chf) > {FX_CONVERSION_TOLERANCE}").distinct()
