"""Order-insensitive comparison of query results: decimals must match exactly, floats within a tolerance."""

from __future__ import annotations

import configparser
import math
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame


def _sorted_rows(table: pa.Table) -> list[tuple]:
    sort_fields = sorted(
        table.schema, key=lambda field: pa.types.is_floating(field.type)
    )
    sorted_table = table.sort_by([(field.name, "ascending") for field in sort_fields])
    return list(zip(*(column.to_pylist() for column in sorted_table.columns)))


def _values_match(left, right) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9) or (
            math.isnan(left) and math.isnan(right)
        )
    return left == right and isinstance(left, bool) == isinstance(right, bool)


def describe_first_difference(actual: pa.Table, expected: pa.Table) -> str:
    """Describe the first difference between two tables, or return an empty string if they match."""
    if actual.column_names != expected.column_names:
        return f"columns {actual.column_names}, expected {expected.column_names}"
    count_message = f"{actual.num_rows} rows, expected {expected.num_rows}"
    for actual_row, expected_row in zip(_sorted_rows(actual), _sorted_rows(expected)):
        mismatches = {
            name: pair
            for name, *pair in zip(actual.column_names, actual_row, expected_row)
            if not _values_match(*pair)
        }
        if mismatches:
            return f"{count_message}; in the row that starts with {actual_row[:3]}, [got, expected] is {mismatches}"
    return "" if actual.num_rows == expected.num_rows else count_message


def assert_same_rows(actual: DataFrame, expected: DataFrame | pa.Table) -> None:
    expected = expected if isinstance(expected, pa.Table) else expected.toArrow()
    difference = describe_first_difference(actual.toArrow(), expected)
    assert not difference, difference


def read_expected_dtypes(path: Path) -> dict[str, list[tuple[str, str]]]:
    """Read the expected ``dtypes`` of each result from an INI file."""
    config = configparser.ConfigParser()
    config.read_string(path.read_text("utf-8"))
    schema_tokens = {
        name: [token.removesuffix(",") for token in ddl.split()]
        for name, ddl in config["results"].items()
    }
    return {
        name: list(zip(tokens[::2], tokens[1::2]))
        for name, tokens in schema_tokens.items()
    }
