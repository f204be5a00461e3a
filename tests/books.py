"""Helpers for building small raw tables in tests. All funds, investors and figures are synthetic."""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable, Mapping
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DecimalType, StringType, StructField, TimestampNTZType

from fundkeel.sources.schemas import SCHEMAS


def parse_date_key(key: int | None) -> dt.date | None:
    """Parse a YYYYMMDD date key, returning None if it is missing or invalid."""
    if key is None or not 10_000_000 <= key <= 99_999_999:
        return None
    try:
        return dt.date(key // 10_000, key // 100 % 100, key % 100)
    except ValueError:
        return None


def to_date_key(date: dt.date) -> int:
    return date.year * 10_000 + date.month * 100 + date.day


def _default_value(field: StructField):
    if field.nullable:
        return None
    if isinstance(field.dataType, StringType):
        return "CHF" if "currency" in field.name else "x"
    if isinstance(field.dataType, TimestampNTZType):
        return dt.datetime(2026, 1, 1)
    return 20200101 if field.name.endswith("date_key") else 1


def fill_defaults(table: str, rows: Iterable[Mapping]) -> list[dict]:
    """Fill missing columns with default values. IDs default to the 1-based row number."""
    schema = SCHEMAS[table]
    filled_rows = []
    for row_number, overrides in enumerate(rows, start=1):
        assert set(overrides) <= set(schema.names), set(overrides) - set(schema.names)
        row = (
            {field.name: _default_value(field) for field in schema}
            | {schema.names[0]: row_number}
            | dict(overrides)
        )
        for field in schema:
            if isinstance(field.dataType, DecimalType) and row[field.name] is not None:
                row[field.name] = Decimal(str(row[field.name]))
        filled_rows.append(row)
    return filled_rows


def write_parquet_file(path: Path, table: str, rows: Iterable[Mapping]) -> None:
    schema = pa.schema(
        [(field.name, to_arrow_type(field.dataType)) for field in SCHEMAS[table]]
    )
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(fill_defaults(table, rows), schema), path)


def write_raw_tables(folder: Path, **tables: Iterable[Mapping]) -> str:
    """Write all raw tables to ``folder``. Tables that are not provided are written empty."""
    for table in SCHEMAS:
        write_parquet_file(folder / f"{table}.parquet", table, tables.get(table, []))
    return str(folder)


def read_rows(location: str, table: str) -> list[dict]:
    return pq.read_table(f"{location}/{table}.parquet").to_pylist()


def format_csv_field(value) -> str:
    if value is None:
        return ""
    text = format(value, "f") if isinstance(value, Decimal) else str(value)
    needs_quotes = text == "" or any(character in text for character in ',"\r\n')
    return '"' + text.replace('"', '""') + '"' if needs_quotes else text


def format_csv_line(table: str, row: Mapping | None = None, **raw_fields: str) -> str:
    """Format one record of ``table`` as a CSV line, inserting ``raw_fields`` without quoting or escaping."""
    (values,) = fill_defaults(table, [row or {}])
    return ",".join(
        raw_fields.get(name, format_csv_field(value)) for name, value in values.items()
    )


def flow(date_key: int, amount, **overrides) -> dict:
    """Build a fund or investor cash flow row with the same amount in its original currency and in CHF."""
    return {"date_key": date_key, "amount": amount, "amount_chf": amount} | overrides


def nav(date_key: int, amount, **overrides) -> dict:
    return {
        "valuation_date_key": date_key,
        "nav_amount": amount,
        "nav_amount_chf": amount,
    } | overrides


def make_commitment(
    investor_id: int, amount, date_key: int = 20190101, **overrides
) -> dict:
    commitment = {
        "commitment_amount": amount,
        "commitment_amount_chf": amount,
        "commitment_date_key": date_key,
    }
    return {"investor_id": investor_id} | commitment | overrides


def write_extract(
    path: Path, table: str, lines: Iterable[str], line_end: str = "\n"
) -> None:
    """Write a CSV file that mimics a spreadsheet export, with a byte order mark and PascalCase column names."""
    header = ",".join(name.title().replace("_", "") for name in SCHEMAS[table].names)
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes(
        "".join(line + line_end for line in [header, *lines]).encode("utf-8-sig")
    )


def make_delivery(
    file_id: int, file_name: str, table: str, *lines: str
) -> dict[str, list[dict]]:
    """Build the ``extract_files`` and ``extract_lines`` rows for one delivered file."""
    return {
        "extract_files": [
            {
                "file_id": file_id,
                "file_name": file_name,
                "source_table": table,
                "expected_rows": len(lines),
            }
        ],
        "extract_lines": [
            {"file_id": file_id, "line_no": line_no, "line_text": text}
            for line_no, text in enumerate(["header", *lines], start=1)
        ],
    }
