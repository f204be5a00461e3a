"""Regex patterns and SQL expressions for strict parsing of CSV extracts.

Spark's CSV reader is permissive: it rounds excess decimal places, parses ``1,000`` and ``1e3`` as numbers and
repairs malformed quotes. Ledger data must not be altered silently, so fields are split and cast here.
"""

from __future__ import annotations

import re
from collections.abc import Iterable

from pyspark.sql.types import (
    DataType,
    DecimalType,
    IntegerType,
    StringType,
    StructField,
    StructType,
)

# Matches a field that is either fully quoted with inner quotes doubled, or contains no quotes or commas.
# The quantifiers are possessive, so a line of any length is matched without backtracking or recursion.
_WELL_FORMED_FIELD = '"(?:[^"]++|"")*+"|[^,"]*+'

# Matches a field and its trailing comma, anchored to the end of the previous match.
_FIELD = rf"\G({_WELL_FORMED_FIELD}),"


def _plain_field_pattern(column: StructField) -> str:
    data_type = column.dataType
    if isinstance(data_type, StringType):
        value_pattern = '[^,"]++|"(?:[^"]++|"")++"'
    elif isinstance(data_type, DecimalType):
        value_pattern = rf"-?[0-9]{{1,{data_type.precision - data_type.scale}}}+(?:\.[0-9]{{1,{data_type.scale}}}+)?"
    else:
        value_pattern = (
            f"-?[0-9]{{1,{9 if isinstance(data_type, IntegerType) else 18}}}+"
        )
    return f"(?:{value_pattern})" + ("?" if column.nullable else "")


def is_plain_record(line: str, schema: StructType) -> str:
    """Build a fast-path predicate that validates most lines with one regex match instead of per-field checks.

    A non-matching line may still be valid, e.g. if it has a quoted number or a value near its type's limit.
    """
    return rf"{line} RLIKE r'\A{','.join(map(_plain_field_pattern, schema))}\z'"


def build_record_patterns(schemas: Iterable[StructType]) -> tuple[str, str]:
    """Build Arrow regexes for plain (fast-path) records and correctly quoted records under any of ``schemas``.

    Possessive quantifiers are removed because Arrow's non-backtracking regex engine does not support them.
    """
    plain_patterns, well_formed_patterns = [], []
    for schema in schemas:
        plain_patterns.append(",".join(map(_plain_field_pattern, schema)))
        well_formed_patterns.append(
            ",".join([f"(?:{_WELL_FORMED_FIELD})"] * len(schema))
        )
    return tuple(
        re.sub(r"([+*}])\+", r"\1", rf"\A(?:{'|'.join(patterns)})\z")
        for patterns in (plain_patterns, well_formed_patterns)
    )


def split_fields(line: str) -> str:
    """Build an expression that splits a line into fields, keeping quotes and stopping at the first malformed field."""
    regex_split = f"regexp_extract_all(concat({line}, ','), r'{_FIELD}', 1)"
    return f"""if(contains({line}, '"'), {regex_split}, split({line}, ','))"""


def is_fully_parsed(fields: str, line: str) -> str:
    """Build a predicate that checks whether ``split_fields`` consumed the whole line, i.e. its quoting is valid."""
    return f"(array_join({fields}, ',') = {line})"


def unquote_field(field: str) -> str:
    """Build an expression that unquotes and unescapes one field from ``split_fields``."""
    unescaped = f"""replace(substring({field}, 2, length({field}) - 2), '""', '"')"""
    return f"""if(startswith({field}, '"'), {unescaped}, {field})"""


def unquote_fields(fields: str) -> str:
    """Build an expression that unquotes every field from ``split_fields``, mapping empty fields to null."""
    return f"""transform({fields}, field -> if(field IN ('', '""'), NULL, {unquote_field("field")}))"""


def parse_value(text: str, data_type: DataType) -> str:
    """Build a strict cast of ``text``. Numbers are null unless they use plain notation and fit without rounding."""
    if isinstance(data_type, StringType):
        return text
    fraction_pattern = (
        rf"(?:\.[0-9]{{1,{data_type.scale}}}+0*+)?"
        if isinstance(data_type, DecimalType)
        else ""
    )
    return rf"if({text} RLIKE r'\A-?[0-9]++{fraction_pattern}\z', try_cast({text} AS {data_type.simpleString()}), NULL)"
