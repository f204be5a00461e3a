"""Helpers for using SQL expression strings with the DataFrame API."""

from __future__ import annotations

import re
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F


def named(**expressions: str) -> list[Column]:
    """Return one aliased column per keyword, in order: ``named(rows="count(*)")`` gives ``count(*) AS rows``."""
    return [
        F.expr(f"{expression} AS `{name}`") for name, expression in expressions.items()
    ]


def comma_list(expressions: Iterable[str]) -> str:
    """Join expressions into a comma-separated list."""
    return ", ".join(expressions)


def aliased(**expressions: str) -> str:
    """Alias expressions like ``named``, but return them as a SQL select list string."""
    return comma_list(
        f"{expression} AS `{name}`" for name, expression in expressions.items()
    )


def text_literal(value: str) -> str:
    """Quote any string as a SQL literal, escaping special characters."""
    return (
        "'"
        + re.sub(r"[^\w /:.-]", lambda match: f"\\U{ord(match[0]):08x}", value)
        + "'"
    )
