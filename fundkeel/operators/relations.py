"""Helpers for defining models that work both as DataFrames and as catalog views.

Persistent views require SQL text, while jobs use DataFrames. To define each model only once, the operators used by
views accept either: they return a DataFrame for DataFrame inputs, and a subquery for table names or subqueries.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable
from functools import wraps

from pyspark.sql import DataFrame

from fundkeel.functions import comma_list

Relation = DataFrame | str


def relational(statement: Callable[..., str]) -> Callable[..., Relation]:
    """Decorate a function that builds a SELECT statement so it also accepts DataFrames as positional arguments."""

    @wraps(statement)
    def wrapper(*args, **kwargs) -> Relation:
        inputs = {f"input_{index}": arg for index, arg in enumerate(args)}
        dataframes = {
            name: arg for name, arg in inputs.items() if isinstance(arg, DataFrame)
        }
        query = statement(
            *(f"{{{name}}}" if name in dataframes else inputs[name] for name in inputs),
            **kwargs,
        )
        return (
            next(iter(dataframes.values())).sparkSession.sql(query, **dataframes)
            if dataframes
            else f"({query})"
        )

    return wrapper


def select_columns(relation: Relation, select_exprs: Iterable[str]) -> Relation:
    """Select SQL expressions from a DataFrame, table or subquery."""
    return (
        relation.selectExpr(*select_exprs)
        if isinstance(relation, DataFrame)
        else f"(SELECT {comma_list(select_exprs)} FROM {relation})"
    )
