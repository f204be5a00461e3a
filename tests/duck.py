"""Run the reference SQL stored alongside the queries in DuckDB, against a folder of raw tables."""

from __future__ import annotations

from pathlib import Path

import duckdb
import pyarrow as pa

import fundkeel
from fundkeel.sources.schemas import SCHEMAS

STATEMENTS = {
    path.stem: path.read_text("utf-8")
    for path in Path(fundkeel.__file__).parent.glob("*/sql/*.sql")
}
MACROS = STATEMENTS.pop("macros")


def run_sql(location: str, statement: str) -> pa.Table:
    with duckdb.connect() as connection:
        for table in SCHEMAS:
            connection.execute(
                f"CREATE VIEW {table} AS FROM '{location}/{table}.parquet'"
            )
        connection.execute(MACROS)
        return connection.sql(statement).to_arrow_table()


def expected(location: str, query_name: str) -> pa.Table:
    """Return the expected result of the named query for the tables in ``location``."""
    return run_sql(location, STATEMENTS[query_name])
