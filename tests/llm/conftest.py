from __future__ import annotations

import duckdb
import pytest

from tests.llm.samples import (
    EDGE_CASE_ROWS,
    make_documents,
    make_labels,
    with_clashing_columns,
)


@pytest.fixture(scope="session")
def odd_documents(spark):
    return with_clashing_columns(make_documents(spark, EDGE_CASE_ROWS))


@pytest.fixture(scope="session")
def no_documents(spark):
    return make_documents(spark, [])


@pytest.fixture(scope="session")
def no_labels(spark):
    return make_labels(spark, {})


@pytest.fixture(scope="session")
def corpus(sample_data) -> str:
    return str(sample_data / "sf0.01")


@pytest.fixture(scope="session")
def large_corpus(sample_data) -> str:
    return str(sample_data / "sf0.1")


@pytest.fixture(scope="session")
def duck(corpus):
    """Yield a DuckDB connection with views over the ``corpus`` tables."""
    with duckdb.connect() as connection:
        for table in ("documents", "labels", "pages"):
            connection.execute(
                f"CREATE VIEW {table} AS FROM '{corpus}/{table}.parquet'"
            )
        yield connection


@pytest.fixture(scope="session")
def nothing_is_small(spark):
    """Return a session with automatic broadcast joins and AQE partition coalescing disabled, to mimic large tables."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    return session
