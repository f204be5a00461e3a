"""Test every query that has an exact result against its reference SQL in DuckDB."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pytest

from fundkeel.jobs import get_all_jobs
from tests.comparison import describe_first_difference, read_expected_dtypes
from tests.duck import STATEMENTS, expected

JOBS = get_all_jobs()
EXPECTED_DTYPES = read_expected_dtypes(Path(__file__).with_name("result_types.ini"))
CASES = [
    (tables, query)
    for tables in ("medium", "awkward")
    for query in JOBS
    if query in STATEMENTS
]
CASES += [("empty", query) for query in JOBS]


@pytest.fixture(scope="module")
def results(request, spark):
    """Yield futures for the selected cases. Query planning dominates small jobs, so they run concurrently."""

    def run_query(query: str, raw_path: str) -> tuple[list, pa.Table]:
        result_df = JOBS[query](spark, raw_path)
        return result_df.dtypes, result_df.toArrow()

    selected_cases = [
        item.callspec.params
        for item in request.session.items
        if "results" in item.fixturenames
    ]
    pool = ThreadPoolExecutor(max_workers=5)
    yield {
        (case["tables"], case["query"]): pool.submit(
            run_query, case["query"], request.getfixturevalue(f"{case['tables']}_books")
        )
        for case in selected_cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize(("tables", "query"), CASES)
def test_query_matches_reference_sql(request, results, tables, query):
    dtypes, result = results[tables, query].result()
    if query in EXPECTED_DTYPES:
        assert dtypes == EXPECTED_DTYPES[query]
    if query in STATEMENTS:
        assert (
            describe_first_difference(
                result, expected(request.getfixturevalue(f"{tables}_books"), query)
            )
            == ""
        )
    else:
        assert result.num_rows == 0


@pytest.mark.parametrize(
    "other",
    [
        {"amount": [Decimal("1.00"), Decimal("2.01")]},
        {"amount": [Decimal("1.00"), None]},
        {"amount": [Decimal("1.00"), Decimal("2.00"), Decimal("2.00")]},
        {"total": [Decimal("1.00"), Decimal("2.00")]},
    ],
)
def test_comparison_detects_changed_values_nulls_duplicates_and_renamed_columns(other):
    table = pa.table({"amount": [Decimal("2.00"), Decimal("1.00")]})
    assert not describe_first_difference(table, table.take([1, 0]))
    assert describe_first_difference(table, pa.table(other))
