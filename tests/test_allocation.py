from __future__ import annotations

from decimal import Decimal

from fundkeel.investors.queries import allocate_to_investors
from fundkeel.sources.stored import StoredTable
from tests.books import make_commitment, flow, write_raw_tables
from tests.comparison import assert_same_rows
from tests.duck import run_sql


def test_uses_stakes_as_of_cashflow_date_and_assigns_rounding_residual_to_largest(
    spark, tmp_path
):
    raw_path = write_raw_tables(
        tmp_path,
        commitments=[
            make_commitment(investor_id, 10, 20200101) for investor_id in (3, 2, 1)
        ]
        + [
            make_commitment(1, -10, 20210101),
            make_commitment(3, 20, 20210101),
            make_commitment(4, 99, 20200230),
        ],
        cashflows=[flow(20200101, -100), flow(20210101, "0.02")],
    )
    allocations_df = allocate_to_investors(spark, raw_path).select(
        "cashflow_id", "investor_id", "amount", "residual"
    )
    assert sorted(allocations_df.collect()) == [
        (1, 1, Decimal("-33.34"), Decimal("-0.01")),
        (1, 2, Decimal("-33.33"), 0),
        (1, 3, Decimal("-33.33"), 0),
        (2, 2, Decimal("0.01"), 0),
        (2, 3, Decimal("0.01"), Decimal("-0.01")),
    ]


def test_every_cashflow_is_fully_allocated_or_reported_as_unallocated(
    spark, awkward_books, tmp_path
):
    allocations_df = allocate_to_investors(spark, awkward_books, str(tmp_path))
    unallocated_df = StoredTable(spark, f"{tmp_path}/unallocated_cashflows").read()
    assert {row.reason for row in unallocated_df.collect()} == {
        "UNREAL_DATE",
        "NO_INVESTORS",
    }
    assert_same_rows(
        unallocated_df.select("cashflow_id", "amount", "amount_chf").union(
            allocations_df.groupBy("cashflow_id").sum("amount", "amount_chf")
        ),
        run_sql(
            awkward_books,
            "SELECT DISTINCT cashflow_id, amount, amount_chf FROM cashflows",
        ),
    )
