from __future__ import annotations

import pytest

from fundkeel.plans.warehouse import MART, Warehouse
from fundkeel.quality.queries import clean_cashflow_ledger
from fundkeel.sources.raw import RawTables
from fundkeel.sources.stored import StoredTable
from tests.books import flow, nav, write_raw_tables

JUNE_30_2019 = 43_646


def test_cleans_raw_cashflows_and_builds_mart_end_to_end(spark, tmp_path):
    cashflows = [
        *[flow(20190101, -100, cashflow_id=1)] * 2,
        flow(20190201, -100, cashflow_id=2),
        flow(20180101, 100, cashflow_id=3, status=" reversal "),
        flow(20190301, 100, cashflow_id=4, status="Reversal", asset_id=9),
        flow(20190631, -50, cashflow_id=5, date_serial=JUNE_30_2019),
        flow(20190631, -7, cashflow_id=6, date_serial=2**31 - 1),
    ]
    tables = {
        "cashflows": cashflows,
        "date_dim": [{"date_key": 20190630}],
        "fund_navs": [nav(20191231, 300)],
    }
    raw_path = write_raw_tables(tmp_path / "raw", **tables)
    output_path = str(tmp_path / "ledger")
    for _ in range(2):
        outcomes_df = clean_cashflow_ledger(spark, raw_path, output_path)
    assert sorted(
        outcomes_df.select(
            "cashflow_id", "source_rows", "paired_cashflow_id", "outcome"
        ).collect()
    ) == [
        (1, 2, 3, "CANCELLED"),
        (2, 1, None, "KEPT"),
        (3, 1, 1, "CANCELLED"),
        (4, 1, None, "UNMATCHED_REVERSAL"),
        (5, 1, None, "KEPT"),
        (6, 1, None, "UNDATED"),
    ]
    assert sorted(
        row.date_key for row in RawTables(spark, output_path)["cashflows"].collect()
    ) == [20190201, 20190630]
    quarantine_df = StoredTable(spark, f"{output_path}/quarantine").read()
    assert sorted(row.cashflow_id for row in quarantine_df.collect()) == [1, 3, 4, 6]
    assert StoredTable(spark, f"{output_path}/fund_totals").read().collect() == [
        (1, 357, 200, 150, 0)
    ]

    assert (
        Warehouse.over(spark, raw_path, ledger=output_path)
        .build([MART], "cleaned_")[MART]
        .first()
        .tvpi
        == 2
    )
    with pytest.raises(ValueError, match="would hide the raw cash flows"):
        clean_cashflow_ledger(spark, raw_path, raw_path)
    assert RawTables(spark, raw_path)["cashflows"].count() == len(cashflows)
