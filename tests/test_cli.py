from __future__ import annotations

import pytest

from fundkeel.cli import main
from fundkeel.incremental.performance_table import PerformanceTable
from fundkeel.incremental.restatements import CurrentValuations
from fundkeel.jobs import get_all_jobs
from fundkeel.sources.schemas import RAW_SCHEMAS
from fundkeel.sources.stored import StoredTable
from tests.books import format_csv_line, flow, nav, write_raw_tables, write_extract


def test_list_shows_every_job_with_description(capsys):
    main(["list"])
    listed_jobs = dict(
        line.split(maxsplit=1)
        for line in capsys.readouterr().out.splitlines()
        if line.startswith(" ")
    )
    assert listed_jobs.keys() == get_all_jobs().keys()


def test_csv_to_report_end_to_end(spark, tmp_path, capsys):
    rows_by_table = {
        "funds": [{"fund_name": "Example I"}],
        "cashflows": [flow(20200101, -80)],
        "fund_navs": [nav(20201231, 100)],
    }
    for table in RAW_SCHEMAS:
        write_extract(
            tmp_path / f"{table}.csv",
            table,
            [format_csv_line(table, row) for row in rows_by_table.get(table, [])],
        )
    raw_args = ["--raw", f"{tmp_path}/raw"]
    warehouse_args = ["--warehouse", f"{tmp_path}/warehouse"]

    main(["reload", "--extracts", str(tmp_path), *raw_args])
    main(["validate", *raw_args, "--expect", "funds=1"])
    assert "Example I" in capsys.readouterr().err
    with pytest.raises(SystemExit, match="Unexpected row counts in: cashflows"):
        main(["validate", *raw_args, "--expect", "cashflows=2"])

    main(["build", *raw_args, *warehouse_args])
    main(
        [
            "sql",
            *raw_args,
            *warehouse_args,
            "SELECT fund_name, tvpi FROM mart.mart_fund_quarterly_performance",
        ]
    )
    assert "|Example I|1.250000|" in capsys.readouterr().out

    write_extract(
        tmp_path / "restated.csv",
        "fund_navs",
        [format_csv_line("fund_navs", nav(20201231, 120))],
    )
    main(
        [
            "reload",
            "--extracts",
            str(tmp_path),
            *raw_args,
            "--file",
            "fund_navs=restated.csv",
        ]
    )
    with pytest.raises(SystemExit, match="Failed: fact_nav, mart_figures"):
        main(["check", *raw_args, *warehouse_args, "--report", f"{tmp_path}/report"])
    main(["refresh", *raw_args, *warehouse_args, "fact_nav"])
    assert spark.table("mart.mart_fund_quarterly_performance").first().tvpi == 1.5

    main(
        [
            "run",
            "irr_inputs_one_fund",
            *raw_args,
            "--set",
            "rows=1",
            "--save",
            f"{tmp_path}/saved",
        ]
    )
    assert [
        row.irr_cashflow_amount_chf
        for row in StoredTable(spark, f"{tmp_path}/saved").read().collect()
    ] == [-80]
    with pytest.raises(SystemExit, match="fund_id, rows"):
        main(["run", "irr_inputs_one_fund", *raw_args, "--set", "fund=1"])


def test_incremental_load_commands(spark, tmp_path, capsys):
    initial_path = write_raw_tables(
        tmp_path / "first",
        cashflows=[flow(20200101, -80)],
        fund_navs=[nav(20201231, 100)],
    )
    late_path = write_raw_tables(
        tmp_path / "late", cashflows=[flow(20200601, -20, cashflow_id=2)]
    )

    main(
        [
            "merge-flows",
            "--raw",
            initial_path,
            "--into",
            f"{tmp_path}/flows",
            "--load",
            "1",
        ]
    )
    main(
        ["merge-valuations", "--raw", initial_path, "--into", f"{tmp_path}/valuations"]
    )
    main(["performance", "--raw", initial_path, "--into", f"{tmp_path}/performance"])
    main(
        [
            "performance",
            "--raw",
            late_path,
            "--into",
            f"{tmp_path}/performance",
            "--refresh",
        ]
    )
    assert capsys.readouterr().out == "Inserted 1 cash flows\nRevised 1 valuations\n"
    assert (
        CurrentValuations(spark, f"{tmp_path}/valuations").read().first().nav_amount
        == 100
    )
    assert PerformanceTable(spark, f"{tmp_path}/performance").read().first().tvpi == 1
