"""Tests for warehouse validation using deliberately corrupted tables and views."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from fundkeel.models import queries as models
from fundkeel.performance.queries import latest_snapshot_per_fund
from fundkeel.plans.warehouse import (
    MART,
    MODELS,
    Warehouse,
    read_published_models,
    get_catalog_name,
)
from fundkeel.quality.queries import check_jcurve
from fundkeel.quality.warehouse_checks import validate_warehouse
from fundkeel.sources.raw import MissingTablesError
from fundkeel.sources.stored import StoredTable
from tests.books import flow, nav, write_raw_tables

PREVIEWS = {
    "jcurve": "jcurve_preview",
    "total_value": "total_value_preview",
    "full_precision": "performance_preview_full_precision",
    "two_decimals": "performance_preview",
    "latest_per_fund": "latest_snapshot_per_fund",
    "irr_inputs": "irr_inputs_one_fund",
}


def test_corrupted_tables_and_views_fail_validation(spark, tmp_path):
    flows = [
        flow(20200101, -80),
        flow(20200601, -20),
        flow(20210101, 5),
        flow(20200101, -7, fund_id=2),
    ]
    navs = [nav(20200331, 80), nav(20201231, 100), nav(20201231, 7, fund_id=2)]
    raw_dir = write_raw_tables(
        tmp_path / "raw",
        funds=[{}, {}],
        investors=[{}],
        cashflows=flows,
        fund_navs=navs,
    )
    warehouse = Warehouse.over(spark, raw_dir, str(tmp_path / "warehouse"))
    warehouse.build(prefix="damaged_")

    def corrupt_view(view: str, columns: str, predicate: str = "true") -> None:
        view_sql = MODELS[view].statement("damaged_")
        spark.sql(
            f"ALTER VIEW {get_catalog_name(view, 'damaged_')} AS SELECT {columns} FROM ({view_sql}) WHERE {predicate}"
        )

    warehouse.replace(
        "fact_cashflows", warehouse["fact_cashflows"].filter("cashflow_id <> 2")
    )
    warehouse.replace(
        "dim_investor", warehouse["dim_investor"].union(warehouse["dim_investor"])
    )
    warehouse.replace(
        "dim_fund",
        warehouse["dim_fund"].withColumn(
            "manager", F.expr("if(fund_id = 2, 'x', NULL)")
        ),
    )
    corrupt_view("int_fund_cashflows_cumulative", "*", "net_cashflow_amount <> 5")
    corrupt_view(
        "int_fund_irr_inputs", "*", "NOT (nav_id = 3 AND irr_row_type = 'TERMINAL_NAV')"
    )
    last_columns = "break_even_flag, valuation_status"
    corrupt_view(
        MART,
        f"* EXCEPT (tvpi, {last_columns}), if(nav_id = 1, 9, tvpi) AS tvpi, {last_columns}",
    )

    failed_checks_df = validate_warehouse(
        spark, warehouse.raw, str(tmp_path / "report"), "damaged_"
    ).filter("NOT passed")
    assert {
        row.check_name: (row.checked_rows, row.failed_rows)
        for row in failed_checks_df.collect()
    } == {
        "dim_fund": (2, 2),
        "dim_investor": (2, 1),
        "fact_cashflows": (3, 1),
        "mart_figures": (3, 1),
        "tvpi_identity": (3, 1),
        "jcurve": (2, 1),
        "irr_inputs": (3, 1),
    }
    missing_df = StoredTable(spark, f"{tmp_path}/report/failures/fact_cashflows").read()
    assert missing_df.select("cashflow_id", "surplus").collect() == [(2, -1)]

    job_kwargs = {"warehouse": warehouse.location}
    assert sorted(
        check_jcurve(spark, raw_dir, **job_kwargs).select("fund_id", "passed").collect()
    ) == [(1, False), (2, True)]
    assert (
        latest_snapshot_per_fund(spark, raw_dir, **job_kwargs)
        .first()
        .cumulative_paid_in_chf
        == 80
    )
    assert models.jcurve_preview(spark, raw_dir, **job_kwargs).count() == 3


def test_jcurves_are_computed_once_for_check_and_preview(spark, tmp_path):
    flows = [
        flow(20200101 + day, -1, fund_id=fund_id)
        for fund_id in range(1, 61)
        for day in range(30)
    ]
    warehouse = Warehouse.over(
        spark,
        write_raw_tables(tmp_path / "raw", cashflows=flows),
        str(tmp_path / "warehouse"),
    )
    warehouse.build(prefix="once_")
    session = spark.newSession()
    view = "int_fund_cashflows_cumulative"
    session.conf.set("spark.sql.codegen.hugeMethodLimit", "65535")
    # The extra row gets a different date on each query of the view, which exposes recomputation.
    date_expr = "date_add(DATE'1900-01-01', int(unix_micros(now()) % 40009))"
    view_sql = f"SELECT * FROM ({MODELS[view].statement('once_')}) UNION ALL SELECT 1, NULL, NULL, {date_expr}, 0, 0"
    session.sql(f"ALTER VIEW {get_catalog_name(view, 'once_')} AS {view_sql}")

    validate_warehouse(session, warehouse.raw, str(tmp_path / "report"), "once_")
    (failure,) = (
        StoredTable(spark, f"{tmp_path}/report/failures/jcurve").read().collect()
    )
    preview = (
        StoredTable(spark, f"{tmp_path}/report/previews/jcurve")
        .read()
        .select("fund_id", "cashflow_date")
        .collect()
    )
    assert min(preview) == (1, failure.first_wrong_date)
    assert (len(preview), max(preview)) == (1_000, (34, dt.date(2020, 1, 9)))
    assert session.conf.get("spark.sql.codegen.hugeMethodLimit") == "65535"


def test_validation_does_not_rescan_cashflows_for_row_counts(spark, tmp_path, cost_of):
    flows = [flow(20200101, -1, fund_id=fund_id) for fund_id in (0, 2)] * 1_000
    raw_dir = write_raw_tables(
        tmp_path / "raw",
        cashflows=flows,
        fund_navs=[nav(20201231, 1), nav(20201231, 1, fund_id=2)],
    )
    warehouse = Warehouse.over(spark, raw_dir, str(tmp_path / "warehouse"))
    warehouse.build(prefix="lean_")
    cost = cost_of(
        lambda: validate_warehouse(
            spark, warehouse.raw, str(tmp_path / "report"), "lean_"
        )
    )
    # The fact, mart and J-curve checks each scan their model and the raw cash flows; the IRR view takes five scans.
    assert 6 <= cost.rows_read // len(flows) <= 11


def test_validation_counts_duplicates_and_null_keys(spark, tmp_path):
    flows = [flow(20200101, -5, cashflow_id=1)] * 3 + [
        flow(20200231, -1, fund_id=None),
        flow(None, 2, fund_id=2),
    ]
    navs = [nav(key, 9, nav_id=1) for key in (20200331, 20200331, 20200630)] + [
        nav(None, 9, nav_id=None, fund_id=None)
    ]
    raw_dir = write_raw_tables(
        tmp_path / "raw", cashflows=flows, fund_navs=navs, investors=[{}] * 2
    )
    warehouse = Warehouse.over(spark, raw_dir, str(tmp_path / "warehouse"))
    view = "int_fund_cashflows_cumulative"
    warehouse.build(prefix="odd_")
    warehouse.replace("dim_investor", warehouse["dim_investor"].limit(0))
    view_sql = f"SELECT * FROM ({MODELS[view].statement('odd_')}) UNION ALL SELECT 3, NULL, NULL, DATE'2020-05-05', 0, 0"
    spark.sql(f"ALTER VIEW {get_catalog_name(view, 'odd_')} AS {view_sql}")

    checks_df = validate_warehouse(
        spark, warehouse.raw, str(tmp_path / "report"), "odd_"
    )
    assert {row.check_name: row[1:] for row in checks_df.collect()} == {
        "dim_fund": (0, 0, True),
        "dim_date": (0, 0, True),
        "dim_investor": (0, 2, False),
        "fact_cashflows": (5, 0, True),
        "fact_nav": (4, 0, True),
        "fact_commitments": (0, 0, True),
        "mart_figures": (11, 2, False),
        "tvpi_identity": (4, 0, True),
        "jcurve": (3, 1, False),
        "irr_inputs": (4, 4, False),
    }
    assert StoredTable(
        spark, f"{tmp_path}/report/failures/jcurve"
    ).read().collect() == [(3, 1, dt.date(2020, 5, 5))]


def test_reports_missing_models_and_requires_mart_view_with_all_columns(
    spark, tmp_path
):
    warehouse = Warehouse.over(
        spark, write_raw_tables(tmp_path), str(tmp_path / "warehouse")
    )
    mart_df = warehouse.build([MART], prefix="partial_")[MART]
    with pytest.raises(
        MissingTablesError,
        match="partial_mart.dim_investor, partial_mart.fact_commitments$",
    ):
        validate_warehouse(spark, warehouse.raw, str(tmp_path / "report"), "partial_")

    spark.sql(f"ALTER VIEW partial_mart.{MART} AS SELECT 1 AS nav_id")
    with pytest.raises(ValueError, match="should have the columns"):
        read_published_models(spark, [MART], "partial_")
    spark.sql(f"DROP VIEW partial_mart.{MART}")
    mart_df.write.saveAsTable(f"partial_mart.{MART}")
    with pytest.raises(ValueError, match="should be a view"):
        read_published_models(spark, [MART], "partial_")
