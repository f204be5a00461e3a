"""Tests that the model checks detect injected data errors."""

from __future__ import annotations

from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from fundkeel.models.intermediate import jcurves
from fundkeel.models.star import Star
from fundkeel.quality import model_checks, queries
from tests.books import flow, nav, write_raw_tables
from tests.comparison import assert_same_rows
from tests.duck import expected

FIRST_DAY = "cashflow_date = DATE'2020-01-01'"


@pytest.mark.parametrize(
    ("tamper", "bad_points", "passed"),
    [
        (lambda df: df, 0, True),
        (lambda df: df.union(df.filter(FIRST_DAY)), 1, False),
        (lambda df: df.filter(f"NOT {FIRST_DAY}"), 1, False),
        (lambda df: df.filter("cumulative_net_cashflow < 0"), 0, False),
        (
            lambda df: df.withColumn(
                "net_cashflow_amount", F.expr("net_cashflow_amount - 1")
            ),
            3,
            False,
        ),
        (
            lambda df: df.withColumn(
                "cumulative_net_cashflow", F.expr("cumulative_net_cashflow - 1")
            ),
            1,
            False,
        ),
    ],
)
def test_jcurve_report_detects_corrupted_curve(
    spark, tmp_path, tamper, bad_points, passed
):
    cashflows = [
        flow(20200101, -5),
        flow(20200101, -5),
        flow(20200202, -1),
        flow(20200303, 20),
    ]
    staged_df = Star.at(
        spark, write_raw_tables(tmp_path, cashflows=cashflows)
    ).stg_cashflows
    report = model_checks.build_jcurve_report(
        tamper(jcurves(staged_df)), staged_df
    ).first()
    assert (report.event_rows, report.bad_points, report.passed) == (
        4,
        bad_points,
        passed,
    )


def test_identity_check_flags_only_differences_above_rounding_tolerance(spark):
    mart_df = spark.sql(
        """SELECT *, 1 AS fund_id, DATE'2020-12-31' AS valuation_date, 0.333333 AS dpi, 0.333333 AS rvpi
           FROM VALUES (1, 0.666666), (2, 0.666667), (3, 0.666668), (4, NULL) AS reported(nav_id, tvpi)"""
    )
    assert model_checks.build_identity_report(mart_df).collect() == [
        (1, 4, 3, 2, 1, Decimal("0.000002"))
    ]
    assert [
        row.nav_id for row in model_checks.find_identity_violations(mart_df).collect()
    ] == [3]


def test_built_irr_inputs_match_expected_profile(spark, books):
    assert_same_rows(
        queries.check_built_irr_inputs(spark, books),
        expected(books, "check_irr_inputs"),
    )


def test_duplicate_valuation_reports_two_terminal_rows(spark, tmp_path):
    raw_path = write_raw_tables(
        tmp_path,
        cashflows=[flow(20200101, -5)],
        fund_navs=[nav(20201231, 7, nav_id=1)] * 2,
    )
    profile_df = queries.check_irr_inputs(spark, raw_path)
    assert profile_df.first().terminal_rows == 2
    assert_same_rows(profile_df, queries.check_built_irr_inputs(spark, raw_path))


def test_null_in_required_column_fails_check(spark, tmp_path):
    raw_path = write_raw_tables(tmp_path, funds=[{"fund_name": None}, {}])
    failed_df = queries.check_nulls(spark, raw_path).filter("NOT passed")
    assert failed_df.collect() == [("funds", "fund_name", True, 2, 1, False)]
