"""End-to-end pipeline: extract lines to raw tables, star schema, mart and each fund's latest multiples."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from fundkeel.functions import CHF_FLOWS, breaks_even, multiples, named
from fundkeel.landing.zone import LandingZone
from fundkeel.models.mart import valuation_performance
from fundkeel.models.valuations import DATE_ID_JOIN_KEYS, get_latest_valuations
from fundkeel.operators.running import with_running_totals
from fundkeel.plans.warehouse import Warehouse
from fundkeel.quality.model_checks import find_identity_violations
from fundkeel.session import run_concurrently
from fundkeel.sources.raw import Tables
from fundkeel.sources.stored import StoredTable

log = logging.getLogger(__name__)


def run_scorecard_pipeline(
    spark: SparkSession, source_tables: Tables, output_dir: str
) -> DataFrame:
    """Run the pipeline on ``extract_files``, ``extract_lines`` and ``date_dim``, and return the written scorecard.

    Under ``output_dir``, writes the landing zone to ``raw``, the star schema to ``mart``, and ``load_audit`` and
    ``fund_scorecard`` to ``reports``. Every step is idempotent, so an interrupted run can safely be restarted.
    """
    zone = LandingZone(spark, f"{output_dir}/raw")
    zone.land(source_tables["extract_files"], source_tables["extract_lines"])
    raw = {table: zone[table] for table in zone.tables} | {
        "date_dim": source_tables["date_dim"]
    }
    warehouse = Warehouse(spark, raw, output_dir)
    audit_table = StoredTable(spark, f"{output_dir}/reports/load_audit")
    star, _ = run_concurrently(
        spark, [warehouse.write, lambda: _report_load(zone, audit_table)]
    )
    violation = find_identity_violations(
        valuation_performance(star["fact_nav"], star["fact_cashflows"])
    ).first()
    if violation is not None:
        raise ValueError(f"TVPI is not DPI plus RVPI, for example in {violation}")
    scorecard = build_fund_scorecard(
        star["fact_nav"], star["fact_cashflows"], star["dim_fund"]
    )
    return StoredTable(spark, f"{output_dir}/reports/fund_scorecard").replace(scorecard)


def _report_load(zone: LandingZone, audit_table: StoredTable) -> None:
    for status, delivery_count in (
        audit_table.replace(zone.audit()).groupBy("load_status").count().collect()
    ):
        log.info("%d deliveries landed with status %s", delivery_count, status)


def build_fund_scorecard(
    fact_nav: DataFrame, fact_cashflows: DataFrame, dim_fund: DataFrame
) -> DataFrame:
    """Return each fund's multiples at its latest dated valuation.

    Source extracts can repeat lines, so IDs may not be unique here. Duplicates are resolved by taking the
    maximum valuation per ``nav_id`` and the minimum name per fund.
    """
    valuations = get_latest_valuations(fact_nav, "nav_amount_chf", "date_id")
    fund_names = dim_fund.groupBy("fund_id").agg(*named(fund_name="min(fund_name)"))
    return (
        with_running_totals(
            valuations, fact_cashflows, ["fund_id"], DATE_ID_JOIN_KEYS, CHF_FLOWS
        )
        .join(fund_names, "fund_id", "left")
        .select(
            "fund_id",
            "fund_name",
            "valuation_date",
            "nav_amount_chf",
            *named(
                cumulative_paid_in_chf="paid_in_chf",
                cumulative_distributions_chf="distributions_chf",
            ),
            *named(**multiples(), break_even_flag=f"int({breaks_even()})"),
        )
    )
