"""Tests for the physical plan properties that jobs need to scale to large tables."""

from __future__ import annotations

import datetime as dt
import inspect
import re

import pytest
from pyspark.sql import functions as F

from fundkeel.jobs import get_all_jobs
from fundkeel.models.previews import build_irr_preview_candidates
from fundkeel.models.star import Star
from tests.books import make_commitment, flow, to_date_key, nav, write_raw_tables

JOBS = get_all_jobs()
WRITE_JOB_PATTERN = "dim_|fact_|mart_fund_quarterly|warehouse_|extracts_to"
READ_ONLY_JOBS = sorted(
    name
    for name, job in JOBS.items()
    if not re.match(WRITE_JOB_PATTERN, name)
    and not {"zone", "output"} & inspect.signature(job).parameters.keys()
)


@pytest.fixture(scope="module")
def nothing_is_small(spark):
    """Return a session with automatic broadcast joins disabled to simulate large tables."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.maxMetadataStringLength", "1000")
    return session


@pytest.fixture
def plan_of(nothing_is_small, small_books, capsys):
    def explain_job(job_name: str, session=nothing_is_small) -> str:
        JOBS[job_name](session, small_books).explain()
        return capsys.readouterr().out

    return explain_job


@pytest.mark.parametrize("name", READ_ONLY_JOBS)
def test_no_cross_join_row_udf_global_window_or_forced_large_broadcast(plan_of, name):
    plan = plan_of(name)
    assert not re.search(
        "CartesianProduct|BroadcastNestedLoopJoin|BatchEvalPython", plan
    )
    assert not re.search(r"Window .*\n.*Sort .*\n.*Exchange SinglePartition", plan)
    for broadcast in re.findall(
        r"BroadcastExchange .*\n((?:.*(?:Filter|Project) .*\n)*.*)", plan
    ):
        assert re.search(r"AS left_slices|HashAggregate\(keys=\[cluster_id", broadcast)


def test_latest_snapshot_prunes_cashflow_scan_to_three_columns(plan_of):
    assert (
        "ReadSchema: struct<fund_id:bigint,date_key:bigint,amount_chf:decimal(19,2)>"
        in plan_of("latest_snapshot_per_fund")
    )


def test_fund_filter_is_pushed_down_to_every_scan(plan_of):
    scans = re.findall("FileScan.*", plan_of("irr_inputs_one_fund"))
    assert scans and all("EqualTo(fund_id,1)" in scan for scan in scans)


def test_gross_to_net_multiples_uses_three_shuffles_and_no_join(plan_of):
    plan = plan_of("gross_to_net_multiples")
    assert plan.count("Exchange hashpartitioning") == 3
    assert "Join" not in plan


def test_fx_conversion_uses_broadcast_join(spark, plan_of):
    plan = plan_of("fx_convert_cashflows", spark)
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan


def test_load_audit_evaluates_regex_split_once(plan_of):
    assert plan_of("extract_load_audit").count("regexp_extract_all") == 1


def max_partition_share(df) -> float:
    partition_sizes = [
        row["count"] for row in df.groupBy(F.spark_partition_id()).count().collect()
    ]
    return max(partition_sizes) / sum(partition_sizes)


def test_investor_performance_avoids_skew_with_many_same_day_restatements(
    nothing_is_small, tmp_path
):
    commitments = [make_commitment(investor_id, 100) for investor_id in range(1_500)]
    raw_path = write_raw_tables(
        tmp_path, commitments=commitments, fund_navs=[nav(20201231, 100)] * 1_500
    )
    assert (
        max_partition_share(JOBS["investor_performance"](nothing_is_small, raw_path))
        < 0.3
    )


def test_xirr_is_distributed_across_partitions(spark, medium_books):
    assert max_partition_share(JOBS["xirr_by_snapshot"](spark, medium_books)) < 0.3


@pytest.mark.parametrize("valuation_days", [1, 7, 2_000])
def test_irr_preview_candidate_count_stays_near_row_limit(
    nothing_is_small, tmp_path, valuation_days
):
    date_keys = [
        to_date_key(dt.date(2010, 1, 1) + dt.timedelta(i)) for i in range(4_000)
    ]
    navs = [nav(date_keys[2_000 + i % valuation_days], i) for i in range(2_000)]
    raw_path = write_raw_tables(
        tmp_path, cashflows=[flow(key, -1) for key in date_keys[:2_000]], fund_navs=navs
    )
    star = Star.at(nothing_is_small, raw_path)
    assert (
        3_000
        <= build_irr_preview_candidates(
            star.fact_nav, star.fact_cashflows, star.dim_fund, 3_000
        ).count()
        <= 9_000
    )
