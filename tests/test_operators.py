"""Tests comparing the operators with equivalent naive joins and windows on skewed data with nulls and ties."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from fundkeel.functions import named
from fundkeel.operators import salting
from fundkeel.operators.latest import get_latest_per_key, get_top_n_per_key
from fundkeel.operators.periods import levels_to_deltas, carry_forward
from fundkeel.operators.ranks import median_from_ranks, compute_value_ranks
from fundkeel.operators.running import with_totals
from fundkeel.operators.salting import HotKeys, bundled, unbundled
from tests.comparison import assert_same_rows


def make_skewed_df(spark, num_rows: int, prefix: str):
    """Build a skewed DataFrame where about a third of the rows have key 0 and some keys and times are null."""
    return spark.range(num_rows).selectExpr(
        f"id AS {prefix}_id",
        f"nullif(if(id % 3 = 0, 0, pmod(hash(id, '{prefix}'), 40)), 7) AS key",
        f"nullif(pmod(hash('{prefix}', id), 15), 4) AS {prefix}_time",
    )


def test_running_totals_match_range_join(spark):
    points_df = make_skewed_df(spark, 300, "point")
    events_df = make_skewed_df(spark, 500, "event")
    time_cols = ("point_time", "event_time")
    totals_df = with_totals(
        points_df,
        events_df,
        ["key"],
        time_cols,
        {"total": "sum(event_id)"},
        maxima={"last": "max(event_id)"},
    )
    expected_df = (
        points_df.join(
            events_df.withColumnRenamed("key", "k"),
            F.expr("key = k AND event_time <= point_time"),
            "left",
        )
        .groupBy("key", "point_time", "point_id")
        .agg(*named(total="coalesce(sum(event_id), 0)", last="max(event_id)"))
    )
    assert_same_rows(totals_df, expected_df)


@pytest.mark.parametrize("slices_per_table", [6, salting.SLICES_PER_TABLE])
def test_salted_joins_match_plain_joins_for_any_hot_key_count(
    spark, monkeypatch, slices_per_table
):
    monkeypatch.setattr(salting, "SLICES_PER_TABLE", slices_per_table)
    left_df = make_skewed_df(spark, 400, "left")
    right_df = make_skewed_df(spark, 150, "right")
    hot_keys = HotKeys("key", left_df, right_df, rows_per_slice=5)
    salted_keys = [row.key for row in hot_keys.slices.collect()]
    assert 0 in salted_keys and len(salted_keys) <= 2 * slices_per_table
    assert_same_rows(
        hot_keys.fan_out(left_df, "left_id", right_df, "right_id"),
        left_df.join(right_df, "key"),
    )
    counts_df = right_df.groupBy("key").count()
    for how in ("left", "inner"):
        assert_same_rows(
            hot_keys.lookup(left_df, "left_id", counts_df, how),
            left_df.join(counts_df, "key", how),
        )


def test_salting_distributes_hot_key_across_partitions(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.enabled", "false")
    left_df = make_skewed_df(session, 3_000, "left")
    right_df = make_skewed_df(session, 600, "right")
    joined_df = HotKeys("key", left_df, right_df, rows_per_slice=50).fan_out(
        left_df, "left_id", right_df, "right_id"
    )
    partition_sizes = [
        row["count"]
        for row in joined_df.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert max(partition_sizes) < 0.25 * sum(partition_sizes)


def test_bundling_duplicates_limits_bundle_size_and_round_trips(spark):
    df = spark.range(1_100).selectExpr("if(id < 1000, 0, nullif(id DIV 3, 340)) AS key")
    bundled_df = bundled(df, "key")
    assert bundled_df.filter("key = 0").agg(F.max("copies"), F.count("*")).first() == (
        32,
        32,
    )
    assert_same_rows(unbundled(bundled_df), df)


def test_latest_per_key_preserves_null_values_and_orders_nulls_last(spark):
    df = spark.createDataFrame(
        [(1, 5, 1, "a"), (1, 5, 2, None), (1, None, 9, "c"), (None, None, 1, "d")],
        "key INT, day INT, id INT, note STRING",
    )
    assert set(get_latest_per_key(df, ["key"], ["day", "id"], ["note"]).collect()) == {
        (1, 5, 2, None),
        (None, None, 1, "d"),
    }


def test_top_n_limit_is_applied_before_shuffle(spark, capsys):
    get_top_n_per_key(
        make_skewed_df(spark, 100, "row"), ["key"], "row_id DESC", 3, "place"
    ).explain()
    pre_shuffle_plan = capsys.readouterr().out.split("Exchange")[1]
    assert "WindowGroupLimit" in pre_shuffle_plan


def test_carry_forward_fills_only_calendar_periods(spark):
    reports_df = spark.createDataFrame(
        [
            ("a", None, -500, 5),
            ("a", None, 3, 7),
            ("b", None, 3, 1),
            ("b", None, 900, 2),
            ("c", "late", 7, 9),
        ],
        "entity STRING, team STRING, period INT, level INT",
    )
    deltas_df = levels_to_deltas(
        reports_df, ["entity"], "period", ["level"]
    ).withColumn("reports", F.lit(1))
    calendar_df = spark.createDataFrame([(2,), (3,), (5,)], "period INT")
    filled_df = carry_forward(
        deltas_df, ["team"], "period", ["level"], ["reports"], calendar_df
    )
    assert filled_df.orderBy("period").collect() == [
        (2, None, 5, 0),
        (3, None, 8, 2),
        (5, None, 8, 0),
    ]


def test_value_ranks_match_window_over_full_group(spark):
    df = spark.range(3_001).selectExpr(
        "id % 2 AS key",
        "CAST(pow(pmod(hash(id), 2000) - 500, 3) / 1e6 AS DECIMAL(38,6)) AS value",
    )
    ranks_df = compute_value_ranks(df, ["key"], "value")
    expected_df = df.selectExpr(
        "key",
        "value",
        "count(*) OVER (PARTITION BY key, value) AS ties",
        "count(*) OVER (PARTITION BY key ORDER BY value) AS through",
        "count(*) OVER (PARTITION BY key) AS group_rows",
    )
    assert_same_rows(ranks_df, expected_df.distinct())
    assert_same_rows(
        ranks_df.groupBy("key").agg(*named(middle=median_from_ranks("value"))),
        df.groupBy("key").agg(*named(middle="median(value)")),
    )
