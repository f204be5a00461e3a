from __future__ import annotations

import re
from collections import Counter

import numpy as np
import pytest

from fundkeel.llm import queries
from fundkeel.llm.corpus import SCHEDULE_CYCLE
from fundkeel.llm.curriculum import (
    assign_schedules,
    sort_by_training_order,
    plan_curriculum,
    with_sequence,
)
from fundkeel.llm.frames import materialize
from tests.llm.samples import EDGE_CASE_ROWS, make_documents, split_words

SCHEDULE_SCHEMA = "source string, schedule array<double>"


def reference_targets(sizes: Counter) -> dict:
    sources = sorted(sizes, key=lambda source: (source is None, source))
    weights = {source: (5, 2, 1)[rank % 3] for rank, source in enumerate(sources)}
    targets = {}
    while weights:
        rate = (sizes.total() - sum(targets.values())) / sum(weights.values())
        capped_sources = [
            source for source in weights if rate * weights[source] > 3 * sizes[source]
        ]
        for source in capped_sources or list(weights):
            targets[source] = min(rate * weights.pop(source), 3 * sizes[source])
    return targets


def assert_meets_targets(rows: list, sources: list, texts: list) -> None:
    sizes = Counter()
    sampled_words = Counter()
    max_doc_sizes = Counter()
    for row, source, text in zip(rows, sources, texts):
        assert (
            row["size"] == len(split_words(text))
            and row.taken == len(row.positions) * row["size"] <= 3 * row["size"]
        )
        assert row.positions == sorted(row.positions) and all(
            0 < position <= 1 for position in row.positions
        )
        sizes[source] += row["size"]
        sampled_words[source] += row.taken
        max_doc_sizes[source] = max(max_doc_sizes[source], row["size"])
    targets = reference_targets(sizes)
    for row, source in zip(rows, sources):
        assert (row.source_size, row.target) == (
            sizes[source],
            pytest.approx(targets[source]),
        )
        assert abs(sampled_words[source] - row.target) <= max_doc_sizes[source] / 2


def test_job_meets_reference_targets_without_python_udfs(spark, corpus, duck, capsys):
    mix = queries.curriculum_mix(spark, corpus)
    rows = mix.collect()
    sources, texts = zip(
        *duck.sql("SELECT source, text FROM documents ORDER BY doc_id").fetchall()
    )
    assert len(rows) == len(texts)
    assert_meets_targets(sorted(rows), sources, texts)
    first_positions = [row.positions[0] for row in rows if row.positions]
    assert first_positions == sorted(first_positions)
    mix.explain()
    assert not re.search("Python|Pandas|Arrow|ExistingRDD", capsys.readouterr().out)


def test_caps_small_sources_at_three_epochs_and_redistributes_excess(spark):
    counts = {"B": 2, "a": 900, "": 40, "é": 1, "～": 70, "😀": 300, None: 5}
    rows = [
        {"source": source, "text": "w " * (1 + n % 9)}
        for source in counts
        for n in range(counts[source])
    ]
    documents = make_documents(spark, [*rows, {"source": "blank", "text": None}])
    plan = plan_curriculum(
        documents, assign_schedules(documents, SCHEDULE_CYCLE)
    ).collect()
    assert_meets_targets(
        plan, [row.document.source for row in plan], [row.document.text for row in plan]
    )
    assert {
        row.document.source for row in plan if row.target == 3 * row.source_size
    } >= {"B", "é", None, "blank"}


def test_cumulative_words_per_source_match_schedule_integral(nothing_is_small):
    schedules = {
        "fading": [4.0, 0.0],
        "late": [0.0, 0.0, 6.0],
        "peak": [0.0, 3.0, 0.0, 0.0, 1.0],
        "steady": [1.0],
    }
    rows = [
        {"source": source, "text": "w " * (1 + n % 5)}
        for source in [*schedules, "unlisted"]
        for n in range(400)
    ]
    documents = make_documents(nothing_is_small, rows)
    plan = plan_curriculum(
        documents,
        nothing_is_small.createDataFrame(list(schedules.items()), SCHEDULE_SCHEMA),
        share=0.9,
    )
    samples = sort_by_training_order(plan).collect()
    assert [row.position for row in samples] == sorted(row.position for row in samples)
    assert "unlisted" not in {row.document.source for row in samples}

    grid = (np.arange(10_000) + 0.5) / 10_000
    weights = {
        source: np.interp(grid, np.linspace(0, 1, len(schedule)), schedule)
        for source, schedule in schedules.items()
    }
    words_per_weight = (
        0.9
        * 5
        * 1_200
        / sum(source_weights.sum() for source_weights in weights.values())
    )
    for progress in (0.1, 0.3, 0.5, 0.6, 0.9, 1):
        for source, source_weights in weights.items():
            texts = [
                row.document.text
                for row in samples
                if row.document.source == source and row.position <= progress
            ]
            expected_words = words_per_weight * source_weights[grid < progress].sum()
            assert len(split_words("".join(texts))) == pytest.approx(
                expected_words, abs=2.51
            )


def test_positions_depend_on_seed_but_not_partitioning(spark):
    def collect_positions(partitions: int, seed: int) -> list:
        session = spark.newSession()
        session.conf.set("spark.sql.shuffle.partitions", partitions)
        session.conf.set("spark.sql.adaptive.enabled", "false")
        documents = make_documents(
            session,
            [{"source": f"s{n % 7}", "text": "w " * n} for n in range(90)],
            partitions,
        )
        plan = plan_curriculum(
            documents, assign_schedules(documents, SCHEDULE_CYCLE), seed=seed
        )
        return sorted(plan.select("document.doc_id", "positions").collect())

    assert (
        collect_positions(1, seed=0)
        == collect_positions(5, seed=0)
        != collect_positions(5, seed=1)
    )


def test_sequence_recovers_write_order_when_larger_files_are_read_first(spark, capsys):
    skewed_df = spark.range(0, 600, 1, 12).selectExpr(
        "id AS doc_id", "repeat(md5(string(id)), int(id)) AS text"
    )
    clashing_df = skewed_df.selectExpr(
        "*", "'x' AS _metadata", "-1 AS sequence", "'y' AS path", "-2 AS row"
    )
    materialized_df = materialize(clashing_df, "mix")
    assert [row.doc_id for row in materialized_df.collect()] != list(range(600))
    sequenced_df = with_sequence(materialized_df)
    assert sorted(sequenced_df.select("sequence", "document.doc_id").collect()) == [
        (n, n) for n in range(600)
    ]
    assert sequenced_df.select("document.*").dtypes == materialized_df.dtypes
    sequenced_df.explain()
    assert "Exchange hashpartitioning" not in capsys.readouterr().out


def test_sequence_is_unique_for_materialized_rows_and_null_otherwise(
    odd_documents, no_documents
):
    def collect_sequence_numbers(df) -> list:
        return [
            row.sequence
            for row in with_sequence(df)
            .select("sequence")
            .orderBy("sequence")
            .collect()
        ]

    assert collect_sequence_numbers(materialize(odd_documents, "mix")) == list(
        range(len(EDGE_CASE_ROWS))
    )
    assert collect_sequence_numbers(materialize(no_documents, "mix")) == []
    assert collect_sequence_numbers(odd_documents) == [None] * len(EDGE_CASE_ROWS)


def test_handles_edge_case_rows_and_empty_input(spark, odd_documents, no_documents):
    plan = plan_curriculum(
        odd_documents, assign_schedules(odd_documents, SCHEDULE_CYCLE)
    )
    rows = plan.collect()
    assert len(rows) == len(EDGE_CASE_ROWS)
    assert_meets_targets(
        rows, [row.document.source for row in rows], [row.document.text for row in rows]
    )
    assert (
        sort_by_training_order(plan).select("document.*").dtypes == odd_documents.dtypes
    )

    invalid_schedules = spark.createDataFrame(
        [("web", [None, -1.0]), (None, None)], SCHEDULE_SCHEMA
    )
    assert {
        row.taken for row in plan_curriculum(odd_documents, invalid_schedules).collect()
    } == {0}
    assert (
        plan_curriculum(
            no_documents, assign_schedules(no_documents, SCHEDULE_CYCLE)
        ).collect()
        == []
    )
