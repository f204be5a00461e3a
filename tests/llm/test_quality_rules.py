from __future__ import annotations

from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings

from fundkeel.llm import queries
from fundkeel.llm.arrays import sigmoid
from fundkeel.llm.boosting import fit_trees
from fundkeel.llm.corpus import Corpus
from fundkeel.llm.labels import held_out
from fundkeel.llm.quality_rules import (
    drop_low_quality,
    fit_quality_trees,
    compute_text_statistics,
    evaluate_quality,
)
from fundkeel.llm.statements import BASE_STATISTICS_SQL
from tests.comparison import assert_same_rows
from tests.llm.samples import make_documents, encode_texts, text_lists, split_words


def reference_counts(text: str | None) -> dict[str, int]:
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    repeated_indices = {
        start + offset
        for start, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for offset in range(3)
    }
    return {
        "n_words": len(words),
        "word_chars": sum(map(len, words)),
        "n_symbols": sum(char in "#*$%&|<>" for char in text or ""),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": len(repeated_indices),
        "n_new_words": len(set(words)),
    }


@settings(deadline=None, max_examples=300)
@given(text_lists)
def test_text_statistics_match_reference_counts(texts):
    texts = [*texts, *texts]
    actual = compute_text_statistics(encode_texts(texts))
    for index, text in enumerate(texts):
        expected = reference_counts(text)
        assert {name: actual[name][index] for name in expected} == expected


@pytest.fixture(scope="module")
def wavy_problem():
    rng = np.random.default_rng(0)
    features = rng.uniform(-2, 2, (3_000, 3))
    logits = (
        2 * features[:, 0] - 2 * features[:, 1] + 3 * np.sin(4 * features).sum(axis=1)
    )
    return features, (rng.random(len(features)) < sigmoid(logits)).astype(int)


def test_monotonic_constraints_hold_on_non_monotonic_data(wavy_problem):
    features, labels = wavy_problem
    constrained, unconstrained = (
        fit_trees(features, labels, np.array(signs))
        for signs in ([1, -1, 0], [0, 0, 0])
    )

    def compute_score_deltas(trees, feature_index: int) -> np.ndarray:
        grid = np.repeat(features[:100], 50, axis=0)
        grid[:, feature_index] = np.tile(np.linspace(-3, 3, 50), 100)
        return np.diff(trees.probabilities(grid).reshape(100, 50))

    assert (
        compute_score_deltas(constrained, 0).min()
        >= 0
        >= compute_score_deltas(constrained, 1).max()
    )
    assert (
        compute_score_deltas(constrained, 2).min()
        < 0
        < compute_score_deltas(constrained, 2).max()
    )
    assert (
        compute_score_deltas(unconstrained, 0).min()
        < 0
        < compute_score_deltas(unconstrained, 1).max()
    )
    assert ((unconstrained.probabilities(features) > 0.5) == labels).mean() > 0.88


def test_vectorized_scoring_matches_recursive_traversal(wavy_problem):
    features, labels = wavy_problem
    trees = fit_trees(features, labels, np.zeros(3, int))

    def get_leaf_value(node: int, row: np.ndarray) -> float:
        left, right = trees.children[node]
        if left == node:
            return trees.value[node]
        return get_leaf_value(
            right if row[trees.feature[node]] > trees.threshold[node] else left, row
        )

    expected_logits = [
        trees.prior + sum(get_leaf_value(root, row) for root in trees.roots)
        for row in features[:50]
    ]
    assert trees.probabilities(features[:50]) == pytest.approx(sigmoid(expected_logits))


def test_job_matches_reference_sql_and_held_out_labels(spark, corpus, duck):
    verdicts = queries.quality_verdicts(spark, corpus)
    assert_same_rows(
        verdicts.drop("kept", "score"), duck.sql(BASE_STATISTICS_SQL).to_arrow_table()
    )
    assert verdicts.filter("kept AND base_failed").isEmpty()
    holdout_df = (
        verdicts.filter("NOT base_failed")
        .join(Corpus(spark, corpus)["labels"], "doc_id")
        .filter(held_out())
    )
    rows = holdout_df.collect()
    assert {row.kept for row in rows} == {True, False}
    assert np.mean([row.kept == row.quality for row in rows]) > 0.98


def test_base_rules_at_boundary_values(spark, no_documents, no_labels):
    def make_text(num_distinct: int, num_repeated: int) -> str:
        return " ".join(
            [*(f"w{i}" for i in range(num_distinct)), *["again"] * num_repeated]
        )

    documents = make_documents(
        spark,
        [make_text(49, 0), make_text(50, 0), make_text(30, 30), make_text(30, 31)],
    )
    filtered_df = drop_low_quality(
        documents, fit_quality_trees(no_documents, no_labels)
    )
    assert sorted(row.doc_id for row in filtered_df.collect()) == [1, 2]


def test_handles_edge_case_rows_and_empty_input(odd_documents, no_documents, no_labels):
    trees = fit_quality_trees(odd_documents, no_labels)
    for text, verdict in odd_documents.select(
        "text", evaluate_quality(trees)
    ).collect():
        assert verdict.asDict().items() >= reference_counts(text).items()
    filtered_df = drop_low_quality(odd_documents, trees)
    assert filtered_df.schema == odd_documents.schema
    assert Counter(row.doc_id for row in filtered_df.collect()) == {
        4: 1,
        6: 1,
        7: 1,
        8: 2,
        None: 2,
    }
    assert drop_low_quality(no_documents, trees).collect() == []
    with pytest.raises(ValueError, match="No such features: charm"):
        fit_quality_trees(odd_documents, no_labels, directions={"charm": 1})
