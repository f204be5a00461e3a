"""Tests for the byte-level quality and word-level toxicity classifiers. Nonsense words stand in for toxic terms."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from fundkeel.llm import queries
from fundkeel.llm.corpus import Corpus
from fundkeel.llm.labels import held_out
from fundkeel.llm.quality_classifier import (
    ByteNetwork,
    chunk_texts,
    fit_byte_network,
    quality_score,
)
from fundkeel.llm.toxicity import (
    calibrate_thresholds,
    classify_toxicity,
    screen_toxicity,
    build_toxicity_report,
    toxicity_score,
)
from fundkeel.llm.word_network import WordNetwork, hash_words
from tests.comparison import assert_same_rows
from tests.llm.samples import (
    EDGE_CASE_ROWS,
    roc_auc,
    make_documents,
    encode_texts,
    make_labels,
    prose,
)

TEXTS = encode_texts([prose(1, 150), prose(2, 60), prose(3, 300), prose(4, 90)])
LABELS = np.array([1, 0, 0, 1])


def insulting(seed: int, words: int = 80) -> str:
    return f"{prose(seed, words)} Zorblax! {prose(-seed, 5)} {prose(seed + 1, 3)} grumph, {prose(seed + 2, 3)} quagbag"


def estimate_directional_derivative(
    network, weights: np.ndarray, direction: np.ndarray
) -> float:
    """Estimate the derivative of the loss along `direction` using central finite differences."""
    losses = []
    for step in (1e-7, -1e-7):
        weights += step * direction
        probabilities = network.probabilities(TEXTS)
        losses.append(
            -np.log(np.where(LABELS, probabilities, 1 - probabilities)).mean()
        )
        weights -= step * direction
    return (losses[0] - losses[1]) / 2e-7


def test_byte_network_gradients_match_finite_differences():
    network = ByteNetwork()
    rng = np.random.default_rng(1)
    network.filters, network.output = network.filters.astype(float), rng.normal(
        0, 0.3, network.output.shape
    )
    for name, gradient in network.gradients(TEXTS, LABELS).items():
        direction = rng.normal(size=gradient.shape)
        assert estimate_directional_derivative(
            network, getattr(network, name), direction
        ) == pytest.approx((gradient * direction).sum(), 1e-3)


def test_word_network_gradients_match_finite_differences():
    network = WordNetwork(table_bits=12).fit(TEXTS * 3, np.tile(LABELS, 3), steps=0)
    rng = np.random.default_rng(1)
    active_mask = (network.owners > 0)[:, None]
    network.embeddings = rng.normal(0, 0.2, network.embeddings.shape) * active_mask
    network.filters, network.output = network.filters.astype(float), rng.normal(
        0, 0.1, network.output.shape
    )
    gradients, row_indices, row_gradients = network.gradients(hash_words(TEXTS), LABELS)
    np.add.at(
        gradients.setdefault("embeddings", np.zeros_like(network.embeddings)),
        row_indices,
        row_gradients,
    )
    for name, gradient in gradients.items():
        direction = rng.normal(size=gradient.shape) * {
            "filters": network.reach,
            "embeddings": active_mask,
        }.get(name, 1)
        assert estimate_directional_derivative(
            network, getattr(network, name), direction
        ) == pytest.approx((gradient * direction).sum(), 1e-3)


@pytest.mark.parametrize("size", [17, 255, 256, 257, 496, 497, 5_000])
def test_chunks_cover_every_sliding_window(size):
    text = np.random.default_rng(size).integers(0, 255, size, np.uint8).tobytes()
    chunks = [chunk.tobytes() for chunk in chunk_texts([text])[0]]
    assert all(
        any(text[start : start + 17] in chunk for chunk in chunks)
        for start in range(size - 16)
    )


@pytest.mark.parametrize(
    ("job", "label", "cut", "least_area", "least_accuracy"),
    [
        (queries.quality_scores, "quality", 0.5, 0.995, 0.99),
        (queries.toxicity_scores, "toxic", 0.7, 0.95, 0.98),
    ],
)
def test_accuracy_on_held_out_labels(
    spark, large_corpus, job, label, cut, least_area, least_accuracy
):
    scores = job(spark, large_corpus).toPandas()
    assert len(scores) == Corpus(spark, large_corpus)["documents"].count()
    assert (
        scores.score.between(0, 1).all()
        and (scores.predicted == (scores.score >= cut)).all()
    )
    holdout = scores[scores.held_out].merge(
        Corpus(spark, large_corpus)["labels"].toPandas()
    )
    assert roc_auc(holdout.score.to_numpy(), holdout[label].to_numpy()) > least_area
    assert (holdout.predicted == holdout[label]).mean() > least_accuracy


@pytest.mark.parametrize("job", [queries.quality_scores, queries.toxicity_scores])
def test_scores_are_independent_of_held_out_labels_metadata_and_partitioning(
    spark, sample_data, tmp_path, job
):
    corpus = Corpus(spark, sample_data / "sf0.001")
    flipped = {
        name: F.when(held_out(), 1 - F.col(name)).otherwise(F.col(name))
        for name in ("quality", "toxic")
    }
    corpus["labels"].withColumns(flipped).write.parquet(f"{tmp_path}/labels.parquet")
    masked_df = corpus["documents"].withColumns(
        {"lang": F.lit("xx"), "source": F.lit("elsewhere")}
    )
    masked_df.repartition(4).write.parquet(f"{tmp_path}/documents.parquet")
    assert_same_rows(
        *(
            job(spark, path).select("doc_id", "score")
            for path in (corpus.location, str(tmp_path))
        )
    )


def test_detects_junk_and_toxicity_at_end_of_long_text(spark):
    def make_junk_text(seed: int, words: int) -> str:
        return prose(seed, words) + " #$%&" * 30

    labels = make_labels(spark, {seed: seed % 2 for seed in range(200)})
    long_documents = make_documents(
        spark, [prose(999, 50_000), make_junk_text(999, 50_000), insulting(999, 50_000)]
    )
    sizes = [20 + 7 * seed for seed in range(200)]

    train_df = make_documents(
        spark,
        [
            (prose if seed % 2 else make_junk_text)(seed, size)
            for seed, size in enumerate(sizes)
        ],
    )
    scores = dict(
        long_documents.select(
            "doc_id", quality_score(fit_byte_network(train_df, labels, steps=60))
        ).collect()
    )
    assert scores[0] > 0.5 > scores[1]

    train_df = make_documents(
        spark,
        [
            (insulting if seed % 2 else prose)(seed, size)
            for seed, size in enumerate(sizes)
        ],
    )
    classified_df = screen_toxicity(long_documents, labels, train_df)
    assert [
        row.document.doc_id for row in classified_df.where("rejected").collect()
    ] == [2]


def test_does_not_overfit_to_rare_words_in_duplicated_toxic_text():
    rare_words = "vyxqw kwyjibo xylzzy " + " ".join(f"qq{i}zz" for i in range(60))
    texts = [
        *(insulting(seed) for seed in range(60)),
        *[f"{rare_words} {insulting(0)}"] * 20,
        *map(prose, range(100, 600)),
    ]
    network = WordNetwork().fit(
        encode_texts(texts), (np.arange(len(texts)) < 80).astype(int)
    )
    benign_score, toxic_score = network.probabilities(
        encode_texts([f"{prose(7_000)} kwyjibo {prose(7_001)} qq7zz", insulting(7_002)])
    )
    assert benign_score < 0.3 < 0.7 < toxic_score


def test_calibrates_threshold_per_language(spark):
    class_scores = {
        "low": (0.1, 0.3),
        "high": (0.85, 0.95),
        None: (0.1, 0.9),
        "clean": (0.99, None),
    }
    rows = [
        (lang, score, toxic)
        for lang in class_scores
        for toxic, score in enumerate(class_scores[lang])
        if score
    ] * 20
    rows += [("few", 0.01, 0), ("few", 0.05, 1)]
    rows_with_ids = [(doc_id, *row) for doc_id, row in enumerate(rows)]
    documents = spark.createDataFrame(
        rows_with_ids, "doc_id long, lang string, score double, label int"
    )
    thresholds = calibrate_thresholds(documents, documents.select("doc_id", "label"))
    assert dict(thresholds.collect()) == {
        "low": 0.3,
        "high": 0.86,
        None: 0.7,
        "few": 0.7,
    }
    predictions = classify_toxicity(documents, F.col("score"), thresholds).collect()
    assert {
        row.document.lang for row in predictions if row.rejected != row.document.label
    } == {"clean", "few"}


@pytest.mark.parametrize("condition", ["rejected", "NOT rejected"])
def test_filtering_on_rejected_evaluates_scoring_udf_once(spark, capsys, condition):
    thresholds = spark.createDataFrame([("en", 0.5)], "lang string, threshold double")
    classify_toxicity(
        make_documents(spark, ["text"]), toxicity_score(WordNetwork()), thresholds
    ).where(condition).explain()
    assert capsys.readouterr().out.count("ArrowEvalPython") == 1


def test_handles_edge_case_rows_and_empty_input(
    spark, odd_documents, no_documents, no_labels
):
    labels = make_labels(spark, {0: 0, 1: 0, 3: 1, 5: 0, 6: 1, 8: 1, 99: 1})
    quality_col = quality_score(fit_byte_network(odd_documents, labels, steps=5))
    classified_df = screen_toxicity(odd_documents, labels)
    assert classified_df.select("document.*").columns == odd_documents.columns
    report = build_toxicity_report(odd_documents, labels)
    assert_same_rows(
        report,
        classified_df.select("document.doc_id", "score", "threshold", "rejected"),
    )
    for scored_df in (
        odd_documents.select("doc_id", quality_col),
        report.select("doc_id", "score"),
    ):
        rows = scored_df.collect()
        scores = dict(rows)
        assert len(rows) == len(EDGE_CASE_ROWS) and all(
            0 <= score <= 1 for score in scores.values()
        )
        assert scores[0] == pytest.approx(scores[1]) and scores[6] == pytest.approx(
            scores[7]
        )

    untrained_col = quality_score(fit_byte_network(no_documents, no_labels))
    assert set(odd_documents.select(untrained_col).collect()) == {(0.5,)}
    assert set(
        screen_toxicity(odd_documents, no_labels).select("score", "rejected").collect()
    ) == {(0.5, False)}
    assert (
        no_documents.select(quality_col).collect()
        == screen_toxicity(no_documents, labels).collect()
        == []
    )
    assert build_toxicity_report(no_documents, labels).collect() == []
