"""Toxicity classification using a convolutional network and per-language rejection thresholds."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fundkeel.functions import named
from fundkeel.llm.batches import per_text
from fundkeel.llm.frames import materialize, split_by_bloom_filter
from fundkeel.llm.labels import collect_labelled_texts
from fundkeel.llm.word_network import WordNetwork

DEFAULT_THRESHOLD = 0.7

# Thresholds are multiples of 0.01.
_THRESHOLD_GRID_SIZE = 100

# Regularization: moving a threshold 0.1 from the default must prevent more than one misclassification.
_MISTAKES_PER_UNIT = 10


def fit_toxicity_network(
    documents: DataFrame,
    labels: DataFrame,
    max_rows: int = 5_000,
    max_bytes: int = 20 << 20,
    seed: int = 0,
) -> WordNetwork:
    """Fit a network to ``labels`` (``doc_id``, ``label``) on full texts, capped at ``max_rows`` and ``max_bytes`` total.

    With no labels, the network scores every text 0.5.
    """
    return WordNetwork(seed=seed).fit(
        *collect_labelled_texts(documents, labels, max_rows, max_bytes)
    )


def toxicity_score(network: WordNetwork, text: str | Column = "text") -> Column:
    """Return the probability that the text is toxic, using all of its words. Null is scored as an empty text."""
    return per_text(network.probabilities, "double", text)


def calibrate_thresholds(scored: DataFrame, labels: DataFrame) -> DataFrame:
    """Return, per ``lang``, the ``threshold`` on ``score`` that minimizes errors on all its labelled documents.

    With few labels, a threshold stays near the default. Ties go to the higher threshold. A language is included
    only if it has both toxic and non-toxic examples; null is treated as a separate language.
    """
    binned_scores = scored.select(
        "doc_id",
        *named(lang="string(lang)", step=f"floor(score * {_THRESHOLD_GRID_SIZE})"),
    )
    counts = (
        binned_scores.join(labels, "doc_id").groupBy("lang", "step", "label").count()
    )
    # The collected list is bounded: each language has at most two rows per bin.
    histograms = counts.groupBy("lang").agg(
        *named(
            histogram="collect_list(struct(step, label, count))",
            has_both="min(label) < max(label)",
        )
    )
    errors_expr = "aggregate(histogram, 0L, (total, h) -> total + IF((h.step >= cut) = (h.label = 1), 0, h.count))"
    cost_expr = f"{errors_expr} + {_MISTAKES_PER_UNIT} * abs(cut / {_THRESHOLD_GRID_SIZE} - {DEFAULT_THRESHOLD})"
    best_cutoff_expr = f"array_max(transform(sequence(1, {_THRESHOLD_GRID_SIZE - 1}), cut -> struct(-({cost_expr}) AS merit, cut AS cut))).cut"
    return materialize(
        histograms.filter("has_both").select(
            "lang", *named(threshold=f"{best_cutoff_expr} / {_THRESHOLD_GRID_SIZE}")
        ),
        "languages",
    )


def classify_toxicity(
    documents: DataFrame, score: Column, thresholds: DataFrame
) -> DataFrame:
    """Return each row as a ``document`` struct with its ``score``, language ``threshold`` and ``rejected`` flag.

    Languages without a threshold use the default. Rows are classified independently, regardless of id, and all input
    columns are preserved in ``document``. Spark broadcasts the thresholds table if it is small.
    """
    scored = documents.select(F.struct("*").alias("document"), score.alias("score"))
    joined = scored.join(thresholds, F.expr("string(document.lang) <=> lang"), "left")
    threshold_expr = f"coalesce(threshold, {DEFAULT_THRESHOLD}D)"
    # Without coalesce, filtering on this column makes Spark infer IS NOT NULL on the score and compute it twice.
    rejected_expr = f"coalesce(score >= {threshold_expr}, false)"
    return joined.select(
        "document", "score", *named(threshold=threshold_expr, rejected=rejected_expr)
    )


def build_toxicity_report(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """Fit, score each text once, calibrate and classify. Return ``doc_id``, ``score``, ``threshold``, ``rejected``."""
    score = toxicity_score(fit_toxicity_network(documents, labels))
    scored = materialize(
        documents.select("doc_id", "lang", score.alias("score")), "toxicity"
    )
    classified = classify_toxicity(
        scored, F.col("score"), calibrate_thresholds(scored, labels)
    )
    return classified.select("document.doc_id", "score", "threshold", "rejected")


def screen_toxicity(
    documents: DataFrame, labels: DataFrame, examples: DataFrame | None = None
) -> DataFrame:
    """Fit and calibrate on the labelled ``examples`` (default: ``documents``), then classify the documents.

    Returns the output of ``classify_toxicity``. Document texts are neither materialized nor shuffled.
    """
    examples = documents if examples is None else examples
    labels = materialize(labels, "labels")
    score = toxicity_score(fit_toxicity_network(examples, labels))
    labelled, _ = split_by_bloom_filter(examples, labels, "doc_id")
    thresholds = calibrate_thresholds(
        labelled.select("doc_id", "lang", score.alias("score")), labels
    )
    return classify_toxicity(documents, score, thresholds)
