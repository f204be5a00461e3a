"""Quality filtering with two fixed thresholds, followed by gradient-boosted trees over per-document statistics."""

from __future__ import annotations

import string
from collections.abc import Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame

from fundkeel.llm.arrays import mark_run_starts
from fundkeel.llm.batches import per_text
from fundkeel.llm.boosting import BoostedTrees, BoostingParams, fit_trees
from fundkeel.llm.labels import sample_labelled_documents
from fundkeel.llm.words import WHITE_SPACE, Words, factorize

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50

# Maps each statistic to the characters it counts.
CHARACTER_COUNTS = {
    "n_symbols": b"#*$%&|<>",
    "n_capitals": string.ascii_uppercase.encode(),
    "n_digits": string.digits.encode(),
    "n_punctuation": string.punctuation.encode(),
}
STATISTICS = (
    "n_words",
    "word_chars",
    "n_lines",
    "n_dup_lines",
    "n_repeat_words",
    "n_new_words",
    *CHARACTER_COUNTS,
)

# Model features, each a ratio of two statistics: (numerator, denominator).
FEATURES = {
    "word_length": ("word_chars", "n_words"),
    "line_length": ("n_words", "n_lines"),
    "symbols": ("n_symbols", "n_words"),
    "capitals": ("n_capitals", "word_chars"),
    "digits": ("n_digits", "word_chars"),
    "punctuation": ("n_punctuation", "word_chars"),
    "duplicate_lines": ("n_dup_lines", "n_lines"),
    "repetition": ("n_repeat_words", "n_words"),
    "variety": ("n_new_words", "n_words"),
}

# The score is non-increasing in features marked -1 and non-decreasing in features marked 1.
MONOTONE_CONSTRAINTS = {
    "symbols": -1,
    "capitals": -1,
    "duplicate_lines": -1,
    "repetition": -1,
    "variety": 1,
}

_UTF8_CONTINUATIONS = bytes(range(0x80, 0xC0))


def fit_quality_trees(
    documents: DataFrame,
    labels: DataFrame,
    max_rows: int = 20_000,
    directions: Mapping[str, int] = MONOTONE_CONSTRAINTS,
    params: BoostingParams = BoostingParams(),
) -> BoostedTrees:
    """Fit boosted trees to ``labels`` (``doc_id``, ``label``; 1 is high quality) on at most ``max_rows`` documents.

    Features are computed on the executors, so texts are never collected. With no labels, the trees reject nothing.
    """
    if unknown_features := directions.keys() - FEATURES.keys():
        raise ValueError(f"No such features: {', '.join(sorted(unknown_features))}")
    features = per_text(
        lambda texts: list(_build_features(compute_text_statistics(texts))),
        "array<double>",
        "text",
    )
    sample = (
        sample_labelled_documents(documents, labels, features, max_rows)
        .toArrow()
        .sort_by("draw")
    )
    feature_matrix = np.array(sample["value"].to_pylist()).reshape(-1, len(FEATURES))
    constraints = np.array([directions.get(name, 0) for name in FEATURES])
    return fit_trees(feature_matrix, sample["label"].to_numpy(), constraints, params)


def evaluate_quality(
    trees: BoostedTrees, text: str | Column = "text", min_score: float = 0.5
) -> Column:
    """Return a struct of the full text's ``STATISTICS``, ``base_failed``, the model ``score`` and ``kept``.

    A text fails the base rules if it has fewer than 50 words, or if more than half of its words are in repeated
    trigrams. Any other text is kept if it scores at least ``min_score``. Null and empty texts have all-zero
    statistics and therefore fail.
    """

    def evaluate_batch(texts: list[bytes]) -> pa.StructArray:
        stats = compute_text_statistics(texts)
        n_words = stats["n_words"]
        score = trees.probabilities(_build_features(stats))
        base_failed = (n_words < MIN_WORDS) | (
            100 * stats["n_repeat_words"] > MAX_REPEAT_PERCENT * n_words
        )
        results = {
            "base_failed": base_failed,
            "score": score,
            "kept": ~base_failed & (score >= min_score),
        }
        return pa.record_batch(
            {name: stats[name] for name in STATISTICS} | results
        ).to_struct_array()

    stats_schema = ", ".join(f"{name} long" for name in STATISTICS)
    return per_text(
        evaluate_batch,
        f"{stats_schema}, base_failed boolean, score double, kept boolean",
        text,
    )


def drop_low_quality(documents: DataFrame, trees: BoostedTrees) -> DataFrame:
    """Filter each row independently on the quality of its ``text``. Other columns are neither read nor changed."""
    return documents.filter(evaluate_quality(trees)["kept"])


def compute_text_statistics(texts: list[bytes]) -> dict[str, np.ndarray]:
    """Compute the ``STATISTICS`` of each text. Blank lines are ignored, and ``n_new_words`` counts distinct words."""
    words = Words(texts)
    n_words = np.diff(words.offsets)
    # Give each text its own word ids so that trigrams never match across texts.
    unigram_ids = factorize(
        np.repeat(np.arange(len(texts)), n_words) << 32 | words.numbers()
    )
    trigram_ids = factorize(
        factorize(unigram_ids[:-2] << 32 | unigram_ids[1:-1]) << 32 | unigram_ids[2:]
    )
    repeat_starts = np.flatnonzero(np.bincount(trigram_ids)[trigram_ids] > 1)
    in_repeat = np.zeros(len(unigram_ids), bool)
    in_repeat[repeat_starts[:, None] + np.arange(3)] = True
    lines_per_text = [
        [line for line in text.split(b"\n") if line.strip()] for text in texts
    ]

    def count_bytes_excluding(characters: bytes) -> np.ndarray:
        return np.array([len(text.translate(None, characters)) for text in texts])

    sizes = np.array([len(text) for text in texts])
    return {
        "n_words": n_words,
        "word_chars": count_bytes_excluding(WHITE_SPACE + _UTF8_CONTINUATIONS),
        "n_lines": np.array([len(lines) for lines in lines_per_text]),
        "n_dup_lines": np.array(
            [len(lines) - len(set(lines)) for lines in lines_per_text]
        ),
        "n_repeat_words": words.count(in_repeat),
        "n_new_words": words.count(mark_run_starts(np.maximum.accumulate(unigram_ids))),
        **{
            name: sizes - count_bytes_excluding(characters)
            for name, characters in CHARACTER_COUNTS.items()
        },
    }


def _build_features(stats: Mapping[str, np.ndarray]) -> np.ndarray:
    return np.column_stack(
        [
            stats[numerator] / np.maximum(stats[denominator], 1)
            for numerator, denominator in FEATURES.values()
        ]
    )
