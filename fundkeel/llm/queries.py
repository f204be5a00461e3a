"""Jobs that each apply a single operator to an entire table in a corpus directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fundkeel.functions import named
from fundkeel.llm import curriculum, pieces, quality_classifier, quality_rules, toxicity
from fundkeel.llm.batches import as_bytes
from fundkeel.llm.corpus import (
    BYTE_BPE_FILE,
    PIECE_MODEL_FILE,
    SCHEDULE_CYCLE,
    Corpus,
    get_tokenizer_path,
)
from fundkeel.llm.frames import materialize
from fundkeel.llm.labels import held_out
from fundkeel.llm.near_duplicates import find_near_duplicate_groups
from fundkeel.llm.token_counts import TokenCounter, token_count
from fundkeel.llm.url_filters import apply_url_rules
from fundkeel.llm.words import word_count

# Each rule is (host, path, verdict).
URL_RULES = (
    ("org", "/", "allow"),
    ("example.org", "/es/", "block"),
    ("example.org", "/en/1", "block"),
    ("com", "/fr/", "allow"),
    ("com", "/de/", "block"),
)


def quality_verdicts(spark: SparkSession, location: str) -> DataFrame:
    """Compute each document's statistics and whether it passes the base rules and the boosted trees."""
    corpus = Corpus(spark, location)
    documents = corpus["documents"]
    trees = quality_rules.fit_quality_trees(
        documents, corpus.training_labels("quality")
    )
    output_columns = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
        "score",
    )
    evaluated = documents.select(
        "doc_id", quality_rules.evaluate_quality(trees).alias("verdict")
    )
    return evaluated.select("doc_id", *(f"verdict.{name}" for name in output_columns))


def quality_scores(spark: SparkSession, location: str) -> DataFrame:
    """Score each document's quality with a byte-level classifier, excluding held-out labels from training."""
    corpus = Corpus(spark, location)
    documents = corpus["documents"]
    network = quality_classifier.fit_byte_network(
        documents, corpus.training_labels("quality")
    )
    score = quality_classifier.quality_score(network)
    scored = documents.select(
        "doc_id", held_out().alias("held_out"), score.alias("score")
    )
    return scored.select("*", *named(predicted="int(score >= 0.5D)"))


def toxicity_scores(spark: SparkSession, location: str) -> DataFrame:
    """Score each document's toxicity. ``predicted`` uses the default threshold, ``rejected`` the per-language one."""
    corpus = Corpus(spark, location)
    report = toxicity.build_toxicity_report(
        corpus["documents"], corpus.training_labels("toxic")
    )
    predicted = named(predicted=f"int(score >= {toxicity.DEFAULT_THRESHOLD}D)")
    return report.select(
        "doc_id",
        held_out().alias("held_out"),
        "score",
        *predicted,
        "threshold",
        "rejected",
    )


def token_counts(
    spark: SparkSession,
    location: str,
    limit: int = 1_024,
    tokenizer_folder: str | None = None,
) -> DataFrame:
    """Count bytes and tokens per document, and flag documents that exceed a context length of ``limit`` tokens."""
    n_tokens = token_count(
        TokenCounter(get_tokenizer_path(BYTE_BPE_FILE, tokenizer_folder))
    )
    n_bytes = F.length(as_bytes("text")).cast("long")
    counts = Corpus(spark, location)["documents"].select(
        "doc_id", n_bytes.alias("n_bytes"), n_tokens.alias("n_tokens")
    )
    return counts.withColumn("over_limit", F.col("n_tokens") > limit)


def dropout_encodings(
    spark: SparkSession,
    location: str,
    seed: int = 0,
    tokenizer_folder: str | None = None,
) -> DataFrame:
    """Encode each document with 10% BPE-dropout, and check whether the token ids decode to the original text."""
    model = pieces.PieceModel(get_tokenizer_path(PIECE_MODEL_FILE, tokenizer_folder))
    return pieces.encode_documents(
        Corpus(spark, location)["documents"], model, seed=seed
    )


def url_verdicts(spark: SparkSession, location: str) -> DataFrame:
    """Allow or block each page according to the longest rule that matches its URL."""
    rules = spark.createDataFrame(URL_RULES, "host string, path string, verdict string")
    evaluated = apply_url_rules(
        Corpus(spark, location)["pages"].select("page_id", "url"), rules
    )
    return evaluated.select("page.page_id", "host", "path", "rule", "verdict")


def near_duplicate_components(
    spark: SparkSession, location: str, shingle_words: int = 2
) -> DataFrame:
    """Cluster documents at Jaccard similarity >= 0.8 (word bigrams by default), marking each smallest id as kept."""
    return find_near_duplicate_groups(
        Corpus(spark, location)["documents"], shingle_words
    ).drop("n_rows")


def curriculum_mix(spark: SparkSession, location: str) -> DataFrame:
    """Return each document's sampled word count and positions in the training schedule, ordered by first use."""
    documents = Corpus(spark, location)["documents"]
    word_counts = materialize(
        documents.select("doc_id", "source", word_count("text").alias("words")), "sizes"
    )
    plan = curriculum.plan_curriculum(
        word_counts,
        curriculum.assign_schedules(word_counts, SCHEDULE_CYCLE),
        size="words",
    )
    flattened = plan.select(
        "document.doc_id", "size", "source_size", "target", "taken", "positions"
    )
    return flattened.orderBy(F.get("positions", 0).asc_nulls_last(), "doc_id")
