"""Corpus pipeline from raw documents to token ids: quality and toxicity filters, deduplication, mixing and encoding.

Each stage takes the session, the previous stage's output and the corpus directory, which holds the labelled training
documents for both classifiers. Every stage except the last preserves the input schema. See the underlying operators
for how nulls, empty texts and duplicate rows are handled. Empty input produces empty output.
"""

from __future__ import annotations

from contextlib import ExitStack

from pyspark.sql import DataFrame, SparkSession

from fundkeel.llm import curriculum, near_duplicates, pieces, quality_rules, toxicity
from fundkeel.llm.corpus import (
    PIECE_MODEL_FILE,
    SCHEDULE_CYCLE,
    Corpus,
    get_tokenizer_path,
)
from fundkeel.llm.frames import materialize
from fundkeel.sources.files import spooled


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by the base rules or the boosted-tree classifier, including null and empty texts."""
    corpus = Corpus(spark, sf_dir)
    model = quality_rules.fit_quality_trees(
        corpus["documents"], corpus.training_labels("quality")
    )
    return quality_rules.drop_low_quality(docs, model)


def filter_toxicity(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose toxicity score is at or above the threshold for their language."""
    corpus = Corpus(spark, sf_dir)
    scored_docs = toxicity.screen_toxicity(
        docs, corpus.training_labels("toxic"), examples=corpus["documents"]
    )
    return scored_docs.filter("NOT rejected").select("document.*")


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document per near-duplicate cluster, linking documents that share 80% of their five-word shingles."""
    return near_duplicates.drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample each source to its target share of words, and sort in curriculum order."""
    plan = curriculum.plan_curriculum(
        docs, curriculum.assign_schedules(docs, SCHEDULE_CYCLE)
    )
    return curriculum.sort_by_training_order(plan).select("document.*")


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode each row as SentencePiece ids, along with its curriculum ``sequence`` number.

    The sequence number also seeds the merge dropout, so each copy of an upsampled document is segmented independently.
    """
    sequenced_docs = curriculum.with_sequence(docs).select(
        "document.doc_id", "sequence", "document.text"
    )
    model = pieces.PieceModel(get_tokenizer_path(PIECE_MODEL_FILE))
    return pieces.encode_documents(sequenced_docs, model, keys=("doc_id", "sequence"))


STAGES = [
    ("quality_rules", filter_quality),
    ("toxicity", filter_toxicity),
    ("near_duplicates", deduplicate),
    ("source_mix", mix_sources),
    ("sentencepiece", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply the stages to ``documents``. Each result is written below ``spark.checkpoint.dir`` and read again.

    A stage's table is removed as soon as the next one is written, so no more than two copies of the corpus are stored.
    """
    *upstream_stages, (name, last_stage) = STAGES
    docs = Corpus(spark, sf_dir)["documents"]
    with ExitStack() as stack:
        for _, stage in upstream_stages:
            with stack.pop_all():
                docs = stack.enter_context(spooled(stage(spark, docs, sf_dir)))
        return materialize(last_stage(spark, docs, sf_dir), name)
