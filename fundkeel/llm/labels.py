"""Train/test splitting and bounded sampling of labelled documents for classifier training."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fundkeel.functions import named
from fundkeel.llm.batches import as_bytes

_SAMPLING_HASH = "xxhash64(string(doc_id))"

# Maximum fraction of a sample's byte budget that a single text may use.
_MAX_TEXT_SHARE = 1 / 16


def held_out() -> Column:
    """Return whether ``doc_id`` is in the held-out test fold (one third of the documents). False for null ids."""
    return F.expr("crc32(binary(string(doc_id))) % 3 <=> 1")


def training_labels(labels: DataFrame, label_col: str) -> DataFrame:
    """Return ``doc_id`` and a binary ``label``, excluding nulls and the held-out fold. Conflicts resolve to 1."""
    train_df = (
        labels.select("doc_id", F.col(label_col).cast("int").alias("label"))
        .dropna()
        .filter(~held_out())
    )
    return train_df.groupBy("doc_id").agg(*named(label="int(max(label) > 0)"))


def sample_labelled_documents(
    documents: DataFrame, labels: DataFrame, value: Column, max_rows: int
) -> DataFrame:
    """Sample up to ``max_rows`` labelled documents by id hash, returning ``draw`` (the hash), ``label`` and ``value``.

    Only the sampled ids are broadcast, and ``value`` is computed only for those documents.
    """
    matched = labels.join(documents.select("doc_id").distinct(), "doc_id", "left_semi")
    sampled = (
        matched.select("doc_id", "label", *named(draw=_SAMPLING_HASH))
        .orderBy("draw", "doc_id")
        .limit(max_rows)
    )
    joined = (
        documents.select("doc_id", "text")
        .join(F.broadcast(sampled), "doc_id")
        .withColumn("value", value)
    )
    return joined.groupBy("draw", "label").agg(*named(value="max(value)"))


def collect_labelled_texts(
    documents: DataFrame, labels: DataFrame, max_rows: int, max_bytes: int
) -> tuple[list[bytes], np.ndarray]:
    """Collect up to ``max_rows`` untruncated texts, totalling at most ``max_bytes``, along with their labels.

    Texts larger than 1/16 of ``max_bytes`` are excluded from the training sample.
    """
    sample = sample_labelled_documents(documents, labels, as_bytes("text"), max_rows)
    eligible = sample.filter(F.length("value") <= max_bytes * _MAX_TEXT_SHARE)
    with_running_total = eligible.select(
        "*", *named(bytes_so_far="sum(length(value)) OVER (ORDER BY draw)")
    )
    table = (
        with_running_total.filter(F.col("bytes_so_far") <= max_bytes)
        .orderBy("draw")
        .toArrow()
    )
    return table["value"].to_pylist(), table["label"].to_numpy()
