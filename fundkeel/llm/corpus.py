"""Corpus table access and settings shared by the corpus jobs and the pipeline."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from fundkeel.llm.labels import training_labels

BYTE_BPE_FILE = "byte_bpe_50k.json"
PIECE_MODEL_FILE = "piece_bpe_32k.model"

# Assigned to sources round-robin. The mean weights are 5, 2 and 1, and the largest weight decreases during training.
SCHEDULE_CYCLE = ((6.0, 4.0), (1.5, 2.5), (0.5, 1.5))


class Corpus:
    """Reader for the Parquet tables in a corpus directory: ``documents``, ``labels`` and ``pages``."""

    def __init__(self, spark: SparkSession, location: str) -> None:
        self.spark = spark
        self.location = str(location).rstrip("/")

    def __getitem__(self, name: str) -> DataFrame:
        return self.spark.read.parquet(f"{self.location}/{name}.parquet")

    def training_labels(self, label_col: str) -> DataFrame:
        """Return training labels from one column of ``labels``, excluding the held-out fold."""
        return training_labels(self["labels"], label_col)


def get_tokenizer_path(name: str, tokenizer_dir: str | None = None) -> str:
    """Return the path of a file in ``tokenizer_dir`` (default ``$TOKENIZER_DIR``). Only the submitting host reads it."""
    tokenizer_dir = tokenizer_dir or os.environ.get("TOKENIZER_DIR")
    if not tokenizer_dir:
        raise ValueError("Name the folder of tokenizer files, or set TOKENIZER_DIR.")
    return os.path.join(tokenizer_dir, name)
