"""Small test corpora. All texts, labels and addresses are synthetic."""

from __future__ import annotations

import random
import re
import string
from collections.abc import Iterable, Mapping

import numpy as np
import pyarrow as pa
from hypothesis import strategies as st
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

DOCUMENT_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
    }
)

# Output and intermediate column names used by the operators, plus one name that needs quoting.
CLASHING_NAMES = """
    document page Score threshold rejected kept size target taken positions position value label draw step word bits
    host path address rule verdict slices digest signature version component_id n_rows own folders lot a.b
""".split()

_FRAGMENTS = [
    *"abAB01.,#|'é漢😀 \t\n\r\v\f\0\x1c\x85\xa0\u3000\u0301",
    "  ",
    "the",
    " of",
    "'s",
    "'ll",
    "ing",
    "a b ",
]
edge_case_texts = st.lists(
    st.sampled_from(_FRAGMENTS) | st.text(max_size=3), max_size=40
).map("".join)
text_lists = st.lists(edge_case_texts, min_size=1, max_size=6)


def prose(seed: int, words: int = 120) -> str:
    """Generate lines of random words. Texts from different seeds share almost no word bigrams."""
    rng = random.Random(seed)
    tokens = (
        "".join(rng.choices("aeioulnrst", k=rng.randint(2, 8))) for _ in range(words)
    )
    return "".join(
        word + ("\n" if rng.random() < 0.03 else " ") for word in tokens
    ).strip()


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def ascii_lower(text: str) -> str:
    return text.translate(str.maketrans(string.ascii_uppercase, string.ascii_lowercase))


def encode_texts(texts: Iterable[str | None]) -> list[bytes]:
    return [(text or "").encode() for text in texts]


def make_documents(
    spark: SparkSession, rows: Iterable[Mapping | str | None], partitions: int = 3
) -> DataFrame:
    """Build a documents DataFrame from texts or partial rows. `doc_id` defaults to the zero-based row index."""
    partial_rows = (row if isinstance(row, Mapping) else {"text": row} for row in rows)
    records = [
        {"doc_id": index, "lang": "en", "source": "web", **row}
        for index, row in enumerate(partial_rows)
    ]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, DOCUMENT_SCHEMA)
    ).repartition(partitions)


def with_clashing_columns(df: DataFrame, *exclude: str) -> DataFrame:
    return df.select(
        "*",
        *(F.lit(name).alias(name) for name in CLASHING_NAMES if name not in exclude),
    )


def make_labels(spark: SparkSession, labels: Mapping[int, int]) -> DataFrame:
    return spark.createDataFrame(list(labels.items()), "doc_id long, label int")


def roc_auc(scores: np.ndarray, labels: np.ndarray) -> float:
    score_diffs = scores[labels == 1][:, None] - scores[labels == 0]
    return float((score_diffs > 0).mean() + (score_diffs == 0).mean() / 2)


# Covers nulls in every column, blank and very long texts, a duplicate text, a duplicate row and two null IDs.
EDGE_CASE_ROWS = [
    {"doc_id": 0, "text": None},
    {"doc_id": 1, "text": ""},
    {"doc_id": 2, "text": " \t\r\n\v\f"},
    {"doc_id": 3, "text": "word"},
    {"doc_id": 4, "text": prose(4, 150_000)},
    {"doc_id": 5, "text": "re" * 3_000},
    {"doc_id": 6, "text": prose(6), "lang": None, "source": None},
    {"doc_id": 7, "text": prose(6)},
    {"doc_id": 8, "text": prose(8)},
    {"doc_id": 8, "text": prose(8)},
    {"doc_id": None, "text": prose(9)},
    {"doc_id": None, "text": prose(9)},
    {"doc_id": -(2**63), "text": "Ünï\0code 😀 漢字\xa0<|endoftext|> <s>"},
]
