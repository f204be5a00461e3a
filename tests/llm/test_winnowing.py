from __future__ import annotations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from fundkeel.llm.arrays import GOLDEN_RATIO_64, mix
from fundkeel.llm.winnowing import (
    Winnower,
    fingerprint,
    first_match,
    jaccard_similarity,
)
from tests.llm.samples import edge_case_texts, prose


def reference_fingerprints(text: str, k: int, window: int) -> list[tuple[int, int]]:
    kgrams = [
        text[start : start + k] for start in range(max(len(text) - k + 1, bool(text)))
    ]
    sums = [
        sum((ord(char) + 1) * int(GOLDEN_RATIO_64) ** n for n, char in enumerate(kgram))
        % 2**64
        for kgram in kgrams
    ]
    hashes = (mix(np.array(sums, np.uint64)) >> 16).tolist()
    windows = [
        range(len(hashes))[start : start + window]
        for start in range(max(len(hashes) - window + 1, bool(text)))
    ]
    min_hash_positions = {
        min(positions, key=lambda pos: (hashes[pos], -pos)) for positions in windows
    }
    return [(hashes[pos], pos) for pos in sorted(min_hash_positions)]


@settings(deadline=None, max_examples=300)
@given(
    edge_case_texts | st.text("ab", max_size=60), st.integers(1, 6), st.integers(1, 9)
)
def test_fingerprints_match_reference(text, k, window):
    assert list(zip(*Winnower(k, window).marks(text))) == reference_fingerprints(
        text, k, window
    )


def test_fingerprints_match_reference_across_block_boundaries():
    text = prose(0, 5_000)
    assert list(zip(*Winnower().marks(text))) == reference_fingerprints(text, 16, 35)


def test_hash_ties_select_rightmost_position():
    assert Winnower(2, 3).marks("aaaaaaa")[1].tolist() == [2, 3, 4, 5]


def test_first_match_locates_shared_passage_at_guarantee_threshold(spark):
    passages = [prose(seed)[:50].upper() for seed in range(40)]
    rows = [
        (prose(100 + n, n) + shared + "!", shared + "?" + prose(200 + n), n)
        for n, shared in enumerate(passages)
    ]
    pairs_df = spark.createDataFrame(rows, "one string, other string, n int")
    fingerprints_df = pairs_df.select(
        "*", fingerprint("one").alias("a"), fingerprint("other").alias("b")
    )
    for left, right, n, match in fingerprints_df.select(
        "one", "other", "n", first_match(F.col("a"), F.col("b"))
    ).collect():
        assert (
            left[match.position :][:16]
            == right[match.other_position :][:16]
            in passages[n]
        )


def test_jaccard_similarity_reflects_text_overlap(spark):
    text, unrelated = prose(1, 2_000), prose(2, 2_000)
    rows = [
        (text, text),
        (text, text[:6_000] + unrelated[:6_000]),
        (text, unrelated),
        (None, ""),
        (text, None),
    ]
    pairs_df = spark.createDataFrame(rows, "one string, other string")
    fingerprints_df = pairs_df.select(
        fingerprint("one").alias("a"), fingerprint("other").alias("b")
    )
    actual = fingerprints_df.select(
        jaccard_similarity(F.col("a"), F.col("b")),
        first_match(F.col("a"), F.col("b")).isNotNull(),
    ).collect()
    assert actual == [
        (1, True),
        (pytest.approx(1 / 3, abs=0.05), True),
        (0, False),
        (1, False),
        (0, False),
    ]


def test_handles_edge_case_rows_and_empty_tables(odd_documents, no_documents):
    for text, fingerprints in odd_documents.select("text", fingerprint()).collect():
        assert list(fingerprints) == [
            values.tolist() for values in Winnower().marks(text or "")
        ]
        assert (
            bool(fingerprints.hashes) == bool(text)
            and np.diff(fingerprints.positions).max(initial=0) <= 35
        )
    assert no_documents.select(fingerprint()).collect() == []
    with pytest.raises(ValueError, match="must be positive"):
        fingerprint(k=0)
