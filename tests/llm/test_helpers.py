from __future__ import annotations

import subprocess
import sys
import zlib

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from pyspark import cloudpickle

from fundkeel.llm.arrays import bounded_slices
from fundkeel.llm.batches import per_text, limit_arrow_batch_size, rebatch_by_key
from fundkeel.llm.frames import materialize, split_by_bloom_filter
from fundkeel.llm.labels import collect_labelled_texts, training_labels
from fundkeel.llm.word_network import WordNetwork
from fundkeel.llm.words import Words
from fundkeel.sources.files import get_shared_folder
from tests.llm.samples import (
    make_documents,
    encode_texts,
    make_labels,
    prose,
    text_lists,
    split_words,
)


@settings(deadline=None)
@given(text_lists)
def test_word_ids_and_hashes_map_one_to_one_to_distinct_words(texts):
    texts = [
        *texts,
        "a" * 8 + "b" * 8 + "c" * 8,
        "a" * 8 + "c" * 8 + "b" * 8,
        "a" * 9 + " " + "a" * 9 + "\0",
    ]
    words = Words(encode_texts(texts))
    expected_words = [word for text in texts for word in split_words(text)]
    assert np.diff(words.offsets).tolist() == [len(split_words(text)) for text in texts]
    for values in (words.numbers(), words.hashes()):
        assert (
            len(set(expected_words))
            == len(set(values))
            == len(set(zip(expected_words, values)))
        )


def test_bounded_slices_respect_size_limit_and_cover_all_items():
    assert [(s.start, s.stop) for s in bounded_slices([2, 3, 9, 0, 1, 4, 1], 5)] == [
        (0, 2),
        (2, 3),
        (3, 6),
        (6, 7),
    ]
    assert not list(bounded_slices([], 5))


def test_rebatch_keeps_consecutive_equal_keys_in_one_batch():
    batches = [
        pa.record_batch({"key": pa.array(keys, pa.int64())})
        for keys in ([1, 2], [], [2, 2], [2, 3, 4], [4])
    ]
    assert [batch["key"].to_pylist() for batch in rebatch_by_key(batches, "key")] == [
        [1],
        [2, 2, 2, 2, 3],
        [4, 4],
    ]


def test_udf_receives_untruncated_texts_in_small_batches(spark):
    documents = make_documents(
        spark, ["x" * 400] * 20 + ["x" * 5_000, None], partitions=1
    )
    sizes_col = per_text(
        lambda texts: [(len(text), len(texts)) for text in texts],
        "own int, group int",
        "text",
        1_000,
    )
    rows = documents.select(sizes_col.alias("sizes")).select("sizes.*").collect()
    assert sorted(row.own for row in rows) == [0, *[400] * 20, 5_000]
    assert max(row.group for row in rows) <= 3


def test_limits_arrow_batch_size_unless_already_configured(spark):
    def get_batch_sizes(batches):
        return (pa.record_batch({"size": [batch.nbytes]}) for batch in batches)

    default_session = spark.newSession()
    tuned_session = spark.newSession()
    tuned_session.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", "32m")
    for session, expected_batches in ((default_session, 3), (tuned_session, 1)):
        limit_arrow_batch_size(session)
        texts = session.range(100, numPartitions=1).selectExpr(
            "repeat('x', 100000) AS text"
        )
        assert (
            texts.mapInArrow(get_batch_sizes, "size long").count() == expected_batches
        )


def test_bloom_filter_split_is_disjoint_and_has_no_false_negatives(spark):
    df = spark.range(2_000).selectExpr(
        "nullif(int(id), 7) AS doc_id", "'own' AS word", "'own' AS bits"
    )
    keys_df = materialize(spark.range(0, 2_000, 10).toDF("doc_id"), "wanted")
    assert get_shared_folder(spark).split(":")[-1] in keys_df.inputFiles()[0]
    candidate_ids, unmatched_ids = (
        {row.doc_id for row in part.collect()}
        for part in split_by_bloom_filter(df, keys_df, "doc_id")
    )
    assert candidate_ids >= set(range(0, 2_000, 10)) and len(candidate_ids) < 205
    assert (
        len(candidate_ids | unmatched_ids)
        == len(candidate_ids) + len(unmatched_ids)
        == 2_000
    )


def test_training_excludes_held_out_and_null_labels(spark):
    rows = [
        *((doc_id, doc_id % 2) for doc_id in range(60)),
        (None, 1),
        (100, None),
        (0, 1),
    ]
    labels = training_labels(
        spark.createDataFrame(rows, "doc_id long, toxic int"), "toxic"
    )
    expected = {
        doc_id: doc_id % 2
        for doc_id in range(60)
        if zlib.crc32(str(doc_id).encode()) % 3 != 1
    }
    assert dict(labels.collect()) == expected | {0: 1}


def test_sample_respects_row_and_byte_limits_and_is_independent_of_partitioning(spark):
    texts = [prose(seed) for seed in range(200)] + [prose(0, 20_000)]
    labels = make_labels(spark, {doc_id: doc_id % 2 for doc_id in range(1_000)})
    row_limited, _ = collect_labelled_texts(
        make_documents(spark, texts), labels, max_rows=30, max_bytes=10**8
    )
    assert len(row_limited) == 30
    (byte_limited, targets), (repartitioned, _) = (
        collect_labelled_texts(make_documents(spark, texts, n), labels, 500, 40_000)
        for n in (1, 5)
    )
    assert (
        byte_limited == repartitioned and 38_000 < sum(map(len, byte_limited)) <= 40_000
    )
    assert [texts.index(text.decode()) % 2 for text in byte_limited] == targets.tolist()


def test_pickled_model_runs_without_importing_library(tmp_path):
    script = "import pickle, sys; print(pickle.load(sys.stdin.buffer)([b'a text']), 'fundkeel' in sys.modules)"
    payload = cloudpickle.dumps(WordNetwork().probabilities)
    result = subprocess.run(
        [sys.executable, "-c", script],
        input=payload,
        cwd=tmp_path,
        capture_output=True,
        check=True,
    )
    assert result.stdout.split() == [b"[0.5]", b"False"]
