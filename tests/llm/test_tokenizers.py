"""Test token counts and SentencePiece ids against the tokenizer libraries, and BPE dropout against a reference."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer, models, pre_tokenizers

from fundkeel.llm import queries
from fundkeel.llm.arrays import mix, uniform
from fundkeel.llm.corpus import BYTE_BPE_FILE, PIECE_MODEL_FILE, get_tokenizer_path
from fundkeel.llm.pieces import PieceModel, decode_token_ids, encode_documents
from fundkeel.llm.token_counts import TokenCounter, token_count
from tests.comparison import assert_same_rows
from tests.llm.samples import (
    EDGE_CASE_ROWS,
    edge_case_texts,
    make_documents,
    encode_texts,
    prose,
    text_lists,
)

texts_with_special_tokens = st.lists(
    edge_case_texts | st.sampled_from(["<|endoftext|>", "  ", "<|endof", " " * 70]),
    max_size=5,
)


@pytest.fixture(scope="module")
def counter():
    return TokenCounter(get_tokenizer_path(BYTE_BPE_FILE))


@pytest.fixture(scope="module")
def library_count():
    tokenizer = Tokenizer.from_file(get_tokenizer_path(BYTE_BPE_FILE))
    return lambda text: len(tokenizer.encode(text or "", add_special_tokens=False))


@pytest.fixture(scope="module")
def model():
    return PieceModel(get_tokenizer_path(PIECE_MODEL_FILE))


@pytest.fixture(scope="module")
def processor():
    return SentencePieceProcessor(model_file=get_tokenizer_path(PIECE_MODEL_FILE))


@settings(deadline=None, max_examples=300)
@given(texts=st.lists(texts_with_special_tokens.map("".join), min_size=1, max_size=5))
def test_token_counts_match_library(counter, library_count, texts):
    assert counter.counts(encode_texts(texts)).tolist() == list(
        map(library_count, texts)
    )


def test_whole_token_fast_path_excludes_unreachable_tokens(tmp_path):
    # Synthetic vocabulary in which "abc" can only be built from "ab", but "bc" merges first.
    pieces = [*pre_tokenizers.ByteLevel.alphabet(), "bc", "ab", "abc"]
    tokenizer = Tokenizer(
        models.BPE(
            {p: n for n, p in enumerate(pieces)}, [("b", "c"), ("a", "b"), ("ab", "c")]
        )
    )
    tokenizer.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=False)
    tokenizer.save(str(tmp_path / "tokenizer.json"))
    counter = TokenCounter(str(tmp_path / "tokenizer.json"))
    assert set(pieces) - counter.whole_tokens == {"abc"}
    assert counter.counts([b"abc", b"ab"]).tolist() == [2, 1]


def test_rejects_unsupported_tokenizer():
    with pytest.raises(ValueError, match="a normalizer"):
        TokenCounter(get_tokenizer_path("word_bpe_49k.json"))


def test_token_count_and_dropout_jobs_on_corpus(
    spark, corpus, duck, library_count, processor
):
    texts = dict(duck.sql("SELECT doc_id, text FROM documents").fetchall())
    counts = {doc_id: library_count(text) for doc_id, text in texts.items()}
    expected_rows = [
        (doc_id, len(texts[doc_id].encode()), count, count > 1_024)
        for doc_id, count in counts.items()
    ]
    assert sorted(queries.token_counts(spark, corpus).collect()) == sorted(
        expected_rows
    )

    rows = queries.dropout_encodings(spark, corpus).toArrow().to_pylist()
    assert {row["doc_id"]: processor.decode(row["ids"]) for row in rows} == texts
    assert all(row["lossless"] and row["n_tokens"] == len(row["ids"]) for row in rows)
    baseline_count = sum(len(processor.encode(text)) for text in texts.values())
    assert (
        1.03 * baseline_count
        < sum(row["n_tokens"] for row in rows)
        < 1.3 * baseline_count
    )


@settings(deadline=None, max_examples=200)
@given(texts=text_lists)
def test_token_ids_match_library_without_dropout(model, processor, texts):
    texts = [
        *(text.replace("▁", "") for text in texts),
        " " * 37 + "x",
        "there" * 20,
        "=" * 90,
    ]
    assert model.encode(
        encode_texts(texts), np.arange(len(texts))
    ).to_pylist() == processor.encode(texts)


@settings(deadline=None, max_examples=200)
@given(texts=text_lists, dropout=st.sampled_from([0, 0.1, 0.5, 1]))
def test_encoding_round_trips_at_any_dropout(model, processor, texts, dropout):
    texts = [*texts, "▁a ▁▁ b▁"]
    ids = model.encode(encode_texts(texts), np.arange(len(texts)), dropout)
    assert model.decode(ids) == encode_texts(texts)
    assert [
        processor.decode(token_ids) if token_ids else ""
        for token_ids in ids.to_pylist()
    ] == texts


def reference_bpe_encode(processor, text: str, key: int, dropout: float) -> list[int]:
    """Encode the whole text by repeatedly applying the highest-scoring merge not skipped by hash-based dropout."""
    symbols = list(enumerate("▁" + text.replace(" ", "▁")))
    while True:
        candidates = []
        for index, ((offset, left), (_, right)) in enumerate(zip(symbols, symbols[1:])):
            piece_id = processor.piece_to_id(left + right)
            if (
                piece_id != processor.unk_id()
                and uniform(mix(np.array([key + (offset << 32) + piece_id])))[0]
                >= dropout
            ):
                candidates.append(
                    (-processor.get_score(piece_id), index, (offset, left + right))
                )
        if not candidates:
            return [processor.piece_to_id(symbol) for _, symbol in symbols]
        _, index, merged = min(candidates)
        symbols[index : index + 2] = [merged]


@pytest.mark.parametrize("dropout", [0.1, 0.4])
def test_dropout_matches_reference(model, processor, dropout):
    texts = [
        prose(1, 20).replace("\n", " "),
        "the   international understanding",
        "interest" * 12,
        "a" + " " * 80,
    ]
    ids = model.encode(
        encode_texts(texts), np.arange(len(texts)) * 10**15, dropout
    ).to_pylist()
    assert ids == [
        reference_bpe_encode(processor, text, key * 10**15, dropout)
        for key, text in enumerate(texts)
    ]


def test_dropout_depends_on_seed_and_document_but_not_partitioning(spark, model):
    def get_token_ids(num_partitions: int, seed: int) -> list[tuple]:
        rows = encode_documents(
            make_documents(spark, [prose(0)] * 6, num_partitions), model, seed=seed
        ).collect()
        return [tuple(row.ids) for row in sorted(rows)]

    assert get_token_ids(1, seed=0) == get_token_ids(4, seed=0)
    assert len({*get_token_ids(1, seed=0), *get_token_ids(1, seed=1)}) == 12


def test_handles_edge_case_rows_and_empty_tables(
    spark, odd_documents, no_documents, counter, library_count, model
):
    counts = odd_documents.select("text", token_count(counter)).collect()
    assert [count for _, count in counts] == [library_count(text) for text, _ in counts]

    encoded_df = encode_documents(odd_documents, model)
    assert [row.lossless for row in encoded_df.select("lossless").collect()] == [
        True
    ] * len(EDGE_CASE_ROWS)
    decoded_df = encoded_df.select("doc_id", decode_token_ids(model).alias("text"))
    assert_same_rows(
        decoded_df, odd_documents.selectExpr("doc_id", "coalesce(text, '') AS text")
    )
    assert (
        no_documents.select(token_count(counter)).collect()
        == encode_documents(no_documents, model).collect()
        == []
    )

    # Deliberately corrupt ids: nulls, control ids, out-of-range ids and an incomplete UTF-8 sequence.
    corrupt_df = spark.createDataFrame(
        pa.table({"ids": pa.array([None, [1, None, -5, 10**6, 2], [3 + 0xC3]])})
    )
    assert corrupt_df.select(decode_token_ids(model)).collect() == [
        ("",),
        ("",),
        ("\ufffd",),
    ]
