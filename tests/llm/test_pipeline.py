"""End-to-end pipeline tests on a synthetic corpus with low-quality text, placeholder toxic terms and duplicates."""

from __future__ import annotations

from collections import Counter

import corpus_pipeline
from fundkeel.llm.corpus import (
    PIECE_MODEL_FILE,
    SCHEDULE_CYCLE,
    Corpus,
    get_tokenizer_path,
)
from fundkeel.llm.curriculum import (
    assign_schedules,
    sort_by_training_order,
    plan_curriculum,
)
from fundkeel.llm.frames import materialize
from fundkeel.llm.pieces import PieceModel, decode_token_ids
from fundkeel.sources.files import list_child_names, get_shared_folder
from tests.comparison import assert_same_rows
from tests.llm.samples import (
    EDGE_CASE_ROWS,
    make_documents,
    prose,
    with_clashing_columns,
)

CLEAN = range(300)
JUNK = range(300, 360)
TOXIC = range(360, 420)
COPIES = range(420, 450)


def write_corpus(spark, output_dir, rows: list[dict]) -> str:
    with_clashing_columns(make_documents(spark, rows)).write.parquet(
        f"{output_dir}/documents.parquet"
    )
    labels = [
        (doc_id, int(doc_id not in JUNK), int(doc_id in TOXIC))
        for doc_id in range(min(len(rows), COPIES.start))
    ]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(
        f"{output_dir}/labels.parquet"
    )
    return str(output_dir)


def test_applies_every_stage_without_filtering_out_clean_documents(spark, tmp_path):
    texts = [
        *map(prose, CLEAN),
        *(prose(seed).replace(" ", "$$$ ") for seed in JUNK),
        *(f"zorblax {prose(seed)} grumph {prose(-seed, 9)} quagbag" for seed in TOXIC),
        *(prose(seed % 10) + " postscript" * (seed % 3) for seed in COPIES),
        None,
        "",
    ]
    rows = [
        {"text": text, "source": "small" if index % 3 == 0 else None}
        for index, text in enumerate(texts)
    ]
    location = write_corpus(spark, tmp_path, [*rows, rows[20] | {"doc_id": 20}])
    results = [Corpus(spark, location)["documents"]]
    for name, stage in corpus_pipeline.STAGES:
        results.append(materialize(stage(spark, results[-1], location), name))
    assert all(result.dtypes == results[0].dtypes for result in results[:-1])

    high_quality, non_toxic, deduplicated, mixed, _ = (
        Counter(row.doc_id for row in result.collect()) for result in results[1:]
    )
    assert high_quality == Counter([*CLEAN, *TOXIC, *COPIES, 20])
    assert non_toxic == Counter([*CLEAN, *COPIES, 20])
    assert deduplicated == Counter(CLEAN)
    assert sum(count for doc_id, count in mixed.items() if doc_id % 3 == 0) == round(
        300 * 5 / 7
    )
    assert sum(count for doc_id, count in mixed.items() if doc_id % 3) == round(
        300 * 2 / 7
    )
    decoded_col = decode_token_ids(
        PieceModel(get_tokenizer_path(PIECE_MODEL_FILE))
    ).alias("text")
    assert_same_rows(
        results[-1].select("doc_id", decoded_col), results[-2].select("doc_id", "text")
    )

    planned_rows = sort_by_training_order(
        plan_curriculum(results[-3], assign_schedules(results[-3], SCHEDULE_CYCLE))
    ).collect()
    samples = results[-1].orderBy("sequence").collect()
    assert [(row.sequence, row.doc_id) for row in samples] == list(
        enumerate(row.document.doc_id for row in planned_rows)
    )
    assert len({tuple(row.ids) for row in samples}) == len(samples) > len(mixed)


def test_all_stages_handle_edge_case_rows(spark, tmp_path):
    encodings = corpus_pipeline.run(
        spark, write_corpus(spark, tmp_path, EDGE_CASE_ROWS)
    ).select("doc_id", "lossless")
    counts = Counter(encodings.collect())
    assert counts.keys() <= {(4, True), (6, True), (8, True), (None, True)}
    assert (counts[4, True], counts[6, True]) == (1, 3)


def test_empty_corpus_returns_no_rows_and_retains_only_final_stage_output(
    spark, tmp_path
):
    existing_entries = set(list_child_names(spark, get_shared_folder(spark)))
    assert corpus_pipeline.run(spark, write_corpus(spark, tmp_path, [])).collect() == []
    remaining_outputs = {
        name.partition("-")[0]
        for name in set(list_child_names(spark, get_shared_folder(spark)))
        - existing_entries
    }
    assert remaining_outputs & {"spool", *dict(corpus_pipeline.STAGES)} == {
        "sentencepiece"
    }
