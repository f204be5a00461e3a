from __future__ import annotations

import itertools
import random
from collections import Counter

import pyarrow as pa
import pytest

from fundkeel.llm import chosen_path, near_duplicates, queries
from fundkeel.llm.chosen_path import ForestParams
from fundkeel.llm.components import connected_components
from fundkeel.llm.minhash import (
    compute_intersection_sizes,
    compute_shingle_sets,
    signature,
)
from fundkeel.llm.near_duplicates import (
    drop_near_duplicates,
    find_near_duplicate_groups,
)
from fundkeel.llm.statements import NEAR_DUPLICATE_COMPONENTS_SQL
from tests.comparison import assert_same_rows
from tests.llm.samples import (
    ascii_lower,
    make_documents,
    encode_texts,
    prose,
    split_words,
)


def reference_connected_components(vertices, edges) -> dict[int, int]:
    components = {vertex: {vertex} for vertex in vertices}
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            components.update(dict.fromkeys(merged, merged))
    return {vertex: min(members) for vertex, members in components.items()}


def reference_duplicate_groups(texts: list[str], width: int) -> list[tuple]:
    tokenized = [split_words(ascii_lower(text)) for text in texts]
    shingle_sets = [
        {tuple(words[n : n + width]) for n in range(max(len(words) - width + 1, 1))}
        - {()}
        for words in tokenized
    ]
    pairs = itertools.combinations(enumerate(shingle_sets), 2)
    edges = [
        (i, j)
        for (i, left), (j, right) in pairs
        if left and 100 * len(left & right) >= 80 * len(left | right)
    ]
    roots = reference_connected_components(range(len(texts)), edges)
    return [
        (doc_id, len(shingle_sets[doc_id]), root, root == doc_id, 1)
        for doc_id, root in roots.items()
    ]


def mutate_text(text: str, seed: int, num_edits: int) -> str:
    words, rng = text.split(), random.Random(seed)
    for index in rng.sample(range(len(words)), num_edits):
        words[index] = f"edit{seed}x{index}"
    return " ".join(words)


def test_job_matches_reference_sql(spark, corpus, duck):
    expected = duck.sql(NEAR_DUPLICATE_COMPONENTS_SQL).to_arrow_table()
    assert_same_rows(queries.near_duplicate_components(spark, corpus), expected)


@pytest.mark.parametrize(
    ("width", "forest"),
    [
        (5, ForestParams()),
        (
            2,
            ForestParams(
                recall=0.99999,
                leaf_size=4,
                block_weight=3_000,
                levels_per_step=2,
                steps=2,
            ),
        ),
    ],
)
def test_groups_match_brute_force_with_small_leaves_and_oversized_nodes(
    nothing_is_small, width, forest
):
    edit_chain = list(
        itertools.accumulate(
            range(12), lambda text, seed: mutate_text(text, seed, 2), initial=prose(1)
        )
    )
    borderline = [mutate_text(prose(2), seed, 1 + seed % 7) for seed in range(70)]
    dense_cluster = [mutate_text(prose(3, 300), seed, 1) for seed in range(40)] + [
        mutate_text(prose(3, 300), 0, n) for n in (9, 20, 25)
    ]
    short_texts = [
        "A b",
        "a  B",
        "b a",
        "a",
        "A",
        "É",
        "é",
        "a b c d",
        "a b c d",
        "",
        " ",
    ]
    texts = [
        *edit_chain,
        *borderline,
        *dense_cluster,
        *short_texts,
        *map(prose, range(10, 40)),
        prose(2).upper(),
    ]
    random.Random(0).shuffle(texts)
    groups = find_near_duplicate_groups(
        make_documents(nothing_is_small, texts), width, forest
    )
    assert sorted(groups.collect()) == reference_duplicate_groups(texts, width)


def test_finds_pairs_at_similarity_threshold_but_not_below(spark):
    def make_text(pair_id: int, num_shingles: int) -> str:
        return " ".join(f"p{pair_id}w{i}" for i in range(num_shingles + 1))

    texts = [
        make_text(pair_id, num_shingles)
        for pair_id in range(1_000)
        for num_shingles in (100, 80 if pair_id < 800 else 79)
    ]
    duplicates = (
        find_near_duplicate_groups(make_documents(spark, texts), 2)
        .filter("NOT kept")
        .collect()
    )
    assert all(row.component_id == row.doc_id - 1 < 1_600 for row in duplicates)
    assert len(duplicates) >= 0.99 * 800


def test_predicted_forest_recall_matches_observed_recall(spark):
    forest = ForestParams(recall=0.6, levels_per_step=8, steps=1)
    texts = [
        " ".join(f"p{pair_id}w{i}" for i in range(num_words))
        for pair_id in range(1_500)
        for num_words in (100, 80)
    ]
    signatures = list(map(signature, compute_shingle_sets(encode_texts(texts), 1)))
    signatures_df = spark.createDataFrame(
        pa.table({"doc_id": range(len(texts)), "signature": signatures})
    )
    members = chosen_path.descend_trees(
        chosen_path.with_root_nodes(signatures_df, forest), forest
    )
    observed_recall = members.select("doc_id").distinct().count() / len(texts)
    assert observed_recall == pytest.approx(forest.recall_at(8, forest.trees), abs=0.08)
    assert (
        ForestParams().recall_at(15, ForestParams().trees)
        >= 0.99
        > ForestParams().recall_at(15, ForestParams().trees - 1)
    )


def test_candidates_per_document_stay_bounded_for_large_group_with_near_misses(
    spark, monkeypatch
):
    original_confirmed = near_duplicates._confirmed
    candidate_counts = []

    def confirmed_spy(cells, **kwargs):
        candidate_counts.append(cells.count())
        return original_confirmed(cells, **kwargs)

    monkeypatch.setattr(near_duplicates, "_confirmed", confirmed_spy)
    near_misses = [f"{prose(0)} {prose(seed, 35)}" for seed in range(1, 301)]
    texts = [
        *near_misses,
        *(mutate_text(prose(0), seed, 1) for seed in range(2_000)),
        *[prose(-999)] * 2_500,
    ]
    component_sizes = Counter(
        row.component_id
        for row in find_near_duplicate_groups(make_documents(spark, texts), 2).collect()
    )
    assert component_sizes == dict.fromkeys(range(300), 1) | {300: 2_000, 2_300: 2_500}
    assert sum(candidate_counts) <= 6 * 2_300


def test_intersection_sizes_match_python_sets():
    shingle_sets = compute_shingle_sets(
        encode_texts(
            [mutate_text(prose(seed % 3, 1_500), seed, 40 * seed) for seed in range(9)]
            + ["lone"]
        ),
        2,
    )
    intersection_sizes = compute_intersection_sizes(shingle_sets)
    for i, j in itertools.permutations(range(len(shingle_sets)), 2):
        assert intersection_sizes[i, j] == len(
            set(shingle_sets[i]) & set(shingle_sets[j])
        )
    assert not compute_intersection_sizes(shingle_sets[-2:]).any()


@pytest.mark.parametrize("links_per_task", [40, 1_000_000])
def test_connected_components_match_reference(spark, links_per_task):
    rng = random.Random(0)
    path = rng.sample(range(100), 100)
    edges = [
        *zip(path, path[1:]),
        *((999, leaf) for leaf in range(200, 260)),
        (7, 7),
        (500, 500),
    ]
    edges += [(rng.randrange(300, 400), rng.randrange(300, 400)) for _ in range(50)]
    rng.shuffle(edges)
    edges_df = spark.createDataFrame(
        [*edges, *edges[:9], (None, 1)], "one long, other long"
    ).repartition(5)
    roots = reference_connected_components(itertools.chain(*edges), edges)
    expected = sorted(
        (vertex, root) for vertex, root in roots.items() if vertex != root
    )
    assert sorted(connected_components(edges_df, links_per_task).collect()) == expected


def test_handles_edge_case_rows_and_empty_input(odd_documents, no_documents):
    deduplicated_df = drop_near_duplicates(odd_documents)
    assert deduplicated_df.dtypes == odd_documents.dtypes
    assert Counter(row.doc_id for row in deduplicated_df.collect()) == Counter(
        [0, 1, 2, 3, 4, 5, 6, 8, None, None, -(2**63)]
    )
    assert drop_near_duplicates(no_documents).collect() == []
    with pytest.raises(ValueError, match="similarity"):
        ForestParams(similarity=0)


def test_deduplicates_rows_with_same_doc_id(spark):
    texts = [prose(1), prose(2)]
    rows = [
        *({"doc_id": 0, "text": text} for text in texts),
        *(mutate_text(text, 0, 1) for text in texts),
    ]
    text_by_id = {
        row.doc_id: row.text
        for row in drop_near_duplicates(make_documents(spark, rows)).collect()
    }
    assert text_by_id.keys() == {0, 3 - texts.index(text_by_id[0])}
