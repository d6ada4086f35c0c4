"""Tests for the Jaccard join against a brute-force all-pairs reference, using synthetic texts."""

import random

import numpy as np
import pytest

from fitloom.llm.common.scratch import scratch_tables
from fitloom.llm.common.texts import BROADCAST_BYTES
from fitloom.llm.dedup.components import connected_components
from fitloom.llm.dedup.jaccard_join import jaccard_join
from fitloom.llm.dedup.shingle_order import SimilarityConfig
from fitloom.runtime import CHUNK_ROWS, create_parameter_table
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    assert_helper_columns_unchanged,
    collect_sorted_by_id,
    create_documents_df,
    apply_random_edits,
    compute_jaccard_components,
    generate_random_words,
    build_shingle_set,
    find_connected_components,
    generate_overlapping_texts,
    add_conflicting_columns,
)
from tests.support.spark import settings


def collect_components(join_result):
    return [
        (row.n_shingles, row.component_id)
        for row in collect_sorted_by_id(join_result.labelled())
    ]


@pytest.mark.parametrize(
    "threshold, words, matches",
    [("0.75", 5, 8), ("0.75", 5, 1), ("0.4", 2, 30), ("1", 3, 4)],
)
def test_components_and_links_match_brute_force(spark, threshold, words, matches):
    texts = (
        generate_overlapping_texts(matches, 250)
        + EDGE_CASE_TEXTS
        + ["ONE", "a b c", "a b b c", "A  B\nC"]
    )
    with settings(spark, {BROADCAST_BYTES.setting: 0}):
        join_result = jaccard_join(
            create_documents_df(spark, texts),
            SimilarityConfig(float(threshold), words, matches),
        )
        assert collect_components(join_result) == compute_jaccard_components(
            texts, threshold, words
        )
    for link in join_result.links.collect():
        a = build_shingle_set(texts[link.doc_id], words)
        b = build_shingle_set(texts[link.other_id], words)
        assert link.similarity == len(a & b) / len(a | b) >= float(threshold)


def test_threshold_is_inclusive_and_components_are_transitive(spark):
    words = [f"w{i}" for i in range(400)]
    texts = [words[:104], words[:79], words[300:], words[300:375]] + [
        words[110 + 5 * i :][:50] for i in range(20)
    ]
    actual = collect_components(
        jaccard_join(create_documents_df(spark, [" ".join(text) for text in texts]))
    )
    assert [component for _, component in actual] == [0, 0, 2, 3] + [4] * 20


@pytest.mark.parametrize("fewest_edits", [0, 1])
def test_large_near_duplicate_cluster_is_not_expanded_into_all_pairs(
    spark, fewest_edits
):
    rng = random.Random(0)
    original = generate_random_words(rng, 150)
    near_duplicates = (
        apply_random_edits(rng, original, rng.randrange(9)) for _ in range(900)
    )
    texts = [
        " ".join(words)
        for words in near_duplicates
        if words != original or not fewest_edits
    ]
    join_result = jaccard_join(create_documents_df(spark, texts))
    assert collect_components(join_result) == compute_jaccard_components(texts)
    assert join_result.links.count() < 10 * len(texts)


def test_prefix_is_extended_only_while_cost_is_low():
    def choose_matches(*frequencies):
        return SimilarityConfig().choose_matches(np.array(frequencies))

    assert choose_matches(*[1] * 26, *[2] * 74) == 0
    assert choose_matches(*[1] * 25, 2, *[1_000_000] * 74) == 1
    assert choose_matches(*[5] * 28, *[1_000_000] * 72) == 3
    assert choose_matches(*[5] * 100) == SimilarityConfig().max_matches


def test_handles_edge_case_rows(spark):
    long_doc_words = generate_random_words(random.Random(2), 200_000)
    texts = [
        None,
        "",
        " ",
        " ".join(long_doc_words),
        " ".join(long_doc_words[9:]),
        "x y",
        "x y",
        "X Y",
        "other",
        "x y",
        "alone",
    ]
    docs = add_conflicting_columns(
        create_documents_df(spark, texts, [0, 1, 2, 3, 4, 5, 5, 5, 5, None, None]),
        "component_id",
        "size",
    )
    join_result = jaccard_join(docs)
    rows = join_result.labelled().collect()
    expected = {
        None: 0,
        "": 1,
        " ": 2,
        texts[3]: 3,
        texts[4]: 3,
        "x y": 5,
        "X Y": 5,
        "other": 5,
        "alone": None,
    }
    assert len(rows) == len(texts) and all(
        row.component_id == expected[row.text] for row in rows
    )
    assert_helper_columns_unchanged(rows)
    deduplicated_df = join_result.representatives()
    assert deduplicated_df.columns == docs.columns
    assert [row.doc_id for row in collect_sorted_by_id(deduplicated_df)] == [
        0,
        1,
        2,
        3,
        5,
        5,
        None,
    ]


def test_handles_empty_input(spark):
    join_result = jaccard_join(create_documents_df(spark, []))
    assert (
        join_result.labelled().collect()
        == join_result.representatives().collect()
        == join_result.links.collect()
        == []
    )


def test_connected_components_with_small_chunk_size(spark):
    rng = random.Random(3)
    path = rng.sample(range(120), 120)
    edges = [
        *zip(path, path[1:]),
        *((500, leaf) for leaf in range(450, 550)),
        (600, 601),
        (601, 600),
    ]
    rng.shuffle(edges)
    with settings(spark, {CHUNK_ROWS.setting: 25}), scratch_tables(spark) as store:
        actual = connected_components(
            create_parameter_table(spark, edges, "a long, b long"), store
        ).collect()
    expected = find_connected_components(
        [node for edge in edges for node in edge], edges
    )
    assert sorted(map(tuple, actual)) == sorted(
        pair for pair in expected.items() if pair[0] != pair[1]
    )
