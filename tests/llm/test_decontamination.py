"""Tests for winnowing against a brute-force n-gram search, using synthetic documents and benchmark items."""

import random
import re

import pytest

from fitloom.llm.common.texts import BROADCAST_BYTES
from fitloom.llm.filtering.decontamination import (
    drop_contaminated,
    find_contamination,
    winnow,
)
from fitloom.runtime import create_parameter_table
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    assert_helper_columns_unchanged,
    collect_sorted_by_id,
    create_documents_df,
    lowercase_ascii,
    generate_random_words,
    build_ngrams,
    generate_overlapping_texts,
    add_conflicting_columns,
)
from tests.support.spark import settings

QUESTION = "Which of these rivers flows north, and which of them reaches the sea?"


def create_benchmark_df(spark, items):
    return create_parameter_table(spark, items, "item_id long, text string")


def terms(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowercase_ascii(text))


def compute_reference_contamination(text, items, window_size):
    words = terms(text)
    matched_positions = set()
    matched_item_ids = set()
    for item_id, item_text in items:
        size = min(window_size, len(terms(item_text)))
        item_ngrams = set(build_ngrams(terms(item_text), size)) if size else set()
        for start, ngram in enumerate(build_ngrams(words, size)):
            if ngram in item_ngrams:
                matched_positions.update(range(start, start + size))
                matched_item_ids.add(str(item_id))
    return len(words), sorted(matched_positions), sorted(matched_item_ids)


@pytest.mark.parametrize(
    "window, gram, broadcast_bytes", [(10, 6, 1 << 20), (10, 3, 0), (4, 9, 1 << 20)]
)
def test_contamination_matches_brute_force_search(spark, window, gram, broadcast_bytes):
    rng, texts = random.Random(gram), generate_overlapping_texts(gram, 80)
    excerpts = [
        text.split()[rng.randrange(9) :][: rng.randrange(1, 30)] for text in texts[:45]
    ]
    items = list(
        enumerate([", ".join(words).upper() for words in excerpts] + EDGE_CASE_TEXTS)
    )
    texts += EDGE_CASE_TEXTS + ["istanbul σοφος strasse kk"]
    with settings(spark, {BROADCAST_BYTES.setting: broadcast_bytes}):
        rows = collect_sorted_by_id(
            find_contamination(
                create_documents_df(spark, texts),
                create_benchmark_df(spark, items),
                window,
                gram,
            )
        )
    assert [(row.n_words, row.hit_words, row.item_ids) for row in rows] == [
        compute_reference_contamination(t, items, window) for t in texts
    ]
    assert all(
        row.n_hit == len(row.hit_words) and row.contaminated == (row.n_hit > 0)
        for row in rows
    )


def test_winnowing_fingerprints_are_sparse_and_cover_every_window(spark):
    words_df = create_parameter_table(
        spark,
        [(generate_random_words(random.Random(0), 3_000),)],
        "words array<string>",
    )
    positions = sorted(row.position for row in winnow(words_df, {6: 10}, []).collect())
    assert 0.28 < len(positions) / 3_000 < 0.39
    assert (
        max(
            current - previous
            for previous, current in zip([-1, *positions], [*positions, 2_995])
        )
        <= 5
    )


def test_handles_edge_case_rows(spark):
    nine_words = " ".join(QUESTION.split()[:9])
    long_text = (
        " ".join(generate_random_words(random.Random(1), 200_000)) + " " + QUESTION
    )
    texts = [None, "", nine_words, long_text, QUESTION, QUESTION, "other", "only this"]
    ids = [0, 1, 2, 3, 4, 4, 5, None]
    docs_df = add_conflicting_columns(
        create_documents_df(spark, texts, ids), "n_hit", "hit_words", "item_id"
    )
    benchmark_df = create_benchmark_df(
        spark,
        [
            (10, QUESTION),
            (10, QUESTION),
            (9, QUESTION),
            (None, "Only this!"),
            (3, None),
            (4, "?"),
        ],
    )
    rows = collect_sorted_by_id(
        find_contamination(docs_df, add_conflicting_columns(benchmark_df, "needed"))
    )
    assert [row.n_hit for row in rows] == [0, 0, 0, 13, 13, 13, 0, 2]
    assert (rows[3].item_ids, rows[3].hit_words[0], rows[7].item_ids) == (
        ["10", "9"],
        200_000,
        [],
    )
    assert_helper_columns_unchanged(rows)
    assert collect_sorted_by_id(
        drop_contaminated(docs_df, benchmark_df)
    ) == collect_sorted_by_id(docs_df.filter("doc_id IN (0, 1, 2, 5)"))


def test_handles_empty_tables(spark):
    docs_df = create_documents_df(spark, [QUESTION])
    benchmark_df = create_benchmark_df(spark, [(1, QUESTION)])
    assert find_contamination(docs_df.limit(0), benchmark_df).collect() == []
    assert [
        row.contaminated
        for row in find_contamination(docs_df, benchmark_df.limit(0)).collect()
    ] == [False]
