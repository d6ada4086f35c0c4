"""Tests for token attribution against `tokenizers` offsets, using synthetic texts and sections."""

import random
from collections import Counter

import pytest

from fitloom.llm.jobs import TOKENIZER
from fitloom.llm.tokens.attribution import RULES, attribute_tokens, join_fields
from fitloom.llm.tokens.chunks import vocabulary_file
from fitloom.runtime import create_parameter_table
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    assert_helper_columns_unchanged,
    collect_sorted_by_id,
    load_reference_tokenizer,
    add_conflicting_columns,
)

SCHEMA = "doc_id long, text string, sections array<struct<start: int, stop: int>>"


def compute_reference_attribution(tokenizer, text, sections, rule):
    section_by_offset = {}
    for start, section_idx, stop in sorted(
        (a, i, b) for i, (a, b) in enumerate(sections) if None not in (a, b)
    ):
        for offset in range(start, stop):
            section_by_offset.setdefault(offset, section_idx)
    token_offsets = tokenizer.encode(text or "", add_special_tokens=False).offsets
    section_tokens = [0.0] * len(sections)
    n_crossing = 0
    n_outside = 0
    for start, stop in token_offsets:
        overlaps = Counter(
            section_by_offset[offset]
            for offset in range(start, stop)
            if offset in section_by_offset
        )
        n_crossing = n_crossing + (len(overlaps) > 1)
        n_outside = n_outside + (not overlaps)
        for section_idx, n_chars in overlaps.items():
            assigned_idx = (
                next(iter(overlaps))
                if rule == "first"
                else max(overlaps, key=overlaps.get)
            )
            section_tokens[section_idx] += (
                n_chars / overlaps.total()
                if rule == "proportional"
                else section_idx == assigned_idx
            )
    return len(token_offsets), pytest.approx(section_tokens), n_crossing, n_outside


@pytest.mark.parametrize("rule", RULES)
def test_token_counts_match_reference_attribution(spark, rule):
    rng = random.Random(0)
    tokenizer = load_reference_tokenizer()
    cases = []
    for text in (
        EDGE_CASE_TEXTS + ["Internationalization notwithstanding, understanding comes."]
    ) * 25:
        boundaries = sorted(rng.choices(range(45), k=12))
        arbitrary_spans = [
            (rng.choice([None, *range(-3, 40)]), rng.randrange(70))
            for _ in range(rng.randrange(4))
        ]
        cases.append(
            (
                len(cases),
                text,
                rng.choice([list(zip(boundaries, boundaries[1:])), arbitrary_spans]),
            )
        )
    rows = collect_sorted_by_id(
        attribute_tokens(
            create_parameter_table(spark, cases, SCHEMA),
            vocabulary_file(TOKENIZER),
            rule=rule,
        )
    )
    actual = [
        (row.n_tokens, row.section_tokens, row.n_crossing, row.n_outside)
        for row in rows
    ]
    assert actual == [
        compute_reference_attribution(tokenizer, text, sections, rule)
        for _, text, sections in cases
    ]
    assert sum(row.n_crossing for row in rows) > 50


def test_join_fields_creates_one_section_per_field(spark):
    fields_df = create_parameter_table(
        spark,
        [("Two words", None, "and three more")],
        "title string, note string, body string",
    )
    joined_df = join_fields(fields_df, ["title", "note", "body"], separator="\n")
    (row,) = attribute_tokens(joined_df, vocabulary_file(TOKENIZER)).collect()
    assert [row.text[section.start : section.stop] for section in row.sections] == [
        "Two words",
        "",
        "and three more",
    ]
    assert (row.section_tokens, row.n_outside, row.n_tokens) == ([2, 0, 3], 2, 7)


def test_handles_edge_case_rows(spark):
    halves = [(0, 1_500_000), (1_500_000, 2**31 - 1)]
    cases = [
        (0, " word" * 600_000, halves),
        (1, "a b", None),
        (2, "a b", [None]),
        *[(None, "a b", [(0, 1)])] * 2,
    ]
    docs_df = add_conflicting_columns(
        create_parameter_table(spark, cases, SCHEMA), "n_tokens"
    )
    rows = collect_sorted_by_id(attribute_tokens(docs_df, vocabulary_file(TOKENIZER)))
    expected = [([300_000, 300_000], 0), ([], 2), ([0], 2), ([1], 1), ([1], 1)]
    assert [(row.section_tokens, row.n_outside) for row in rows] == expected
    assert_helper_columns_unchanged(rows)
    assert (
        attribute_tokens(docs_df.limit(0), vocabulary_file(TOKENIZER)).collect() == []
    )


def test_rejects_unknown_rules_and_tokenizers_that_alter_text(spark):
    docs_df = create_parameter_table(spark, [], SCHEMA)
    with pytest.raises(ValueError, match="rule"):
        attribute_tokens(docs_df, vocabulary_file(TOKENIZER), rule="nearest")
    with pytest.raises(ValueError, match="bytes"):
        attribute_tokens(docs_df, vocabulary_file("word_bpe_49k.json"))
