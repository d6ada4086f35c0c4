"""Tests for line filtering rules and text statistics, using synthetic texts."""

from fitloom.llm.filtering.line_rules import LINE_RULES, clean_lines
from fitloom.llm.filtering.text_statistics import add_text_statistics
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    assert_helper_columns_unchanged,
    collect_sorted_by_id,
    create_documents_df,
    find_repeated_positions,
    generate_overlapping_texts,
    add_conflicting_columns,
    split_words,
)
from tests.support.spark import get_query_plan

PROSE = "The ferry left at dawn, and by noon the coast had sunk behind it."
FAILING_LINES_BY_RULE = {
    "boilerplate": "Copyright 2020. All Rights Reserved.",
    "navigation": "Home | News | Sport | Contact us.",
    "heavy_punctuation": "WIN!! BIG!! NOW!! $$$.",
    "no_end_punctuation": "Read more",
}


def test_each_rule_removes_only_matching_lines(spark):
    texts = [
        f"{PROSE}\n {line}\r\n\n{PROSE}" for line in FAILING_LINES_BY_RULE.values()
    ]
    for rule, row in zip(
        FAILING_LINES_BY_RULE,
        collect_sorted_by_id(clean_lines(create_documents_df(spark, texts))),
        strict=True,
    ):
        assert row.clean_text == f"{PROSE}\n\n{PROSE}"
        assert [name for name in LINE_RULES if row[f"n_{name}_lines"]] == [rule]
        assert (row.n_lines, row.kept) == (3, True)
        assert row.lost_share == len(FAILING_LINES_BY_RULE[rule]) / (
            len(FAILING_LINES_BY_RULE[rule]) + 2 * len(PROSE)
        )


def test_ordinary_prose_is_unchanged(spark):
    text = f'  {PROSE}\r\n"Is it far?"\n« Non. »\nShares of R&D rose 5% (see below).\n彼は去った。\n'
    (row,) = clean_lines(create_documents_df(spark, [text])).collect()
    assert (row.clean_text, row.lost_share, row.kept) == (text, 0.0, True)


def test_removed_fraction_threshold_is_inclusive(spark):
    rows = collect_sorted_by_id(
        clean_lines(create_documents_df(spark, ["abcde.\nwxyz", "abcde.\nvwxyz"]))
    )
    assert [row.kept for row in rows] == [True, False]


def test_custom_rules_replace_defaults(spark):
    (row,) = clean_lines(
        create_documents_df(spark, ["keep this line\n42"]),
        {"digits": "line RLIKE '^[0-9]+$'"},
    ).collect()
    assert (row.clean_text, row.n_digits_lines) == ("keep this line", 1)


def test_handles_edge_case_rows(spark):
    long_text = f"{PROSE}\nmenu\n" * 40_000
    docs = add_conflicting_columns(
        create_documents_df(
            spark,
            [None, "", " \n\t", long_text, PROSE, PROSE],
            [0, 1, 2, 3, None, None],
        ),
        "kept",
    )
    rows = collect_sorted_by_id(clean_lines(docs))
    assert [row.kept for row in rows] == [False, False, False, True, True, True]
    assert [row.clean_text for row in rows[:4]] == [
        "",
        "",
        " \n\t",
        f"{PROSE}\n" * 40_000,
    ]
    assert_helper_columns_unchanged(rows)
    assert (
        clean_lines(docs.limit(0)).collect()
        == add_text_statistics(docs.limit(0)).collect()
        == []
    )


def test_clean_lines_plan_has_no_python_udf_or_shuffle(spark, tables):
    plan = get_query_plan(
        clean_lines(spark.read.parquet(f"{tables}/documents.parquet")).filter("kept")
    )
    assert "Exchange" not in plan and "Python" not in plan


def test_statistics_match_python_reference(spark):
    texts = (
        EDGE_CASE_TEXTS
        + generate_overlapping_texts(1, 40)
        + ["a #b\n\n\na #b\n \n \na #b ", "é <|> x " * 50_000]
    )
    rows = collect_sorted_by_id(
        add_text_statistics(
            add_conflicting_columns(create_documents_df(spark, texts), "n_words")
        )
    )
    for text, row in zip(texts, rows, strict=True):
        lines = [line for line in (text or "").split("\n") if split_words(line)]
        assert row.n_words == len(split_words(text))
        assert row.word_chars == sum(map(len, split_words(text)))
        assert row.n_symbols == sum(character in "#*$%&|<>" for character in text or "")
        assert row.n_dup_lines == len(lines) - len(set(lines))
        assert row.n_repeat_words == len(find_repeated_positions([text], 3)[0])
    assert_helper_columns_unchanged(rows)
