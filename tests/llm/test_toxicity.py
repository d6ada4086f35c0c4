"""Tests for the ordinal toxicity model, using synthetic documents with ``grr0`` to ``grr9`` as toxic terms."""

import random

import numpy as np
import pytest

from fitloom.llm.filtering.ordinal import fit_cumulative_logit
from fitloom.llm.filtering.toxicity import fit_severity
from fitloom.runtime import create_parameter_table
from tests.llm.support import (
    assert_helper_columns_unchanged,
    collect_sorted_by_id,
    create_documents_df,
    generate_random_words,
    add_conflicting_columns,
)


def generate_labeled_texts(count, seed):
    rng = random.Random(seed)
    grades = rng.choices([0, 1, 2, 5], [6, 2, 1, 1], k=count)
    toxic_terms_per_doc = [
        rng.sample(range(10), {0: 0, 1: 2, 2: 4, 5: 7}[grade]) for grade in grades
    ]
    return [
        " ".join(generate_random_words(rng, 40, 300) + [f"GRR{n}!" for n in term_ids])
        for term_ids in toxic_terms_per_doc
    ], grades


def create_labels_df(spark, rows):
    return create_parameter_table(spark, rows, "doc_id long, severity int")


def test_recovers_known_weights_and_thresholds():
    rng = np.random.default_rng(0)
    weights = np.array([2.0, -1.0, 0.0, 0.7])
    thresholds = np.array([-0.5, 0.8, 2.0])
    features = rng.random((60_000, 4)) < 0.4
    ranks = np.searchsorted(
        thresholds, features @ weights + rng.logistic(size=len(features))
    )
    estimates = fit_cumulative_logit(
        *np.nonzero(features), ranks, np.ones(len(features)), 4, penalty=0.01
    )
    np.testing.assert_allclose(
        np.concatenate(estimates), [*weights, *thresholds], atol=0.06
    )


def test_predicts_held_out_grades(spark):
    (train_texts, train_grades), (test_texts, test_grades) = generate_labeled_texts(
        900, 1
    ), generate_labeled_texts(200, 2)
    model = fit_severity(
        create_documents_df(spark, train_texts),
        create_labels_df(spark, enumerate(train_grades)),
        "severity",
        max_rows=700,
    )
    assert model.grades == (0, 1, 2, 5) and list(model.thresholds) == sorted(
        model.thresholds
    )
    rows = collect_sorted_by_id(model.score(create_documents_df(spark, test_texts)))
    assert [row.toxic for row in rows] == [grade > 0 for grade in test_grades]
    assert (
        np.abs(np.array([row.expected_severity for row in rows]) - test_grades).mean()
        < 0.05
    )
    for row in rows:
        assert (
            sum(row.grade_probabilities) == pytest.approx(1)
            and min(row.grade_probabilities) >= 0
        )
        assert row.expected_severity == pytest.approx(
            np.dot(row.grade_probabilities, model.grades)
        )


def test_binary_labels_are_split_into_grades_and_fit_is_independent_of_partitioning(
    spark,
):
    texts, grades = generate_labeled_texts(700, 3)
    docs = create_documents_df(spark, texts)
    binary_labels = create_labels_df(
        spark, enumerate(min(grade, 1) for grade in grades)
    )
    model = fit_severity(docs, binary_labels, "severity", split_at=(3, 6))
    assert [
        round(row.expected_severity) for row in collect_sorted_by_id(model.score(docs))
    ] == [min(grade, 3) for grade in grades]
    assert (
        fit_severity(
            docs.repartition(7),
            binary_labels.repartition(2),
            "severity",
            split_at=(3, 6),
        )
        == model
    )


def test_handles_edge_case_rows(spark):
    texts, grades = generate_labeled_texts(400, 4)
    edge_case_texts = [
        None,
        "",
        "calm " * 300_000 + "grr1 grr2",
        "grr3 grr4",
        "grr3 grr4",
        "calm",
    ]
    docs = create_documents_df(
        spark, texts + edge_case_texts, [*range(403), 403, 403, None]
    )
    edge_case_labels = [(None, 1), (5, None), (400, 0), (403, 0), (403, 1), (999, 9)]
    labels = add_conflicting_columns(
        create_labels_df(spark, [*enumerate(grades), *edge_case_labels]),
        "text",
        "grade",
    )
    model = fit_severity(
        add_conflicting_columns(docs, "severity", "grade", "terms"), labels, "severity"
    )
    rows = collect_sorted_by_id(model.score(add_conflicting_columns(docs, "toxic")))
    assert model.grades == (0, 1, 2, 5)
    assert [row.toxic for row in rows[400:]] == [False, False, True, True, True, False]
    assert_helper_columns_unchanged(rows)
    assert model.score(docs.limit(0)).collect() == []


@pytest.mark.parametrize(
    "rows, severity", [([], 0.0), ([(0, 0)], 0.0), ([(0, 2), (1, 2)], 2.0)]
)
def test_predicts_constant_with_fewer_than_two_grades(spark, rows, severity):
    docs = create_documents_df(spark, ["grr1 a", "grr1 b"])
    scored = (
        fit_severity(docs, create_labels_df(spark, rows), "severity")
        .score(docs)
        .collect()
    )
    assert {(row.expected_severity, row.toxic) for row in scored} == {
        (severity, severity > 0)
    }
