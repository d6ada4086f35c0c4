from math import log

import pytest

from fitloom.operators import metrics
from fitloom.runtime import create_parameter_table


def test_regression_metrics(spark):
    rows = [(3.0, 2.5), (-0.5, 0.0), (2.0, 2.0), (7.0, 8.0), (None, 1.0), (1.0, None)]
    scores = metrics.regression_metrics(
        create_parameter_table(spark, rows, "actual double, predicted double")
    ).first()
    assert scores.n == 4
    assert scores[3:] == pytest.approx((0.375, 0.612372, 0.5, 0.948608, 0.957173))


def test_constant_targets_score_one_or_zero(spark):
    rows = [(0, 0.1, 0.1)] * 7 + [(1, 0.1, 0.3)] * 7 + [(2, 0.1, 0.1), (2, 0.1, 0.2)]
    predictions = create_parameter_table(
        spark, rows, "key int, actual double, predicted double"
    )
    scores = metrics.regression_metrics(predictions, ["key"])
    assert sorted(scores.select("key", "r2", "explained_variance").collect()) == [
        (0, 1, 1),
        (1, 0, 1),
        (2, 0, 0),
    ]


def test_train_test_gap_uses_rounded_scores(spark):
    rows = [
        ("train", 0.0, 0.0),
        ("train", 2.0, 1.989),
        ("test", 0.0, 0.0),
        ("test", 2.0, 1.0),
    ]
    predictions = create_parameter_table(
        spark, rows, "role string, actual double, predicted double"
    )
    scores = metrics.holdout_metrics(predictions).first()
    assert (scores.r2_train, scores.r2_test, scores.gap, scores.mae) == pytest.approx(
        (0.9999395, 0.5, 0.4999, 0.5)
    )


def test_zero_residual_is_labeled_under_prediction(spark):
    df = create_parameter_table(
        spark, [(1.0, 1.0), (1.0, 1.25), (None, 1.0)], "actual double, predicted double"
    )
    labels = (
        metrics.label_residuals(metrics.add_residuals(df))
        .select("direction", "residual_label")
        .collect()
    )
    assert labels == [
        ("Under-prediction", "+0.0000"),
        ("Over-prediction", "-0.2500"),
        (None, None),
    ]


def test_classification_report(spark):
    df = create_parameter_table(
        spark, [(0, 0), (0, 1), (1, 1), (2, 1), (2, 3)], "label int, predicted int"
    )
    assert {
        row[0]: pytest.approx(row[1:])
        for row in metrics.classification_report(df).collect()
    } == {
        "0": (1, 1 / 2, 2 / 3, 2),
        "1": (1 / 3, 1, 1 / 2, 1),
        "2": (0, 0, 0, 2),
        "3": (0, 0, 0, 0),
        "accuracy": (None, None, 2 / 5, 5),
        "macro avg": (1 / 3, 3 / 8, 7 / 24, 5),
        "weighted avg": (7 / 15, 2 / 5, 11 / 30, 5),
    }
    assert metrics.accuracy(df).collect() == [(5, 0.4)]
    assert metrics.classification_report(df.limit(0)).collect() == []


def test_log_loss_is_finite_for_zero_probability(spark):
    df = create_parameter_table(spark, [(0.5,), (0.0,)], "label_probability double")
    assert df.selectExpr(metrics.LOG_LOSS).first()[0] == pytest.approx(
        -(log(0.5) + log(1e-15)) / 2
    )
