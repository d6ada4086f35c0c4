import numpy as np
import pandas as pd
import pytest

from fitloom.models.logistic import coefficient_table, fit_logistic
from fitloom.models.lookup import predict_by_lookup
from tests.support.compare import to_sorted_pandas
from tests.support.plain_models import fit_balanced_logistic, softmax
from tests.support.spark import from_pandas

FEATURES = ["a", "b", "flat"]


@pytest.fixture(scope="module")
def rows() -> pd.DataFrame:
    rng = np.random.default_rng(0)
    a, b = rng.integers(0, 5, (2, 300))
    label = np.array([-4, 3, 9])[np.digitize(a - b / 2 + rng.normal(size=300), [-1, 3])]
    return pd.DataFrame({"a": a, "b": b, "flat": 2, "label": label})


@pytest.mark.parametrize("classes", [(-4, 3, 9), (-4, 9)])
def test_fit_matches_reference_optimum(spark, rows, classes):
    train = rows[rows.label.isin(classes)]
    model = fit_logistic(from_pandas(spark, train), FEATURES, "label")
    coefs = fit_balanced_logistic(train[FEATURES].to_numpy(), train["label"].to_numpy())
    np.testing.assert_allclose(
        to_sorted_pandas(coefficient_table(spark, model))["coefficient"],
        coefs.ravel(),
        atol=1e-3,
    )

    scored_df = model.predict(from_pandas(spark, rows)).selectExpr(
        "*", f"{model.probability_of('label')} AS own"
    )
    actual = to_sorted_pandas(scored_df)
    expected = softmax(coefs[:, 0] + rows[FEATURES].to_numpy() @ coefs[:, 1:].T)
    np.testing.assert_allclose(np.stack(actual["probabilities"]), expected, atol=1e-4)
    np.testing.assert_allclose(
        actual["top_probability"], expected.max(axis=1), atol=1e-4
    )
    is_true_class = np.equal.outer(rows.label.to_numpy(), classes)
    np.testing.assert_allclose(
        actual["own"], (expected * is_true_class).sum(axis=1), atol=1e-4
    )
    assert (
        actual["predicted"].tolist()
        == np.take(classes, expected.argmax(axis=1)).tolist()
    )


def test_degenerate_training_sets(spark, rows):
    df = from_pandas(spark, rows.assign(label=rows.label.astype(str)))
    assert fit_logistic(df.limit(0), FEATURES, "label") is None
    assert fit_logistic(df.where("label = '9'"), FEATURES, "label").predict(df).first()[
        -2:
    ] == ("9", 1.0)
    assert fit_logistic(df, [], "label").predict(df).first()[-2:] == (
        "-4",
        pytest.approx(1 / 3),
    )
    unbalanced = fit_logistic(df, [], "label", balanced=False).predict(df).first()
    assert unbalanced.probabilities == pytest.approx(
        rows.label.value_counts(normalize=True).sort_index().tolist()
    )


def test_rejects_high_cardinality_label(spark):
    with pytest.raises(ValueError, match="classes"):
        fit_logistic(spark.range(2000), [], "id")


def test_lookup_predicts_mode_and_breaks_ties_by_smallest_label(spark):
    train_df = from_pandas(
        spark, pd.DataFrame({"id": [0, 0, 0, 1, 1], "label": [1, 2, 2, 5, 4]})
    )
    predictions = predict_by_lookup(
        train_df, spark.range(3), ["id"], "label", default=0
    )
    assert sorted(predictions.collect()) == [(0, 2), (1, 4), (2, 0)]
