import numpy as np
import pandas as pd
import pytest

from fitloom.models.trees.classifier import fit_tree
from fitloom.models.trees.nodes import LEAF, TreeSettings, unpack_nodes
from fitloom.runtime import BROADCAST_ROWS, CHUNK_ROWS
from tests.support.compare import assert_same_rows, to_sorted_pandas
from tests.support.plain_models import fit_reference_forest
from tests.support.spark import from_pandas, settings

FEATURES = list("abcd")


@pytest.fixture(scope="module")
def rows() -> pd.DataFrame:
    rng = np.random.default_rng(0)
    rows = pd.DataFrame(rng.integers(0, 5, (1500, 4)), columns=FEATURES)
    class_index = np.digitize(2 * rows.a - rows.b + rng.normal(size=1500), [0, 4])
    return rows.assign(
        id=range(1500), label=np.array(["high", "low", "mid"])[class_index]
    )


@pytest.fixture(scope="module")
def tree(spark, rows):
    return fit_tree(from_pandas(spark, rows[:1000]), FEATURES, "label")


def test_predicts_majority_label_for_each_training_feature_vector(spark, rows, tree):
    majority_labels = (
        rows[:1000]
        .groupby(FEATURES)["label"]
        .transform(lambda labels: labels.mode()[0])
    )
    assert (
        to_sorted_pandas(tree.predict(from_pandas(spark, rows[:1000])), "id")[
            "predicted"
        ].tolist()
        == majority_labels.tolist()
    )


def test_shallow_tree_matches_exact_gini_tree(spark, rows):
    x = rows[FEATURES].to_numpy(float)
    indicators = pd.get_dummies(rows["label"], dtype=float)
    reference = fit_reference_forest(
        x, indicators.to_numpy(), x, TreeSettings(max_depth=3, bootstrap=False)
    )
    df = from_pandas(spark, rows)
    shallow_tree = fit_tree(df, FEATURES, "label", max_depth=3)
    np.testing.assert_allclose(shallow_tree.shares, reference.importances, atol=1e-12)
    expected_labels = indicators.columns[reference.predicted.argmax(axis=1)]
    assert (
        to_sorted_pandas(shallow_tree.predict(df), "id")["predicted"].tolist()
        == expected_labels.tolist()
    )
    assert shallow_tree.select(0.08) == ["a", "b"]


def test_fitting_and_predicting_by_subtree_matches_default_tree(spark, rows, tree):
    df = from_pandas(spark, rows.assign(c=rows.c.where(rows.id != 1200)))
    expected = tree.predict(df).toArrow()
    with settings(spark, {CHUNK_ROWS.setting: 100, BROADCAST_ROWS.setting: 10}):
        partitioned_tree = fit_tree(df.where("id < 1000"), FEATURES, "label")
        assert partitioned_tree.branches.count() >= 5
        assert_same_rows(partitioned_tree.predict(df), expected)
    np.testing.assert_allclose(partitioned_tree.shares, tree.shares)


def test_tree_on_continuous_features_is_independent_of_chunk_size(spark, rows):
    jitter = np.random.default_rng(1).random((len(rows), 4))
    df = from_pandas(
        spark, rows.assign(**(rows[FEATURES] + jitter).mask(jitter < 0.02))
    )

    def serialize_nodes(tree):
        branch_nodes = [row.nodes for row in tree.branches.collect()]
        return unpack_nodes(
            [tree.top[tree.top["feature"] != LEAF].tobytes(), *branch_nodes], outputs=3
        ).tobytes()

    default_tree = fit_tree(df, FEATURES, "label")
    with settings(spark, {CHUNK_ROWS.setting: 200}):
        small_chunk_tree = fit_tree(df, FEATURES, "label")
    assert 4 <= default_tree.branches.count() < small_chunk_tree.branches.count()
    assert serialize_nodes(small_chunk_tree) == serialize_nodes(default_tree)


def test_splits_impure_node_even_with_zero_gain(spark):
    xor_df = from_pandas(
        spark,
        pd.DataFrame({"a": [0, 0, 1, 1], "b": [0, 1, 0, 1], "label": [0, 1, 1, 0]}),
    )
    assert (
        fit_tree(xor_df, ["a", "b"], "label")
        .predict(xor_df)
        .where("predicted = label")
        .count()
        == 4
    )


def test_importances_are_zero_for_single_class_or_empty_input(spark, rows):
    df = from_pandas(spark, rows)
    assert not fit_tree(df.where("label = 'low'"), FEATURES, "label").shares.any()
    empty_tree = fit_tree(df.limit(0), FEATURES, "label")
    assert not empty_tree.shares.any() and empty_tree.predict(df).collect() == []
