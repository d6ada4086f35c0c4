from dataclasses import replace

import numpy as np
import pandas as pd
import pytest

from fitloom.models.trees.forest import (
    fit_forest,
    fit_forest_per_series,
    series_importances,
)
from fitloom.models.trees.forest_tables import load_forest, store_forest
from fitloom.models.trees.growing import TASK_BYTES
from fitloom.models.trees.nodes import (
    LEAF,
    ROWS,
    TreeSettings,
    bootstrap_counts,
    get_node_ids,
)
from fitloom.models.trees.thresholds import compute_bin_gaps
from fitloom.operators.columns import project
from fitloom.operators.series import SeriesSpec
from fitloom.runtime import CHUNK_ROWS
from fitloom.sources.output import Output
from tests.support.compare import assert_same_rows, to_sorted_pandas
from tests.support.plain_models import (
    fit_reference_forest,
    r2,
    rmse,
    apply_robust_scaling,
)
from tests.support.spark import from_pandas, settings

FEATURES = ["signal", "weak", "noise", "flag", "flat"]
SETTINGS = TreeSettings(trees=60, max_depth=4, candidates=3, min_leaf=4)


@pytest.fixture(scope="module")
def rows() -> pd.DataFrame:
    rng = np.random.default_rng(0)
    rows = pd.DataFrame(
        rng.normal(size=(600, 4)), columns=["signal", "weak", "noise", "y"]
    )
    y = 3 * np.sign(rows.signal) + rows.weak + rows.y
    return rows.assign(id=range(600), flag=rng.integers(0, 2, 600), flat=1.0, y=y)


def grow(spark, rows, tree_settings=SETTINGS):
    return fit_forest(from_pandas(spark, rows), FEATURES, "y", ["id"], tree_settings)


@pytest.fixture(scope="module")
def forest(spark, rows):
    return grow(spark, rows[:400])


def test_single_tree_without_bootstrap_matches_exact_greedy_tree(spark, rows):
    tree_settings = TreeSettings(max_depth=4, min_leaf=4, bootstrap=False)
    train = rows[:100]
    x = train[FEATURES].to_numpy()
    actual = to_sorted_pandas(
        grow(spark, train, tree_settings).predict(from_pandas(spark, train)), "id"
    )
    np.testing.assert_allclose(
        actual[["predicted"]],
        fit_reference_forest(x, train[["y"]].to_numpy(), x, tree_settings).predicted,
    )


def test_forest_accuracy_is_comparable_to_reference(spark, rows, forest):
    x = rows[FEATURES].to_numpy()
    y = rows[["y"]].to_numpy()
    reference = fit_reference_forest(x[:400], y[:400], x[400:], SETTINGS)
    predictions = to_sorted_pandas(
        forest.predict(from_pandas(spark, rows), trained="id < 400"), "id"
    )
    assert predictions["oob_predicted"][400:].isna().all()
    assert rmse(y[400:], predictions["predicted"][400:]) < 1.05 * rmse(
        y[400:], reference.predicted
    )
    assert r2(y[:400], predictions["oob_predicted"][:400]) == pytest.approx(
        r2(y[:400], reference.oob_predicted), abs=0.02
    )
    assert predictions["oob_trees"].mean() == pytest.approx(60 / np.e, rel=0.03)
    importances = to_sorted_pandas(forest.importances(spark)).set_index("feature")[
        "importance"
    ]
    assert importances.sum() == pytest.approx(1) and importances["flat"] == 0
    assert np.abs(importances[FEATURES] - reference.importances).sum() < 0.1


def test_forest_is_independent_of_partitioning(spark, rows, forest, monkeypatch):
    monkeypatch.setattr("fitloom.models.trees.growing._FAN_IN", 4)
    monkeypatch.setattr("fitloom.models.trees.growing._ROWS_AT_ONCE", 25)
    limits = {
        TASK_BYTES.setting: 1_000,
        CHUNK_ROWS.setting: 100,
        "spark.sql.execution.arrow.maxRecordsPerBatch": 16,
    }
    with settings(spark, limits):
        partitioned_forest = grow(spark, rows[:400].sample(frac=1))
    assert partitioned_forest.nodes.tobytes() == forest.nodes.tobytes()


def test_single_row_in_large_dataset_can_determine_split_threshold(spark):
    flags = {f"flag{row_id}": f"double(id = {row_id})" for row_id in range(4)}
    df = project(spark.range(120_000), "id", **flags, y="if(id < 4, 100D, id % 2)")
    tree = fit_forest(
        df, list(flags), "y", ["id"], TreeSettings(max_depth=4, bootstrap=False)
    )
    assert [row.predicted for row in tree.predict(df.where("id < 4")).collect()] == [
        100
    ] * 4


def test_bin_boundaries_are_at_exact_quantiles_or_between_all_distinct_values(
    spark, rows, either_size
):
    capped = np.minimum(rows.weak, 0.0)
    df = from_pandas(spark, rows.assign(capped=capped))
    df = project(df, features="array(signal, double(flag), flat, capped)")
    gaps = compute_bin_gaps(df, 4, bins=7)
    sorted_signal = np.sort(rows.signal)
    ranks = np.ceil((1 - np.cos(np.pi * np.arange(1, 7) / 7)) / 2 * len(rows)).astype(
        int
    )
    np.testing.assert_array_equal(
        gaps[0, :-1], np.column_stack([sorted_signal[ranks - 1], sorted_signal[ranks]])
    )
    assert [
        feature_gaps[np.isfinite(feature_gaps)].tolist() for feature_gaps in gaps[1:3]
    ] == [[0, 1], []]
    assert [capped[capped < 0].max(), 0] in gaps[3].tolist()


def test_scaled_forest_reports_unscaled_thresholds_and_round_trips_through_storage(
    spark, rows, forest, tmp_path
):
    train_df = from_pandas(spark, rows[:400])
    full_df = from_pandas(spark, rows)
    output = Output(spark, str(tmp_path))
    scaled_forest = fit_forest(
        train_df, FEATURES, "y", ["id"], SETTINGS, robust_scale=True
    )
    q1, median, q3 = rows.signal[:400].quantile([0.25, 0.5, 0.75])
    assert scaled_forest.scales[0] == pytest.approx((median, q3 - q1))
    assert_same_rows(scaled_forest.tree_table(train_df), forest.tree_table(train_df))
    store_forest(scaled_forest, output)
    assert_same_rows(
        load_forest(output).predict(full_df, "id < 400"),
        scaled_forest.predict(full_df, "id < 400"),
        rtol=0,
    )


def test_predictions_are_invariant_to_feature_scaling(spark, rows, forest):
    scaled_rows = rows.copy()
    scaled_rows[FEATURES] = apply_robust_scaling(
        rows[FEATURES][:400].to_numpy(), rows[FEATURES].to_numpy()
    )
    actual = grow(spark, scaled_rows[:400]).predict(
        from_pandas(spark, scaled_rows[400:])
    )
    expected = forest.predict(from_pandas(spark, rows[400:]))
    assert_same_rows(
        actual.select("id", "predicted"), expected.select("id", "predicted")
    )


def test_respects_max_depth_and_min_leaf_size(forest):
    assert get_node_ids(forest.nodes["key"]).max() < 2**5
    assert forest.nodes["totals"][:, ROWS].min() == 4


def test_bootstrap_counts_are_poisson_and_independent_across_trees():
    sample_counts = bootstrap_counts(np.arange(20_000), np.arange(10), SETTINGS)
    assert (
        sample_counts.mean(),
        sample_counts.var(),
        (sample_counts == 0).mean(),
    ) == pytest.approx((1, 1, 1 / np.e), abs=0.01)
    assert np.abs(np.corrcoef(sample_counts) - np.eye(10)).max() < 0.03


def test_node_table_traversal_matches_tree_predictions(spark, rows):
    df = from_pandas(spark, rows)
    tree = grow(spark, rows, replace(SETTINGS, trees=1))
    nodes = {node.node_id: node for node in tree.tree_table(df).collect()}
    visits = dict.fromkeys(nodes, 0)
    for row in tree.predict(df).collect():
        node = nodes[1]
        while node.feature:
            visits[node.node_id] += 1
            node = nodes[2 * node.node_id + (row[node.feature] > node.threshold)]
        visits[node.node_id] += 1
        assert row.predicted == pytest.approx(node.prediction)
    assert visits == {node_id: node.train_rows for node_id, node in nodes.items()}
    for parent in (node for node in nodes.values() if node.feature):
        children = [nodes[2 * parent.node_id + side] for side in (0, 1)]
        sum_of_squares = sum(
            c.sample_rows * (c.impurity + (c.prediction - parent.prediction) ** 2)
            for c in children
        )
        assert sum_of_squares == pytest.approx(parent.sample_rows * parent.impurity)


@pytest.mark.parametrize("count", [1, 50])
def test_constant_target_produces_no_splits(spark, rows, count, either_size):
    constant_forest = grow(spark, rows[:count].assign(y=0.1))
    assert set(constant_forest.nodes["feature"]) == {LEAF}
    assert set(
        to_sorted_pandas(
            constant_forest.predict(from_pandas(spark, rows.assign(signal=np.nan)))
        )["predicted"]
    ) == {0.1}
    assert set(to_sorted_pandas(constant_forest.importances(spark))["importance"]) == {
        0
    }


def test_returns_no_predictions_without_valid_labels(spark, rows):
    df = from_pandas(spark, rows)
    empty_forest = grow(spark, rows.assign(y=np.inf))
    assert (
        empty_forest.predict(df).collect()
        == empty_forest.tree_table(df).collect()
        == []
    )


def test_rejects_forest_too_large_to_broadcast(spark, rows):
    with pytest.raises(ValueError, match="nodes"):
        grow(spark, rows, TreeSettings(trees=100_000))


def test_per_series_forest_uses_only_its_own_training_rows(spark, rows):
    series = SeriesSpec(["key"], ["id"], short=True)
    rows = rows.assign(key=rows.id % 2, role=np.where(rows.id < 400, "train", "test"))
    models = fit_forest_per_series(
        from_pandas(spark, rows), series, FEATURES, "y", SETTINGS
    )
    single_series = (
        rows[rows.key == 1]
        .assign(y=lambda pdf: pdf.y.where(pdf.role == "train", 99.0))
        .sample(frac=1)
    )
    single_series = fit_forest_per_series(
        from_pandas(spark, single_series), series, FEATURES, "y", SETTINGS
    )
    assert_same_rows(
        single_series.predictions().drop("actual"),
        models.predictions().where("key = 1").drop("actual"),
    )

    test_predictions = to_sorted_pandas(
        models.predictions("train_rows", "oob_r2").where("role = 'test'")
    )
    assert set(test_predictions["train_rows"]) == {200}
    assert test_predictions["oob_r2"].mean() == pytest.approx(
        r2(test_predictions["actual"], test_predictions["predicted"]), abs=0.05
    )
    top_features = to_sorted_pandas(
        series_importances(models, FEATURES, 2), "key", "position"
    )
    assert top_features["feature"].tolist() == ["signal", "weak"] * 2
