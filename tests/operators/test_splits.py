from hashlib import md5

import pytest

from fitloom.operators import splits
from fitloom.operators.series import SeriesSpec
from fitloom.runtime import create_parameter_table
from tests.support.compare import assert_same_rows, to_sorted_pandas


def test_hash_split_is_reproducible_outside_spark(spark):
    for row in splits.hash_split(spark.range(-50, 50), "id", 0.25, seed=42).collect():
        assert (row.role == "test") == (
            md5(f"42:{row.id}".encode()).hexdigest()[0] in "0123"
        )


def test_random_split_is_exact_uniform_and_independent_of_partitioning(spark):
    split_df = splits.random_split(spark.range(4001), ["id"])
    assert_same_rows(
        split_df, splits.random_split(spark.range(4000, -1, -1, 7), ["id"])
    )
    test_ids = to_sorted_pandas(split_df.where(splits.IS_TEST))["id"]
    assert len(test_ids) == 1001
    assert (test_ids[test_ids < 4000] // 400).value_counts().between(70, 130).all()


def test_random_split_size_is_exact_for_large_input(spark, as_if_large):
    assert (
        splits.random_split(spark.range(100_001), ["id"], 0.1)
        .where(splits.IS_TEST)
        .count()
        == 10_001
    )


def test_cutoff_is_included_in_training_set(spark):
    assert splits.cutoff_split(spark.range(2014, 2016), "id", 2014).collect() == [
        (2014, "train"),
        (2015, "test"),
    ]


def test_expanding_folds_do_not_leak_future_rows(spark):
    df = spark.range(25).selectExpr("id", "id DIV 20 AS key")
    folds = to_sorted_pandas(
        splits.expanding_folds(df, SeriesSpec(["key"], ["id"])), "fold", "position"
    )
    assert set(folds["key"]) == {0}
    for (_, fold), test_start in zip(
        folds.groupby("fold"), [5, 8, 11, 14, 17], strict=True
    ):
        assert fold["id"].tolist() == list(range(test_start + 3))
        assert fold["role"].tolist() == ["train"] * test_start + ["test"] * 3


def test_period_folds_split_by_period_count_ignoring_gaps():
    assert splits.period_folds(range(5)) == []
    assert splits.period_folds([2020, *range(2000, 2012)])[::4] == [
        (2003, 2004),
        (2011, 2020),
    ]


def test_balanced_weights_use_training_rows_only(spark, either_size):
    rows = [(0, "train")] * 3 + [(1, "train"), (1, "test"), (2, "test")]
    weighted_df = splits.add_balanced_weights(
        create_parameter_table(spark, rows, "label int, role string"), "label"
    )
    weights = [row.weight for row in weighted_df.sort("role", "label").collect()]
    assert weights == pytest.approx([None, None, 2 / 3, 2 / 3, 2 / 3, 2])
