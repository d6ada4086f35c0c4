from math import inf, nan

import numpy as np
import pandas as pd

from fitloom.operators.ranking import (
    get_latest_records,
    add_row_index,
    rank_by,
    rank_parameters,
    top_k,
)
from fitloom.runtime import create_parameter_table
from tests.support.compare import to_sorted_pandas
from tests.support.spark import from_pandas, get_query_plan


def test_rank_by_matches_pandas_sort(spark, either_size):
    scores = np.random.default_rng(0).choice(
        [nan, nan, 0.0, -0.0, 0.1, 0.1 + 1e-17, -3.0, inf, -inf], 600
    )
    pdf = pd.DataFrame({"id": range(600), "score": scores})
    ranked_df = rank_by(from_pandas(spark, pdf.sample(frac=1)), "score", ["id"])
    assert "SinglePartition" not in get_query_plan(ranked_df)
    actual = to_sorted_pandas(ranked_df, "position")
    assert actual["position"].tolist() == list(range(600))
    assert (
        actual["id"].tolist()
        == pdf.sort_values(["score", "id"], ascending=[False, True])["id"].tolist()
    )


def test_duplicate_rows_get_consecutive_indices(spark, as_if_large):
    ids = [5] * 400 + list(range(100))
    actual = to_sorted_pandas(
        add_row_index(from_pandas(spark, pd.DataFrame({"id": ids})), ["id"]), "position"
    )
    assert actual.to_dict("list") == {"id": sorted(ids), "position": list(range(500))}


def test_row_index_filter_can_be_planned_with_thousands_of_chunks(spark, as_if_large):
    assert (
        add_row_index(spark.range(30_000), ["id"]).where("position = id").count()
        == 30_000
    )


def test_add_row_index_handles_empty_input(spark):
    assert add_row_index(spark.range(0), ["id"]).collect() == []


def test_top_k_applies_partial_limit_before_shuffle(spark):
    df = spark.range(100).selectExpr("id", "id % 2 AS key", "id DIV 4 AS score")
    top_df = top_k(df, 3, ["score"], ["key"], tie_break=["id"])
    assert to_sorted_pandas(top_df, "key", "position")["id"].tolist() == [
        96,
        98,
        92,
        97,
        99,
        93,
    ]
    assert "Partial" in get_query_plan(top_df).split("Exchange")[1]


def test_get_latest_records_returns_entire_row_including_nulls(spark):
    versions = [(1, 1, 9, "old"), (1, 2, 1, None), (2, 1, 1, "only")]
    df = create_parameter_table(spark, versions, "k int, a int, b int, v string")
    assert sorted(get_latest_records(df, ["k"], ["a", "b"]).collect()) == [
        (1, 2, 1, None),
        (2, 1, 1, "only"),
    ]


def test_parameters_are_ranked_by_value_then_name(spark):
    ranked_df = rank_parameters(spark, "cab", [0.0, -1.0, 0.0], "feature", "weight")
    assert ranked_df.collect() == [("b", 0.0, 0), ("c", 0.0, 1), ("a", -1.0, 2)]
