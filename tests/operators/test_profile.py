from math import inf, nan

import numpy as np
import pandas as pd

from fitloom.operators import profile
from tests.support.compare import to_sorted_pandas
from tests.support.spark import from_pandas

ROWS = pd.DataFrame(
    {
        "a.1": np.arange(90.0) ** 2 + 1e9,
        "constant": 0.1,
        "empty": nan,
        "single": [5.0] + [nan] * 89,
        "whole": [1, 2, 2] * 30,
    }
)


def test_describe_matches_pandas(spark, either_size):
    actual = to_sorted_pandas(
        profile.describe(from_pandas(spark, ROWS), list(ROWS)), "column_name"
    ).set_index("column_name")
    np.testing.assert_allclose(actual, ROWS.describe().T, rtol=1e-12, atol=1e-12)


def test_approx_describe_returns_exact_count_min_and_max(spark):
    actual = to_sorted_pandas(
        profile.approx_describe(from_pandas(spark, ROWS), list(ROWS)), "column_name"
    )
    np.testing.assert_array_equal(
        actual[["n", "min_value", "max_value"]],
        ROWS.describe().T[["count", "min", "max"]],
    )


def test_null_counts_match_pandas_and_handle_empty_input(spark):
    actual = to_sorted_pandas(
        profile.null_counts(from_pandas(spark, ROWS)), "column_name"
    )
    assert actual["null_rows"].tolist() == ROWS.isna().sum().tolist()
    assert profile.null_counts(spark.range(0)).collect() == [("id", 0, 0)]


def test_scatter_bins_include_upper_bound_and_handle_constant_axis(spark):
    points_df = from_pandas(
        spark, pd.DataFrame({"a": [0, 4.9, 5, 10, inf, 99], "b": [3, 3, 3, 3, 3, nan]})
    )
    assert sorted(profile.scatter_bins(points_df, "a", "b", 2).collect()) == [
        (0, 0, 0.0, 3.0, 2),
        (1, 0, 5.0, 3.0, 2),
    ]
    assert profile.scatter_bins(points_df.limit(0), "a", "b", 2).collect() == []


def test_cumulative_distinct_counts_each_value_once(spark):
    df = spark.range(90_000).selectExpr(
        "id DIV 30000 AS day", "if(id < 30000, NULL, id % 40000) AS who"
    )
    actual = to_sorted_pandas(
        profile.approx_cumulative_distinct(df, "day", people="who"), "day"
    )
    assert actual["rows_so_far"].tolist() == [30_000, 60_000, 90_000]
    np.testing.assert_allclose(actual["people"], [0, 30_000, 40_000], rtol=0.03)
