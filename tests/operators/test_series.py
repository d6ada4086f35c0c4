from math import nan

import numpy as np
import pandas as pd
import pytest

from fitloom.functions.numbers import below_flag
from fitloom.operators import series as s
from fitloom.operators.pieces import CHUNK_ID, find_chunk_boundaries
from fitloom.runtime import CHUNK_ROWS
from tests.support.compare import assert_same_rows, to_sorted_pandas
from tests.support.spark import from_pandas, get_query_plan, settings

SERIES = s.SeriesSpec(["key"], ["time", "id"])


@pytest.fixture(scope="module")
def readings() -> pd.DataFrame:
    """Return sorted series with a long run of NaNs, duplicate timestamps in microsecond steps, and a null key."""
    rng = np.random.default_rng(0)
    keys = ["long"] * 300 + ["short"] * 5 + ["single"] + ["it's"] * 70 + [None] * 60
    pdf = pd.DataFrame({"key": keys, "id": range(len(keys))})
    pdf["time"] = pd.Timestamp("2020-01-01") + pd.to_timedelta(
        pdf["id"] // 50, unit="us"
    )
    pdf["x"] = rng.choice([nan, 0.0, -2.0, 1.5, 3.0, 7.25], len(pdf))
    pdf.loc[[*range(3), *range(90, 190)], "x"] = nan
    return pdf


def test_features_match_known_values(spark):
    values = from_pandas(
        spark, pd.DataFrame({"t": range(5), "x": [100, 110, 99, 99, 118.8]})
    )
    steps = [
        {"growth": s.pct_change("x"), "target": s.next_log_growth("x")},
        {
            "mean": s.rolling_mean("growth"),
            "std": s.rolling_std("growth", prior=True),
            "down": below_flag("growth"),
        },
        {"was_down": s.lagged_flag("down")},
    ]
    actual = to_sorted_pandas(
        s.add_features(values, s.SeriesSpec([], ["t"]), *steps), "t"
    )
    expected = {
        "growth": [nan, 0.1, -0.1, 0, 0.2],
        "target": [0.095310, -0.105361, 0, 0.182322, nan],
        "mean": [nan, nan, 0, 0, 0.033333],
        "std": [nan, nan, nan, 0.141421, 0.1],
        "was_down": [0, 0, 0, 1, 0],
    }
    for name, values in expected.items():
        np.testing.assert_allclose(actual[name], values, atol=1e-6, err_msg=name)


def test_features_match_pandas(spark, readings, either_size):
    steps = [
        {
            "lag": s.lag("x", 2),
            "lead": s.lead("x", 3),
            "diff": s.diff("x"),
            "growth": s.pct_change("x_filled"),
        },
        {
            "mean": s.rolling_mean("growth", 30, 5),
            "std": s.rolling_std("growth", prior=True),
        },
    ]
    actual = to_sorted_pandas(
        s.add_features(
            from_pandas(spark, readings.sample(frac=1)), SERIES, *steps, fill=["x"]
        ),
        "id",
    )

    def transform_by_key(values, func):
        return values.groupby(readings["key"], dropna=False).transform(func)

    filled = transform_by_key(readings["x"], lambda x: x.ffill())
    growth = transform_by_key(filled, lambda x: x / x.shift().replace(0, nan) - 1)
    expected = {
        "x_filled": filled,
        "lag": transform_by_key(readings["x"], lambda x: x.shift(2)),
        "lead": transform_by_key(readings["x"], lambda x: x.shift(-3)),
        "diff": transform_by_key(readings["x"], lambda x: x.diff()),
        "growth": growth,
        "mean": transform_by_key(growth, lambda x: x.rolling(30, min_periods=5).mean()),
        "std": transform_by_key(
            growth, lambda x: x.rolling(3, min_periods=2).std().shift()
        ),
    }
    assert list(actual.columns) == [*readings.columns, *expected]
    for name, values in expected.items():
        np.testing.assert_allclose(actual[name], values, atol=1e-6, err_msg=name)


def test_positions_and_slices(spark, readings, either_size):
    df = from_pandas(spark, readings.sample(frac=1))
    groups = readings.groupby("key", dropna=False)["id"]
    actual = to_sorted_pandas(s.add_positions(df, SERIES), "id")
    assert actual["position"].tolist() == groups.cumcount().tolist()
    assert actual["series_rows"].tolist() == groups.transform("size").tolist()
    assert (
        to_sorted_pandas(s.slice_rows(df, SERIES, 2, -1), "id")["id"].tolist()
        == groups.nth[2:-1].tolist()
    )


def test_duplicate_timestamps_are_reported(spark, readings):
    actual = to_sorted_pandas(
        s.find_duplicate_timestamps(
            from_pandas(spark, readings), s.SeriesSpec(["key"], ["time"])
        )
    )
    assert (
        actual["n_rows"].sum() == readings.duplicated(["key", "time"], keep=False).sum()
    )


@pytest.fixture
def skewed(spark):
    """Yield data with a third of the rows in one series and a constant timestamp, configured for 1000-row chunks."""
    columns = [
        "id",
        "if(id % 3 = 0, -1, id % 1000) AS key",
        "0 AS time",
        "if(id % 7 = 0, double(id % 11), NULL) AS x",
    ]
    with settings(spark, {CHUNK_ROWS.setting: 8000}):
        yield spark.range(60_000).selectExpr(*columns)


def test_skewed_series_is_split_into_even_chunks_with_little_overlap(skewed):
    boundaries = find_chunk_boundaries(
        skewed, SERIES.keys, SERIES.order, before=4, after=1
    )
    chunk_sizes = to_sorted_pandas(
        boundaries.overlap(skewed).groupBy("key", CHUNK_ID).count()
    )
    assert chunk_sizes["count"].max() < 1600
    assert chunk_sizes["count"].sum() < 61_500
    assert (chunk_sizes.loc[chunk_sizes["key"] >= 0, CHUNK_ID] == 0).all()


def test_sampled_chunk_boundaries_do_not_change_results(skewed):
    steps = [*s.growth_trend_steps("x_filled"), {"next": s.lead("growth")}]
    unchunked_df = s.add_features(
        skewed, s.SeriesSpec(SERIES.keys, SERIES.order, short=True), *steps, fill=["x"]
    )
    assert_same_rows(s.add_features(skewed, SERIES, *steps, fill=["x"]), unchunked_df)


def test_chunked_series_are_shuffled_once_into_balanced_partitions(skewed):
    features_df = s.add_features(skewed, SERIES, *s.growth_trend_steps("x"))
    assert get_query_plan(features_df).count("Exchange") == 1
    row_counts = to_sorted_pandas(
        features_df.selectExpr("*", "spark_partition_id() AS task")
    )["task"].value_counts()
    assert len(row_counts) == 4 and row_counts.max() < 1.15 * row_counts.mean()
