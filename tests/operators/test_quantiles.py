from math import nan

import numpy as np
import pandas as pd
import pytest

from fitloom.operators.columns import with_columns, stack
from fitloom.operators.quantiles import (
    QUARTILES,
    add_quantiles,
    approx_quantiles,
    column_quantiles,
    quantiles,
)
from tests.support.compare import to_sorted_pandas
from tests.support.spark import from_pandas, settings

QUANTILE_PROBABILITIES = {"least": 0.0, "tenth": 0.1, **QUARTILES, "greatest": 1.0}


@pytest.fixture(scope="module")
def values() -> pd.DataFrame:
    rng = np.random.default_rng(0)
    clustered = [*(1 + 1e-10 * rng.random(200)), 1.0005]
    tied = rng.choice([0.0, -0.0, 0.0, 1.0, nan], 300)
    groups = [
        rng.normal(size=501),
        clustered,
        tied,
        [1, 2, 4, 10],
        [-1e300, 5e-324, 1e300],
        [3],
        [nan],
    ]
    pdf = pd.DataFrame(
        [(key, float(x)) for key, group in enumerate(groups) for x in group],
        columns=["key", "x"],
    )
    return pdf.assign(times=rng.integers(1, 5, len(pdf)))


def compute_expected_quantiles(pdf: pd.DataFrame) -> np.ndarray:
    return (
        pdf.dropna()
        .groupby("key")["x"]
        .quantile(list(QUANTILE_PROBABILITIES.values()))
        .unstack()
        .to_numpy()
    )


def test_quantiles_are_exact(spark, values, either_size):
    actual = to_sorted_pandas(
        quantiles(from_pandas(spark, values), "x", QUANTILE_PROBABILITIES, ["key"]),
        "key",
    )
    np.testing.assert_allclose(
        actual[list(QUANTILE_PROBABILITIES)],
        compute_expected_quantiles(values),
        rtol=1e-14,
    )


def test_column_quantiles_match_quantiles_of_stacked_values(
    spark, values, as_if_large, monkeypatch
):
    monkeypatch.setattr("fitloom.operators.quantiles._VALUES_AT_ONCE", 1000)
    wide_pdf = pd.DataFrame(
        {
            f"x.{key}": group.x.reset_index(drop=True)
            for key, group in values.groupby("key")
        }
    )
    non_finite = "CASE WHEN `x.0` > 1 THEN double('nan') WHEN abs(`x.0`) > 0.9 THEN `x.0` * double('inf') ELSE `x.0` END"
    df = with_columns(from_pandas(spark, wide_pdf), **{"x.7": non_finite}).coalesce(2)
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": 50}):
        actual = to_sorted_pandas(
            column_quantiles(df, df.columns, QUANTILE_PROBABILITIES, "key"), "key"
        )
    assert actual.key.tolist() == [0, 1, 2, 3, 4, 5, 7]
    np.testing.assert_allclose(
        actual[list(QUANTILE_PROBABILITIES)][:-1],
        compute_expected_quantiles(values),
        rtol=1e-14,
    )
    stacked = to_sorted_pandas(
        quantiles(
            stack(df, [], df.columns, "key", "x"),
            "x",
            QUANTILE_PROBABILITIES,
            ["key"],
            few=True,
        ),
        "key",
    )
    np.testing.assert_array_equal(
        actual[list(QUANTILE_PROBABILITIES)], stacked[list(QUANTILE_PROBABILITIES)]
    )
    assert (
        column_quantiles(
            df.limit(0), df.columns, QUANTILE_PROBABILITIES, "key"
        ).collect()
        == []
    )


@pytest.mark.parametrize("short", [True, False])
def test_weighted_quantiles_match_repeated_rows(spark, values, short, as_if_large):
    actual = to_sorted_pandas(
        quantiles(
            from_pandas(spark, values),
            "x",
            QUANTILE_PROBABILITIES,
            ["key"],
            weight="times",
            short=short,
        ),
        "key",
    )
    repeated = values.loc[values.index.repeat(values["times"])]
    np.testing.assert_allclose(
        actual[list(QUANTILE_PROBABILITIES)],
        compute_expected_quantiles(repeated),
        atol=1e-12,
    )


def test_add_quantiles_appends_group_quantiles_to_every_row(spark, values):
    actual = to_sorted_pandas(
        add_quantiles(from_pandas(spark, values), "x", QUANTILE_PROBABILITIES, ["key"]),
        "key",
    )
    assert len(actual) == len(values)
    per_group = (
        actual[["key", *QUANTILE_PROBABILITIES]].drop_duplicates().set_index("key")
    )
    np.testing.assert_allclose(
        per_group,
        [*compute_expected_quantiles(values), [nan] * len(QUANTILE_PROBABILITIES)],
        atol=1e-12,
    )


def test_approx_quantiles_are_within_rank_error_bound(spark):
    n = 200_003
    permuted_df = spark.range(n, numPartitions=16).selectExpr(
        f"double(id * 7919 % {n}) AS x"
    )
    actual = approx_quantiles(permuted_df, "x", QUARTILES).first()
    for name, p in QUARTILES.items():
        assert abs(actual[name] - p * (n - 1)) <= 0.001 * (n - 1)
