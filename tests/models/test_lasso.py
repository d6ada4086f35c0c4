import numpy as np
import pandas as pd
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from fitloom.models.lasso import (
    penalty_grid,
    search_table,
    series_terms,
    tune_lasso,
    tune_lasso_per_series,
)
from fitloom.models.lasso_path import lasso_path
from fitloom.models.linear import predict
from fitloom.operators.series import SeriesSpec
from tests.support.compare import to_sorted_pandas
from tests.support.plain_models import (
    fit_lasso_coordinate_descent,
    compute_lasso_kkt_violation,
    apply_robust_scaling,
)
from tests.support.spark import from_pandas

FEATURES = ["big", "small", "flag", "flat"]
ALPHAS = penalty_grid(-3, 1, 9)


@settings(deadline=None, database=None, derandomize=True)
@given(
    rows=st.integers(1, 40),
    width=st.integers(1, 25),
    seed=st.integers(0, 1000),
    coarse=st.booleans(),
)
def test_lasso_path_is_optimal_with_collinear_features_and_few_rows(
    rows, width, seed, coarse
):
    rng = np.random.default_rng(seed)
    x = (
        rng.integers(0, 2, (rows, width)) * 1.0
        if coarse
        else rng.normal(size=(rows, width))
    )
    near_collinear = 1e3 * x[:, 0] + 1e-2 * rng.normal(size=rows)
    x = np.column_stack(
        [x, x[:, 0], x[:, 0] - x[:, -1], near_collinear, np.zeros(rows)]
    )
    y = x[:, 0] + rng.normal(size=rows)
    for alpha, weights in zip(
        ALPHAS, lasso_path(np.cov(np.column_stack([x, y]).T, bias=True), ALPHAS)
    ):
        assert compute_lasso_kkt_violation(x, y - x @ weights, weights, alpha) < 1e-3


@pytest.mark.parametrize("outlier", [1e6, 1e8, 1e10])
def test_lasso_path_handles_collinearity_from_shared_outliers(outlier):
    rng = np.random.default_rng(0)
    x = rng.normal(size=(12, 30))
    y = rng.normal(size=12)
    x[3, :10] = x[7, 5:20] = outlier
    for weights in lasso_path(np.cov(np.column_stack([x, y]).T, bias=True), ALPHAS):
        assert np.var(y - x @ weights) < np.var(y)


@pytest.fixture(scope="module")
def rows() -> pd.DataFrame:
    rng = np.random.default_rng(0)
    pdf = pd.DataFrame(
        {
            "key": np.repeat([0, 1, 2], 26),
            "year": np.tile(np.arange(1990, 2016), 3),
            "flat": 0.1,
        }
    )
    pdf = pdf.assign(big=rng.normal(5e4, 1e3, 78), small=rng.normal(size=78))
    pdf["flag"] = rng.random(78) < 0.15
    y = pdf.big / 1e3 - pdf.flag + rng.normal(size=78)
    return pdf.assign(
        flag=pdf.flag.astype("int32"),
        y=y,
        role=np.where(pdf.year < 2013, "train", "test"),
    )


def test_grid_search_matches_reference_cross_validation(spark, rows, either_size):
    x = apply_robust_scaling(*[rows[FEATURES].to_numpy()] * 2)
    y = rows["y"].to_numpy()
    expected_mse = np.zeros((5, len(ALPHAS)))
    for (fold, j), _ in np.ndenumerate(expected_mse):
        train = rows.year < 1996 + 4 * fold
        test = rows.year.between(1996 + 4 * fold, 1999 + 4 * fold)
        intercept, weights = fit_lasso_coordinate_descent(x[train], y[train], ALPHAS[j])
        expected_mse[fold, j] = np.mean((y[test] - intercept - x[test] @ weights) ** 2)

    df = from_pandas(spark, rows)
    tuning = tune_lasso(df, FEATURES, "y", "year", ALPHAS)
    actual = to_sorted_pandas(search_table(spark, tuning), "fold", "alpha_index")
    np.testing.assert_allclose(actual["mse"], expected_mse.ravel(), rtol=1e-8)
    fold_sizes = actual[["train_rows", "test_rows"]].drop_duplicates()
    assert fold_sizes.to_numpy().tolist() == [[18 + 12 * fold, 12] for fold in range(5)]
    assert tuning.alpha == ALPHAS[expected_mse.mean(axis=0).argmin()]
    intercept, weights = fit_lasso_coordinate_descent(x, y, tuning.alpha)
    predicted = to_sorted_pandas(predict(df, tuning.model(FEATURES)))["predicted"]
    np.testing.assert_allclose(predicted, intercept + x @ weights, rtol=1e-9)


def test_ties_select_largest_penalty(spark, rows):
    tuning = tune_lasso(
        from_pandas(spark, rows.assign(y=0.3)), FEATURES, "y", "year", ALPHAS
    )
    assert (tuning.alpha, tuning.intercept) == (10, 0.3)


@pytest.mark.filterwarnings("ignore::RuntimeWarning")
def test_extreme_outlier_zeroes_only_affected_coefficient(spark, rows):
    with_outlier = rows.assign(small=rows.small.where(rows.index != 9, 1e300))
    tuning = tune_lasso(from_pandas(spark, with_outlier), FEATURES, "y", "year", ALPHAS)
    assert (
        tuning.coefficients[1] == 0 < tuning.coefficients[0]
        and np.isfinite(tuning.errors).all()
    )


def test_tuning_returns_none_with_too_few_periods(spark, rows):
    assert (
        tune_lasso(from_pandas(spark, rows[rows.year < 1995]), FEATURES, "y", "year")
        is None
    )


def test_per_series_model_matches_pooled_fit_on_single_series(spark, rows):
    df = from_pandas(spark, rows[(rows.key < 2) | (rows.year > 2007)].sample(frac=1))
    models = tune_lasso_per_series(
        df, SeriesSpec(["key"], ["year"], short=True), FEATURES, "y", ALPHAS
    )
    actual = to_sorted_pandas(models.predictions("alpha"), "key", "year")
    assert set(actual["key"]) == {0, 1}
    pooled_fit = tune_lasso(
        df.where("key = 1 AND role = 'train'"), FEATURES, "y", "year", ALPHAS
    )
    expected = to_sorted_pandas(
        predict(df.where("key = 1"), pooled_fit.model(FEATURES)), "year"
    )
    np.testing.assert_allclose(
        actual.loc[actual.key == 1, "predicted"], expected["predicted"]
    )
    terms = to_sorted_pandas(series_terms(models, FEATURES).where("key = 1"))
    np.testing.assert_allclose(
        terms["coefficient"],
        [pooled_fit.intercept, *pooled_fit.coefficients],
        atol=1e-9,
    )


def test_per_series_tuning_rejects_long_series(spark, rows):
    with pytest.raises(ValueError, match="pooled"):
        tune_lasso_per_series(
            from_pandas(spark, rows), SeriesSpec(["key"], ["year"]), FEATURES, "y"
        )
