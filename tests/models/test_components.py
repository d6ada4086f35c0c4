import numpy as np
import pandas as pd
import pytest

from fitloom.models.components import fit_components
from tests.support.compare import to_sorted_pandas
from tests.support.spark import from_pandas


@pytest.fixture(scope="module")
def rows() -> pd.DataFrame:
    """Generate five columns from two latent factors, plus a constant column. The first row is an outlier."""
    rng = np.random.default_rng(0)
    factors = rng.normal(size=(400, 2))
    factors[0] = 6
    values = (
        factors @ [[1, 1, -1, 0, 0.2], [0, 0.1, 0, 50, 1]]
        + rng.normal(size=(400, 5)) * 0.3
    )
    return pd.DataFrame(values, columns=list("abcde")).assign(flat=7.0)


def test_components_match_svd(spark, rows):
    standardized = ((rows - rows.mean()) / rows.std(ddof=0).replace(0, 1)).to_numpy()
    _, singular_values, vectors = np.linalg.svd(standardized, full_matrices=False)
    vectors *= np.sign(vectors[np.arange(6), np.abs(vectors).argmax(axis=1)])[:, None]

    df = from_pandas(spark, rows)
    components = fit_components(df, list(rows))
    variance = to_sorted_pandas(components.variance_table(spark))
    np.testing.assert_allclose(
        variance["eigenvalue"], singular_values**2 / 400, atol=1e-12
    )
    assert variance["kept"].tolist() == [True, True] + [False] * 4
    assert variance["cumulative_share"][0] <= 0.85 < variance["cumulative_share"][1]
    np.testing.assert_allclose(
        to_sorted_pandas(components.loading_table(spark))["loading"],
        vectors[:2].ravel(),
        atol=1e-10,
    )
    np.testing.assert_allclose(
        to_sorted_pandas(components.add_scores(df))[["pc1", "pc2"]],
        standardized @ vectors[:2].T,
        atol=1e-10,
    )


def test_flags_injected_outlier(spark, rows):
    df = from_pandas(spark, rows)
    actual = to_sorted_pandas(fit_components(df, list(rows)).flag_outliers(df))
    assert actual["t2"].mean() == pytest.approx(2)
    np.testing.assert_allclose(
        actual["p_value"], np.exp(-actual["t2"] / 2), rtol=1e-9, atol=2e-16
    )
    assert actual["t2"].idxmax() == 0 and actual["is_outlier"][0]
    assert actual["is_outlier"].mean() < 0.08


def test_zero_variance_input_returns_empty_results(spark, rows):
    df = from_pandas(spark, rows)
    components = fit_components(df, ["flat"])
    for result_df in (
        components.variance_table(spark),
        components.loading_table(spark),
        components.flag_outliers(df),
    ):
        assert result_df.collect() == []
