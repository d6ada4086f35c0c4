from math import nan

import numpy as np
import pandas as pd
import pytest

from fitloom.models import lines
from fitloom.models.least_squares import fit_least_squares
from fitloom.models.linear import load_model, model_table, predict
from tests.support.compare import to_sorted_pandas
from tests.support.plain_models import fit_reference_ols
from tests.support.spark import from_pandas, get_query_plan

PREDICTORS = ["a", "b", "twice a", "flat", "c"]


@pytest.fixture(scope="module")
def rows() -> pd.DataFrame:
    rng = np.random.default_rng(0)
    pdf = pd.DataFrame(rng.normal(size=(66, 4)), columns=["a", "b", "c", "y"])
    pdf["key"] = [0] * 50 + [1] * 10 + [2] * 3 + [3] * 2 + [4]
    return pdf.assign(y=pdf.y + pdf.a, flat=0.1, **{"twice a": 2 * pdf.a - 0.3})


def test_grouped_fit_matches_numpy_with_collinear_terms_dropped(spark, rows):
    with_non_finite = pd.concat([rows, rows.head(2).assign(b=[nan, np.inf])])
    coefficients_df = fit_least_squares(
        from_pandas(spark, with_non_finite), "y", PREDICTORS, ["key"]
    ).coefficients()
    assert get_query_plan(coefficients_df).count("Exchange") == 1
    actual = to_sorted_pandas(coefficients_df).set_index(["key", "term"])
    for key, group in rows.groupby("key"):
        terms = actual.loc[key].loc[["intercept", *PREDICTORS]]
        expected, _ = fit_reference_ols(
            group[PREDICTORS].to_numpy(), group["y"].to_numpy()
        )
        assert set(terms["n"]) == {len(group)}
        np.testing.assert_allclose(
            terms[["estimate", "std_error", "t_value", "p_value"]], expected, 1e-6, 1e-9
        )


def test_f_test_matches_t_test_for_single_predictor(spark, rows):
    fit = fit_least_squares(from_pandas(spark, rows), "y", ["b"]).computed()
    summary = fit.summary().first()
    slope = fit.coefficients().where("term = 'b'").first()
    assert (summary.f_value, summary.p_value) == pytest.approx(
        (slope.t_value**2, slope.p_value)
    )
    assert summary.r2 == pytest.approx(rows["y"].corr(rows["b"]) ** 2)
    assert summary.adj_r2 == pytest.approx(1 - (1 - summary.r2) * 65 / 64)


def test_model_round_trips_and_predicts_fitted_values(spark, rows):
    df = from_pandas(spark, rows)
    model = fit_least_squares(df, "y", PREDICTORS).model()
    assert load_model(model_table(spark, model)) == model
    _, residuals = fit_reference_ols(rows[PREDICTORS].to_numpy(), rows["y"].to_numpy())
    np.testing.assert_allclose(
        to_sorted_pandas(predict(df, model))["predicted"], rows["y"] - residuals
    )


def test_model_is_none_without_complete_rows(spark, rows):
    assert (
        fit_least_squares(from_pandas(spark, rows.assign(a=nan)), "y", ["a"]).model()
        is None
    )
    assert load_model(model_table(spark, None)) is None


def test_expanding_regression_is_undefined_while_x_is_constant(spark):
    points = pd.DataFrame(
        {
            "day": [1, 1, 1, 2, 3, 4],
            "x": [0.1, 0.1, 0.1, 0.1, 0.2, 0.3],
            "y": [0.7] * 5 + [1.0],
        }
    )
    daily_moments = lines.line_moments(from_pandas(spark, points), "x", "y", ["day"])
    actual = to_sorted_pandas(
        lines.fit_lines_from_moments(
            lines.running_moments(daily_moments, "day"), ["day"]
        ),
        "day",
    )
    final_fit = [*np.polyfit(points.x, points.y, 1), points.x.corr(points.y) ** 2]
    np.testing.assert_allclose(
        actual[["slope", "intercept", "r2"]],
        [[nan] * 3, [nan] * 3, [0, 0.7, nan], final_fit],
    )
