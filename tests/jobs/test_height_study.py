import numpy as np
import pandas as pd
import pytest

from fitloom.plans.heights import sql, study
from tests.support.compare import assert_same_rows, to_sorted_pandas, run_sql
from tests.support.plain_models import fit_reference_ols

COEFFICIENT_STAT_COLUMNS = ["estimate", "std_error", "t_value", "p_value"]


def read_children(folder: str) -> pd.DataFrame:
    children = pd.read_parquet(f"{folder}/child_heights.parquet").replace(
        [np.inf, -np.inf], np.nan
    )
    return children.assign(
        sex=pd.to_numeric(
            children["biological_sex"].replace({"M": "0", "F": "1"}), errors="coerce"
        )
    )


def fit_reference_model(children: pd.DataFrame, model: str):
    complete_cases = children[[*study.MODELS[model], "height_feet"]].dropna().to_numpy()
    return fit_reference_ols(complete_cases[:, :-1], complete_cases[:, -1])


def test_study_end_to_end_from_csv(spark, odd_tables, tmp_path):
    children = read_children(odd_tables)
    measurements = children[
        ["height_feet", "age_months", "biological_sex", "height_birth_feet"]
    ]
    measurements.rename(columns=str.capitalize).to_csv(
        tmp_path / "child_heights.csv", index=False
    )

    result = to_sorted_pandas(
        study.regression_study(spark, str(tmp_path), str(tmp_path / "out"))
    ).set_index(["model", "term"])
    summaries = pd.read_parquet(tmp_path / "out" / "fit_summary").set_index("model")
    for model, predictors in study.MODELS.items():
        expected, residuals = fit_reference_model(children, model)
        np.testing.assert_allclose(
            result.loc[model].loc[["intercept", *predictors], COEFFICIENT_STAT_COLUMNS],
            expected,
            1e-6,
            1e-9,
        )
        assert summaries.loc[model, "rows_left_out"] == len(children) - len(residuals)
    assert_same_rows(
        spark.read.parquet(str(tmp_path / "out" / "scatter")),
        run_sql(odd_tables, sql.SCATTER_BINS),
    )


def test_fit_summaries_match_numpy(spark, odd_tables, either_size):
    children = read_children(odd_tables)
    summaries = {
        row.model: row for row in study.ols_fit_summary(spark, odd_tables).collect()
    }
    for model, predictors in study.MODELS.items():
        _, residuals = fit_reference_model(children, model)
        n = len(residuals)
        k = len(predictors)
        rss = residuals @ residuals
        tss = n * children.dropna(subset=list(predictors))["height_feet"].var(ddof=0)
        residual_var = rss / (n - k - 1)
        fit_stats = [
            residual_var**0.5,
            1 - rss / tss,
            1 - residual_var / (tss / (n - 1)),
            (tss - rss) / k / residual_var,
            0,
        ]
        quartiles = np.quantile(residuals, np.linspace(0, 1, 5))
        assert summaries[model][1:] == pytest.approx(
            [n, k, n - k - 1, *quartiles, *fit_stats]
        )


@pytest.mark.parametrize("source", ["tables", "odd_tables"])
def test_per_clinic_ols_matches_numpy(spark, request, source):
    folder = request.getfixturevalue(source)
    terms = study.MODELS["multiple"]
    result = to_sorted_pandas(study.clinic_multiple_ols(spark, folder)).set_index(
        ["clinic_id", "term"]
    )
    clinics = (
        read_children(folder)
        .dropna(subset=[*terms, "height_feet"])
        .groupby("clinic_id")
    )
    assert len(result) == 4 * clinics.ngroups
    for clinic_id, children in clinics:
        expected, _ = fit_reference_model(children, "multiple")
        np.testing.assert_allclose(
            result.loc[clinic_id].loc[["intercept", *terms], COEFFICIENT_STAT_COLUMNS],
            expected,
            1e-5,
            1e-9,
        )
