"""Test point-in-time backtests and forecasts from a saved random forest."""

import numpy as np
import pytest

from fitloom.catalog import JOBS
from fitloom.models.linear import load_model, predict
from fitloom.operators.columns import with_columns
from fitloom.plans.accounts.growth import fit_lasso
from tests.support.compare import assert_same_rows, to_sorted_pandas

ECONOMY_YEAR_KEY = ["economy_id", "acct_year"]


def test_backtest_uses_only_data_released_as_of_vintage(spark, tables, tmp_path):
    result = to_sorted_pandas(
        JOBS["growth_realtime_backtest"](spark, tables, str(tmp_path / "out")),
        "vintage",
        "economy_id",
    )
    released_df = spark.read.parquet(f"{tables}/yearly_accounts.parquet").where(
        "year(released_at) <= 2018"
    )
    released_df.write.parquet(str(tmp_path / "yearly_accounts.parquet"))
    features = JOBS["growth_features_lasso"](spark, str(tmp_path))
    model = fit_lasso(with_columns(features, role="'train'"))
    vintage_rows = result[result.vintage == 2018]
    assert set(vintage_rows.train_rows) == {features.count()} and set(
        vintage_rows.alpha
    ) == {model.alpha}
    assert (
        vintage_rows.acct_year.tolist()
        == to_sorted_pandas(released_df)
        .groupby("economy_id")
        .acct_year.max()
        .dropna()
        .tolist()
    )

    def read_vintage_output(name):
        return spark.read.parquet(f"{tmp_path}/out/{name}").where("vintage = 2018")

    for fitted_model in (model, load_model(read_vintage_output("models"))):
        expected = to_sorted_pandas(
            predict(read_vintage_output("features").where("is_latest"), fitted_model),
            "economy_id",
        )
        np.testing.assert_allclose(
            vintage_rows.predicted, expected.predicted, atol=1e-7
        )
    current_features = result[ECONOMY_YEAR_KEY].merge(
        to_sorted_pandas(JOBS["growth_features_lasso"](spark, tables)), how="left"
    )
    np.testing.assert_allclose(result.actual, current_features.prediction_target)
    assert result.vintage.min() == 2015 and result.predicted.notna().all()


def test_saved_forest_forecasts_from_latest_year_and_is_reusable(
    spark, tables, tmp_path, monkeypatch
):
    first_run = JOBS["stored_forest_forecast"](spark, tables, str(tmp_path))
    result = to_sorted_pandas(first_run, "book_id")
    workbook_rows = to_sorted_pandas(
        JOBS["workbook_load"](spark, tables), "book_id", "sheet_row"
    )
    compared_columns = ["book_id", "sheet_row", "acct_year", "consumption"]
    assert result[compared_columns].equals(
        workbook_rows.drop_duplicates("book_id", keep="last", ignore_index=True)[
            compared_columns
        ]
    )
    assert (
        result.predicted_growth.isna().equals(result.missing_features > 0)
        and result.predicted_growth.count() > 10
    )
    np.testing.assert_allclose(
        result.predicted_consumption, result.consumption * (1 + result.predicted_growth)
    )

    monkeypatch.delattr("fitloom.plans.accounts.consumption.fit_forest")
    assert_same_rows(
        JOBS["stored_forest_forecast"](spark, tables, model=str(tmp_path)),
        first_run,
        rtol=0,
    )
    with pytest.raises(FileNotFoundError, match="no stored forest"):
        JOBS["stored_forest_forecast"](spark, tables, model=str(tmp_path / "elsewhere"))
