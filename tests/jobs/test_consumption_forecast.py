from dataclasses import replace

import numpy as np
import pandas as pd
import pytest

from fitloom.plans.accounts import consumption, loading
from fitloom.plans.accounts.features import (
    CONSUMPTION_FEATURES,
    GROWTH_COLUMNS,
    LAG_COLUMNS,
    TREND_COLUMNS,
)
from fitloom.sources.schemas import LEVELS, SIDE_MEASURES
from tests.support.compare import assert_same_rows, to_sorted_pandas
from tests.support.plain_models import fit_reference_forest, r2, rmse

KEY_COLUMNS = ["book_id", "sheet_row"]


def build_reference_features(workbook: pd.DataFrame) -> pd.DataFrame:
    def safe_divide(numerator, denominator):
        return numerator / denominator.replace(0, np.nan)

    rates = {
        f"{level}_yoy": safe_divide(
            workbook[level].ffill(), workbook[level].ffill().shift()
        )
        - 1
        for level in GROWTH_COLUMNS
    }
    rates["savings_rate"] = safe_divide(
        workbook.wages - workbook.consumption, workbook.wages
    )
    rates["consumption_share"] = safe_divide(workbook.consumption, workbook.gdp)
    for name, level in {
        "wage_ratio": "wages",
        "transfer_dependency": "transfers",
        "tax_ratio": "taxes",
    }.items():
        rates[name] = safe_divide(workbook[level], workbook.income)
    derived = {name: values.round(3) for name, values in rates.items()}
    derived |= {
        f"{name}_lag{k}": derived[name].shift(k) for name in LAG_COLUMNS for k in (1, 2)
    }
    for name in TREND_COLUMNS:
        window = pd.concat([derived[name].shift(k) for k in (2, 1, 0)], axis=1)
        derived[f"{name}_rmean3"] = (
            window.mean(axis=1).where(window.count(axis=1) >= 2).round(3)
        )
        derived[f"{name}_rstd3"] = window.std(axis=1).round(3)
        derived[f"{name}_trend_dev"] = derived[name] - derived[f"{name}_rmean3"]
    derived |= {
        "is_recession": (derived["gdp_yoy"] < 0) * 1,
        "prediction_target": derived["consumption_yoy"].shift(-1),
    }
    return (
        workbook.drop(columns=list(LEVELS))
        .assign(**derived)
        .dropna()
        .drop(columns=list(SIDE_MEASURES))
    )


@pytest.fixture(scope="module")
def features(spark, tables) -> pd.DataFrame:
    workbooks = to_sorted_pandas(
        loading.workbook_load(spark, tables), *KEY_COLUMNS
    ).groupby("book_id")
    return pd.concat(
        [build_reference_features(workbook) for _, workbook in workbooks],
        ignore_index=True,
    )


@pytest.fixture(scope="module")
def tested_in(features) -> pd.Series:
    """Return each row's test fold index, which is negative for the earliest (training-only) years."""
    year_count = features["acct_year"].nunique()
    return 4 - (
        year_count - features["acct_year"].rank(method="dense").astype(int)
    ) // (year_count // 6)


def test_features_match_pandas_and_are_exported(spark, tables, features, tmp_path):
    result = to_sorted_pandas(
        consumption.consumption_features(spark, tables, str(tmp_path)), *KEY_COLUMNS
    )
    assert set(result) == set(features)
    np.testing.assert_array_equal(result, features[result.columns])
    files = (tmp_path / "features_csv").glob("*.csv")
    exported = pd.concat(
        pd.read_csv(file, float_precision="round_trip") for file in files
    )
    np.testing.assert_array_equal(exported.sort_values(KEY_COLUMNS), result)


def test_forecast_end_to_end(spark, tables, features, tested_in, tmp_path):
    result = to_sorted_pandas(
        consumption.consumption_forest(spark, tables, str(tmp_path)), *KEY_COLUMNS
    )
    is_test = tested_in == 4
    assert (result["role"] == "test").tolist() == is_test.tolist()
    x = features[list(CONSUMPTION_FEATURES)].to_numpy()
    y = features[["prediction_target"]].to_numpy()
    reference = fit_reference_forest(
        x[~is_test],
        y[~is_test],
        x[is_test],
        replace(consumption.CONSUMPTION_FOREST_SETTINGS, trees=150),
    )
    assert rmse(y[is_test], result["predicted"][is_test]) < 1.05 * rmse(
        y[is_test], reference.predicted
    )

    scores = pd.read_parquet(tmp_path / "scores").iloc[0]
    assert scores.r2_test == round(r2(y[is_test], result["predicted"][is_test]), 3)
    assert scores.oob_r2 == pytest.approx(
        r2(y[~is_test], reference.oob_predicted), abs=0.04
    )
    oob_predictions = to_sorted_pandas(
        consumption.consumption_out_of_bag(spark, tables), *KEY_COLUMNS
    )
    assert scores.oob_r2 == round(r2(y[~is_test], oob_predictions["oob_predicted"]), 3)
    importances = consumption.consumption_importances(spark, tables)
    assert_same_rows(spark.read.parquet(str(tmp_path / "importances")), importances)

    nodes = consumption.forest_tree_nodes(spark, tables).toArrow()
    assert_same_rows(spark.read.parquet(str(tmp_path / "first_tree")), nodes)
    nodes = nodes.to_pandas().set_index("node_id")
    assert nodes["train_rows"][1] == (~is_test).sum()
    assert (
        nodes["train_rows"][2]
        == (features.loc[~is_test, nodes["feature"][1]] <= nodes["threshold"][1]).sum()
    )
    assert nodes["depth"].max() <= 10 and nodes["sample_rows"].min() >= 3


def test_backtest_covers_every_fold(spark, tables, features, tested_in, tmp_path):
    result = to_sorted_pandas(
        consumption.forest_walk_forward(spark, tables, str(tmp_path)), *KEY_COLUMNS
    )
    assert result["fold"].tolist() == tested_in[tested_in >= 0].tolist()
    scores = pd.read_parquet(tmp_path / "scores").set_index("fold")
    for fold, rows in result.groupby("fold"):
        train_targets = features.loc[tested_in < fold, "prediction_target"]
        np.testing.assert_allclose(rows["baseline"], train_targets.mean())
        assert rows["predicted"].between(train_targets.min(), train_targets.max()).all()
        assert scores["rmse"][fold] == pytest.approx(rmse(rows.actual, rows.predicted))
    assert rmse(result.actual, result.predicted) < rmse(result.actual, result.baseline)
