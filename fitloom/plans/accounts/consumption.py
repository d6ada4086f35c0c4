"""Forecast next year's consumption growth from workbooks with a random forest."""

from __future__ import annotations

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession

from fitloom.functions.sql import literal
from fitloom.models.trees.forest import Forest, fit_forest
from fitloom.models.trees.forest_tables import load_forest, store_forest
from fitloom.models.trees.nodes import TreeSettings
from fitloom.operators.columns import aggregate, with_columns, project
from fitloom.operators.metrics import (
    add_out_of_bag_r2,
    regression_metrics,
    round_metrics,
)
from fitloom.operators.series import SeriesSpec
from fitloom.operators.splits import (
    IS_TEST,
    IS_TRAIN,
    period_folds,
    count_rows_by_period,
)
from fitloom.plans.accounts.features import (
    CONSUMPTION_FEATURES,
    TARGET,
    drop_incomplete_years,
    build_consumption_features,
    build_consumption_training_table,
)
from fitloom.runtime import run_concurrently, materialize
from fitloom.sources.deliveries import parse_workbooks, read_account_workbooks
from fitloom.sources.output import Output

CONSUMPTION_FOREST_SETTINGS = TreeSettings(
    trees=500, max_depth=10, candidates=15, min_leaf=3, seed=42
)
# Each workbook is one series. It fits in one task because the file format limits the rows per sheet.
SHEET_SERIES = SeriesSpec(keys=("book_id",), order=("sheet_row",), short=True)

_ROW_KEYS = (*SHEET_SERIES.keys, *SHEET_SERIES.order)


def _build_features(spark: SparkSession, folder: str) -> DataFrame:
    return materialize(
        build_consumption_training_table(
            parse_workbooks(read_account_workbooks(spark, folder)).accepted,
            SHEET_SERIES,
        )
    )


def _write_features(spark: SparkSession, folder: str, writer: Output) -> DataFrame:
    parsed = parse_workbooks(read_account_workbooks(spark, folder))
    written_tables = writer.tables(
        features=lambda: build_consumption_training_table(
            parsed.accepted, SHEET_SERIES
        ),
        quarantine=parsed.rejected,
    )
    return written_tables["features"]


def _build_folds(features: DataFrame) -> list[DataFrame]:
    """Split by year into expanding-window folds; return a single empty fold if there are too few years."""
    labeled_df = with_columns(features, actual=TARGET)
    folds = period_folds(count_rows_by_period(features, "acct_year"))
    return [fold.split(labeled_df, "acct_year") for fold in folds] or [
        with_columns(labeled_df.limit(0), role="'train'")
    ]


def _last_fold_training_rows(spark: SparkSession, folder: str) -> DataFrame:
    return _build_folds(_build_features(spark, folder))[-1].filter(IS_TRAIN)


def _fit_fold(fold_df: DataFrame) -> Forest:
    return fit_forest(
        fold_df.filter(IS_TRAIN),
        CONSUMPTION_FEATURES,
        TARGET,
        _ROW_KEYS,
        CONSUMPTION_FOREST_SETTINGS,
        robust_scale=True,
    )


def consumption_features(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Write ``features`` and ``features_csv``, and record rejected workbooks in ``quarantine``."""
    writer = Output(spark, output)
    features = _write_features(spark, folder, writer)
    writer.csv("features_csv", features)
    return features


def consumption_forest(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Run the consumption forecast end to end, training and testing on the last of five expanding folds.

    Writes and returns ``predictions``. Also writes ``features``, ``features_csv``, ``quarantine``,
    ``scores``, ``importances`` and the ``first_tree`` node table.
    """
    writer = Output(spark, output)
    features = _write_features(spark, folder, writer)
    fold_df = _build_folds(features)[-1]
    forest, _ = run_concurrently(
        spark, lambda: _fit_fold(fold_df), lambda: writer.csv("features_csv", features)
    )
    output_columns = [*_ROW_KEYS, "acct_year", "role", "actual", "predicted"]

    def predict_and_score() -> DataFrame:
        predictions = writer.table(
            "predictions",
            project(
                forest.predict(fold_df, IS_TRAIN), *output_columns, "oob_predicted"
            ),
        )
        test_metrics = round_metrics(
            predictions, ["mse", "rmse", "r2_test", "explained_variance"], 3
        )
        writer.table(
            "scores", add_out_of_bag_r2(test_metrics, predictions.filter(IS_TRAIN), 3)
        )
        return project(predictions, *output_columns)

    def write_model_summary() -> None:
        writer.tables(
            importances=forest.importances(spark),
            first_tree=forest.tree_table(fold_df.filter(IS_TRAIN)),
        )

    return run_concurrently(spark, predict_and_score, write_model_summary)[0]


def consumption_importances(spark: SparkSession, folder: str) -> DataFrame:
    """Return the consumption forest's features, ranked by importance."""
    return _fit_fold(_last_fold_training_rows(spark, folder)).importances(spark)


def consumption_out_of_bag(spark: SparkSession, folder: str) -> DataFrame:
    """Evaluate the consumption forest using out-of-bag predictions for its training rows."""
    train_df = _last_fold_training_rows(spark, folder)
    return _fit_fold(train_df).out_of_bag(train_df)


def forest_tree_nodes(spark: SparkSession, folder: str) -> DataFrame:
    """Return the first tree of the consumption forest as a table of nodes, for inspection or plotting."""
    train_df = _last_fold_training_rows(spark, folder)
    return _fit_fold(train_df).tree_table(train_df)


def forest_walk_forward(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Backtest the consumption forest on all five folds, with each fold's training mean as a baseline.

    Writes ``predictions`` and per-fold ``scores``.
    """

    def backtest(fold_index: int, fold_df: DataFrame) -> DataFrame:
        (baseline,) = aggregate(fold_df.filter(IS_TRAIN), mean="avg(actual)").first()
        evaluation_exprs = {
            "fold": str(fold_index),
            "actual": "actual",
            "baseline": f"double({literal(baseline)})",
        }
        return project(
            _fit_fold(fold_df).predict(fold_df.filter(IS_TEST)),
            *_ROW_KEYS,
            "acct_year",
            **evaluation_exprs,
            predicted="predicted",
        )

    writer = Output(spark, output)
    fold_predictions = run_concurrently(
        spark,
        *(
            partial(backtest, *indexed_fold)
            for indexed_fold in enumerate(_build_folds(_build_features(spark, folder)))
        ),
    )
    predictions = writer.table("predictions", reduce(DataFrame.union, fold_predictions))
    scores = regression_metrics(predictions, ["fold"])
    writer.table(
        "scores",
        project(scores, "fold", "n", "mse", "rmse", "r2", "explained_variance"),
    )
    return predictions


def stored_forest_forecast(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    model: str | None = None,
) -> DataFrame:
    """Save and reload the consumption forest, then forecast the year after each workbook's latest year.

    Pass the output folder of an earlier run as ``model`` to reuse its forest and skip training. The
    forecast is null if the latest year has ``missing_features``. Writes and returns ``forecasts``,
    and also writes ``quarantine``.
    """
    writer = Output(spark, output)
    parsed = parse_workbooks(read_account_workbooks(spark, folder))
    required_columns = [
        *_ROW_KEYS,
        *CONSUMPTION_FEATURES,
        TARGET,
        "consumption",
        "has_sides",
        "is_latest",
    ]
    candidates = materialize(
        project(
            build_consumption_features(parsed.accepted, SHEET_SERIES), *required_columns
        )
    )
    if model is None:
        store_forest(
            _fit_fold(
                _build_folds(drop_incomplete_years(candidates, SHEET_SERIES))[-1]
            ),
            writer,
        )
    forest = load_forest(writer if model is None else Output(spark, model))

    null_count_expr = " + ".join(
        f"int({feature} IS NULL)" for feature in forest.features
    )
    latest_predictions = forest.predict(
        with_columns(candidates.filter("is_latest"), missing_features=null_count_expr)
    )
    forecasts = project(
        with_columns(
            latest_predictions,
            forecast_year="acct_year + 1",
            predicted_growth="if(missing_features = 0, predicted, NULL)",
        ),
        *_ROW_KEYS,
        *(
            "acct_year",
            "forecast_year",
            "consumption",
            "missing_features",
            "predicted_growth",
        ),
        predicted_consumption="consumption * (1 + predicted_growth)",
    )
    return writer.tables(forecasts=forecasts, quarantine=parsed.rejected)["forecasts"]
