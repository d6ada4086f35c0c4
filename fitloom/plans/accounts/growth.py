"""Forecast next year's GDP log growth with lasso and random forest models.

With ``strict`` enabled, jobs fail on the first invalid numeric cell instead of quarantining it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from fitloom.functions.sql import literal
from fitloom.models.lasso import (
    TuningResult,
    search_table,
    series_terms,
    tune_lasso,
    tune_lasso_per_series,
)
from fitloom.models.linear import LinearModel, load_model, model_table, predict
from fitloom.models.trees.forest import (
    Forest,
    fit_forest,
    fit_forest_per_series,
    series_importances,
)
from fitloom.models.trees.nodes import TreeSettings
from fitloom.operators.columns import (
    aggregate,
    with_columns,
    fill_missing,
    project,
    stack,
)
from fitloom.operators.metrics import (
    add_out_of_bag_r2,
    add_residuals,
    holdout_metrics,
    label_residuals,
    regression_metrics,
    round_metrics,
)
from fitloom.operators.moments import correlations
from fitloom.operators.ranking import rank_parameters
from fitloom.operators.splits import IS_TEST, IS_TRAIN
from fitloom.plans.accounts.features import (
    FOREST_FEATURES,
    GROWTH_INPUTS,
    LASSO_FEATURES,
    TARGET,
    build_growth_features,
    build_growth_training_table,
    prepare_growth_examples,
    split_by_year,
)
from fitloom.plans.accounts.releases import (
    ECONOMY_YEAR,
    ECONOMY_SERIES,
    find_bad_cells,
    current_accounts,
    read_current_accounts,
)
from fitloom.runtime import run_concurrently, materialize
from fitloom.sources.output import Output
from fitloom.sources.schemas import MEASURES, YEARLY_ACCOUNTS, BadCellError
from fitloom.sources.tables import read_checked

# Random forest hyperparameters, and the number of coefficients and importances to report.
GROWTH_FOREST_SETTINGS = TreeSettings(
    trees=300, max_depth=5, candidates=5, min_leaf=5, seed=42
)
TOP_COEFFICIENTS = 7
TOP_IMPORTANCES = 15


def _build_features(
    spark: SparkSession, folder: str, feature_cols: Sequence[str]
) -> DataFrame:
    return split_by_year(
        build_growth_training_table(
            read_current_accounts(spark, folder, GROWTH_INPUTS),
            ECONOMY_SERIES,
            feature_cols,
        )
    )


def _load_training_data(
    spark: SparkSession, folder: str, feature_cols: Sequence[str]
) -> DataFrame:
    return materialize(_build_features(spark, folder, feature_cols).filter(IS_TRAIN))


def _write_features(
    spark: SparkSession,
    folder: str,
    feature_cols: Sequence[str],
    writer: Output,
    strict: bool,
) -> DataFrame:
    """Validate the releases, write the ``features`` table and send bad cells to ``quarantine``."""
    releases = read_checked(
        spark, folder, YEARLY_ACCOUNTS, ["record_id", *ECONOMY_YEAR, *MEASURES]
    )
    if strict and (
        bad_cell := find_bad_cells(releases)
        .orderBy("record_id", "acct_year", "measure")
        .first()
    ):
        raise BadCellError(
            f"record {bad_cell.record_id} of economy {bad_cell.economy_id}, {bad_cell.acct_year}",
            *bad_cell[-2:],
        )
    return writer.tables(
        features=lambda: build_growth_training_table(
            current_accounts(releases, GROWTH_INPUTS), ECONOMY_SERIES, feature_cols
        ),
        quarantine=lambda: find_bad_cells(releases),
    )["features"]


def _test_residuals(predictions: DataFrame) -> DataFrame:
    return label_residuals(
        project(predictions.filter(IS_TEST), *ECONOMY_YEAR, "residual")
    )


def growth_features_lasso(
    spark: SparkSession, folder: str, output: str | None = None, strict: bool = False
) -> DataFrame:
    """Write the 45 lasso ``features``, including levels, and send unparseable cells to ``quarantine``."""
    return _write_features(spark, folder, LASSO_FEATURES, Output(spark, output), strict)


def growth_features_forest(
    spark: SparkSession, folder: str, output: str | None = None, strict: bool = False
) -> DataFrame:
    """Write the 32 forest ``features``, export them as ``features_csv`` and send unparseable cells to ``quarantine``."""
    writer = Output(spark, output)
    features_df = _write_features(spark, folder, FOREST_FEATURES, writer, strict)
    writer.csv("features_csv", features_df)
    return features_df


def growth_feature_correlations(spark: SparkSession, folder: str) -> DataFrame:
    """Compute correlations among the lasso features and the target on the training set."""
    train_df = _build_features(spark, folder, LASSO_FEATURES).filter(IS_TRAIN)
    return correlations(train_df, [*LASSO_FEATURES, TARGET], pairwise=False)


def _tune_alpha(dataset: DataFrame) -> TuningResult | None:
    return tune_lasso(dataset.filter(IS_TRAIN), LASSO_FEATURES, TARGET, "acct_year")


def fit_lasso(dataset: DataFrame) -> LinearModel | None:
    """Tune and fit a lasso on the training rows of a materialized table. Return None if they span too few years."""
    tuning = _tune_alpha(dataset)
    return tuning and tuning.model(LASSO_FEATURES)


def predict_lasso(dataset: DataFrame, model: LinearModel | None) -> DataFrame:
    """Add the ``alpha`` and ``predicted`` columns. Return an empty DataFrame if there is no model."""
    return with_columns(
        predict(dataset if model else dataset.limit(0), model),
        alpha=literal(model.alpha if model else 0.0),
    )


def _rank_coefficients(spark: SparkSession, model: LinearModel | None) -> DataFrame:
    coefficients = (
        {term.feature: term.coefficient for term in model.terms} if model else {}
    )
    ranked = rank_parameters(
        spark, coefficients, coefficients.values(), "feature", "coefficient"
    )
    alpha_expr = f"{literal(model.alpha if model else 0.0)} AS alpha"
    return ranked.selectExpr(
        "feature",
        alpha_expr,
        "coefficient",
        "position",
        f"position < {TOP_COEFFICIENTS} AS is_top",
    )


def growth_lasso(
    spark: SparkSession, folder: str, output: str | None = None, strict: bool = False
) -> DataFrame:
    """Run the lasso pipeline: build features, apply robust scaling, tune alpha on expanding-window folds and predict.

    Writes and returns ``predictions``. Also writes ``features``, ``quarantine``, ``model``,
    ``top_coefficients``, ``scores`` and the labelled ``test_residuals``.
    """
    writer = Output(spark, output)
    dataset = split_by_year(
        _write_features(spark, folder, LASSO_FEATURES, writer, strict)
    )
    model = fit_lasso(dataset)
    scored = project(
        predict_lasso(dataset, model),
        *ECONOMY_YEAR,
        "role",
        "alpha",
        actual=TARGET,
        predicted="predicted",
    )
    predictions = writer.table("predictions", add_residuals(scored))
    writer.tables(
        model=lambda: model_table(spark, model),
        top_coefficients=lambda: _rank_coefficients(spark, model).filter("is_top"),
        scores=lambda: round_metrics(
            predictions, ["r2_train", "r2_test", "gap", "rmse", "mae"], 4
        ),
        test_residuals=lambda: _test_residuals(predictions),
    )
    return predictions


def lasso_penalty_search(spark: SparkSession, folder: str) -> DataFrame:
    """Report the cross-validation error for 80 alpha values over five expanding-window folds."""
    return search_table(
        spark, _tune_alpha(_load_training_data(spark, folder, LASSO_FEATURES))
    )


def lasso_coefficients(spark: SparkSession, folder: str) -> DataFrame:
    """Rank the tuned lasso's coefficients in scaled units and flag the top seven."""
    return _rank_coefficients(
        spark, fit_lasso(_load_training_data(spark, folder, LASSO_FEATURES))
    )


def next_year_growth_forecast(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Save the lasso as ``model``, reload it and forecast from each economy's latest, unlabelled year."""
    features_df = build_growth_features(
        read_current_accounts(spark, folder, GROWTH_INPUTS), ECONOMY_SERIES
    )
    features_df = materialize(
        project(features_df, *ECONOMY_YEAR, *LASSO_FEATURES, TARGET, "is_latest")
    )
    fitted_model = fit_lasso(
        split_by_year(
            prepare_growth_examples(features_df, ECONOMY_SERIES, LASSO_FEATURES)
        )
    )
    model = load_model(
        Output(spark, output).table("model", model_table(spark, fitted_model))
    )
    latest = fill_missing(
        with_columns(features_df.filter("is_latest"), reported_gdp="gdp"),
        LASSO_FEATURES,
    )
    return project(
        predict_lasso(latest, model),
        *ECONOMY_YEAR,
        forecast_year="try_add(acct_year, 1)",
        gdp="reported_gdp",
        alpha="alpha",
        predicted_growth="predicted",
        predicted_gdp="if(reported_gdp > 0, reported_gdp * exp(predicted), NULL)",
    )


def lasso_by_economy(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Tune a separate lasso for each economy and write the per-economy ``models`` and ``scores``."""
    models = tune_lasso_per_series(
        _build_features(spark, folder, LASSO_FEATURES),
        ECONOMY_SERIES,
        LASSO_FEATURES,
        TARGET,
    )
    predictions = project(
        models.predictions("alpha"),
        *ECONOMY_YEAR,
        "role",
        "alpha",
        "actual",
        "predicted",
    )
    Output(spark, output).tables(
        models=lambda: series_terms(models, LASSO_FEATURES),
        scores=lambda: holdout_metrics(predictions, ECONOMY_SERIES.keys),
    )
    return predictions


def _fit_forest(dataset: DataFrame) -> Forest:
    return fit_forest(
        dataset.filter(IS_TRAIN),
        FOREST_FEATURES,
        TARGET,
        ECONOMY_YEAR,
        GROWTH_FOREST_SETTINGS,
    )


def _rank_importances(spark: SparkSession, forest: Forest) -> DataFrame:
    return with_columns(
        forest.importances(spark), is_top=f"position < {TOP_IMPORTANCES}"
    )


def growth_forest(
    spark: SparkSession, folder: str, output: str | None = None, strict: bool = False
) -> DataFrame:
    """Run the random forest pipeline: build and export features, train and predict.

    Writes and returns ``predictions``. Also writes ``features``, ``features_csv``, ``quarantine``,
    ``top_importances``, ``scores`` and the labelled ``test_residuals``.
    """
    writer = Output(spark, output)
    features_df = _write_features(spark, folder, FOREST_FEATURES, writer, strict)
    dataset = with_columns(split_by_year(features_df), actual=TARGET)
    forest, _ = run_concurrently(
        spark,
        lambda: _fit_forest(dataset),
        lambda: writer.csv("features_csv", features_df),
    )
    scored = project(
        forest.predict(dataset, IS_TRAIN),
        *ECONOMY_YEAR,
        "role",
        "actual",
        "predicted",
        "oob_predicted",
    )
    predictions = writer.table("predictions", add_residuals(scored))

    def compute_scores() -> DataFrame:
        test_metrics = round_metrics(
            predictions, ["rmse", "mae", "r2_test", "explained_variance"], 4
        )
        return add_out_of_bag_r2(test_metrics, predictions.filter(IS_TRAIN), 3)

    writer.tables(
        top_importances=lambda: _rank_importances(spark, forest).filter("is_top"),
        scores=compute_scores,
        test_residuals=lambda: _test_residuals(predictions),
    )
    return predictions.drop("oob_predicted")


def forest_importances(spark: SparkSession, folder: str) -> DataFrame:
    """Rank the random forest's features by importance and flag the top 15."""
    return _rank_importances(
        spark, _fit_forest(_load_training_data(spark, folder, FOREST_FEATURES))
    )


def forest_out_of_bag(spark: SparkSession, folder: str) -> DataFrame:
    """Run out-of-bag evaluation, predicting each training row with the trees whose bootstrap samples exclude it."""
    train_df = _load_training_data(spark, folder, FOREST_FEATURES)
    return _fit_forest(train_df).out_of_bag(train_df)


def forest_by_economy(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Fit one random forest per economy and forecast its test years. Writes ``scores`` and ``top_importances``."""
    dataset = _build_features(spark, folder, FOREST_FEATURES)
    models = fit_forest_per_series(
        dataset, ECONOMY_SERIES, FOREST_FEATURES, TARGET, GROWTH_FOREST_SETTINGS
    )
    predictions = models.predictions("train_rows", "oob_r2")
    Output(spark, output).tables(
        scores=lambda: holdout_metrics(predictions, [*ECONOMY_SERIES.keys, "oob_r2"]),
        top_importances=lambda: series_importances(
            models, FOREST_FEATURES, TOP_IMPORTANCES
        ),
    )
    return add_residuals(
        project(
            predictions.filter(IS_TEST),
            *ECONOMY_YEAR,
            "train_rows",
            "actual",
            "predicted",
        )
    )


def growth_model_comparison(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Evaluate the lasso, the random forest and a training-mean baseline on the same train and test rows.

    Writes ``predictions`` in wide format, with one column per model.
    """
    dataset = materialize(_build_features(spark, folder, LASSO_FEATURES))
    lasso, forest, (train_mean,) = run_concurrently(
        spark,
        lambda: fit_lasso(dataset),
        lambda: _fit_forest(dataset),
        aggregate(dataset.filter(IS_TRAIN), mean=f"avg({TARGET})").first,
    )
    prediction_exprs = {
        "lasso": "lasso",
        "forest": "predicted",
        "mean": f"double({literal(train_mean)})",
    }
    scored = forest.predict(
        predict(dataset, lasso).withColumnRenamed("predicted", "lasso")
    )
    wide_df = Output(spark, output).table(
        "predictions",
        project(scored, *ECONOMY_YEAR, "role", actual=TARGET, **prediction_exprs),
    )
    scores = regression_metrics(
        stack(
            wide_df, ["role", "actual"], list(prediction_exprs), "model", "predicted"
        ),
        ["model", "role"],
    )
    variance_metrics = {
        name: f"if(actual_std > 0, {name}, NULL)"
        for name in ("r2", "explained_variance")
    }
    return project(
        scores, "model", "role", "n", "actual_std", "rmse", "mae", **variance_metrics
    )
