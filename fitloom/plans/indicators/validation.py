"""Per-series cross-validation folds, scaling and baseline metrics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fitloom.models.lines import evaluate_line_fits
from fitloom.operators.columns import project
from fitloom.operators.joins import join_lookup
from fitloom.operators.metrics import regression_metrics
from fitloom.operators.quantiles import QUARTILES, approx_quantiles
from fitloom.operators.scaling import scale_by_quartiles, scale_per_fold
from fitloom.operators.series import add_features, lag, lead
from fitloom.operators.splits import IS_TRAIN, expanding_folds
from fitloom.plans.indicators.features import (
    READING_SERIES,
    load_readings,
    split_readings,
)

_FOLD_COLUMNS = ("point_id", "series_id", "fold", "position", "role")


def series_expanding_folds(spark: SparkSession, folder: str) -> DataFrame:
    """Split each series into five expanding-window folds in which training rows always precede test rows."""
    return project(
        expanding_folds(load_readings(spark, folder), READING_SERIES), *_FOLD_COLUMNS
    )


def series_scale_per_fold(spark: SparkSession, folder: str) -> DataFrame:
    """Return the expanding-window folds with robust scaling fitted on the training rows of each series and fold."""
    scaled = scale_per_fold(load_readings(spark, folder), READING_SERIES, "amount")
    return project(scaled, *_FOLD_COLUMNS, "center", "spread", "scaled")


def approx_series_robust_scale(spark: SparkSession, folder: str) -> DataFrame:
    """Robust-scale each series using approximate quartiles of its training years, which avoids a sort."""
    readings = split_readings(load_readings(spark, folder))
    quartiles = approx_quantiles(
        readings.filter(IS_TRAIN), "amount", QUARTILES, READING_SERIES.keys
    )
    scaled = scale_by_quartiles(
        join_lookup(readings, quartiles, READING_SERIES.keys, "left"), "amount"
    )
    return project(
        scaled, "point_id", "series_id", "amount", "q1", "center", "q3", "scaled"
    )


def series_forecast_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Evaluate the naive (last value) forecast for each series as a baseline for other models."""
    forecasts = add_features(
        load_readings(spark, folder),
        READING_SERIES,
        {"actual": "amount", "predicted": lag("amount")},
    )
    metrics = regression_metrics(forecasts, READING_SERIES.keys)
    return project(
        metrics, "series_id", "n", "mse", "rmse", "mae", "r2", "explained_variance"
    )


def series_generalization_gap(spark: SparkSession, folder: str) -> DataFrame:
    """Regress the next value on the current value for each series, and compare training and test R-squared."""
    pairs = add_features(
        load_readings(spark, folder), READING_SERIES, {"next_amount": lead("amount")}
    )
    return evaluate_line_fits(
        split_readings(pairs), "amount", "next_amount", READING_SERIES.keys
    )
