"""Growth rates, lags, labels and rolling statistics for multiple time series."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fitloom.functions.numbers import natural_log
from fitloom.operators.columns import drop_incomplete, nullify_non_finite, project
from fitloom.operators.series import (
    SeriesSpec,
    add_features,
    diff,
    growth_trend_steps,
    lag,
    lead,
    next_log_growth,
    pct_change,
    find_duplicate_timestamps,
    rolling_mean,
    rolling_std,
    slice_rows,
    trend_deviation,
)
from fitloom.operators.splits import cutoff_split
from fitloom.sources.schemas import INDICATOR_POINTS
from fitloom.sources.tables import read_table

READING_SERIES = SeriesSpec(keys=("series_id",), order=("observed_at", "point_id"))
LAST_TRAINING_YEAR = 2014

_READING_COLUMNS = ("point_id", "series_id", "observed_at")


def load_readings(spark: SparkSession, folder: str) -> DataFrame:
    """Load all readings, replacing non-finite amounts with null."""
    return nullify_non_finite(read_table(spark, folder, INDICATOR_POINTS))


def split_readings(readings: DataFrame) -> DataFrame:
    """Assign each reading a train or test ``role`` based on its own observation year."""
    return cutoff_split(readings, "year(observed_at)", LAST_TRAINING_YEAR)


def series_repeated_times(spark: SparkSession, folder: str) -> DataFrame:
    """Find duplicate timestamps in each series, where a one-row lag spans zero elapsed time."""
    return find_duplicate_timestamps(
        load_readings(spark, folder), SeriesSpec(READING_SERIES.keys, ["observed_at"])
    )


def series_after_warm_up(spark: SparkSession, folder: str) -> DataFrame:
    """Keep readings with the three preceding rows and one following row needed for all features and a label."""
    trimmed = slice_rows(load_readings(spark, folder), READING_SERIES, start=3, stop=-1)
    return project(trimmed, *_READING_COLUMNS, "amount", "position")


def series_growth_rates(spark: SparkSession, folder: str) -> DataFrame:
    """Compute growth since the previous reading, with and without forward-filling missing values."""
    growth_features = {
        "growth": pct_change("amount"),
        "growth_filled": pct_change("amount_filled"),
    }
    return project(
        add_features(
            load_readings(spark, folder),
            READING_SERIES,
            growth_features,
            fill=["amount"],
        ),
        *_READING_COLUMNS,
        *growth_features,
    )


def series_lags_and_lead(spark: SparkSession, folder: str) -> DataFrame:
    """Return each reading with two lags, its first difference, and the next value as a label."""
    shift_features = {
        "lag1": lag("amount"),
        "lag2": lag("amount", 2),
        "delta": diff("amount"),
        "next_amount": lead("amount"),
    }
    return project(
        add_features(load_readings(spark, folder), READING_SERIES, shift_features),
        *_READING_COLUMNS,
        "amount",
        *shift_features,
    )


def series_log_growth_target(spark: SparkSession, folder: str) -> DataFrame:
    """Label readings with the next period's log growth and split them into training and test sets by year."""
    target_exprs = {
        "log_amount": natural_log("amount"),
        "prediction_target": next_log_growth("amount"),
    }
    labelled = drop_incomplete(
        add_features(load_readings(spark, folder), READING_SERIES, target_exprs),
        ["prediction_target"],
    )
    return split_readings(project(labelled, *_READING_COLUMNS, *target_exprs))


def series_rolling_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the trailing three-row mean and standard deviation, and each reading's deviation from that mean."""
    rolling_features = {
        "rmean3": rolling_mean("amount"),
        "rstd3": rolling_std("amount"),
    }
    deviation_features = {"trend_dev": trend_deviation("amount", "rmean3")}
    features = add_features(
        load_readings(spark, folder),
        READING_SERIES,
        rolling_features,
        deviation_features,
    )
    return project(features, *_READING_COLUMNS, *rolling_features, *deviation_features)


def series_prior_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Compare each reading's growth with the mean and standard deviation of the previous three growth rates."""
    steps = growth_trend_steps("amount_filled")
    features = add_features(
        load_readings(spark, folder), READING_SERIES, *steps, fill=["amount"]
    )
    return project(
        features, *_READING_COLUMNS, "growth", "prior_mean", "prior_std", "trend_dev"
    )
