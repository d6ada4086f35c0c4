"""Build feature tables for the GDP and consumption forecasts from typed yearly accounts."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame

from fitloom.functions.numbers import (
    below_flag,
    percent_to_fraction,
    ratio,
    round_half_even,
    surplus_rate,
)
from fitloom.operators.columns import (
    with_columns,
    drop_incomplete,
    fill_missing,
    project,
)
from fitloom.operators.series import (
    WindowFeature,
    SeriesSpec,
    add_features,
    lagged_flag,
    lags,
    lead,
    next_log_growth,
    pct_change,
    rolling_mean,
    rolling_std,
    trend_deviation,
)
from fitloom.operators.splits import cutoff_split
from fitloom.sources.schemas import LEVELS, SIDE_MEASURES

TARGET = "prediction_target"
LAST_TRAINING_YEAR = 2014

# Inputs for the growth rate, ratio, trend and lag features.
GROWTH_COLUMNS = ("income", "consumption", "wages", "compensation", "gdp", "disposable")
RATIO_FEATURES = {
    "wage_ratio": ratio("wages", "income"),
    "transfer_dependency": ratio("transfers", "income"),
    "consumption_share": ratio("consumption", "gdp"),
    "tax_ratio": ratio("taxes", "income"),
}
TREND_COLUMNS = ("wages_yoy", "consumption_yoy", "gdp_yoy")
LAG_COLUMNS = (
    "wages_yoy",
    "disposable_yoy",
    "consumption_yoy",
    "savings_rate",
    "transfer_dependency",
)
LASSO_LAG_COLUMNS = (*LAG_COLUMNS, "compensation_yoy", "income_yoy")

_GROWTH_FEATURES = {
    f"{level}_yoy": pct_change(f"{level}_filled") for level in GROWTH_COLUMNS
}
_DEVIATION_FEATURES = {
    f"{rate}_trend_dev": trend_deviation(rate, f"{rate}_rmean3")
    for rate in TREND_COLUMNS
}
_RATE_FEATURES = (*_GROWTH_FEATURES, "savings_rate", *RATIO_FEATURES)
_TREND_FEATURES = tuple(
    f"{rate}_{statistic}"
    for rate in TREND_COLUMNS
    for statistic in ("rmean3", "rstd3", "trend_dev")
)
_FLAG_FEATURES = ("is_recession", "is_recession_lag1")

GROWTH_INPUTS = (*LEVELS, "saving_pct")
FOREST_FEATURES = (
    *_RATE_FEATURES,
    *_TREND_FEATURES,
    *lags(LAG_COLUMNS),
    *_FLAG_FEATURES,
)
LASSO_FEATURES = (
    *LEVELS,
    *_RATE_FEATURES,
    *_TREND_FEATURES,
    *lags(LASSO_LAG_COLUMNS),
    *_FLAG_FEATURES,
)
CONSUMPTION_FEATURES = (
    "acct_year",
    *_RATE_FEATURES,
    *lags(LAG_COLUMNS),
    *_TREND_FEATURES,
    "is_recession",
)


def _rolling_features(prior: bool) -> dict[str, WindowFeature]:
    means = {
        f"{rate}_rmean3": rolling_mean(rate, prior=prior) for rate in TREND_COLUMNS
    }
    return means | {
        f"{rate}_rstd3": rolling_std(rate, prior=prior) for rate in TREND_COLUMNS
    }


def split_by_year(df: DataFrame) -> DataFrame:
    """Add the train/test ``role``. The last training year keeps its label, which looks ahead into the next year."""
    return cutoff_split(df, "acct_year", LAST_TRAINING_YEAR)


def build_growth_features(accounts: DataFrame, series: SeriesSpec) -> DataFrame:
    """Add the GDP features, next year's log growth and ``is_latest`` to every year, leaving nulls in place.

    Rolling windows exclude the current year, and no feature depends on a later year.
    """
    return add_features(
        accounts,
        series,
        {
            **_GROWTH_FEATURES,
            "savings_rate": percent_to_fraction("saving_pct"),
            **RATIO_FEATURES,
        },
        {"is_recession": below_flag("gdp_yoy")},
        {
            **_rolling_features(prior=True),
            **lags(LASSO_LAG_COLUMNS),
            "is_recession_lag1": lagged_flag("is_recession"),
            "next_year": lead("acct_year"),
            TARGET: next_log_growth("gdp"),
        },
        {**_DEVIATION_FEATURES, "is_latest": "next_year IS NULL"},
        fill=GROWTH_COLUMNS,
    )


def prepare_growth_examples(
    features_df: DataFrame, series: SeriesSpec, feature_cols: Sequence[str]
) -> DataFrame:
    """Drop rows without a target and fill missing features, such as those at the start of a series, with 0."""
    labelled = drop_incomplete(
        project(features_df, *series.keys, *series.order, *feature_cols, TARGET),
        [TARGET],
    )
    return fill_missing(labelled, feature_cols)


def build_growth_training_table(
    accounts: DataFrame, series: SeriesSpec, feature_cols: Sequence[str]
) -> DataFrame:
    """Build the training table for a GDP forecast, using ``LASSO_FEATURES`` or ``FOREST_FEATURES``."""
    return prepare_growth_examples(
        build_growth_features(accounts, series), series, feature_cols
    )


def build_consumption_features(accounts: DataFrame, series: SeriesSpec) -> DataFrame:
    """Add the consumption features, next year's growth, ``is_latest`` and ``has_sides``, leaving nulls in place.

    Rates are rounded to three decimals before computing lags and trends. Rolling windows include the current year.
    """

    def round_features(features: dict[str, WindowFeature]) -> dict[str, WindowFeature]:
        return {
            name: replace(feature, sql=round_half_even(feature.sql, 3))
            for name, feature in features.items()
        }

    ratios = {"savings_rate": surplus_rate("wages", "consumption"), **RATIO_FEATURES}
    return add_features(
        with_columns(
            accounts,
            has_sides=" AND ".join(
                f"{measure} IS NOT NULL" for measure in SIDE_MEASURES
            ),
        ),
        series,
        round_features(
            _GROWTH_FEATURES
            | {name: WindowFeature(sql) for name, sql in ratios.items()}
        ),
        {
            **lags(LAG_COLUMNS),
            **round_features(_rolling_features(prior=False)),
            TARGET: lead("consumption_yoy"),
            "later": lead("acct_year"),
        },
        {
            **_DEVIATION_FEATURES,
            "is_recession": below_flag("gdp_yoy"),
            "is_latest": "later IS NULL",
        },
        fill=GROWTH_COLUMNS,
    )


def drop_incomplete_years(features_df: DataFrame, series: SeriesSpec) -> DataFrame:
    """Drop years that are missing the target, a feature or any of ``SIDE_MEASURES``, instead of imputing values."""
    columns = dict.fromkeys(
        [*series.keys, *series.order, *CONSUMPTION_FEATURES, TARGET]
    )
    return drop_incomplete(project(features_df.filter("has_sides"), *columns))


def build_consumption_training_table(
    accounts: DataFrame, series: SeriesSpec
) -> DataFrame:
    """Build the training table for the consumption forecast, labelled with next year's consumption growth."""
    return drop_incomplete_years(build_consumption_features(accounts, series), series)
