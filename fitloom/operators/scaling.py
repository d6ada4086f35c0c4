"""Standard and robust scaling. Fitting returns a table of ``feature``, ``center`` and ``spread``.

Fitting and applying are separate steps, so test rows cannot leak into the parameters and a stored
table can be applied to new rows. A feature with zero spread is divided by 1, which preserves rare
flags that MLlib's scalers would zero out.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from fitloom.functions.sql import literal, quote
from fitloom.operators.arrays import vector_sql
from fitloom.operators.columns import aggregate, with_columns, project, stack
from fitloom.operators.quantiles import (
    QUARTILES,
    add_quantiles,
    column_quantiles,
    quantiles,
)
from fitloom.operators.series import SeriesSpec, add_positions
from fitloom.operators.splits import IS_TRAIN, expanding_folds, assign_folds_by_position
from fitloom.runtime import materialize, repartition_by_keys

_ROBUST_SCALE_EXPRESSIONS = {"center": "median", "spread": "if(q3 = q1, 1D, q3 - q1)"}


def fit_standard_scaler(
    train_df: DataFrame, features: Sequence[str], keys: Sequence[str] = ()
) -> DataFrame:
    """Compute each feature's mean and population standard deviation, grouped by ``keys``."""

    def mean_and_stddev_sql(column: str) -> str:
        # Treat a feature as constant if its standard deviation is within the rounding error of its mean.
        spread = f"if(stddev_pop({column}) <= 1e-14D * abs(avg({column})), 1D, stddev_pop({column}))"
        return f"struct(avg({column}) AS center, {spread} AS spread)"

    stats_exprs = {
        name: mean_and_stddev_sql(f"double({quote(name)})") for name in features
    }
    stacked_df = stack(
        aggregate(train_df, keys, **stats_exprs), keys, features, "feature", "_fitted"
    )
    return project(
        stacked_df, *keys, "feature", center="_fitted.center", spread="_fitted.spread"
    )


def fit_robust_scaler(
    train_df: DataFrame,
    features: Sequence[str],
    keys: Sequence[str] = (),
    *,
    short: bool = False,
) -> DataFrame:
    """Compute each feature's exact median and interquartile range, grouped by ``keys``.

    Groups with only null values are omitted. Set ``short`` only if every group fits in memory.
    """
    if keys or short:
        values = train_df.selectExpr(
            *map(quote, keys),
            f"posexplode({vector_sql(features)}) AS (_feature, value)",
        )
        quartiles = quantiles(
            values, "value", QUARTILES, [*keys, "_feature"], short=short
        )
    else:
        quartiles = column_quantiles(train_df, features, QUARTILES, "_feature")
    return project(
        quartiles,
        *keys,
        feature=f"{literal(features)}[_feature]",
        **_ROBUST_SCALE_EXPRESSIONS,
    )


def scale_sql(value: str, center: float | None, spread: float | None) -> str:
    """Return SQL that scales ``value`` using a fitted center and spread."""
    return f"((double({value}) - {literal(center)}) / {literal(spread)})"


def scale_columns(df: DataFrame, scaler_df: DataFrame) -> DataFrame:
    """Replace the columns listed in ``scaler_df`` with scaled values. It must be fitted without keys."""
    scaler_params = (
        project(scaler_df, "feature", "center", "spread")
        .limit(len(df.columns) + 1)
        .collect()
    )
    scaled_exprs = {
        name: scale_sql(quote(name), center, spread)
        for name, center, spread in scaler_params
    }
    if len(scaled_exprs) < len(scaler_params):
        raise ValueError(
            "The scaling was fitted per group; apply it with scale_values."
        )
    return with_columns(df, **scaled_exprs)


def scale_values(
    values: DataFrame, scaler_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Add ``center``, ``spread`` and ``scaled`` to long-format ``feature``/``value`` rows of small groups."""
    return with_columns(
        values.join(scaler_df, [*keys, "feature"], "left"),
        scaled="(value - center) / spread",
    )


def scale_by_quartiles(df: DataFrame, value: str) -> DataFrame:
    """Add ``center``, ``spread`` and ``scaled`` using the existing ``q1``, ``median`` and ``q3`` columns."""
    return with_columns(
        with_columns(df, **_ROBUST_SCALE_EXPRESSIONS),
        scaled=f"({quote(value)} - center) / spread",
    )


def scale_per_fold(
    df: DataFrame, series: SeriesSpec, value: str, folds: int = 5
) -> DataFrame:
    """Build ``expanding_folds`` and apply robust scaling fitted on the training rows of each series and fold.

    Quartiles of short series are computed with a window that reuses the shuffle for the folds. Those
    of long series (at most ``MAX_CHUNKS`` series) are computed with ``quantiles`` and broadcast-joined.
    """
    keys = [*series.keys, "fold"]
    boundaries = series.cuts(df)
    short_series_df = df.filter(f"NOT {boundaries.is_long}") if boundaries else df
    short_series_df = expanding_folds(
        repartition_by_keys(short_series_df, series.keys),
        replace(series, short=True),
        folds,
    )
    short_series_df = with_columns(
        short_series_df, _trained=f"if({IS_TRAIN}, {quote(value)}, NULL)"
    )
    result_df = add_quantiles(short_series_df, "_trained", QUARTILES, keys).drop(
        "_trained"
    )
    if boundaries:
        long_series_df = assign_folds_by_position(
            materialize(add_positions(df.filter(boundaries.is_long), series)), folds
        )
        quartiles = quantiles(long_series_df.filter(IS_TRAIN), value, QUARTILES, keys)
        result_df = result_df.unionByName(
            long_series_df.join(broadcast(quartiles), keys, "left")
        )
    return scale_by_quartiles(result_df, value).drop(*QUARTILES)
