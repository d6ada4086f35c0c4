"""Simple linear regression per group, using streaming-compatible aggregates."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from fitloom.functions.numbers import finite
from fitloom.functions.sql import quote, window_spec
from fitloom.operators.columns import aggregate, with_columns, drop_incomplete, project
from fitloom.operators.metrics import add_generalization_gap, variance
from fitloom.operators.splits import IS_TEST, IS_TRAIN

_MOMENT_COLUMNS = "n, mean_x, mean_y, var_x, var_y, cov"


def line_moments(df: DataFrame, x: str, y: str, keys: Sequence[str] = ()) -> DataFrame:
    """Compute ``n``, means, variances and covariance per group, over rows where ``x`` and ``y`` are finite."""
    points_df = drop_incomplete(
        project(df, *keys, _x=finite(quote(x)), _y=finite(quote(y))), ["_x", "_y"]
    )
    return aggregate(
        points_df,
        keys,
        n="count(*)",
        mean_x="least(greatest(avg(_x), min(_x)), max(_x))",
        mean_y="least(greatest(avg(_y), min(_y)), max(_y))",
        var_x=variance("_x"),
        var_y=variance("_y"),
        cov="if(min(_x) = max(_x) OR min(_y) = max(_y), 0D, covar_pop(_x, _y))",
    )


def running_moments(
    moments_df: DataFrame, period: str, keys: Sequence[str] = ()
) -> DataFrame:
    """Pool ``line_moments`` over an expanding window of calendar periods."""
    window = f"OVER ({window_spec(keys, [period])} ROWS UNBOUNDED PRECEDING)"
    shifted_df = with_columns(
        moments_df, _x0=f"first(mean_x) {window}", _y0=f"first(mean_y) {window}"
    )
    shifted_df = with_columns(shifted_df, _dx="mean_x - _x0", _dy="mean_y - _y0")

    def mean_sql(expr: str) -> str:
        return f"(sum(n * ({expr})) {window} / sum(n) {window})"

    def covariance_sql(period_cov: str, a: str, b: str) -> str:
        return (
            f"{mean_sql(f'{period_cov} + {a} * {b}')} - {mean_sql(a)} * {mean_sql(b)}"
        )

    return project(
        shifted_df,
        *keys,
        period,
        n=f"sum(n) {window}",
        mean_x=f"_x0 + {mean_sql('_dx')}",
        mean_y=f"_y0 + {mean_sql('_dy')}",
        var_x=covariance_sql("var_x", "_dx", "_dx"),
        var_y=covariance_sql("var_y", "_dy", "_dy"),
        cov=covariance_sql("cov", "_dx", "_dy"),
    )


def fit_lines_from_moments(
    moments_df: DataFrame, keys: Sequence[str] = ()
) -> DataFrame:
    """Return ``n``, ``slope``, ``intercept`` and ``r2`` per group.

    All but ``n`` are null if x is constant, and ``r2`` is null if y is constant.
    """
    return project(
        moments_df,
        *keys,
        "n",
        slope="try_divide(cov, var_x)",
        intercept="mean_y - try_divide(cov, var_x) * mean_x",
        r2="try_divide(cov, var_x) * try_divide(cov, var_y)",
    )


def fit_lines(df: DataFrame, x: str, y: str, keys: Sequence[str] = ()) -> DataFrame:
    """Fit the least-squares line of ``y`` on ``x`` for each group."""
    return fit_lines_from_moments(line_moments(df, x, y, keys), keys)


def evaluate_line_fits(
    df: DataFrame, x: str, y: str, keys: Sequence[str] = ()
) -> DataFrame:
    """Fit a line on each group's training rows and return its train and test R-squared.

    Errors are computed from the moments, which avoids joining the fits back to the rows. Groups
    where either R-squared is undefined are dropped.
    """
    split_moments_df = aggregate(
        line_moments(df, x, y, [*keys, "role"]),
        keys,
        train=f"max(struct({_MOMENT_COLUMNS})) FILTER (WHERE {IS_TRAIN})",
        test=f"max(struct({_MOMENT_COLUMNS})) FILTER (WHERE {IS_TEST})",
    ).filter("train.var_x > 0 AND train.var_y > 0 AND test.var_y > 0")
    bias = "test.mean_y - train.mean_y - slope * (test.mean_x - train.mean_x)"
    scores_df = project(
        with_columns(split_moments_df, slope="train.cov / train.var_x"),
        *keys,
        train_rows="train.n",
        test_rows="test.n",
        r2_train="slope * train.cov / train.var_y",
        r2_test=f"(slope * (2 * test.cov - slope * test.var_x) - pow({bias}, 2)) / test.var_y",
    )
    return add_generalization_gap(scores_df)
