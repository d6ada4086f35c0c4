"""Lags, growth rates and rolling statistics over any number of series of any length.

Offsets count rows, not time. Each feature declares its lookback and lookahead, which lets
``add_features`` distribute a very long series across many tasks.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame

from fitloom.functions.numbers import natural_log, ratio
from fitloom.functions.sql import quote, struct_of, window_spec
from fitloom.operators.columns import aggregate, with_columns, transform_columns
from fitloom.operators.pieces import (
    IS_OVERLAP,
    CHUNK_ID,
    TASK_ID,
    ChunkBoundaries,
    find_chunk_boundaries,
)
from fitloom.runtime import repartition_by_keys

_WINDOW_PLACEHOLDER = "<series window>"
_FEATURE_COUNT_THRESHOLD = 16


@dataclass(frozen=True)
class SeriesSpec:
    """The columns that identify a series (``keys``) and sort it (``order``, unique within a series).

    Set ``short`` to skip the scan for long series. This is safe only if every series fits in one
    task, for example when there is one row per calendar year.
    """

    keys: Sequence[str]
    order: Sequence[str]
    short: bool = False

    def cuts(
        self, df: DataFrame, before: int = 0, after: int = 0
    ) -> ChunkBoundaries | None:
        """Return the chunk boundaries for the long series in ``df``, or None if there are none."""
        return (
            None
            if self.short
            else find_chunk_boundaries(
                df, self.keys, self.order, before=before, after=after
            )
        )


@dataclass(frozen=True)
class WindowFeature:
    """A SQL expression that reads up to ``before`` preceding and ``after`` following rows of its series."""

    sql: str
    before: int = 0
    after: int = 0


def lag(column: str, periods: int = 1) -> WindowFeature:
    """Return the value ``periods`` rows earlier; negative periods look ahead."""
    return WindowFeature(
        f"lag({quote(column)}, {periods}) OVER ({_WINDOW_PLACEHOLDER})",
        max(periods, 0),
        max(-periods, 0),
    )


def lead(column: str, periods: int = 1) -> WindowFeature:
    """Return the value ``periods`` rows later, typically used as a forecast label."""
    return lag(column, -periods)


def lags(
    columns: Sequence[str], offsets: Sequence[int] = (1, 2)
) -> dict[str, WindowFeature]:
    """Build a ``<column>_lag<offset>`` feature for every column and offset."""
    return {
        f"{column}_lag{offset}": lag(column, offset)
        for column in columns
        for offset in offsets
    }


def lagged_flag(column: str) -> WindowFeature:
    """Return the previous row's flag, or 0 if it is null or there is no previous row."""
    lag_feature = lag(column)
    return replace(lag_feature, sql=f"coalesce({lag_feature.sql}, 0)")


def diff(column: str, periods: int = 1) -> WindowFeature:
    """Return the difference from the value ``periods`` rows earlier."""
    lag_feature = lag(column, periods)
    return replace(lag_feature, sql=f"{quote(column)} - {lag_feature.sql}")


def pct_change(column: str, periods: int = 1) -> WindowFeature:
    """Return the fractional change from the value ``periods`` rows earlier; null for a zero divisor."""
    lag_feature = lag(column, periods)
    return replace(lag_feature, sql=f"{ratio(quote(column), lag_feature.sql)} - 1")


def next_log_growth(column: str) -> WindowFeature:
    """Return ``ln(next value) - ln(current value)``; null unless both values are positive."""
    lead_feature = lead(column)
    return replace(
        lead_feature,
        sql=f"{natural_log(lead_feature.sql)} - {natural_log(quote(column))}",
    )


def _rolling(
    agg_function: str, column: str, window_size: int, min_periods: int, prior: bool
) -> WindowFeature:
    before, frame_end = (
        (window_size, "1 PRECEDING") if prior else (window_size - 1, "CURRENT ROW")
    )
    over_frame = f"({quote(column)}) OVER ({_WINDOW_PLACEHOLDER} ROWS BETWEEN {before} PRECEDING AND {frame_end})"
    return WindowFeature(
        f"if(count{over_frame} >= {min_periods}, {agg_function}{over_frame}, NULL)",
        before,
    )


def rolling_mean(
    column: str, window_size: int = 3, min_periods: int = 2, *, prior: bool = False
) -> WindowFeature:
    """Return the mean of ``window_size`` rows ending at the current row, or at the previous row if ``prior``.

    The result is null unless the window frame has at least ``min_periods`` non-null values.
    """
    return _rolling("avg", column, window_size, min_periods, prior)


def rolling_std(
    column: str, window_size: int = 3, min_periods: int = 2, *, prior: bool = False
) -> WindowFeature:
    """Return the sample standard deviation over the same window frame as ``rolling_mean``."""
    return _rolling("stddev_samp", column, window_size, min_periods, prior)


def trend_deviation(column: str, trend: str) -> WindowFeature:
    """Return the value minus its trend, such as a rolling mean from an earlier step."""
    return WindowFeature(f"{quote(column)} - {quote(trend)}")


def growth_trend_steps(column: str) -> list[dict[str, WindowFeature]]:
    """Build the steps for ``growth``, its ``prior_mean`` and ``prior_std``, and ``trend_dev`` from that mean."""
    return [
        {"growth": pct_change(column)},
        {
            "prior_mean": rolling_mean("growth", prior=True),
            "prior_std": rolling_std("growth", prior=True),
        },
        {"trend_dev": trend_deviation("growth", "prior_mean")},
    ]


def add_features(
    df: DataFrame,
    series: SeriesSpec,
    *steps: Mapping[str, WindowFeature | str],
    fill: Sequence[str] = (),
) -> DataFrame:
    """Add named features in one shuffle. Each step can use the columns of the steps before it.

    Strings are treated as row-level SQL expressions. Each ``fill`` column is first forward-filled
    into ``<column>_filled``, with no limit on the lookback.
    """
    feature_steps = [
        {
            name: WindowFeature(feature) if isinstance(feature, str) else feature
            for name, feature in step.items()
        }
        for step in steps
    ]
    before = sum(
        max((feature.before for feature in step.values()), default=0)
        for step in feature_steps
    )
    after = sum(
        max((feature.after for feature in step.values()), default=0)
        for step in feature_steps
    )
    boundaries = series.cuts(df, before, after)
    result_df, partition_keys = (
        boundaries.deal(boundaries.overlap(df)) if boundaries else (df, series.keys)
    )
    if not boundaries and sum(map(len, feature_steps)) >= _FEATURE_COUNT_THRESHOLD:
        result_df = repartition_by_keys(result_df, partition_keys)
    window = window_spec(partition_keys, series.order)

    if fill:
        over_preceding = f"OVER ({window} ROWS UNBOUNDED PRECEDING)"
        result_df = transform_columns(
            result_df,
            fill,
            lambda column: f"last({column}, true) {over_preceding}",
            "_filled",
        )
        if boundaries:
            result_df = _forward_fill_across_chunks(
                result_df, df, series, boundaries, fill
            )
    for step in feature_steps:
        result_df = with_columns(
            result_df,
            **{
                name: feature.sql.replace(_WINDOW_PLACEHOLDER, window)
                for name, feature in step.items()
            },
        )
    return (
        result_df.filter(f"NOT {IS_OVERLAP}").drop(CHUNK_ID, TASK_ID, IS_OVERLAP)
        if boundaries
        else result_df
    )


def _forward_fill_across_chunks(
    chunked_df: DataFrame,
    source_df: DataFrame,
    series: SeriesSpec,
    boundaries: ChunkBoundaries,
    fill: Sequence[str],
) -> DataFrame:
    """Fill each chunk's leading nulls with the last non-null value from the preceding chunks."""
    carry_columns = {f"_carried{i}": column for i, column in enumerate(fill)}
    chunk_last_values = aggregate(
        boundaries.label_last(source_df.filter(boundaries.is_long)),
        [*series.keys, CHUNK_ID],
        **{
            name: f"max_by({quote(column)}, {struct_of(series.order)}) FILTER (WHERE {quote(column)} IS NOT NULL)"
            for name, column in carry_columns.items()
        },
    )
    over_preceding = f"OVER ({window_spec(series.keys, [CHUNK_ID])} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    chunk_fill_values = transform_columns(
        chunk_last_values,
        carry_columns,
        lambda column: f"last({column}, true) {over_preceding}",
    )
    fill_exprs = {
        f"{column}_filled": f"coalesce({quote(f'{column}_filled')}, {name})"
        for name, column in carry_columns.items()
    }
    return with_columns(
        boundaries.attach(chunked_df, chunk_fill_values), **fill_exprs
    ).drop(*carry_columns)


def add_positions(df: DataFrame, series: SeriesSpec) -> DataFrame:
    """Add each row's zero-based ``position`` in its series, and the series length as ``series_rows``."""
    boundaries = series.cuts(df)
    partitioned_df, partition_keys = (
        boundaries.deal(boundaries.with_spans(df)) if boundaries else (df, series.keys)
    )
    position = f"row_number() OVER ({window_spec(partition_keys, series.order)}) - 1L"
    length = f"count(*) OVER ({window_spec(partition_keys)})"
    if not boundaries:
        return with_columns(partitioned_df, position=position, series_rows=length)
    indexed_df = with_columns(
        partitioned_df,
        position=f"coalesce(_offset, 0) + {position}",
        series_rows=f"coalesce(_length, {length})",
    )
    return indexed_df.drop(CHUNK_ID, TASK_ID, "_offset", "_size", "_length")


def slice_rows(
    df: DataFrame, series: SeriesSpec, start: int = 0, stop: int | None = None
) -> DataFrame:
    """Return rows ``[start:stop]`` of each series with their positions; negative indexes count from the end."""

    def bound_sql(index: int) -> str:
        return f"series_rows - {-index}" if index < 0 else str(index)

    sliced_df = add_positions(df, series).filter(f"position >= {bound_sql(start)}")
    return (
        sliced_df if stop is None else sliced_df.filter(f"position < {bound_sql(stop)}")
    )


def find_duplicate_timestamps(df: DataFrame, series: SeriesSpec) -> DataFrame:
    """Return duplicate ``order`` values per series, counted in ``n_rows``. These invalidate the time index."""
    return aggregate(df, [*series.keys, *series.order], n_rows="count(*)").filter(
        "n_rows > 1"
    )
