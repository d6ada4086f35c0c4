"""Column profiling: summary statistics, null and distinct counts, and binned scatter plot data."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import broadcast

from fitloom.functions.numbers import finite
from fitloom.functions.sql import literal, quote, window_spec
from fitloom.operators.columns import (
    aggregate,
    with_columns,
    drop_incomplete,
    project,
    stack,
)
from fitloom.operators.quantiles import QUARTILES, approx_quantiles, quantiles
from fitloom.runtime import CHUNK_ROWS, materialize, create_parameter_table


def _unpivot_finite_values(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Unpivot the columns into (``column_name``, ``value``) rows, keeping only finite values."""
    unpivoted_df = stack(df, (), columns, "column_name", "value").filter(
        "abs(double(value)) < double('inf')"
    )
    return with_columns(unpivoted_df, value="double(value)")


def _include_empty_columns(summary_df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Add a row with ``n`` set to 0 for each column without values."""
    names_df = create_parameter_table(
        summary_df.sparkSession, zip(columns), "column_name string"
    )
    return with_columns(
        names_df.join(broadcast(summary_df), "column_name", "left"), n="coalesce(n, 0)"
    )


def describe(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute ``n``, ``mean``, sample ``std``, min, max and exact quartiles for each column.

    The input is scanned once to count each distinct value, and all statistics are derived from those counts.
    """
    keys = ["column_name"]
    counts_df = materialize(
        aggregate(
            _unpivot_finite_values(df, columns), [*keys, "value"], times="count(*)"
        )
    )
    base_stats_df = aggregate(
        counts_df,
        keys,
        n="sum(times)",
        mean="least(greatest(sum(value * times) / sum(times), min(value)), max(value))",
        min_value="min(value)",
        max_value="max(value)",
    )
    stats_df = aggregate(
        counts_df.join(broadcast(base_stats_df), keys),
        base_stats_df.columns,
        std="sqrt(try_divide(sum(times * (value - mean) * (value - mean)), sum(times) - 1))",
    )
    fits_in_one_task = counts_df.count() <= CHUNK_ROWS.of(df.sparkSession)
    quartiles_df = quantiles(
        counts_df, "value", QUARTILES, keys, weight="times", short=fits_in_one_task
    )
    summary_df = _include_empty_columns(
        stats_df.join(broadcast(quartiles_df), keys), columns
    )
    return project(
        summary_df, *keys, "n", "mean", "std", "min_value", *QUARTILES, "max_value"
    )


def approx_describe(
    df: DataFrame, columns: Sequence[str], rank_error: float = 0.001
) -> DataFrame:
    """Compute each column's ``n``, exact min and max, and quartiles within ``rank_error`` in one pass."""
    exact_aggs = {"n": "count(*)", "min_value": "min(value)", "max_value": "max(value)"}
    summary_df = approx_quantiles(
        _unpivot_finite_values(df, columns),
        "value",
        QUARTILES,
        ["column_name"],
        rank_error,
        **exact_aggs,
    )
    return project(
        _include_empty_columns(summary_df, columns),
        "column_name",
        "n",
        "min_value",
        *QUARTILES,
        "max_value",
    )


def null_counts(df: DataFrame) -> DataFrame:
    """Return the ``null_rows`` and ``total_rows`` counts for each column."""
    counts_df = aggregate(
        df, _total="count(*)", **{name: f"count({quote(name)})" for name in df.columns}
    )
    non_null_counts_df = stack(
        counts_df, ["_total"], df.columns, "column_name", "_filled"
    )
    return project(
        non_null_counts_df,
        "column_name",
        null_rows="_total - _filled",
        total_rows="_total",
    )


def extent_sql(x: str, y: str) -> str:
    """Return SQL that aggregates the min and max of ``x`` and ``y`` over the finite points."""
    finite_filter = f"FILTER (WHERE {finite(quote(x))} IS NOT NULL AND {finite(quote(y))} IS NOT NULL)"
    x_range, y_range = (
        f"array(min({quote(axis)}) {finite_filter}, max({quote(axis)}) {finite_filter})"
        for axis in (x, y)
    )
    return f"struct({x_range} AS x, {y_range} AS y)"


def scatter_bins(
    df: DataFrame, x: str, y: str, bins: int, extent: Row | None = None
) -> DataFrame:
    """Count the finite points in each cell of a ``bins`` by ``bins`` grid over their bounding box.

    Each cell has indices ``x_bin`` and ``y_bin``, lower edges ``x_from`` and ``y_from``, and a count ``n``.
    Pass an ``extent`` precomputed with ``extent_sql`` to avoid an extra scan.
    """
    points_df = drop_incomplete(project(df, x=finite(quote(x)), y=finite(quote(y))))
    extent = extent or aggregate(df, extent=extent_sql(x, y)).first().extent
    bin_exprs, edge_exprs = {}, {}
    for axis in ("x", "y"):
        low, high = (f"double({literal(bound)})" for bound in extent[axis])
        bin_index = f"floor(try_divide({bins} * ({axis} - {low}), {high} - {low}))"
        bin_exprs[f"{axis}_bin"] = f"int(least(coalesce({bin_index}, 0), {bins - 1}))"
        edge_exprs[f"{axis}_from"] = f"{low} + {axis}_bin * ({high} - {low}) / {bins}"
    counts_df = aggregate(
        project(points_df, **bin_exprs), list(bin_exprs), n="count(*)"
    )
    return project(counts_df, *bin_exprs, **edge_exprs, n="n")


def approx_cumulative_distinct(
    df: DataFrame, period_col: str, /, **distinct_cols: str
) -> DataFrame:
    """Compute the cumulative row count ``rows_so_far`` and approximate cumulative distinct counts per calendar period.

    Only one HyperLogLog sketch per period is shuffled, rather than the raw values. The error is about 0.8%.
    """
    sketch_exprs = {
        name: f"hll_sketch_agg({quote(column)}, 14)"
        for name, column in distinct_cols.items()
    }
    cumulative_window = (
        f"OVER ({window_spec((), [period_col])} ROWS UNBOUNDED PRECEDING)"
    )
    return project(
        aggregate(df, [period_col], _rows="count(*)", **sketch_exprs),
        period_col,
        rows_so_far=f"sum(_rows) {cumulative_window}",
        **{
            name: f"hll_sketch_estimate(hll_union_agg({quote(name)}) {cumulative_window})"
            for name in distinct_cols
        },
    )
