"""Exact, linearly interpolated quantiles of groups of any size, and a faster approximation.

Quantile p of n values lies at sorted position p(n - 1), so the median of 1, 2, 4, 10 is 3. Spark's
``percentile`` follows the same rule but holds a group's values in memory, so it is used only on
groups that are known to be small.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from fitloom.functions.sql import literal, quote, struct_of, window_spec
from fitloom.operators.columns import aggregate, with_columns, project
from fitloom.operators.joins import join_lookup
from fitloom.runtime import CHUNK_ROWS, materialize

QUARTILES = {"q1": 0.25, "median": 0.5, "q3": 0.75}

# Bucket ids increase with the value. Initial buckets are 0.2% wide at any magnitude, so they need no
# statistics on the data; an oversized bucket is split into equal-width buckets between its min and max.
_INITIAL_BUCKET = "coalesce(signum(_value) * rint(500 * (ln(abs(_value)) + 750)), 0D)"
_REFINED_BUCKET = (
    "if(_low < _high, rint(try_divide(_value - _low, _high - _low) * 4096), 0D)"
)
# Keeps a double's sign, exponent and ten leading mantissa bits, giving buckets at most 0.1% wide.
_LEADING_BITS_MASK = -1 << 42
_VALUES_AT_ONCE = 1 << 22


def quantiles(
    df: DataFrame,
    value: str,
    probabilities: Mapping[str, float],
    keys: Sequence[str] = (),
    *,
    weight: str | None = None,
    short: bool = False,
    few: bool = False,
) -> DataFrame:
    """Compute exact quantiles: one row per group with non-null values, one column per named probability.

    ``weight`` names a column of frequency weights. Set ``short`` only if every group fits in memory.
    Otherwise the values are counted in narrow buckets, and only the buckets that contain a quantile
    position are shuffled and sorted, which usually takes two scans. Set ``few`` to broadcast those
    buckets; this is safe only if the number of groups does not grow with the data.
    """
    values = project(
        df,
        *keys,
        _value=f"double({quote(value)})",
        _count=quote(weight) if weight else "1L",
    )
    values = values.filter("_value IS NOT NULL")
    if short:
        result = f"percentile(_value, {literal(probabilities.values())}, _count)"
        return _unpack_quantiles(
            aggregate(values, keys, _quantiles=result), keys, probabilities
        )

    # Pack the keys into a struct to make the joins null-safe.
    values = project(
        values, "_value", "_count", _group=struct_of(keys) if keys else "0"
    )
    result = _quantiles_from_segments(
        with_columns(values, _outer="0L", _outer_length="bigint(NULL)"),
        probabilities,
        few,
    )
    return result.selectExpr(
        *(f"_group.c{i} AS {quote(key)}" for i, key in enumerate(keys)),
        *map(quote, probabilities),
    )


def column_quantiles(
    df: DataFrame,
    columns: Sequence[str],
    probabilities: Mapping[str, float],
    index_column: str,
) -> DataFrame:
    """Compute ungrouped ``quantiles`` per column, with the column's zero-based index in ``index_column``.

    ``df`` should be a stored table, as it is scanned twice. The first scan builds per-column histograms
    without unpivoting. The second emits only the values in buckets that contain a quantile position.
    """
    numeric_df = project(
        df, **{f"c{i}": f"double({quote(column)})" for i, column in enumerate(columns)}
    )

    def count_by_bucket(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            _value_counts_batch(column_index, _truncate_mantissa(values))
            for column_index, values in _iter_column_values(batches)
        )

    counts_schema = "_group int, _value double, _count long"
    buckets = aggregate(
        numeric_df.mapInArrow(count_by_bucket, counts_schema),
        ["_group", "_value"],
        _size="sum(_count)",
    )
    buckets = with_columns(
        buckets,
        _offset=f"sum(_size) OVER ({window_spec(['_group'], ['_value'])} ROWS UNBOUNDED PRECEDING) - _size",
        _length=f"sum(_size) OVER ({window_spec(['_group'])})",
    )
    target_buckets = (
        buckets.filter(_contains_quantile_sql(probabilities.values()))
        .select("_group", "_value", "_offset", "_length")
        .collect()
    )

    def select_candidates(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for column_index, values in _iter_column_values(batches):
            bucket_keys = _truncate_mantissa(values)
            for _, bucket, offset, length in (
                row for row in target_buckets if row[0] == column_index
            ):
                in_bucket = (
                    np.isnan(bucket_keys)
                    if math.isnan(bucket)
                    else bucket_keys == bucket
                )
                yield _value_counts_batch(
                    column_index, values[in_bucket], _outer=offset, _outer_length=length
                )

    candidates = materialize(
        numeric_df.mapInArrow(
            select_candidates, f"{counts_schema}, _outer long, _outer_length long"
        )
    )
    return _quantiles_from_segments(
        candidates, probabilities, few=True
    ).withColumnRenamed("_group", index_column)


def _iter_column_values(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each column's index and non-null values, buffering a bounded number of rows at a time."""
    batches = iter(batches)
    for first_batch in batches:
        buffer = [first_batch]
        row_count = len(first_batch)
        while (
            row_count * first_batch.num_columns < _VALUES_AT_ONCE
            and (batch := next(batches, None)) is not None
        ):
            buffer.append(batch)
            row_count += len(batch)
        for column_index, column in enumerate(pa.Table.from_batches(buffer).columns):
            yield column_index, column.drop_null().to_numpy()


def _truncate_mantissa(values: np.ndarray) -> np.ndarray:
    return np.where(
        np.isnan(values),
        np.nan,
        (values.view(np.int64) & _LEADING_BITS_MASK).view(float),
    )


def _value_counts_batch(
    column_index: int, values: np.ndarray, **constants: int
) -> pa.RecordBatch:
    distinct, counts = np.unique(values, return_counts=True)
    columns = {
        "_group": np.full(len(counts), column_index, np.int32),
        "_value": distinct,
        "_count": counts,
    }
    return pa.record_batch(
        columns
        | {name: np.full(len(counts), value) for name, value in constants.items()}
    )


def _quantiles_from_segments(
    values: DataFrame, probabilities: Mapping[str, float], few: bool
) -> DataFrame:
    """Compute quantiles from the segments of each ``_group`` that contain them.

    ``_outer`` is a segment's offset in its sorted group. ``_outer_length`` is the size of the group,
    or null if the segment is the whole group.
    """
    candidates = _select_quantile_buckets(values, probabilities.values(), few)
    value_counts = aggregate(
        candidates, ["_group", "_offset", "_length", "_value"], _count="sum(_count)"
    )
    over_bucket = f"OVER ({window_spec(['_group', '_offset'], ['_value'])} ROWS UNBOUNDED PRECEDING)"
    ranked_df = with_columns(
        value_counts, _up_to=f"_offset + sum(_count) {over_bucket}"
    )
    return aggregate(
        ranked_df,
        ["_group"],
        **{name: _interpolate_quantile_sql(p) for name, p in probabilities.items()},
    )


def _select_quantile_buckets(
    values: DataFrame, probabilities: Iterable[float], few: bool
) -> DataFrame:
    """Return the values in the buckets that contain the quantiles.

    Buckets are refined until each fits in one task or has a single distinct value. ``_offset`` is a
    bucket's offset in its sorted group, and ``_length`` is the size of the group.
    """
    join_keys = ["_group", "_outer", "_band"]
    values = with_columns(values, _band=_INITIAL_BUCKET)
    while True:
        buckets = aggregate(
            values,
            join_keys,
            _size="sum(_count)",
            _low="min(_value)",
            _high="max(_value)",
            _length="max(_outer_length)",
        )
        buckets = with_columns(
            buckets,
            _offset=f"_outer + sum(_size) OVER ({window_spec(join_keys[:2], join_keys[2:])} ROWS UNBOUNDED PRECEDING) - _size",
            _length=f"coalesce(_length, sum(_size) OVER ({window_spec(join_keys[:2])}))",
        )
        target_buckets = materialize(
            buckets.filter(_contains_quantile_sql(probabilities))
        )
        bucket_count, max_bucket_size = aggregate(
            target_buckets,
            bands="count(*)",
            fullest="max(_size) FILTER (WHERE _low < _high)",
        ).first()
        values = (
            values.join(broadcast(target_buckets), join_keys)
            if few
            else join_lookup(values, target_buckets, join_keys, max_rows=bucket_count)
        )
        if (max_bucket_size or 0) <= CHUNK_ROWS.of(values.sparkSession):
            return values
        values = with_columns(
            values, _outer="_offset", _outer_length="_length", _band=_REFINED_BUCKET
        )
        values = materialize(
            project(values, *join_keys, "_outer_length", "_value", "_count")
        )


def add_quantiles(
    df: DataFrame, value: str, probabilities: Mapping[str, float], keys: Sequence[str]
) -> DataFrame:
    """Add the group's quantiles to every row without a join. Each group is sorted in a single task."""
    over_group = f"OVER ({window_spec(keys)})"
    ranked_df = with_columns(
        with_columns(df, _value=f"double({quote(value)})"),
        _up_to=f"row_number() OVER ({window_spec(keys, ['_value'])} NULLS LAST)",
        _length=f"count(_value) {over_group}",
    )
    quantile_exprs = {
        name: _interpolate_quantile_sql(p, over_group)
        for name, p in probabilities.items()
    }
    return with_columns(ranked_df, **quantile_exprs).drop("_value", "_up_to", "_length")


def approx_quantiles(
    df: DataFrame,
    value: str,
    probabilities: Mapping[str, float],
    keys: Sequence[str] = (),
    rank_error: float = 0.001,
    /,
    **extra_aggs: str,
) -> DataFrame:
    """Approximate quantiles in one pass using mergeable sketches, computing any ``extra_aggs`` as well.

    The rank of each result is off by at most ``rank_error`` times the size of its group.
    """
    # The sketch gets a quarter of the error budget; the rest covers rank rounding in small groups.
    accuracy = math.ceil(4 / rank_error)
    quantiles_expr = f"percentile_approx({quote(value)}, {literal(probabilities.values())}, {accuracy})"
    return _unpack_quantiles(
        aggregate(df, keys, **extra_aggs, _quantiles=quantiles_expr),
        [*keys, *extra_aggs],
        probabilities,
    )


def _unpack_quantiles(
    df: DataFrame, keep_columns: Sequence[str], probabilities: Mapping[str, float]
) -> DataFrame:
    return project(
        df,
        *keep_columns,
        **{name: f"_quantiles[{i}]" for i, name in enumerate(probabilities)},
    )


def _quantile_position_sql(probability: float) -> str:
    return f"({literal(float(probability))} * (_length - 1))"


def _contains_quantile_sql(probabilities: Iterable[float]) -> str:
    return " OR ".join(
        f"({position} > _offset - 1 AND {position} < _offset + _size)"
        for position in map(_quantile_position_sql, probabilities)
    )


def _interpolate_quantile_sql(probability: float, over_clause: str = "") -> str:
    """Return SQL that interpolates a quantile using the inclusive cumulative count in ``_up_to``."""
    position = _quantile_position_sql(probability)
    low = f"min(if(_up_to > floor({position}), _value, NULL)) {over_clause}"
    high = f"min(if(_up_to > ceil({position}), _value, NULL)) {over_clause}"
    return (
        f"{low} + ({high} - {low}) * max({position} - floor({position})) {over_clause}"
    )
