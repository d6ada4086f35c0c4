"""Compute means, centred cross-products and correlations for many columns at once.

p columns require p^2 aggregates, far more than Spark's code generation handles well. Instead, each
partition reduces its rows to one matrix per group with a matrix product. Only those matrices are
shuffled and merged (Chan, Golub and LeVeque, 1979), as in a partial and final aggregation.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr
from pyspark.sql.types import ArrayType, DoubleType, StructField, StructType

from fitloom.functions.sql import literal, quote
from fitloom.operators.arrays import to_matrix, to_vectors, vector_sql
from fitloom.operators.columns import with_columns, project
from fitloom.operators.pieces import find_chunk_boundaries
from fitloom.runtime import get_shuffle_partitions, repartition_by_keys

# Variation this small relative to the values is rounding error and is treated as zero.
_NOISE_TOLERANCE = 1e-14
_MERGE_TASKS = 256


class Moments(NamedTuple):
    """Sufficient statistics of several groups, stacked along the first axis.

    Entry (i, j) of a group describes column i on the rows where columns i and j both have values.
    If only complete rows are used, the redundant axes have length 1.
    """

    rows: np.ndarray
    mean: np.ndarray
    squares: np.ndarray
    products: np.ndarray

    @classmethod
    def of_complete(
        cls, values: np.ndarray, group_starts: Sequence[int] = (0,)
    ) -> Moments:
        """Compute moments for the contiguous groups of complete rows that begin at ``group_starts``."""
        group_starts = np.asarray(group_starts)
        group_sizes = np.diff(group_starts, append=len(values))
        # Subtract each group's first row so that a constant column becomes exactly zero.
        centred = values - np.repeat(values[group_starts], group_sizes, axis=0)
        offset = np.add.reduceat(centred, group_starts) / group_sizes[:, None]
        centred -= np.repeat(offset, group_sizes, axis=0)
        products = np.array(
            [group.T @ group for group in np.split(centred, group_starts[1:])]
        )
        squares = np.diagonal(products, axis1=1, axis2=2)
        counts = group_sizes.astype(float)[:, None, None]
        return cls(
            counts,
            (values[group_starts] + offset)[:, :, None],
            squares[:, :, None],
            products,
        )

    @classmethod
    def of_pairs(
        cls, values: np.ndarray, group_starts: Sequence[int] = (0,)
    ) -> Moments:
        """Compute moments for contiguous groups with missing values, using pairwise-complete rows."""
        return cls(
            *map(
                np.array,
                zip(*map(_pairwise_moments, np.split(values, group_starts[1:]))),
            )
        )

    @classmethod
    def from_arrow(cls, table: pa.Table | pa.RecordBatch, num_columns: int) -> Moments:
        """Load moments from Arrow rows in the ``moment_table`` format."""
        fields = [to_matrix(table[f"_{name}"], -1) for name in cls._fields]
        return cls(
            *(
                field.reshape(len(field), min(field.shape[1], num_columns), -1)
                for field in fields
            )
        )

    def take(self, groups: slice | np.ndarray) -> Moments:
        """Return the moments of the selected groups."""
        return Moments(*(field[groups] for field in self))

    def merge(self, group_starts: Sequence[int] = (0,)) -> Moments:
        """Merge the contiguous ranges of groups that begin at ``group_starts`` (all groups by default)."""
        group_sizes = np.diff(group_starts, append=len(self.rows))
        counts = np.add.reduceat(self.rows, group_starts)
        reference_mean = np.maximum.reduceat(
            np.where(self.rows > 0, self.mean, -np.inf), group_starts
        )
        reference_mean = np.where(counts > 0, reference_mean, 0.0)
        offset = np.add.reduceat(
            self.rows * (self.mean - np.repeat(reference_mean, group_sizes, axis=0)),
            group_starts,
        )
        mean = reference_mean + offset / np.maximum(counts, 1)
        delta = self.mean - np.repeat(mean, group_sizes, axis=0)
        squares = np.add.reduceat(self.squares + self.rows * delta**2, group_starts)
        products = np.add.reduceat(
            self.products + self.rows * (delta * delta.swapaxes(1, 2)), group_starts
        )
        return Moments(counts, mean, squares, products)

    def pooled(self) -> tuple[int, np.ndarray, np.ndarray]:
        """Return the row count, means and population covariance matrix across all groups of complete rows."""
        merged = self.merge()
        row_count = merged.rows.item()
        return int(row_count), merged.mean[0, :, 0], merged.products[0] / row_count


def _pairwise_moments(values: np.ndarray) -> tuple[np.ndarray, ...]:
    is_finite = np.isfinite(values)
    sample = np.sort(
        np.where(is_finite, values, np.nan)[:: len(values) // 256 + 1], axis=0
    )
    approx_median = np.nan_to_num(
        sample[np.isfinite(sample).sum(axis=0) // 2, np.arange(values.shape[1])]
    )
    centred = np.where(is_finite, values - approx_median, 0.0)
    mask = is_finite.astype(float)
    counts = mask.T @ mask
    sums = centred.T @ mask
    raw_squares = (centred**2).T @ mask
    divisor = np.maximum(counts, 1)
    squares = raw_squares - sums**2 / divisor
    squares[squares <= 100 * _NOISE_TOLERANCE * raw_squares] = 0.0
    return (
        counts,
        approx_median[:, None] + sums / divisor,
        squares,
        centred.T @ centred - sums * sums.T / divisor,
    )


def _find_group_starts(batch: pa.RecordBatch, keys: Sequence[str]) -> np.ndarray:
    is_group_start = np.zeros(len(batch), dtype=bool)
    is_group_start[0] = True
    for key in keys:
        is_group_start[1:] |= (
            np.diff(
                batch[key].dictionary_encode(null_encoding="encode").indices.to_numpy()
            )
            != 0
        )
    return np.flatnonzero(is_group_start)


def _to_record_batch(
    source: pa.RecordBatch,
    keys: Sequence[str],
    group_starts: np.ndarray,
    moments: Moments,
) -> pa.RecordBatch:
    fields = {
        f"_{name}": to_vectors(field) for name, field in moments._asdict().items()
    }
    return pa.record_batch(
        {key: source[key].take(group_starts) for key in keys} | fields
    )


def _merge_sorted(
    batches: Iterable[pa.RecordBatch], keys: Sequence[str], num_columns: int
) -> Iterator[pa.RecordBatch]:
    """Merge the moments of adjacent rows with equal keys, keeping one batch in memory at a time."""
    pending_group = None
    for batch in filter(len, batches):
        if pending_group is not None:
            batch = pa.concat_batches([pending_group.cast(batch.schema), batch])
        group_starts = _find_group_starts(batch, keys)
        merged = _to_record_batch(
            batch,
            keys,
            group_starts,
            Moments.from_arrow(batch, num_columns).merge(group_starts),
        )
        pending_group = merged.slice(len(merged) - 1)
        yield merged.slice(0, len(merged) - 1)
    if pending_group is not None:
        yield pending_group


def _partial_moments(
    df: DataFrame, columns: Sequence[str], keys: Sequence[str], pairwise: bool
) -> DataFrame:
    """Compute one row of partial moments per group and partition."""
    num_columns = len(columns)

    def aggregate_batches(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = to_matrix(batch["_values"], num_columns)
            if (
                not pairwise
                and not (is_complete := np.isfinite(values).all(axis=1)).all()
            ):
                batch = batch.filter(is_complete)
                values = values[is_complete]
            if len(batch):
                group_starts = _find_group_starts(batch, keys)
                compute_moments = Moments.of_pairs if pairwise else Moments.of_complete
                yield _to_record_batch(
                    batch, keys, group_starts, compute_moments(values, group_starts)
                )

    fields = [
        StructField(f"_{name}", ArrayType(DoubleType())) for name in Moments._fields
    ]
    schema = StructType(
        [*(StructField(key, df.schema[key].dataType) for key in keys), *fields]
    )
    vectors_df = project(
        _sort_within_partitions(df, keys), *keys, _values=vector_sql(columns)
    )
    return vectors_df.mapInArrow(
        lambda batches: _merge_sorted(aggregate_batches(batches), keys, num_columns),
        schema,
    )


def _sort_within_partitions(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    return df.sortWithinPartitions(*map(quote, keys)) if keys else df


def moment_table(
    df: DataFrame,
    columns: Sequence[str],
    keys: Sequence[str] = (),
    *,
    pairwise: bool = False,
) -> DataFrame:
    """Compute one row of flattened ``Moments`` per group, using only complete rows unless ``pairwise`` is set.

    Rows are pre-aggregated before the shuffle, which is efficient for large groups.
    """
    partial_df = _partial_moments(df, columns, keys, pairwise)
    key_cols = list(map(quote, keys))
    num_columns = len(columns)

    def merge_partials(shuffled_df: DataFrame) -> DataFrame:
        return _sort_within_partitions(shuffled_df, keys).mapInArrow(
            lambda batches: _merge_sorted(batches, keys, num_columns),
            shuffled_df.schema,
        )

    # A large group has one matrix per partition. With many partitions, pre-merge them across several tasks.
    if get_shuffle_partitions(df.sparkSession) > _MERGE_TASKS:
        partial_df = merge_partials(
            partial_df.repartition(
                *key_cols, expr(f"spark_partition_id() % {_MERGE_TASKS}")
            )
        )
    return merge_partials(
        partial_df.repartition(*key_cols) if keys else partial_df.repartition(1)
    )


def group_moments(
    df: DataFrame,
    columns: Sequence[str],
    keys: Sequence[str],
    *,
    pairwise: bool = False,
) -> DataFrame:
    """Compute the ``moment_table`` for many groups of any size.

    A small group's rows in a partition take less space than their matrix, so they are shuffled
    directly. Only skewed groups are pre-aggregated.
    """
    boundaries = find_chunk_boundaries(df, keys)
    small_groups_df = df.filter(f"NOT {boundaries.is_long}") if boundaries else df
    moments_df = _partial_moments(
        repartition_by_keys(small_groups_df, keys), columns, keys, pairwise
    )
    return (
        moments_df.union(
            moment_table(
                df.filter(boundaries.is_long), columns, keys, pairwise=pairwise
            )
        )
        if boundaries
        else moments_df
    )


def correlations(
    df: DataFrame,
    columns: Sequence[str],
    keys: Sequence[str] = (),
    *,
    pairwise: bool = True,
) -> DataFrame:
    """Compute Pearson correlations in long format: ``col_a``, ``col_b``, ``n`` and ``correlation``.

    The result covers the full matrix, except for pairs in which a column is constant. Each pair uses
    the ``n`` rows that have both values, or only complete rows if ``pairwise`` is false.
    """
    num_columns = len(columns)
    moments_df = (group_moments if keys else moment_table)(
        df, columns, keys, pairwise=pairwise
    )
    pairs_df = moments_df.selectExpr("*", "posexplode(_products) AS (_cell, _product)")
    pairs_df = with_columns(
        pairs_df, _a=f"int(_cell DIV {num_columns})", _b=f"_cell % {num_columns}"
    )

    def norm_sql(i: str, j: str) -> str:
        """Return SQL for the centred L2 norm of column i on the rows shared with column j, or null if constant."""
        if not pairwise:
            return f"nullif(sqrt(_squares[{i}]), 0)"
        pair_index = f"{i} * {num_columns} + {j}"
        diagonal_index = f"{i} * {num_columns + 1}"
        magnitude = f"abs(_mean[{pair_index}]) + abs(_mean[{diagonal_index}])"
        return f"if(_squares[{pair_index}] > n * pow({_NOISE_TOLERANCE}D * ({magnitude}), 2), sqrt(_squares[{pair_index}]), NULL)"

    pairs_df = with_columns(pairs_df, n=f"bigint(_rows[{'_cell' if pairwise else 0}])")
    pairs_df = with_columns(
        pairs_df, _norm=f"{norm_sql('_a', '_b')} * {norm_sql('_b', '_a')}"
    ).filter("_norm IS NOT NULL")
    return project(
        pairs_df,
        *keys,
        col_a=f"{literal(columns)}[_a]",
        col_b=f"{literal(columns)}[_b]",
        n="n",
        correlation="if(_a = _b, 1D, greatest(-1D, least(1D, _product / _norm)))",
    )
