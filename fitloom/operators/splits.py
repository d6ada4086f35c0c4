"""Train and test splits. A split is recorded in a ``role`` column, so rows stay in one table."""

from __future__ import annotations

import math
from collections.abc import Iterable, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame

from fitloom.functions.sql import quote, quote_all
from fitloom.operators.columns import aggregate, with_columns, project
from fitloom.operators.joins import join_lookup
from fitloom.operators.series import SeriesSpec, add_positions
from fitloom.runtime import CHUNK_ROWS, materialize

IS_TRAIN = "role = 'train'"
IS_TEST = "role = 'test'"


def _role_sql(is_test: str) -> str:
    return f"if({is_test}, 'test', 'train')"


def hash_split(
    df: DataFrame, id_column: str, test_fraction: float = 0.25, seed: int = 42
) -> DataFrame:
    """Assign about ``test_fraction`` of the ids to the test set, based on the MD5 of ``<seed>:<id>``.

    An id keeps its role when other rows are added or removed, and the split is reproducible in other tools.
    """
    threshold = min(int(test_fraction * 16**32), 16**32 - 1)
    return with_columns(
        df,
        role=_role_sql(
            f"md5(concat('{seed}:', string({quote(id_column)}))) < '{threshold:032x}'"
        ),
    )


def random_split(
    df: DataFrame,
    id_columns: Sequence[str],
    test_fraction: float = 0.25,
    seed: int = 42,
) -> DataFrame:
    """Assign exactly ``test_fraction`` of the rows, rounded up, to the test set.

    ``id_columns`` must form a unique key. The rows with the smallest hashes are selected, so the sample
    is uniform and depends only on the ids and the seed, not on partitioning or row order.
    """
    hashed_df = materialize(
        with_columns(df, _draw=f"xxhash64({seed}L, {quote_all(id_columns)})")
    )
    test_count = math.ceil(hashed_df.count() * test_fraction)
    is_test = (
        f"_draw <= {_nth_smallest_hash(hashed_df.select('_draw'), test_count)}"
        if test_count
        else "false"
    )
    return with_columns(hashed_df, role=_role_sql(is_test)).drop("_draw")


def _nth_smallest_hash(hashes: DataFrame, n: int) -> int:
    """Return the ``n``-th smallest hash (one-based), narrowing by prefix until the candidates fit in one task."""
    for shift in range(54, 0, -10):
        prefix_expr = f"shiftright(_draw, {shift})"
        for prefix, bucket_size in sorted(
            project(hashes, prefix=prefix_expr).groupBy("prefix").count().collect()
        ):
            if n <= bucket_size:
                break
            n -= bucket_size
        hashes = hashes.filter(f"{prefix_expr} = {prefix}")
        if bucket_size <= CHUNK_ROWS.of(hashes.sparkSession):
            break
    return hashes.sort("_draw").offset(n - 1).first()[0]


def cutoff_split(df: DataFrame, period_expr: str, cutoff: int) -> DataFrame:
    """Assign rows with ``period_expr`` after ``cutoff`` to the test set, and the rest to the training set."""
    return with_columns(df, role=_role_sql(f"({period_expr}) > {cutoff}"))


def expanding_folds(df: DataFrame, series: SeriesSpec, folds: int = 5) -> DataFrame:
    """Repeat each row for every expanding-window ``fold`` it is in, adding its ``position`` and ``role``.

    Each series ends in ``folds`` equal-sized test blocks, and each fold trains on all rows before its
    block. Series with at most ``folds`` rows are dropped.
    """
    return assign_folds_by_position(add_positions(df, series), folds)


def assign_folds_by_position(indexed_df: DataFrame, folds: int = 5) -> DataFrame:
    """Build ``expanding_folds`` from rows that already have ``position`` and ``series_rows``."""
    indexed_df = indexed_df.filter(f"series_rows > {folds}")
    blocks_from_end = (
        f"(series_rows - 1 - position) DIV greatest(series_rows DIV {folds + 1}, 1)"
    )
    indexed_df = with_columns(
        indexed_df, _tested_in=f"int({folds - 1} - {blocks_from_end})"
    )
    exploded_df = with_columns(
        indexed_df, fold=f"explode(sequence(greatest(_tested_in, 0), {folds - 1}))"
    )
    return with_columns(exploded_df, role=_role_sql("fold = _tested_in")).drop(
        "_tested_in", "series_rows"
    )


class PeriodFold(NamedTuple):
    """A fold that tests on periods ``first`` through ``last`` and trains on all earlier periods."""

    first: int
    last: int

    def split(self, df: DataFrame, period_column: str) -> DataFrame:
        """Return the rows of this fold with their ``role``."""
        return with_columns(
            df.filter(f"{quote(period_column)} <= {self.last}"),
            role=_role_sql(f"{quote(period_column)} >= {self.first}"),
        )


def count_rows_by_period(df: DataFrame, period_column: str) -> dict[int, int]:
    """Count rows per calendar period, such as a year. The collected result stays small at any data volume."""
    return dict(
        df.filter(f"{quote(period_column)} IS NOT NULL")
        .groupBy(quote(period_column))
        .count()
        .collect()
    )


def period_folds(periods: Iterable[int], folds: int = 5) -> list[PeriodFold]:
    """Build expanding-window folds for a model pooled over many series; empty if there are too few periods.

    Folds split on period boundaries, so no period is in both the training and test set of a fold.
    """
    sorted_periods = sorted(periods)
    test_size = len(sorted_periods) // (folds + 1)
    test_starts = (
        range(len(sorted_periods) - folds * test_size, len(sorted_periods), test_size)
        if test_size
        else ()
    )
    return [
        PeriodFold(sorted_periods[start], sorted_periods[start + test_size - 1])
        for start in test_starts
    ]


def add_balanced_weights(df: DataFrame, label: str) -> DataFrame:
    """Add a ``weight`` that gives every class the same total in training, and is null on test rows.

    The weights sum to the number of training rows.
    """
    class_counts = materialize(
        aggregate(df.filter(IS_TRAIN), [label], class_rows="count(*)")
    )
    num_classes, num_train_rows = aggregate(
        class_counts, classes="count(*)", total="coalesce(sum(class_rows), 0)"
    ).first()
    class_weights = project(
        class_counts,
        label,
        _weight=f"try_divide({num_train_rows}D, {num_classes} * class_rows)",
    )
    weighted_df = join_lookup(df, class_weights, [label], "left", max_rows=num_classes)
    return project(weighted_df, *df.columns, weight=f"if({IS_TRAIN}, _weight, NULL)")
