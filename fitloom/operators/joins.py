"""Skew-aware joins between fact tables, per-group aggregates and dimension tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from fitloom.functions.numbers import finite
from fitloom.functions.sql import quote
from fitloom.operators.columns import aggregate, with_columns, drop_incomplete, project
from fitloom.operators.pieces import find_chunk_boundaries
from fitloom.runtime import BROADCAST_ROWS, materialize


def group_means(
    df: DataFrame, keys: Sequence[str], columns: Sequence[str], /, **extra_aggs: str
) -> DataFrame:
    """Compute the mean of each column's finite values, plus any ``extra_aggs``, per non-null key."""
    mean_exprs = {column: f"avg({finite(quote(column))})" for column in columns}
    return aggregate(drop_incomplete(df, keys), keys, **extra_aggs, **mean_exprs)


def common_keys(dfs: Sequence[DataFrame], on: Sequence[str]) -> DataFrame:
    """Return the distinct non-null keys present in every DataFrame, using a single shuffle."""
    tagged_df = project(dfs[0], *on, _table="1L")
    for bit, df in enumerate(dfs[1:], start=1):
        tagged_df = tagged_df.union(project(df, *on, _table=f"{1 << bit}L"))
    bitmask_df = aggregate(drop_incomplete(tagged_df, on), on, _tables="bit_or(_table)")
    return bitmask_df.filter(f"_tables = {(1 << len(dfs)) - 1}").drop("_tables")


def join_lookup(
    fact_df: DataFrame,
    lookup_df: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    max_rows: int | None = None,
) -> DataFrame:
    """Inner or left join a fact table to a narrow lookup table with one row per join key.

    Non-key columns present in both tables get the suffixes ``_x`` and ``_y``. ``max_rows`` is a known
    upper bound on the row count of ``lookup_df``; if omitted, the rows are counted.

    A small lookup is broadcast. For a large one, only the rows of skewed keys are broadcast, so their
    fact rows are never shuffled. The remaining keys use a regular, balanced join.
    """
    on = list(on)
    conflicting_cols = (set(fact_df.columns) & set(lookup_df.columns)) - set(on)
    if conflicting_cols:
        fact_df = fact_df.withColumnsRenamed(
            {name: f"{name}_x" for name in conflicting_cols}
        )
        lookup_df = lookup_df.withColumnsRenamed(
            {name: f"{name}_y" for name in conflicting_cols}
        )
    if max_rows is None:
        lookup_df = materialize(lookup_df)
        max_rows = lookup_df.count()
    if max_rows <= BROADCAST_ROWS.of(fact_df.sparkSession):
        return fact_df.join(broadcast(lookup_df), on, how)

    boundaries = find_chunk_boundaries(fact_df, on)
    if not boundaries:
        return fact_df.join(lookup_df, on, how)
    # Skewed keys are identified by a type-dependent hash, so cast the lookup keys to the fact table's types.
    key_casts = {
        name: f"try_cast({quote(name)} AS {dtype})"
        for name, dtype in fact_df.dtypes
        if name in on
    }
    skewed_lookup_df = with_columns(lookup_df, **key_casts).filter(boundaries.is_long)
    skewed_joined_df = fact_df.filter(boundaries.is_long).join(
        broadcast(skewed_lookup_df), on, how
    )
    return (
        fact_df.filter(f"NOT {boundaries.is_long}")
        .join(lookup_df, on, how)
        .unionByName(skewed_joined_df)
    )
