"""Row numbers, rankings and top-k lists that never sort a table or a large group in one task."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from itertools import accumulate

from pyspark.sql import DataFrame, SparkSession

from fitloom.functions.sql import literal, quote, window_spec
from fitloom.operators.columns import with_columns
from fitloom.operators.pieces import CHUNK_ID, TASK_ID, find_chunk_boundaries
from fitloom.runtime import cores, materialize, create_parameter_table


def add_row_index(
    df: DataFrame, order_by: Sequence[str], index_column: str = "position"
) -> DataFrame:
    """Add a contiguous zero-based row index, ascending by ``order_by``; ties get consecutive indexes.

    ``df`` is read several times, so it should be a stored table or a cheap view of one.
    """
    min_chunks = cores(df.sparkSession)
    boundaries = find_chunk_boundaries(df, (), order_by, at_least=min_chunks)
    if boundaries and boundaries.has_long_ties:
        # Splitting ties across chunks requires a unique id, materialized so it is stable across retries.
        df = materialize(with_columns(df, _tie="monotonically_increasing_id()"))
        order_by = [*order_by, "_tie"]
        boundaries = find_chunk_boundaries(df, (), order_by, at_least=min_chunks)
    if not boundaries:
        return with_columns(
            df,
            **{index_column: f"row_number() OVER ({window_spec((), order_by)}) - 1L"},
        ).drop("_tie")

    chunked_df = boundaries.label(df)
    chunk_sizes = dict(chunked_df.groupBy(CHUNK_ID).count().collect())
    offsets = list(
        accumulate(
            (chunk_sizes.get(chunk_id, 0) for chunk_id in range(max(chunk_sizes))),
            initial=0,
        )
    )
    partitioned_df, partition_keys = boundaries.deal(chunked_df)
    index_expr = f"row_number() OVER ({window_spec(partition_keys, order_by)}) - 1L + {literal(offsets)}[{CHUNK_ID}]"
    return with_columns(partitioned_df, **{index_column: index_expr}).drop(
        CHUNK_ID, TASK_ID, "_tie"
    )


def rank_by(df: DataFrame, score: str, tie_break: Sequence[str]) -> DataFrame:
    """Add a zero-based ``position`` by descending ``score`` (nulls last), then ascending ``tie_break``."""
    keyed_df = with_columns(
        df, _unscored=f"{quote(score)} IS NULL", _negated=f"-{quote(score)}"
    )
    return add_row_index(keyed_df, ["_unscored", "_negated", *tie_break]).drop(
        "_unscored", "_negated"
    )


def top_k(
    df: DataFrame,
    k: int,
    scores: Sequence[str],
    keys: Sequence[str] = (),
    tie_break: Sequence[str] = (),
) -> DataFrame:
    """Return the ``k`` rows with the highest ``scores`` in each group, with a zero-based ``position``.

    Spark applies the limit before the shuffle as well, for k up to 1000 by default, so each input
    partition shuffles at most ``k`` rows per group.
    """
    order_by = ", ".join(
        [*(f"{quote(score)} DESC" for score in scores), *map(quote, tie_break)]
    )
    ranked_df = with_columns(
        df, _rank=f"row_number() OVER ({window_spec(keys)} ORDER BY {order_by})"
    ).filter(f"_rank <= {k}")
    return with_columns(ranked_df, position="_rank - 1").drop("_rank")


def get_latest_records(
    df: DataFrame, keys: Sequence[str], version_columns: Sequence[str]
) -> DataFrame:
    """Deduplicate by ``keys``, keeping the row with the highest values in ``version_columns``."""
    return top_k(df, 1, version_columns, keys).drop("position")


def rank_parameters(
    spark: SparkSession,
    names: Iterable[str],
    values: Iterable[float],
    name_column: str,
    value_column: str,
) -> DataFrame:
    """Return a model's coefficients or importances as a table, with ``position`` as in ``rank_by``."""
    ranked = sorted(
        zip(names, values, strict=True), key=lambda pair: (-pair[1], pair[0])
    )
    rows = [(*pair, position) for position, pair in enumerate(ranked)]
    return create_parameter_table(
        spark,
        rows,
        f"{quote(name_column)} string, {quote(value_column)} double, position int",
    )
