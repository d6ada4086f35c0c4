"""Running sums over groups of any size."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from fitloom.functions.sql import quote, window_spec
from fitloom.operators.columns import aggregate, with_columns, project
from fitloom.operators.pieces import CHUNK_ID, find_chunk_boundaries
from fitloom.runtime import materialize


def add_running_sums(
    df: DataFrame, keys: Sequence[str], order_by: str, amounts: Sequence[str]
) -> DataFrame:
    """Add the inclusive running sum ``<amount>_so_far``, plus ``<amount>_total`` and ``next_<order_by>``.

    ``order_by`` must be unique and non-null within a group. Large groups are summed in chunks, then
    adjusted for the preceding and following chunks using one summary row per chunk.
    """
    df = materialize(df)
    boundaries = find_chunk_boundaries(df, keys, [order_by])
    if not boundaries:
        return with_columns(df, **_running_sum_expressions(keys, order_by, amounts))

    chunked_df = boundaries.label(df)
    next_column = f"next_{order_by}"
    sum_exprs = {name: f"sum({quote(name)})" for name in amounts}
    chunk_totals = aggregate(
        chunked_df.filter(boundaries.is_long),
        [*keys, CHUNK_ID],
        **sum_exprs,
        **{order_by: f"min({quote(order_by)})"},
    )
    partitioned_df, partition_keys = boundaries.deal(chunked_df)
    chunk_exprs = _running_sum_expressions(partition_keys, order_by, amounts)
    group_exprs = _running_sum_expressions(keys, order_by, amounts)
    output_exprs = {
        next_column: f"coalesce({chunk_exprs[next_column]}, {quote(f'_{next_column}')})"
    }
    adjustment_exprs = {f"_{next_column}": group_exprs[next_column]}
    for amount in amounts:
        for name in (f"{amount}_so_far", f"{amount}_total"):
            adjustment_exprs[f"_{name}"] = f"{group_exprs[name]} - {quote(amount)}"
            output_exprs[name] = (
                f"{chunk_exprs[name]} + coalesce({quote(f'_{name}')}, 0)"
            )
    joined_df = boundaries.attach(
        partitioned_df, project(chunk_totals, *keys, CHUNK_ID, **adjustment_exprs)
    )
    return project(
        joined_df, *df.columns, **{name: output_exprs[name] for name in chunk_exprs}
    )


def _running_sum_expressions(
    keys: Sequence[str], order_by: str, amounts: Sequence[str]
) -> dict[str, str]:
    window = window_spec(keys, [order_by])
    frame_ends = {"so_far": "CURRENT ROW", "total": "UNBOUNDED FOLLOWING"}
    sum_exprs = {
        f"{amount}_{suffix}": f"sum({quote(amount)}) OVER ({window} ROWS BETWEEN UNBOUNDED PRECEDING AND {end})"
        for amount in amounts
        for suffix, end in frame_ends.items()
    }
    return sum_exprs | {f"next_{order_by}": f"lead({quote(order_by)}) OVER ({window})"}
