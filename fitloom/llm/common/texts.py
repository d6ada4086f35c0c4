"""Process each distinct text once and join the result back to all matching rows.

Texts are keyed by content hash, so null and duplicate document ids need no special handling, and
map-side aggregation reduces duplicates to one row per task before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, coalesce, col, expr, struct

from fitloom.llm.common.batches import unused_name
from fitloom.operators.columns import aggregate, with_columns
from fitloom.runtime import ConfigurableLimit, cores

TEXT_KEY = "unhex(left(sha2(coalesce(text, ''), 256), 32))"
# Tables larger than this many bytes are never broadcast.
BROADCAST_BYTES = ConfigurableLimit("spark.fitloom.llm.broadcastBytes", 32 << 20)
_MIN_TASK_BYTES = 4 << 20


def repartition_if_small(df: DataFrame) -> DataFrame:
    """Repartition to one partition per core if the input files are too small to be split across all cores."""
    num_cores = cores(df.sparkSession)
    size_bytes = df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    return df.repartition(num_cores) if size_bytes < num_cores * _MIN_TASK_BYTES else df


def distinct_texts(docs: DataFrame, **aggregates: str) -> DataFrame:
    """Return one row per distinct ``text``, with its hash ``key``, a unique ``node`` id and ``aggregates``.

    Node ids are consecutive within a partition. Checkpoint the result to keep them stable.
    """
    distinct_df = aggregate(
        with_columns(docs, key=TEXT_KEY), ["key"], text="first(text)", **aggregates
    )
    return with_columns(distinct_df, node="monotonically_increasing_id()")


def broadcast_if_small(df: DataFrame, row_bytes_expr: str) -> DataFrame:
    """Add a broadcast hint to a materialized table if its size is within ``BROADCAST_BYTES``.

    ``row_bytes_expr`` is a SQL expression for the size of one row. Larger tables use a shuffle join,
    where adaptive query execution splits skewed partitions.
    """
    size_bytes = aggregate(df, size=f"sum({row_bytes_expr})").first().size or 0
    return broadcast(df) if size_bytes <= BROADCAST_BYTES.of(df.sparkSession) else df


def attach(docs: DataFrame, per_text_df: DataFrame, **defaults: str) -> DataFrame:
    """Left join the named columns from a table with one row per text ``key``, filling nulls with the SQL ``defaults``."""
    key_col = unused_name(docs, "_key")
    match_col = unused_name(docs, "_found")
    lookup_df = per_text_df.select(
        col("key").alias(key_col), struct(*defaults).alias(match_col)
    )
    joined_df = docs.withColumn(key_col, expr(TEXT_KEY)).join(
        lookup_df, key_col, "left"
    )
    columns = {
        name: coalesce(col(match_col)[name], expr(default))
        for name, default in defaults.items()
    }
    return joined_df.withColumns(columns).drop(key_col, match_col)
