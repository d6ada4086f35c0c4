"""Intermediate tables in the shared checkpoint directory that truncate lineage and survive executor loss."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from itertools import count

from pyspark.sql import DataFrame, SparkSession

from fitloom.runtime import get_checkpoint_dir
from fitloom.sources.storage import Location

Store = Callable[[DataFrame], DataFrame]

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


@contextmanager
def scratch_tables(spark: SparkSession) -> Iterator[Store]:
    """Yield a function that checkpoints DataFrames to a temporary directory, which is deleted on exit.

    Materialize any result that must outlive the context. Inside it, Spark cleans up each step's shuffle
    files as soon as the step is written, so only one step's shuffle files are on disk at a time.
    """
    scratch_dir = Location(
        spark, f"{get_checkpoint_dir(spark)}/scratch-{uuid.uuid4().hex}"
    )
    table_ids = count()

    def checkpoint(df: DataFrame) -> DataFrame:
        path = (scratch_dir / str(next(table_ids))).uri
        df.write.parquet(path, compression="zstd")
        return spark.read.schema(df.schema).parquet(path)

    previous_setting = spark.conf.get(_SHUFFLE_CLEANUP_CONF)
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        yield checkpoint
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, previous_setting)
        fs, scratch_path = scratch_dir.resolved()
        fs.delete(scratch_path, True)
