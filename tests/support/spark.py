"""Test helpers for Spark session config, input DataFrames, shuffle metrics and query plans."""

from __future__ import annotations

import io
from collections.abc import Iterator, Mapping
from contextlib import contextmanager, redirect_stdout
from glob import glob

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, object]) -> Iterator[None]:
    original_conf = {key: spark.conf.get(key, None) for key in values}
    try:
        for key, value in values.items():
            spark.conf.set(key, str(value))
        yield
    finally:
        for key, value in original_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def from_pandas(spark: SparkSession, pdf: pd.DataFrame) -> DataFrame:
    """Convert a pandas DataFrame to Spark, mapping NaN to null."""
    return spark.createDataFrame(pa.Table.from_pandas(pdf, preserve_index=False))


def get_shuffle_write_bytes(spark: SparkSession) -> int:
    """Return the total shuffle bytes written by the session so far."""
    sc = spark.sparkContext._jsc.sc()
    sc.listenerBus().waitUntilEmpty()
    return sc.statusStore().executorSummary("driver").totalShuffleWrite()


def list_shuffle_files(spark: SparkSession) -> set[str]:
    """Return the paths of the session's shuffle data files on disk."""
    local_dirs = (
        spark.sparkContext._jsc.sc().env().blockManager().diskBlockManager().localDirs()
    )
    return {
        path
        for local_dir in local_dirs
        for path in glob(f"{local_dir.getPath()}/*/shuffle_*.data")
    }


def get_query_plan(df: DataFrame) -> str:
    with redirect_stdout(io.StringIO()) as stdout:
        df.explain()
    return stdout.getvalue()
