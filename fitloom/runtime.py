"""Spark runtime utilities shared by all jobs: size limits, checkpointing and concurrent actions."""

from __future__ import annotations

import tempfile
import threading
from collections.abc import Callable, Iterable, Sequence
from concurrent.futures import ThreadPoolExecutor
from typing import Any, NamedTuple

import pyarrow as pa
from pyspark import Broadcast, cloudpickle, inheritable_thread_target
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from fitloom.functions.sql import quote


class ConfigurableLimit(NamedTuple):
    """A size limit that can be overridden in the Spark session config."""

    setting: str
    default: int

    def of(self, spark: SparkSession) -> int:
        """Return the limit configured for this session, or the default."""
        return int(spark.conf.get(self.setting, str(self.default)))


# Maximum rows per group that a task may sort or hold in memory; larger groups are split into chunks.
CHUNK_ROWS = ConfigurableLimit("spark.fitloom.pieceRows", 200_000)
# Tables with more rows than this are never broadcast.
BROADCAST_ROWS = ConfigurableLimit("spark.fitloom.broadcastRows", 500_000)

_CHECKPOINT_DIR_LOCK = threading.Lock()


def _is_local_mode(spark: SparkSession) -> bool:
    return spark.sparkContext.master.partition("[")[0] == "local"


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``, which outlives any one executor.

    Only a single-machine session may leave the setting out; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    with _CHECKPOINT_DIR_LOCK:
        current_dir = sc.getCheckpointDir()
        checkpoint_dir = spark.conf.get("spark.checkpoint.dir", None) or current_dir
        if checkpoint_dir is None:
            if not _is_local_mode(spark):
                raise RuntimeError(
                    "Set spark.checkpoint.dir to a folder that all executors can reach."
                )
            checkpoint_dir = tempfile.mkdtemp(prefix="fitloom-")
        if current_dir is None:
            sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir


def materialize(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` so that multiple jobs can read it without recomputing it."""
    get_checkpoint_dir(df.sparkSession)
    return df.checkpoint()


def collect_and_release(df: DataFrame) -> list[Row]:
    """Collect a small result, such as model parameters, to the driver and clean up its shuffle files.

    The files would otherwise remain until the next garbage collection and accumulate in iterative jobs.
    """
    rdd = df.select("*").rdd
    try:
        return rdd.collect()
    finally:
        rdd.cleanShuffleDependencies(blocking=True)


def cores(spark: SparkSession) -> int:
    """Return the cluster's default parallelism, used as the number of concurrent tasks."""
    return spark.sparkContext.defaultParallelism


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions, with a minimum of one per core."""
    shuffle_partitions = spark.conf.get("spark.sql.shuffle.partitions", None) or (
        0 if _is_local_mode(spark) else 200
    )
    initial_partitions = (
        spark.conf.get(
            "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
        )
        or 0
    )
    return max(cores(spark), int(shuffle_partitions), int(initial_partitions))


def spread(df: DataFrame) -> DataFrame:
    """Ensure a materialized table has at least one partition per core before expensive per-row work.

    A table that already has enough partitions, as any large one does, is not shuffled.
    """
    min_partitions = cores(df.sparkSession)
    return (
        df.repartition(min_partitions)
        if df.rdd.getNumPartitions() < min_partitions
        else df
    )


def repartition_by_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Repartition by ``keys`` with an explicit partition count to prevent AQE coalescing.

    Grouped operations need this shuffle anyway, but AQE coalesces partitions by size in bytes,
    which underestimates expensive per-row work.
    """
    return (
        df.repartition(get_shuffle_partitions(df.sparkSession), *map(quote, keys))
        if keys
        else df
    )


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently and return their results in input order."""
    with ThreadPoolExecutor(max(len(actions), 1)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]


class _PickleByValue:
    """Wrapper that serializes a value with cloudpickle and unpickles as the unwrapped value."""

    def __init__(self, value: Any) -> None:
        self._pickled = cloudpickle.dumps(value)

    def __reduce__(self) -> tuple:
        return cloudpickle.loads, (self._pickled,)


def broadcast_with_code(spark: SparkSession, value: Any) -> Broadcast:
    """Broadcast a value with the classes and functions it depends on, so executors do not need them installed."""
    return spark.sparkContext.broadcast(_PickleByValue(value))


def create_parameter_table(
    spark: SparkSession, rows: Iterable[Sequence[Any]], ddl: str
) -> DataFrame:
    """Create a small DataFrame from driver-side rows, such as model coefficients, with the schema in ``ddl``."""
    schema = StructType.fromDDL(ddl)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )
