"""Write job results to an output directory."""

from __future__ import annotations

import uuid
from collections.abc import Callable
from datetime import UTC, datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from fitloom.runtime import run_concurrently, get_checkpoint_dir
from fitloom.sources.csv_files import CSV_OPTIONS, TIMESTAMP_OPTIONS, read_csv
from fitloom.sources.storage import Location


class Output:
    """Writes each result of a job to its own subdirectory of the output directory.

    A rerun stages the new result and swaps it in only once it is complete, archiving the old one under
    ``_replaced``. If ``folder`` is omitted, each run gets a new directory under the checkpoint directory.
    """

    def __init__(self, spark: SparkSession, folder: str | None = None) -> None:
        self.spark = spark
        self.folder = Location(
            spark, folder or f"{get_checkpoint_dir(spark)}/fitloom-{uuid.uuid4().hex}"
        )

    def path(self, name: str) -> str:
        """Return the output path of the named result."""
        return (self.folder / name).uri

    def has(self, name: str) -> bool:
        """Return whether the named result was fully written, based on its ``_SUCCESS`` marker."""
        return (self.folder / name / "_SUCCESS").exists()

    def read(self, name: str) -> DataFrame:
        """Read a Parquet table written by an earlier run."""
        return self.spark.read.parquet(self.path(name))

    def table(
        self, name: str, df: DataFrame, partition_by: str | None = None
    ) -> DataFrame:
        """Write a Parquet table, optionally partitioned by one column, and read it back."""
        self._write(name, partial(df.write.parquet, partitionBy=partition_by))
        return self.spark.read.schema(df.schema).parquet(self.path(name))

    def tables(
        self, **results: DataFrame | Callable[[], DataFrame]
    ) -> dict[str, DataFrame]:
        """Write multiple tables concurrently. Each callable is evaluated in the thread that writes its table."""

        def write_table(
            name: str, result: DataFrame | Callable[[], DataFrame]
        ) -> DataFrame:
            return self.table(
                name, result if isinstance(result, DataFrame) else result()
            )

        written_dfs = run_concurrently(
            self.spark, *(partial(write_table, *item) for item in results.items())
        )
        return dict(zip(results, written_dfs))

    def csv(self, name: str, df: DataFrame) -> DataFrame:
        """Write CSV files with headers and read them back with strict schema validation."""
        self._write(name, df.write.options(**CSV_OPTIONS, **TIMESTAMP_OPTIONS).csv)
        has_string_cols = any(dtype == "string" for _, dtype in df.dtypes)
        return read_csv(
            self.spark,
            self.path(name),
            df.schema,
            multiLine=str(has_string_cols),
            **TIMESTAMP_OPTIONS,
        )

    def _write(self, name: str, write_fn: Callable[[str], None]) -> None:
        target_dir = self.folder / name
        if not target_dir.exists():
            write_fn(target_dir.uri)
            return
        version = f"{name}-{datetime.now(UTC):%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:8]}"
        staging_dir = self.folder / "_drafts" / version
        write_fn(staging_dir.uri)
        target_dir.move_to(self.folder / "_replaced" / version)
        staging_dir.move_to(target_dir)
