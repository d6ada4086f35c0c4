"""Read a declared table as a stream and process it in micro-batches."""

from __future__ import annotations

import json
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from fitloom.runtime import ConfigurableLimit
from fitloom.sources.output import Output
from fitloom.sources.schemas import Table
from fitloom.sources.storage import Location
from fitloom.sources.stored_table import Batch

# Approximate input bytes per micro-batch when processing a backlog.
BATCH_BYTES = ConfigurableLimit("spark.fitloom.batchBytes", 64 << 30)


def read_stream(spark: SparkSession, folder: str, table: Table) -> DataFrame:
    """Read ``<name>.parquet`` as a streaming file source."""
    source = Location(spark, folder) / f"{table.name}.parquet"
    if not source.exists():
        raise FileNotFoundError(f"{source.uri} does not exist.")
    # Use a glob so that the path can be either a single file or a folder.
    pattern = Location(spark, folder) / f"{{{table.name}.parquet}}"
    return (
        spark.readStream.schema(table.ddl)
        .option("maxBytesPerTrigger", BATCH_BYTES.of(spark))
        .parquet(pattern.uri)
    )


def process_available_batches(
    stream: DataFrame,
    writer: Output,
    write_batch: Callable[[Batch, DataFrame], object],
    mode: str = "append",
) -> None:
    """Pass each available micro-batch to ``write_batch``, blocking until all are processed.

    After a restart, the last batch may be replayed with the same ID and rows. If the ``progress``
    checkpoint is lost, batches get a new query ID and ``StoredTable`` rejects them.
    """
    checkpoint_dir = writer.folder / "progress"

    def handle_batch(batch_df: DataFrame, batch_id: int) -> None:
        write_batch(
            Batch(
                "stream",
                batch_id,
                json.loads((checkpoint_dir / "metadata").read_text())["id"],
            ),
            batch_df,
        )

    stream_writer = stream.writeStream.outputMode(mode).option(
        "checkpointLocation", checkpoint_dir.uri
    )
    query = stream_writer.foreachBatch(handle_batch).trigger(availableNow=True).start()
    try:
        query.awaitTermination()
    finally:
        query.stop()
