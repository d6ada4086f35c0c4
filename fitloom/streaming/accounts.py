"""Incrementally update national accounts and their forecast features."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fitloom.plans.accounts.features import (
    FOREST_FEATURES,
    GROWTH_INPUTS,
    build_growth_training_table,
)
from fitloom.plans.accounts.releases import (
    ECONOMY_YEAR,
    ECONOMY_SERIES,
    CurrentAccounts,
)
from fitloom.runtime import materialize
from fitloom.sources.deliveries import parse_csv_files
from fitloom.sources.output import Output
from fitloom.sources.schemas import ACCOUNT_FILES, MEASURES, YEARLY_ACCOUNTS
from fitloom.sources.stored_table import Batch, StoredTable
from fitloom.streaming.runner import process_available_batches, read_stream

_MEASURES_SCHEMA = (
    "economy_id long, acct_year int, file_id long, record_no int, "
    + ", ".join(f"{m} double" for m in MEASURES)
)
_REJECTS_SCHEMA = (
    "file_id long, economy_id long, record_no int, reason string, fields array<string>"
)


def stream_account_files(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Upsert the latest CSV record per economy and year into ``accounts``; append rejected records to ``quarantine``."""
    writer = Output(spark, output)
    accounts = StoredTable(
        spark, writer.path("accounts"), _MEASURES_SCHEMA, "economy_id"
    )
    quarantine = StoredTable(
        spark, writer.path("quarantine"), _REJECTS_SCHEMA, "file_id"
    )

    def write_batch(batch: Batch, files: DataFrame) -> None:
        parsed = parse_csv_files(files)
        quarantine.append(batch, parsed.rejected)
        accounts.upsert(batch, parsed.accepted, ECONOMY_YEAR, ["file_id", "record_no"])

    process_available_batches(
        read_stream(spark, folder, ACCOUNT_FILES), writer, write_batch
    )
    return accounts.read()


def stream_growth_features(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Update the random forest's ``features`` table as new years and revisions arrive.

    A revision affects the previous year and, through forward-filled values, any later year. The
    current ``accounts`` are therefore stored too, and every economy in a batch is fully recomputed.
    """
    writer = Output(spark, output)
    accounts = CurrentAccounts(writer, GROWTH_INPUTS)
    schema = build_growth_training_table(
        accounts.table.read(), ECONOMY_SERIES, FOREST_FEATURES
    ).schema
    features = StoredTable(spark, writer.path("features"), schema, "economy_id")

    def write_batch(batch: Batch, releases: DataFrame) -> None:
        accounts.merge(batch, releases)
        affected_economies = materialize(releases.select("economy_id").distinct())
        histories = accounts.table.read_entities(affected_economies)
        features.replace_entities(
            batch,
            affected_economies,
            build_growth_training_table(histories, ECONOMY_SERIES, FOREST_FEATURES),
        )

    process_available_batches(
        read_stream(spark, folder, YEARLY_ACCOUNTS).select(
            "record_id", *ECONOMY_YEAR, *GROWTH_INPUTS
        ),
        writer,
        write_batch,
    )
    return features.read()
