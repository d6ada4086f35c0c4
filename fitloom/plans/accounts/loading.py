"""Validate and load accounts from CSV files and workbooks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fitloom.operators.columns import drop_columns
from fitloom.sources.deliveries import (
    ParsedAccounts,
    extract_workbook_sheets,
    extract_csv_sheets,
    parse_workbooks,
    parse_csv_files,
    read_account_workbooks,
    read_account_files,
)
from fitloom.sources.output import Output
from fitloom.sources.schemas import ACCOUNT_HEADERS
from fitloom.sources.sheets import validate_sheets, build_column_catalog


def _store(parsed: ParsedAccounts, writer: Output) -> DataFrame:
    return writer.tables(accounts=parsed.accepted, quarantine=parsed.rejected)[
        "accounts"
    ]


def accounts_csv_load(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Load all input CSV files into the typed ``accounts`` table and send rejected records to ``quarantine``."""
    return _store(
        parse_csv_files(read_account_files(spark, folder)), Output(spark, output)
    )


def workbook_load(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Load each workbook's accounts sheet into ``accounts`` and send rejected records to ``quarantine``."""
    return _store(
        parse_workbooks(read_account_workbooks(spark, folder)), Output(spark, output)
    )


def csv_column_catalog(spark: SparkSession, folder: str) -> DataFrame:
    """Profile the columns of each input CSV file, reporting inferred types and missing values."""
    return build_column_catalog(
        extract_csv_sheets(read_account_files(spark, folder)), ["file_id"]
    )


def csv_delivery_check(spark: SparkSession, folder: str) -> DataFrame:
    """Validate each CSV file against the columns required by the forecasts before loading."""
    return validate_sheets(
        extract_csv_sheets(read_account_files(spark, folder)),
        ["file_id"],
        [*ACCOUNT_HEADERS.values()],
    )


def workbook_delivery_check(spark: SparkSession, folder: str) -> DataFrame:
    """Validate that each workbook is readable and has the required sheet and columns before loading."""
    validation_report = validate_sheets(
        extract_workbook_sheets(read_account_workbooks(spark, folder)),
        ["book_id"],
        [*ACCOUNT_HEADERS.values()],
    )
    return drop_columns(validation_report, ["short_records", "long_records"])
