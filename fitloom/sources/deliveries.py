"""Parse national accounts delivered as CSV files or workbooks into typed records."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from fitloom.functions.sql import literal
from fitloom.functions.text import parse_number
from fitloom.operators.columns import with_columns, transform_columns, project
from fitloom.runtime import materialize, spread
from fitloom.sources.csv_text import parse_csv_sheets
from fitloom.sources.schemas import (
    ACCOUNT_BOOKS,
    ACCOUNT_FILES,
    ACCOUNT_HEADERS,
    MEASURES,
)
from fitloom.sources.sheets import extract_sheet_records
from fitloom.sources.storage import Location
from fitloom.sources.tables import read_files, read_table
from fitloom.sources.workbooks import parse_workbook_sheets

ACCOUNTS_SHEET = "Merged Data"
FILE_IDS = ("file_id", "economy_id")
BOOK_IDS = ("book_id",)

_REJECTION_REASON_SQL = """
    CASE WHEN problem IS NOT NULL THEN problem
         WHEN number IS NULL THEN 'no_records'
         WHEN is_long THEN 'too_many_fields'
         WHEN acct_year BETWEEN 1 AND 9999 AND acct_year = rint(acct_year) THEN NULL
         ELSE 'no_year' END"""


def _id_from_filename(pattern: str, group_index: int) -> str:
    """Return SQL that extracts a numeric ID from the file name, falling back to a hash of the name."""
    return f"coalesce(try_cast(regexp_extract(name, {literal(pattern)}, {group_index}) AS bigint), xxhash64(name))"


def read_account_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read ``account_files/<economy_id>-<file_id>.csv`` files, or the table if that directory does not exist."""
    files_dir = Location(spark, folder) / ACCOUNT_FILES.name
    if not files_dir.exists():
        return read_table(spark, folder, ACCOUNT_FILES)
    filename_pattern = r"^(\d+)-(\d+)\.csv$"
    id_exprs = {
        "file_id": _id_from_filename(filename_pattern, 2),
        "economy_id": _id_from_filename(filename_pattern, 1),
    }
    return project(
        read_files(spark, files_dir.uri, "*.csv"),
        **id_exprs,
        csv_text="make_valid_utf8(string(content))",
    )


def read_account_workbooks(spark: SparkSession, folder: str) -> DataFrame:
    """Read ``account_books/<book_id>.xlsx`` files, or the table if that directory does not exist."""
    workbooks_dir = Location(spark, folder) / ACCOUNT_BOOKS.name
    if not workbooks_dir.exists():
        return read_table(spark, folder, ACCOUNT_BOOKS)
    workbooks_df = read_files(spark, workbooks_dir.uri, "*.xlsx")
    return project(
        workbooks_df,
        book_id=_id_from_filename(r"^(\d+)\.xlsx$", 1),
        xlsx_bytes="content",
    )


def extract_csv_sheets(files_df: DataFrame) -> DataFrame:
    """Parse each delivered CSV file into one sheet row."""
    return parse_csv_sheets(spread(files_df), FILE_IDS, "csv_text")


def extract_workbook_sheets(workbooks_df: DataFrame) -> DataFrame:
    """Extract the accounts sheet from each delivered workbook."""
    return parse_workbook_sheets(
        spread(workbooks_df), BOOK_IDS, "xlsx_bytes", ACCOUNTS_SHEET
    )


@dataclass(frozen=True)
class ParsedAccounts:
    """Result of a single parse: accepted records to load and rejected records to quarantine with a ``reason``."""

    accepted: DataFrame
    rejected: DataFrame


def parse_csv_files(files_df: DataFrame) -> ParsedAccounts:
    """Parse CSV files into records keyed by ``file_id`` and ``record_no``. Numbering includes rejected records."""
    return _parse_sheets(extract_csv_sheets(files_df), FILE_IDS, "record_no")


def parse_workbooks(workbooks_df: DataFrame) -> ParsedAccounts:
    """Parse workbooks into records keyed by ``book_id`` and ``sheet_row``."""
    return _parse_sheets(extract_workbook_sheets(workbooks_df), BOOK_IDS, "sheet_row")


def cast_and_validate_records(
    sheets_df: DataFrame, id_cols: Sequence[str], record_number_col: str
) -> DataFrame:
    """Return all records with parsed values, raw ``fields``, field indexes (``places``) and any rejection ``reason``."""
    parsed_df = transform_columns(
        extract_sheet_records(sheets_df, id_cols, ACCOUNT_HEADERS),
        ACCOUNT_HEADERS,
        parse_number,
    )
    validated_df = with_columns(parsed_df, reason=_REJECTION_REASON_SQL)
    year_sql = "try_cast(acct_year AS int)"
    return project(
        validated_df,
        *id_cols,
        *MEASURES,
        "reason",
        "fields",
        "places",
        **{record_number_col: "number"},
        acct_year=year_sql,
    )


def split_by_validity(
    records_df: DataFrame, id_cols: Sequence[str], record_number_col: str
) -> ParsedAccounts:
    """Split the materialized output of ``cast_and_validate_records`` into accepted and rejected records."""
    return ParsedAccounts(
        accepted=project(
            records_df.filter("reason IS NULL"),
            *id_cols,
            record_number_col,
            "acct_year",
            *MEASURES,
        ),
        rejected=project(
            records_df.filter("reason IS NOT NULL"),
            *id_cols,
            record_number_col,
            "reason",
            "fields",
        ),
    )


def _parse_sheets(
    sheets_df: DataFrame, id_cols: Sequence[str], record_number_col: str
) -> ParsedAccounts:
    records_df = with_columns(
        cast_and_validate_records(sheets_df, id_cols, record_number_col).drop("places"),
        fields="if(reason IS NULL, NULL, fields)",
    )
    return split_by_validity(materialize(records_df), id_cols, record_number_col)
