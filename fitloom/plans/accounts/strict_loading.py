"""Load CSV files with file-level validation: a single invalid numeric cell rejects the entire file."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fitloom.functions.sql import literal
from fitloom.functions.text import is_invalid_number
from fitloom.operators.columns import aggregate, with_columns, project
from fitloom.runtime import materialize
from fitloom.sources.deliveries import (
    FILE_IDS,
    extract_csv_sheets,
    read_account_files,
    split_by_validity,
    cast_and_validate_records,
)
from fitloom.sources.output import Output
from fitloom.sources.schemas import ACCOUNT_HEADERS, MEASURES, BadCellError

# SQL expressions for each measure's column index in the record's source file.
_MEASURE_POSITIONS = {
    name: f"places[{i}]" for i, name in enumerate(ACCOUNT_HEADERS) if name in MEASURES
}
_FILE_STATUS_SQL = """
    CASE WHEN records = 0 THEN 'no_records'
         WHEN lacks_columns THEN 'missing_columns'
         WHEN bad IS NOT NULL THEN 'bad_cell'
         ELSE 'loaded' END"""


def accounts_strict_load(
    spark: SparkSession, folder: str, output: str | None = None, strict: bool = False
) -> DataFrame:
    """Load only the CSV files whose measure values all parse, and return a per-file status report.

    Files with a missing measure column or a bad cell go to ``quarantine`` in full. For other files, valid
    records go to ``accounts`` and rejected ones to ``quarantine``. The report, written to ``files``,
    identifies the first bad cell in the leftmost affected column. With ``strict``, a bad cell raises
    ``BadCellError`` before any output is written.
    """
    records = materialize(
        cast_and_validate_records(
            extract_csv_sheets(read_account_files(spark, folder)), FILE_IDS, "record_no"
        )
    )
    file_report = materialize(_validate_files(records))
    if strict and (
        bad_file := file_report.filter("status = 'bad_cell'").orderBy("file_id").first()
    ):
        raise BadCellError(
            f"file {bad_file.file_id}, record {bad_file.bad_record_no}",
            bad_file.bad_measure,
            bad_file.bad_text,
        )
    records_with_status = records.join(
        project(file_report, *FILE_IDS, "status"), [*FILE_IDS]
    )
    parsed = split_by_validity(
        with_columns(
            records_with_status, reason="coalesce(reason, nullif(status, 'loaded'))"
        ),
        FILE_IDS,
        "record_no",
    )
    return Output(spark, output).tables(
        files=file_report, accounts=parsed.accepted, quarantine=parsed.rejected
    )["files"]


def _validate_files(records: DataFrame) -> DataFrame:
    def build_bad_cell_expr(measure: str, position: str) -> str:
        text = f"get(fields, {position})"
        cell = f"struct({position} AS place, record_no, {literal(measure)} AS measure, {text} AS text)"
        return f"if({measure} IS NULL AND {is_invalid_number(text)}, {cell}, NULL)"

    accepted_filter = "FILTER (WHERE reason IS NULL)"
    file_stats = aggregate(
        records,
        FILE_IDS,
        records=f"count(*) {accepted_filter}",
        figures=f"sum(size(array_compact(array({', '.join(MEASURES)})))) {accepted_filter}",
        lacks_columns=f"bool_or(least({', '.join(_MEASURE_POSITIONS.values())}) < 0)",
        bad=f"min(least({', '.join(build_bad_cell_expr(*item) for item in _MEASURE_POSITIONS.items())})) {accepted_filter}",
    )
    return project(
        with_columns(file_stats, status=_FILE_STATUS_SQL),
        *FILE_IDS,
        "status",
        **{
            f"bad_{field}": f"if(status = 'bad_cell', bad.{field}, NULL)"
            for field in ("measure", "record_no", "text")
        },
        **{
            f"loaded_{count_col}": f"if(status = 'loaded', {count_col}, 0)"
            for count_col in ("records", "figures")
        },
    )
