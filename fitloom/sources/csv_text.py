"""Parse a column of whole CSV files into records and fields entirely in the JVM.

Spark's CSV reader applies one header to all files, but delivered files may reorder or omit columns.
Each file is therefore parsed into its own *sheet*: a row with an optional error code in ``problem``,
a ``header``, and ``records``, each with a ``number`` and ``fields``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from fitloom.functions.sql import literal, quote
from fitloom.operators.columns import with_columns, project

EMPTY = "empty"
BROKEN = "broken"

_BYTE_ORDER_MARK = "\N{ZERO WIDTH NO-BREAK SPACE}"
# An opening quote is recognised only at the start of a field. All quantifiers are possessive, so matching
# takes linear time and constant stack space regardless of field length.
_QUOTED_FIELD_PREFIX = r'"(?:[^"]++|"")*+'
_REST_OF_FIELD = r"(?:[^,\r\n]++|\r(?!\n))*+"
_ANY_FIELD = rf'(?:{_QUOTED_FIELD_PREFIX}"?+)?+{_REST_OF_FIELD}'
_RECORD = rf"({_ANY_FIELD}(?:,{_ANY_FIELD})*+)(?:\r?\n|\z)"
_CLOSED_FIELD = rf'(?:{_QUOTED_FIELD_PREFIX}"|(?!"))[^,]*+'


def _fields(record_sql: str) -> str:
    raw_fields_sql = f"regexp_extract_all(concat({record_sql}, ','), {literal(f'({_CLOSED_FIELD}),')})"
    unquoted_sql = """regexp_replace(substr(field, 2), '"("?)', '$1')"""
    return f"""transform({raw_fields_sql}, field -> if(startswith(field, '"'), {unquoted_sql}, field))"""


def parse_csv_sheets(
    files_df: DataFrame, id_cols: Sequence[str], text_col: str
) -> DataFrame:
    """Parse each CSV file into one sheet row.

    ``problem`` is ``EMPTY`` if the file has no non-empty lines, or ``BROKEN`` if it has an unterminated quote.
    Empty lines are skipped, and records are numbered from 1 after the header.
    """
    text_sql = f"coalesce({quote(text_col)}, '')"
    without_bom_sql = f"if(startswith({text_sql}, '{_BYTE_ORDER_MARK}'), substr({text_sql}, 2), {text_sql})"
    lines_df = project(
        files_df,
        *id_cols,
        lines=f"array_remove(regexp_extract_all({without_bom_sql}, {literal(_RECORD)}), '')",
    )
    # An unterminated quote consumes the rest of the file, so only the last record needs checking.
    quotes_closed_sql = "element_at(lines, -1) RLIKE " + literal(
        rf"\A{_CLOSED_FIELD}(?:,{_CLOSED_FIELD})*+\z"
    )
    problem_sql = f"CASE WHEN size(lines) = 0 THEN '{EMPTY}' WHEN NOT {quotes_closed_sql} THEN '{BROKEN}' END"
    record_sql = f"struct(i + 1 AS number, {_fields('line')} AS fields)"
    return project(
        with_columns(lines_df, problem=problem_sql),
        *id_cols,
        "problem",
        header=f"if(problem IS NULL, {_fields('get(lines, 0)')}, NULL)",
        records=f"if(problem IS NULL, transform(slice(lines, 2, size(lines)), (line, i) -> {record_sql}), NULL)",
    )
