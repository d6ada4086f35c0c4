"""Read one named sheet from each of many ``.xlsx`` workbooks, in parallel across the files.

Spark has no built-in XLSX reader, so tasks unzip each workbook and return its cells as strings, in
the same format as ``csv_text.parse_csv_sheets``. Column matching and number parsing are left to Spark.
"""

from __future__ import annotations

import io
import posixpath
import re
import zlib
from collections.abc import Iterable, Iterator, Sequence
from typing import Any
from xml.etree import ElementTree
from zipfile import BadZipFile, ZipFile

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from fitloom.operators.columns import project

UNREADABLE = "unreadable"
NO_SHEET = "no_sheet"

_SHEET_SCHEMA = "problem string, header array<string>, records array<struct<number: int, fields: array<string>>>"
_WORKBOOKS_PER_BATCH = 64
_MOST_ROWS, _MOST_COLUMNS = 1 << 20, 1 << 14
# Exceptions raised by corrupt archives, malformed XML and broken relationships within a workbook.
_CORRUPT_WORKBOOK_ERRORS = (
    BadZipFile,
    zlib.error,
    EOFError,
    OSError,
    RuntimeError,
    SyntaxError,
    LookupError,
    ValueError,
)


def parse_workbook_sheets(
    workbooks: DataFrame,
    id_columns: Sequence[str],
    content_column: str,
    sheet_name: str,
) -> DataFrame:
    """Parse the named sheet of each workbook, setting ``problem`` to ``UNREADABLE`` or ``NO_SHEET`` on failure.

    Row 1 is the header, and records keep their row numbers. Formulas return their cached results.
    Empty, error and boolean cells are read as null.
    """
    workbooks = project(workbooks, *id_columns, content_column)
    sheet_schema = StructType.fromDDL(_SHEET_SCHEMA)
    arrow_schema = to_arrow_schema(sheet_schema)

    def read_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), _WORKBOOKS_PER_BATCH):
                chunk = batch.slice(start, _WORKBOOKS_PER_BATCH)
                parsed = [
                    _read_sheet(content, sheet_name)
                    for content in chunk[content_column].to_pylist()
                ]
                sheets = pa.RecordBatch.from_pylist(parsed, arrow_schema)
                yield pa.record_batch(
                    chunk.columns[:-1] + sheets.columns,
                    [*id_columns, *arrow_schema.names],
                )

    return workbooks.mapInArrow(
        read_batches, StructType(workbooks.schema.fields[:-1] + sheet_schema.fields)
    )


def _read_sheet(content: bytes | None, sheet_name: str) -> dict[str, Any]:
    try:
        with ZipFile(io.BytesIO(content or b"")) as archive:
            workbook_path = _read_relationships(archive, "")["officeDocument"]
            relationships = _read_relationships(archive, workbook_path)
            sheets = ElementTree.fromstring(archive.read(workbook_path)).iterfind(
                "{*}sheets/{*}sheet"
            )
            sheet = next(
                (sheet for sheet in sheets if sheet.get("name") == sheet_name), None
            )
            if sheet is None:
                return {"problem": NO_SHEET}
            strings_xml = (
                archive.read(relationships["sharedStrings"])
                if "sharedStrings" in relationships
                else b"<sst/>"
            )
            shared_strings = [
                _extract_text(item)
                for item in ElementTree.fromstring(strings_xml).iterfind("{*}si")
            ]
            rel_id = {name.rpartition("}")[2]: value for name, value in sheet.items()}[
                "id"
            ]
            rows = dict(
                _iter_rows(
                    ElementTree.fromstring(archive.read(relationships[rel_id])),
                    shared_strings,
                )
            )
    except _CORRUPT_WORKBOOK_ERRORS:
        return {"problem": UNREADABLE}
    header = rows.pop(1, [])
    records = [
        {"number": row_number, "fields": cells[: len(header)]}
        for row_number, cells in rows.items()
    ]
    return {"header": header, "records": records}


def _read_relationships(archive: ZipFile, part_path: str) -> dict[str, str]:
    """Return the target paths of an archive part's relationships, keyed by both relationship ID and type."""
    folder, name = posixpath.split(part_path)
    relationships = {}
    for rel in ElementTree.fromstring(
        archive.read(posixpath.join(folder, "_rels", f"{name}.rels"))
    ):
        target = posixpath.normpath(posixpath.join("/", folder, rel.attrib["Target"]))[
            1:
        ]
        relationships[rel.attrib["Id"]] = relationships[
            posixpath.basename(rel.attrib["Type"])
        ] = target
    return relationships


def _extract_text(item: ElementTree.Element) -> str:
    """Extract the text of a plain or rich-text string item, excluding phonetic hints."""
    text = "".join(
        run.text or "" for run in [*item.iterfind("{*}t"), *item.iterfind("{*}r/{*}t")]
    )
    return re.sub(r"_x(00[0-9A-Fa-f]{2})_", lambda match: chr(int(match[1], 16)), text)


def _iter_rows(
    sheet: ElementTree.Element, shared_strings: list[str]
) -> Iterator[tuple[int, list[str | None]]]:
    """Yield each row's number and cell values. A row or cell without an address follows the previous one."""
    namespace = sheet.tag[: sheet.tag.find("}") + 1]
    cell_tag = f"{namespace}c"
    value_tag = f"{namespace}v"
    row_number = 0
    for row in sheet.iterfind(f"{namespace}sheetData/{namespace}row"):
        row_number = int(row.get("r", row_number + 1))
        column_number = 0
        cells = {}
        for cell in row.findall(cell_tag):
            address = cell.get("r")
            cell_type = cell.get("t", "n")
            column_number = (
                _parse_column_number(address) if address else column_number + 1
            )
            if cell_type in ("n", "str"):
                cells[column_number] = cell.findtext(value_tag)
            elif cell_type == "s" and (index := cell.findtext(value_tag)):
                cells[column_number] = shared_strings[int(index)]
            elif cell_type == "inlineStr":
                cells[column_number] = "".join(
                    map(_extract_text, cell.iterfind(f"{namespace}is"))
                )
        width = max(cells, default=0)
        if not 0 < row_number <= _MOST_ROWS or width > _MOST_COLUMNS:
            raise ValueError("A cell lies outside the sheet.")
        yield row_number, list(map(cells.get, range(1, width + 1)))


def _parse_column_number(address: str) -> int:
    """Return the 1-based column number of a cell address, e.g. 1 for "A7" and 28 for "AB7"."""
    number = 0
    for letter in address.rstrip("0123456789"):
        number = number * 26 + ord(letter) % 32
    return number
