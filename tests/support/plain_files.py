"""Test workbook builder and pure-Python reference parsers for individual input files."""

from __future__ import annotations

import csv
import io
import math
import re
from collections.abc import Mapping, Sequence
from xml.dom import minidom
from zipfile import ZipFile

from fitloom.sources.schemas import ACCOUNT_HEADERS

_SPREADSHEET_NS = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
_RELATIONSHIPS_NS = (
    "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
)


def build_workbook(
    sheets: Mapping[str, str], shared_strings: Sequence[str] = ()
) -> bytes:
    """Build an XLSX workbook from XML fragments for each sheet's rows and the shared strings."""

    def build_rels_xml(targets: Sequence[tuple[str, str]]) -> str:
        template = '<Relationship Id="r{}" Type="{}/{}" Target="{}"/>'
        rels = (
            template.format(i, _RELATIONSHIPS_NS, rel_type, target)
            for i, (rel_type, target) in enumerate(targets)
        )
        return f"<Relationships>{''.join(rels)}</Relationships>"

    sheets_xml = "".join(
        f'<sheet name="{name}" sheetId="{9 - i}" r:id="r{i}"/>'
        for i, name in enumerate(sheets)
    )
    parts = [("worksheet", f"/xl/worksheets/tab{i}.xml") for i in range(len(sheets))]
    buffer = io.BytesIO()
    with ZipFile(buffer, "w") as archive:
        archive.writestr(
            "_rels/.rels", build_rels_xml([("officeDocument", "xl/workbook.xml")])
        )
        workbook = f'<workbook xmlns="{_SPREADSHEET_NS}" xmlns:r="{_RELATIONSHIPS_NS}"><sheets>{sheets_xml}</sheets></workbook>'
        archive.writestr("xl/workbook.xml", workbook)
        archive.writestr(
            "xl/_rels/workbook.xml.rels",
            build_rels_xml([*parts, ("sharedStrings", "sharedStrings.xml")]),
        )
        strings_xml = "".join(f"<si>{item}</si>" for item in shared_strings)
        archive.writestr(
            "xl/sharedStrings.xml",
            f'<sst xmlns="{_SPREADSHEET_NS}">{strings_xml}</sst>',
        )
        for (_, path), rows in zip(parts, sheets.values()):
            archive.writestr(
                path[1:],
                f'<worksheet xmlns="{_SPREADSHEET_NS}"><sheetData>{rows}</sheetData></worksheet>',
            )
    return buffer.getvalue()


def parse_csv_records(text: str | None) -> list[list[str]] | None:
    """Parse CSV text into rows, including the header. Return None if it is malformed."""
    lines = io.StringIO((text or "").removeprefix("\ufeff"), newline="")
    try:
        return [row for row in csv.reader(lines, strict=True) if row]
    except csv.Error:
        return None


def parse_workbook_rows(
    content: bytes | None, sheet_name: str
) -> dict[int, dict[str, str]]:
    """Return a sheet's cell values, keyed by row number and column letters."""
    if not content or b"PK\x05\x06" not in content[-22:]:
        return {}
    archive = ZipFile(io.BytesIO(content))

    def find_elements(path: str, tag: str) -> list:
        return (
            minidom.parseString(archive.read(path)).getElementsByTagName(tag)
            if path in archive.namelist()
            else []
        )

    def get_text(element, tag: str) -> str:
        return "".join(
            node.data
            for match in element.getElementsByTagName(tag)
            for node in match.childNodes
        )

    sheets = find_elements("xl/workbook.xml", "sheet")
    rel_ids = [
        sheet.getAttribute("r:id")
        for sheet in sheets
        if sheet.getAttribute("name") == sheet_name
    ]
    rels = find_elements("xl/_rels/workbook.xml.rels", "Relationship")
    shared_strings = [
        get_text(item, "t") for item in find_elements("xl/sharedStrings.xml", "si")
    ]
    rows = {}
    for target in (
        rel.getAttribute("Target") for rel in rels if rel.getAttribute("Id") in rel_ids
    ):
        for cell in find_elements(f"xl/{target}", "c"):
            column, row_number = re.fullmatch(
                r"([A-Z]+)(\d+)", cell.getAttribute("r")
            ).groups()
            cell_type = cell.getAttribute("t")
            value = get_text(cell, "v") or get_text(cell, "t")
            if cell_type not in ("e", "b"):
                rows.setdefault(int(row_number), {})[column] = (
                    shared_strings[int(value)] if cell_type == "s" else value
                )
    return rows


def deduplicate_column_names(header: Sequence[str]) -> list[str]:
    return [
        f"{name}.{header[:i].count(name)}" if name in header[:i] else name
        for i, name in enumerate(header)
    ]


def decimal(text: str) -> float | None:
    match = re.fullmatch(
        r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?", text.strip()
    )
    return float(match[0]) if match and math.isfinite(float(match[0])) else None


def parse_typed_record(header: Sequence[str], fields: Sequence[str]) -> tuple | None:
    """Parse a record's year and measures. Return None if it has extra fields or an invalid year."""
    cells = dict(zip(deduplicate_column_names(header), fields))
    year, *measures = (
        decimal(cells.get(name, "").replace(",", ""))
        for name in ACCOUNT_HEADERS.values()
    )
    return (
        (int(year), *measures)
        if len(fields) <= len(header) and year in range(1, 10_000)
        else None
    )
