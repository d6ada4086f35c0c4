"""Test CSV and workbook ingestion against reference parsers. The malformed files are synthetic test data."""

import random
import re

import pyarrow.parquet as pq
import pytest

from fitloom.plans.accounts import loading
from fitloom.runtime import create_parameter_table
from fitloom.sources.csv_text import parse_csv_sheets
from fitloom.sources.schemas import ACCOUNT_FILES, ACCOUNT_HEADERS
from tests.support.odd_tables import write_table
from tests.support.plain_files import (
    build_workbook,
    parse_csv_records,
    decimal,
    parse_typed_record,
    deduplicate_column_names,
    parse_workbook_rows,
)

CONSUMPTION_HEADER = ACCOUNT_HEADERS["consumption"]
EDGE_CASE_FILES = [
    None,
    "\ufeff\r\n\n",
    "Year\n",
    'Year,Services\n2000,"1,2',
    'Year,Services\n2000,"ends in a doubled quote""\n',
    f'\ufeff"Year",{CONSUMPTION_HEADER},{CONSUMPTION_HEADER},{CONSUMPTION_HEADER}\r\n\r\n2000,"1,234.5",2,3\r\n"2,001.0",(D)\r\n',
    '\nServices,services ,Year,Notes\n1,2,2000,"two\n\nlines, ""quoted"""\n1,2,2001,x,extra\n""\n \n4,,2000',
    'Year,,\n0\n10000\n1999.5\nSource: a 5" disk\n1\n9999,,"' + "long " * 20_000 + '"',
    "Services\n1\n",
]


@pytest.fixture(scope="module")
def files(tables) -> list[tuple]:
    sample = pq.read_table(
        f"{tables}/account_files.parquet", columns=list(ACCOUNT_FILES.columns)
    ).to_pylist()
    return [(file_id, 7, text) for file_id, text in enumerate(EDGE_CASE_FILES)] + [
        tuple(row.values()) for row in sample
    ]


@pytest.fixture(scope="module")
def folder(files, tmp_path_factory) -> str:
    path = tmp_path_factory.mktemp("deliveries")
    write_table(path, ACCOUNT_FILES, files)
    return str(path)


def iter_parseable_files(files):
    for file_id, economy_id, text in files:
        if records := parse_csv_records(text):
            yield file_id, economy_id, records[0], records[1:]


def test_csv_parsing_matches_stdlib_on_random_text(spark):
    rng = random.Random(0)
    texts = [
        "".join(rng.choices(["a", "é", " ", ",", ",", '"', '"', "\n", "\r\n"], k=10))
        for _ in range(3000)
    ]
    expected = {
        text_id: records
        for text_id, text in enumerate(texts)
        if (records := parse_csv_records(text))
    }
    sheets = parse_csv_sheets(
        create_parameter_table(spark, enumerate(texts), "id int, text string"),
        ["id"],
        "text",
    ).collect()
    actual = {
        row.id: [row.header, *(record.fields for record in row.records)]
        for row in sheets
        if row.id in expected
    }
    assert len(expected) > 1000 and actual == expected


def test_csv_load_matches_reference_and_quarantines_invalid_input(
    spark, files, folder, tmp_path
):
    expected = [
        (file_id, economy_id, record_no, *typed_record)
        for file_id, economy_id, header, records in iter_parseable_files(files)
        for record_no, fields in enumerate(records, start=1)
        if (typed_record := parse_typed_record(header, fields))
    ]
    assert sorted(
        loading.accounts_csv_load(spark, folder, str(tmp_path)).collect()
    ) == sorted(expected)
    quarantined = (
        spark.read.parquet(str(tmp_path / "quarantine"))
        .filter("file_id < 7")
        .sort("file_id", "record_no")
    )
    assert [
        (row.file_id, row.record_no, row.reason) for row in quarantined.collect()
    ] == [
        (0, None, "empty"),
        (1, None, "empty"),
        (2, None, "no_records"),
        (3, None, "broken"),
        (4, None, "broken"),
        (6, 2, "too_many_fields"),
        (6, 3, "no_year"),
        (6, 4, "no_year"),
    ]


def test_csv_delivery_check_matches_reference(spark, files, folder):
    expected = {
        file_id: ("broken" if parse_csv_records(text) is None else "empty", *[None] * 6)
        for file_id, _, text in files
    }
    for file_id, _, header, records in iter_parseable_files(files):
        missing_columns = set(ACCOUNT_HEADERS.values()) - set(
            deduplicate_column_names(header)
        )
        expected[file_id] = (
            "missing_columns" if missing_columns else "ok",
            len(missing_columns),
            min(missing_columns, default=None),
            sum(
                name not in ACCOUNT_HEADERS.values()
                for name in deduplicate_column_names(header)
            ),
            len(records),
            sum(len(fields) < len(header) for fields in records),
            sum(len(fields) > len(header) for fields in records),
        )
    assert {
        row[0]: row[1:] for row in loading.csv_delivery_check(spark, folder).collect()
    } == expected


def test_csv_column_catalog_matches_reference(spark, files, folder):
    expected = []
    for file_id, _, header, records in iter_parseable_files(files):
        padded_records = [
            fields + [""] * len(header)
            for fields in records
            if len(fields) <= len(header)
        ]
        for position, name in enumerate(deduplicate_column_names(header)):
            cells = [fields[position].strip() for fields in padded_records]
            cells = [
                cell for cell in cells if cell not in ("", "NA", "N/A", "NaN", "nan")
            ]
            inferred_type = "string" if None in map(decimal, cells) else "double"
            if all(re.fullmatch("[+-]?[0-9]+", cell) for cell in cells):
                inferred_type = "integer" if cells else "empty"
            expected.append(
                (
                    file_id,
                    position,
                    name,
                    inferred_type,
                    len(padded_records) - len(cells),
                )
            )
    assert sorted(loading.csv_column_catalog(spark, folder).collect()) == sorted(
        expected
    )


def test_csv_load_reads_files_from_directory(spark, tmp_path):
    (tmp_path / "account_files").mkdir()
    (tmp_path / "account_files" / "12-34.csv").write_bytes(EDGE_CASE_FILES[5].encode())
    (tmp_path / "account_files" / "readme.txt").write_text("Year\n2000\n")
    (tmp_path / "account_files" / "12-35.csv").touch()
    (tmp_path / "account_files" / "no ids, 100%.csv").write_text("Year\n")
    loaded_df = loading.accounts_csv_load(spark, str(tmp_path), str(tmp_path / "out"))
    assert sorted(
        pq.read_table(tmp_path / "out" / "quarantine")["reason"].to_pylist()
    ) == ["empty", "no_records"]
    actual = loaded_df.select(
        "economy_id", "file_id", "acct_year", "consumption", "consumption_1"
    ).sort("acct_year")
    assert actual.collect() == [(12, 34, 2000, 1234.5, 2.0), (12, 34, 2001, None, None)]


def test_workbook_load_matches_reference_on_sample_data(spark, tables):
    expected = []
    for workbook in pq.read_table(f"{tables}/account_books.parquet").to_pylist():
        rows = parse_workbook_rows(workbook["xlsx_bytes"], "Merged Data")
        header = rows.pop(1, {})
        for sheet_row, cells in rows.items():
            if typed_record := parse_typed_record(
                list(header.values()), [cells.get(column, "") for column in header]
            ):
                expected.append((workbook["book_id"], sheet_row, *typed_record))
    assert expected and sorted(
        loading.workbook_load(spark, tables).collect()
    ) == sorted(expected)


def test_workbook_load_handles_edge_case_files_in_directory(spark, tmp_path):
    strings = [
        "<t>Year</t>",
        "<r><t>Serv</t></r><r><t>ices</t></r><rPh><t>hint</t></rPh>",
        "<t> 1,234.5_x000D_</t>",
    ]
    sheet = """
        <row r="1"><c r="B1" t="s"><v>0</v></c><c t="s"><v>1</v></c>
            <c r="AB1" t="inlineStr"><is><t>Medicare</t></is></c></row>
        <row><c r="B2"><v>2000</v></c><c r="C2" t="s"><v>2</v></c><c r="AB2"><f>1+1</f><v>2</v></c></row>
        <row r="5"><c r="B5" t="str"><f>X</f><v>2001</v></c><c t="b"><v>1</v></c><c r="AB5" t="e"><v>#N/A</v></c>
            <c r="AZ5"><v>1</v></c></row>
        <row r="6"><c r="B6"><v>2000</v></c><c r="C6" t="s"/><c r="AB6"><v>1.5E-2</v></c></row>
        <row r="7"><c r="B7" t="inlineStr"><is><t>Source</t></is></c></row>"""
    valid = build_workbook({"Merged Data (old)": "", "Merged Data": sheet}, strings)
    workbooks = [
        valid,
        valid[:300],
        build_workbook({"merged data": sheet}),
        build_workbook({"Merged Data": sheet}),
        b"text",
    ]
    (tmp_path / "account_books").mkdir()
    for book_id, content in enumerate(workbooks):
        (tmp_path / "account_books" / f"{book_id}.xlsx").write_bytes(content)

    loaded_df = loading.workbook_load(spark, str(tmp_path), str(tmp_path / "out"))
    actual = (
        loaded_df.select("book_id", "sheet_row", "acct_year", "services", "medicare")
        .sort("sheet_row")
        .collect()
    )
    assert actual == [
        (0, 2, 2000, 1234.5, 2.0),
        (0, 5, 2001, None, None),
        (0, 6, 2000, None, 0.015),
    ]
    expected_errors = ["unreadable", "no_sheet", "unreadable", "unreadable"]
    quarantined = (
        spark.read.parquet(str(tmp_path / "out" / "quarantine"))
        .sort("book_id")
        .collect()
    )
    assert [row.reason for row in quarantined] == ["no_year", *expected_errors]
    report = (
        loading.workbook_delivery_check(spark, str(tmp_path)).sort("book_id").collect()
    )
    assert [row.status for row in report] == ["missing_columns", *expected_errors]
    assert (
        report[0].missing_columns,
        report[0].unknown_columns,
        report[0].records,
    ) == (25, 0, 4)
