"""Tests for strict cell validation and schema inference when loading synthetic CSV files."""

import pytest
from pyspark.sql import DataFrameReader

from fitloom.catalog import JOBS
from fitloom.sources.schemas import ACCOUNT_FILES, ACCOUNT_HEADERS, BadCellError
from tests.support.compare import assert_same_rows
from tests.support.odd_tables import write_table

# Reverse the column order so that the leftmost column in a file is not the first measure.
COLUMNS = list(reversed(ACCOUNT_HEADERS))


def build_csv_text(*records: dict, columns=COLUMNS) -> str:
    lines = [ACCOUNT_HEADERS, *({"acct_year": "2000"} | record for record in records)]
    return "\n".join(
        ",".join(f'"{line.get(name, "1,000")}"' for name in columns) for line in lines
    )


@pytest.fixture(scope="module")
def deliveries(tmp_path_factory) -> str:
    csv_texts = [
        build_csv_text({}, {"gdp": "NA"}, {"acct_year": "Note", "gdp": "(D)"}),
        build_csv_text({"income": "(D)"}, {"services": " 1,2 p"}, {"services": "inf"}),
        build_csv_text({"gdp": "(D)"}, columns=COLUMNS[1:]),
        build_csv_text({"acct_year": "Note"}, columns=COLUMNS[1:]),
        None,
    ]
    input_dir = tmp_path_factory.mktemp("strict")
    write_table(
        input_dir,
        ACCOUNT_FILES,
        [(file_id, 7, text) for file_id, text in enumerate(csv_texts)],
    )
    return str(input_dir)


def test_strict_load_accepts_or_rejects_entire_file(spark, deliveries, tmp_path):
    assert sorted(
        JOBS["accounts_strict_load"](spark, deliveries, str(tmp_path)).collect()
    ) == [
        (0, 7, "loaded", None, None, None, 2, 53),
        (1, 7, "bad_cell", "services", 2, " 1,2 p", 0, 0),
        (2, 7, "missing_columns", None, None, None, 0, 0),
        (3, 7, "no_records", None, None, None, 0, 0),
        (4, 7, "no_records", None, None, None, 0, 0),
    ]
    permissive_df = JOBS["accounts_csv_load"](spark, deliveries).filter("file_id = 0")
    assert_same_rows(spark.read.parquet(str(tmp_path / "accounts")), permissive_df)
    quarantined_rows = (
        spark.read.parquet(str(tmp_path / "quarantine"))
        .sort("file_id", "record_no")
        .collect()
    )
    assert [row.reason for row in quarantined_rows] == [
        "no_year",
        *["bad_cell"] * 3,
        "missing_columns",
        "no_year",
        "empty",
    ]


def test_strict_load_reports_bad_cell_and_writes_no_output(spark, deliveries, tmp_path):
    with pytest.raises(
        BadCellError, match="file 1, record 2, services is not a number: ' 1,2 p'"
    ):
        JOBS["accounts_strict_load"](spark, deliveries, str(tmp_path), strict=True)
    assert not list(tmp_path.iterdir())


@pytest.mark.parametrize(
    "name",
    [
        "growth_features_lasso",
        "growth_features_forest",
        "growth_lasso",
        "growth_forest",
    ],
)
def test_strict_forecast_raises_on_bad_cell(spark, odd_tables, name):
    with pytest.raises(BadCellError, match="is not a number"):
        JOBS[name](spark, odd_tables, strict=True)


def test_schema_is_inferred_across_files_without_data_loss(spark, tmp_path):
    (tmp_path / "things.csv").mkdir()
    header = "id,late fraction,blank,code,huge\n"
    (tmp_path / "things.csv" / "a.csv").write_text(
        f"{header}9007199254740993,1,,7,{10**30}\n +1 ,NA,N/A, M,\n"
    )
    (tmp_path / "things.csv" / "b.csv").write_text(f"{header},2.5, ,NA,1\n")
    report = (
        JOBS["csv_inferred_load"](spark, str(tmp_path), str(tmp_path / "out"))
        .sort("position")
        .collect()
    )
    assert [row.inferred_type for row in report] == [
        "integer",
        "double",
        "empty",
        "string",
        "integer",
    ]
    assert report[1] == ("things", 1, "late fraction", "double", 3, 1, 1.0, 2.5, 1.75)
    assert report[3][4:] == (3, 1, None, None, None)
    assert set(spark.read.parquet(str(tmp_path / "out" / "things")).collect()) == {
        (9007199254740993, 1.0, None, "7", 10**30),
        (1, None, None, " M", None),
        (None, 2.5, None, None, 1),
    }


def test_report_does_not_scan_output_table(spark, tmp_path, monkeypatch):
    original_read = DataFrameReader.parquet
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    def read_with_row_count(reader, *paths):
        df = original_read(reader, *paths)
        return df.mapInArrow(count_rows, df.schema)

    monkeypatch.setattr(DataFrameReader, "parquet", read_with_row_count)
    (tmp_path / "things.csv").write_text("id\n1\n2\n")
    report = JOBS["csv_inferred_load"](spark, str(tmp_path)).collect()
    assert report == [("things", 0, "id", "integer", 2, 0, 1.0, 2.0, 1.5)]
    assert rows_read.value == 0


def test_report_counts_duplicate_and_null_rows_and_refreshes_on_rerun(spark, tmp_path):
    def load_and_profile(csv_body: str) -> list[tuple]:
        (tmp_path / "things.csv").write_text(f"total,columns,a.`b\n{csv_body}")
        report = (
            JOBS["csv_inferred_load"](spark, str(tmp_path), str(tmp_path / "out"))
            .sort("position")
            .collect()
        )
        assert (
            spark.read.parquet(str(tmp_path / "out" / "things")).count()
            == report[0].total_rows
        )
        return [row[3:] for row in report]

    (tmp_path / "nothing.csv").write_text("")
    assert load_and_profile('1,"two\nlines",\n1,"two\nlines",\n,,\n4,NA,\n') == [
        ("integer", 4, 1, 1.0, 4.0, 2.0),
        ("string", 4, 2, None, None, None),
        ("empty", 4, 4, None, None, None),
    ]
    assert load_and_profile("") == [("empty", 0, 0, None, None, None)] * 3


# Synthetic boundary cases for each type: (raw values, inferred type, stored type, stored values).
EDGE_CASES = {
    "ids": (
        [str(2**63 - 1), str(-(2**63)), "007"],
        "integer",
        "bigint",
        [2**63 - 1, -(2**63), 7],
    ),
    "wide": ([str(2**63), "1", "NA"], "integer", "decimal(38,0)", [2**63, 1, None]),
    "too_wide": (
        [str(10**38), "1", "NA"],
        "integer",
        "string",
        [str(10**38), "1", None],
    ),
    "too_large": (
        ["1.0e999", "1.5", " "],
        "double",
        "string",
        ["1.0e999", "1.5", None],
    ),
    "whole_zero": (["-0", "3", "nan"], "integer", "bigint", [0, 3, None]),
    "signed_zero": (["-0", "3.", "NaN"], "double", "double", [-0.0, 3.0, None]),
    "padded_whole": (["\u00a01\u2003", "+2", ""], "integer", "bigint", [1, 2, None]),
    "padded": (["1.5\u00a0", ".5", "2.5E-1"], "double", "double", [1.5, 0.5, 0.25]),
    "almost": (["12.5f", "1", "N/A"], "string", "string", ["12.5f", "1", None]),
}


def test_report_matches_output_table(spark, tmp_path):
    lines = [EDGE_CASES, *zip(*(raw_values for raw_values, *_ in EDGE_CASES.values()))]
    (tmp_path / "things.csv").write_text(
        "\n".join(map(",".join, lines)), encoding="utf-8"
    )
    report = (
        JOBS["csv_inferred_load"](spark, str(tmp_path), str(tmp_path / "out"))
        .sort("position")
        .collect()
    )
    output_df = spark.read.parquet(str(tmp_path / "out" / "things"))
    dtypes = dict(output_df.dtypes)
    columns = output_df.toArrow().to_pydict()
    for row, (name, (_, inferred_type, stored_type, values)) in zip(
        report, EDGE_CASES.items(), strict=True
    ):
        assert (dtypes[name], columns[name]) == (stored_type, values)
        numbers = [
            float(value)
            for value in values
            if value is not None and stored_type != "string"
        ]
        expected_stats = (
            (min(numbers), max(numbers), sum(numbers) / len(numbers))
            if numbers
            else (None, None, None)
        )
        assert repr(row[2:]) == repr(
            (name, inferred_type, 3, values.count(None), *expected_stats)
        )
