from datetime import datetime

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException

from fitloom.runtime import create_parameter_table
from fitloom.sources.csv_files import (
    dedupe_names,
    infer_types,
    read_csv_as_strings,
    read_csv,
)
from fitloom.sources.output import Output
from fitloom.sources.schemas import YEARLY_ACCOUNTS, SchemaError, Table
from fitloom.sources.tables import read_checked, read_files, read_table
from tests.support.compare import assert_same_rows
from tests.support.spark import get_query_plan, settings

TABLE = Table(
    "things",
    {
        "id": "bigint",
        "size": "int",
        "price": "double",
        "second": "string",
        "batch": "int",
    },
    headers={"second": "Note.1"},
    defaults={"batch": "7"},
)
SPARK_ERRORS = (PySparkException, Py4JJavaError)


def test_duplicate_column_names_get_numeric_suffixes():
    assert dedupe_names(["X", "Y", "X", "X"]) == ["X", "Y", "X.1", "X.2"]


def test_infers_column_types(spark, tmp_path):
    (tmp_path / "in.csv").write_text('X,X,Name\n1,NA,"a, ""b"""\n,2.5,\n3,NaN,c\n')
    df, _ = infer_types(read_csv_as_strings(spark, str(tmp_path / "in.csv")))
    assert df.dtypes == [("X", "bigint"), ("X.1", "double"), ("Name", "string")]
    assert df.collect() == [(1, None, 'a, "b"'), (None, 2.5, None), (3, None, "c")]


def test_clean_numeric_columns_are_cast_without_reparsing(spark, tmp_path):
    (tmp_path / "in.csv").write_text(
        "whole,fraction,marked\n-7,1.0E-4,NA\n-7,1.0E-4,NA\n,,\n+08,2,3\n"
    )
    df, _ = infer_types(read_csv_as_strings(spark, str(tmp_path / "in.csv")))
    assert df.dtypes == [
        ("whole", "bigint"),
        ("fraction", "double"),
        ("marked", "bigint"),
    ]
    assert df.collect() == [
        (-7, 1e-4, None),
        (-7, 1e-4, None),
        (None, None, None),
        (8, 2.0, 3),
    ]
    plan = get_query_plan(df)
    assert "regexp_extract" not in plan
    assert plan.count("RLIKE") == 1


def test_csv_columns_map_to_schema_by_name_or_header(spark, tmp_path):
    text = '\ufeffNote,PRICE,Note,Size,ID\nx,1.5,"two\nlines",2.0,9007199254740993\ny,NA,,,1\n'
    (tmp_path / "things.csv").write_text(text, encoding="utf-8")
    actual = read_table(spark, str(tmp_path), TABLE).select(*TABLE.columns).collect()
    assert actual == [
        (9007199254740993, 2, 1.5, "two\nlines", 7),
        (1, None, None, None, 7),
    ]


@pytest.mark.parametrize("notes", ["second,other", "Note,Note"])
def test_rejects_files_with_inconsistent_column_order(spark, tmp_path, notes):
    (tmp_path / "things.csv").mkdir()
    (tmp_path / "things.csv" / "a.csv").write_text(
        f"id,size,price,{notes}\n1,2,3,x,y\n"
    )
    (tmp_path / "things.csv" / "b.csv").write_text(
        f"size,id,price,{notes}\n2,1,3,x,y\n"
    )
    with pytest.raises((*SPARK_ERRORS, SchemaError)):
        read_table(spark, str(tmp_path), TABLE).collect()


def test_reads_multiple_files_with_duplicate_column_names(spark, tmp_path):
    (tmp_path / "things.csv").mkdir()
    (tmp_path / "things.csv" / "a.csv").write_text(
        "id,size,price,Note,Note\n1,2,3,x,y\n"
    )
    (tmp_path / "things.csv" / "b.csv").write_text(
        '\ufeffid,size,price,"Note",Note\r\n4,5,6,v,w\r\n', encoding="utf-8"
    )
    assert sorted(
        read_table(spark, str(tmp_path), TABLE).select("id", "second").collect()
    ) == [(1, "y"), (4, "w")]


def test_large_csv_without_multiline_fields_is_split_into_partitions(spark, tmp_path):
    (tmp_path / "things.csv").write_text(
        "id,size,price,second\n" + '1,2,3,"a, ""b"""\n' * 5_000
    )
    with settings(spark, {"spark.sql.files.maxPartitionBytes": 20_000}):
        df = read_table(spark, str(tmp_path), TABLE)
        assert df.rdd.getNumPartitions() >= 4
        assert df.groupBy("second").count().collect() == [('a, "b"', 5_000)]


def test_economy_id_is_optional_only_when_years_are_unique(spark, tmp_path):
    def read_accounts(records):
        (tmp_path / "yearly_accounts.csv").write_text(
            f"record_id,economy,Year\n{records}"
        )
        return read_checked(
            spark, str(tmp_path), YEARLY_ACCOUNTS, ["economy_id", "acct_year"]
        )

    assert read_accounts("1,a,2000\n2,a,2001\n3,a,\n4,a,\n").count() == 4
    with pytest.raises(SchemaError, match="needs economy_id"):
        read_accounts("1,a,2000\n2,b,2000\n")


def test_read_files_includes_empty_files_without_local_table_scan(spark, tmp_path):
    input_dir = tmp_path / "late, with space"
    input_dir.mkdir()
    assert read_files(spark, str(input_dir), "*.csv").collect() == []
    for name, content in {
        "full 1%.csv": b"x",
        "empty.csv": b"",
        "other.txt": b"",
    }.items():
        (input_dir / name).write_bytes(content)
    files_df = read_files(spark, str(input_dir), "*.csv")
    assert sorted(files_df.collect()) == [("empty.csv", None), ("full 1%.csv", b"x")]
    assert "LocalTableScan" not in get_query_plan(files_df)


def test_type_mismatch_error_includes_column_name(spark, tmp_path):
    (tmp_path / "things.csv").write_text("id,size,price,second\n1,2.5,1,x\n")
    with pytest.raises(SPARK_ERRORS, match="Column size holds no int: 2.5"):
        read_table(spark, str(tmp_path), TABLE).collect()


def test_schema_validation_reports_all_errors(spark, tmp_path):
    spark.range(1).selectExpr("id", "'big' AS size").write.parquet(
        str(tmp_path / "things.parquet")
    )
    assert read_checked(spark, str(tmp_path), TABLE, ["id"]).columns == ["id", "size"]
    with pytest.raises(
        ValueError, match="things.*size is string, not int; price is missing"
    ):
        read_checked(spark, str(tmp_path), TABLE)
    with pytest.raises(FileNotFoundError, match="things.csv"):
        read_table(spark, str(tmp_path / "elsewhere"), TABLE)


def test_csv_round_trip_is_lossless(spark, tmp_path):
    rows = [
        (2**63 - 1, 0.1 + 0.2, ' a,"b"\nc ', datetime(2025, 3, 30, 2, 30, 0, 1)),
        (0, 5e-324, None, None),
    ]
    df = create_parameter_table(
        spark, rows, "id long, x double, text string, at timestamp_ntz"
    )
    assert_same_rows(Output(spark, str(tmp_path)).csv("export", df), df, rtol=0)


def test_read_csv_fails_on_header_mismatch(spark, tmp_path):
    (tmp_path / "in.csv").write_text("b,a\n1,2\n")
    with pytest.raises(SPARK_ERRORS):
        read_csv(spark, str(tmp_path / "in.csv"), "a int, b int").collect()


def test_rerun_overwrites_only_its_own_outputs(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("mine")
    writer = Output(spark, str(tmp_path))
    assert not writer.has("first")
    writer.tables(first=spark.range(5), second=lambda: spark.range(2))
    assert writer.table("first", spark.range(3)).count() == 3
    assert (
        writer.has("first")
        and writer.read("second").count() == 2
        and (tmp_path / "notes.txt").exists()
    )
    assert [
        spark.read.parquet(str(backup)).count()
        for backup in (tmp_path / "_replaced").iterdir()
    ] == [5]


def test_failed_rerun_preserves_previous_output(spark, tmp_path):
    writer = Output(spark, str(tmp_path))
    writer.table("result", spark.range(5))
    with pytest.raises(SPARK_ERRORS):
        writer.table("result", spark.range(5).filter("raise_error('stop') IS NULL"))
    assert writer.read("result").count() == 5


def test_default_output_path_is_unique_under_checkpoint_dir(spark):
    first_path = Output(spark).path("x")
    second_path = Output(spark).path("x")
    assert first_path != second_path and first_path.startswith(
        spark.conf.get("spark.checkpoint.dir")
    )
