"""Test unpivoting student answers to long format, using synthetic questionnaires."""

import random
from collections import Counter

from fitloom.catalog import JOBS
from fitloom.runtime import create_parameter_table
from fitloom.sources.schemas import ITEMS, STUDENTS
from tests.support.spark import get_shuffle_write_bytes

SCHEMA = ", ".join(
    f"{name} {STUDENTS.columns[name]}" for name in ("idstud", "idschool", *ITEMS)
)


def run_answers_long(spark, folder, rows):
    create_parameter_table(spark, rows, SCHEMA).write.parquet(
        str(folder / "students.parquet")
    )
    return JOBS["student_answers_long"](spark, str(folder))


def measure_shuffle_bytes(df):
    bytes_before = get_shuffle_write_bytes(df.sparkSession)
    df.write.format("noop").mode("append").save()
    return get_shuffle_write_bytes(df.sparkSession) - bytes_before


def test_removes_only_exact_duplicates_and_preserves_values(spark, tmp_path):
    nulls = [None] * len(ITEMS)
    rows = [
        (1, 7, -(2**31), 2**31 - 1, 0, -1, 999, *nulls[5:]),
        (2, None, *nulls[1:], 4),
        (3, 7, *nulls),
        (4, 7, 1, 23, *nulls[2:]),
        (4, 7, 12, 3, *nulls[2:]),
        (4, 7, None, 1, 23, *nulls[3:]),
        (4, 8, 1, 23, *nulls[2:]),
        (None, None, *range(len(ITEMS))),
    ]
    result = run_answers_long(spark, tmp_path, rows * 3)
    expected = [
        (*row[:2], item, answer)
        for row in rows
        for item, answer in zip(ITEMS, row[2:])
        if answer is not None
    ]
    assert result.dtypes == [
        ("idstud", "bigint"),
        ("idschool", "bigint"),
        ("item", "string"),
        ("answer", "int"),
    ]
    assert Counter(map(tuple, result.collect())) == Counter(expected)


def test_empty_input_returns_no_rows(spark, tmp_path):
    assert run_answers_long(spark, tmp_path, []).collect() == []


def test_shuffles_fewer_bytes_than_wide_distinct(spark, tmp_path):
    rng = random.Random(0)
    rows = [
        (student_id, student_id // 30, *rng.choices([1, 2, 3, 4, None], k=len(ITEMS)))
        for student_id in range(10_000)
    ]
    result = run_answers_long(spark, tmp_path, rows)
    assert (
        result._jdf.queryExecution().optimizedPlan().toString().count("from_csv(") == 1
    )
    wide_df = spark.read.parquet(str(tmp_path / "students.parquet")).distinct()
    assert measure_shuffle_bytes(result) < 0.75 * measure_shuffle_bytes(wide_df)


def test_deduplicates_before_shuffle(spark, tmp_path):
    duplicate_rows = [(1, 7, *range(len(ITEMS)))] * 20_000
    assert (
        measure_shuffle_bytes(run_answers_long(spark, tmp_path, duplicate_rows)) < 2_000
    )
