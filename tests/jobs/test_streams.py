"""Streaming jobs must match batch results despite out-of-order rows, multiple micro-batches, restarts and crashes."""

import shutil
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from fitloom.catalog import JOBS
from fitloom.plans.accounts import sql as accounts
from fitloom.plans.accounts.releases import accounts_revision_upsert
from fitloom.plans.heights import sql as heights
from fitloom.plans.heights.study import height_batch_scoring
from fitloom.plans.indicators import sql as indicators
from fitloom.plans.survey import sql as survey
from fitloom.sources import schemas
from fitloom.sources.storage import Location
from fitloom.sources.stored_table import StoredTable
from fitloom.streaming.runner import BATCH_BYTES
from tests.support.compare import assert_same_rows, to_sorted_pandas, run_sql
from tests.support.odd_tables import to_arrow_table, generate_edge_case_rows
from tests.support.spark import settings

STREAMS = {
    "stream_teacher_means": (schemas.TEACHERS, survey.LATEST_TEACHER_MEANS),
    "stream_student_context": (schemas.STUDENTS, survey.STUDENTS_WITH_CONTEXT),
    "stream_growth_features": (
        schemas.YEARLY_ACCOUNTS,
        accounts.GROWTH_FEATURES_FOREST,
    ),
    "stream_series_trend": (schemas.INDICATOR_POINTS, indicators.LATEST_TREND),
    "stream_height_regression": (schemas.CHILD_HEIGHTS, heights.RUNNING_LINES),
    "stream_daily_model_error": (schemas.CHILD_HEIGHTS, heights.DAILY_MODEL_ERROR),
}


def write_input_batch(input_dir: Path, table: schemas.Table, rows: list[tuple]) -> None:
    table_dir = input_dir / f"{table.name}.parquet"
    table_dir.mkdir(exist_ok=True)
    pq.write_table(
        to_arrow_table(table, rows),
        table_dir / f"{len(list(table_dir.iterdir()))}.parquet",
    )


def run_with_injected_crash(
    run_job, *, after_commit: bool, commits_before: int = 0
) -> None:
    """Let `commits_before` commits succeed, then crash the job just before or just after the next one."""
    original_publish = Location.publish_text
    publish_calls = []

    def publish_and_crash(*args):
        publish_calls.append(args)
        if after_commit or len(publish_calls) <= commits_before:
            original_publish(*args)
        if len(publish_calls) > commits_before:
            raise InterruptedError("crash made up for the test")

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(Location, "publish_text", publish_and_crash)
        with pytest.raises(
            (StreamingQueryException, InterruptedError), match="crash made up"
        ):
            run_job()


@pytest.mark.parametrize("name", STREAMS)
def test_stream_matches_batch_result_after_crash_recovery(
    spark, odd_tables, tmp_path, name
):
    table, reference_sql = STREAMS[name]
    rows = generate_edge_case_rows(table)
    output_dir = str(tmp_path / "out")
    if table is schemas.STUDENTS:
        for lookup_table in ("teachers", "schools"):
            shutil.copy(Path(odd_tables) / f"{lookup_table}.parquet", tmp_path)
    if name == "stream_daily_model_error":
        height_batch_scoring(spark, odd_tables, output_dir)

    def run_job():
        return JOBS[name](spark, str(tmp_path), output_dir)

    write_input_batch(tmp_path, table, rows[: len(rows) // 2])
    run_with_injected_crash(run_job, after_commit=True)
    write_input_batch(tmp_path, table, rows[len(rows) // 2 : -2])
    run_with_injected_crash(run_job, after_commit=False)
    write_input_batch(tmp_path, table, rows[-2:])
    with settings(spark, {BATCH_BYTES.setting: 1}):
        assert_same_rows(run_job(), run_sql(odd_tables, reference_sql))


@pytest.mark.parametrize("name", STREAMS)
def test_stream_accepts_single_file_source(spark, tables, name):
    assert_same_rows(JOBS[name](spark, tables), run_sql(tables, STREAMS[name][1]))


def test_revision_can_delete_feature_row(spark, tmp_path):
    def build_release(record_id: int, year: int, value: str) -> tuple:
        return (record_id, 1, year, *[value] * len(schemas.MEASURES), None)

    def collect_labelled_years() -> list[int]:
        features_df = JOBS["stream_growth_features"](
            spark, str(tmp_path), str(tmp_path / "out")
        )
        return [row.acct_year for row in features_df.collect()]

    write_input_batch(
        tmp_path,
        schemas.YEARLY_ACCOUNTS,
        [build_release(1, 2000, "100"), build_release(2, 2001, "110")],
    )
    assert collect_labelled_years() == [2000]
    write_input_batch(tmp_path, schemas.YEARLY_ACCOUNTS, [build_release(3, 2001, "NA")])
    assert collect_labelled_years() == []


def test_upsert_keeps_latest_record_regardless_of_arrival_order(spark, tmp_path):
    def run_job():
        return JOBS["stream_account_files"](spark, str(tmp_path), str(tmp_path / "out"))

    write_input_batch(
        tmp_path,
        schemas.ACCOUNT_FILES,
        [(5, 1, "Year,Services\n2001,7\n2001,\n2002,9\nSource"), (6, 2, "")],
    )
    run_with_injected_crash(run_job, after_commit=True)
    older_file = (4, 1, "Year,Services\n2000,1\n2001,2")
    malformed_file = (7, 1, 'Year,Services\n2002,"3')
    write_input_batch(tmp_path, schemas.ACCOUNT_FILES, [older_file, malformed_file])
    actual = (
        run_job()
        .select("acct_year", "file_id", "record_no", "services")
        .sort("acct_year")
        .collect()
    )
    assert actual == [(2000, 4, 1, 1.0), (2001, 5, 2, None), (2002, 5, 3, 9.0)]
    quarantine_df = StoredTable.open(spark, str(tmp_path / "out" / "quarantine")).read()
    assert sorted(row.reason for row in quarantine_df.collect()) == [
        "broken",
        "empty",
        "no_year",
    ]


def test_streamed_account_files_match_deduplicated_batch_load(spark, tables):
    key_cols = ["economy_id", "acct_year"]
    batch_pdf = to_sorted_pandas(
        JOBS["accounts_csv_load"](spark, tables), *key_cols, "file_id", "record_no"
    )
    stream_pdf = to_sorted_pandas(
        JOBS["stream_account_files"](spark, tables), *key_cols
    )
    assert stream_pdf.equals(
        batch_pdf.drop_duplicates(key_cols, keep="last", ignore_index=True)[
            stream_pdf.columns
        ]
    )


def test_backfill_resumes_from_last_commit(spark, odd_tables, tmp_path):
    def run_job():
        return accounts_revision_upsert(
            spark, odd_tables, str(tmp_path), years_per_batch=20
        )

    run_with_injected_crash(run_job, after_commit=False, commits_before=2)
    assert_same_rows(run_job(), run_sql(odd_tables, accounts.CURRENT_ACCOUNTS))
    assert len(Location(spark, str(tmp_path / "accounts" / "commits")).names()) == 4
    assert pq.read_table(tmp_path / "quarantine")["acct_year"].to_pylist() == [
        None,
        None,
    ]


def test_stream_with_lost_checkpoint_fails_instead_of_skipping_rows(spark, tmp_path):
    rows = generate_edge_case_rows(schemas.TEACHERS)
    write_input_batch(tmp_path, schemas.TEACHERS, rows[:5])
    JOBS["stream_teacher_means"](spark, str(tmp_path), str(tmp_path / "out"))
    shutil.copytree(tmp_path / "out" / "means", tmp_path / "restored" / "means")
    write_input_batch(tmp_path, schemas.TEACHERS, rows[5:])
    with pytest.raises(StreamingQueryException, match="Restore that writer's progress"):
        JOBS["stream_teacher_means"](spark, str(tmp_path), str(tmp_path / "restored"))


def test_new_records_are_scored_once_with_models_from_first_run(
    spark, odd_tables, tmp_path
):
    def run_job():
        return JOBS["stream_survey_scoring"](
            spark, str(tmp_path), str(tmp_path / "out")
        )

    for lookup_table in ("teachers", "schools"):
        shutil.copy(Path(odd_tables) / f"{lookup_table}.parquet", tmp_path)
    rows = generate_edge_case_rows(schemas.STUDENTS)
    write_input_batch(tmp_path, schemas.STUDENTS, rows)
    run_with_injected_crash(run_job, after_commit=True)
    rekeyed_rows = [(row[0] + 10**9, *row[1:]) for row in rows[:40]]
    write_input_batch(tmp_path, schemas.STUDENTS, rows[:9] + rekeyed_rows)
    run_with_injected_crash(run_job, after_commit=False)
    actual = to_sorted_pandas(run_job(), "idstud").set_index("idstud")
    assert actual.index.tolist() == sorted({row[0] for row in rows + rekeyed_rows})
    assert (
        actual.t2[[rekeyed_row[0] for rekeyed_row in rekeyed_rows]].tolist()
        == actual.t2[[row[0] for row in rows[:40]]].tolist()
    )
    columns_by_job = {
        "survey_classifier": ["predicted", "top_probability"],
        "pca_outliers": ["t2", "is_outlier"],
    }
    for job, columns in columns_by_job.items():
        expected = (
            to_sorted_pandas(JOBS[job](spark, odd_tables))
            .set_index("idstud")[columns]
            .astype(float)
        )
        np.testing.assert_allclose(
            actual.loc[expected.index, columns].astype(float), expected, rtol=1e-5
        )
