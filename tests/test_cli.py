import pandas as pd
import pytest

from fitloom.catalog import JOBS
from fitloom.cli import main


def test_list_prints_all_jobs_with_descriptions(capsys):
    main(["list"])
    job_descriptions = dict(
        line.split(maxsplit=1) for line in capsys.readouterr().out.splitlines()
    )
    assert list(job_descriptions) == list(JOBS)


def test_run_prints_and_writes_result(spark, odd_tables, tmp_path, capsys):
    main(["run", "common_schools", "--input", odd_tables, "--output", str(tmp_path)])
    assert "idschool" in capsys.readouterr().out
    assert sorted(pd.read_parquet(tmp_path / "common_schools")["idschool"]) == [
        0,
        2,
        3,
        4,
        5,
        6,
        7,
        8,
    ]


@pytest.mark.parametrize("job", ["teacher_school_means", "stream_teacher_means"])
def test_missing_input_error_includes_file_name(spark, tmp_path, job):
    with pytest.raises(SystemExit, match="teachers.parquet"):
        main(["run", job, "--input", str(tmp_path)])


def test_rejects_unknown_job(capsys):
    with pytest.raises(SystemExit):
        main(["run", "nothing", "--input", "."])
    assert "no job 'nothing'" in capsys.readouterr().err


def test_strict_mode_rejects_invalid_numbers_and_unsupported_jobs(
    spark, odd_tables, capsys
):
    with pytest.raises(SystemExit, match="is not a number"):
        main(["run", "growth_lasso", "--input", odd_tables, "--strict"])
    with pytest.raises(SystemExit):
        main(["run", "common_schools", "--input", odd_tables, "--strict"])
    assert "does not take --strict" in capsys.readouterr().err
