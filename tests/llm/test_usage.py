"""Smoke tests for the Python API and CLI usage documented in the README."""

import re
from pathlib import Path

import pandas as pd

from fitloom import llm
from fitloom.cli import main
from fitloom.llm.jobs import JOBS, TOKENIZER
from fitloom.llm.tokens.chunks import vocabulary_file


def test_readme_example_runs(spark, tables, tmp_path, capsys):
    readme = Path(llm.__file__).with_name("README.md").read_text(encoding="utf-8")
    namespace = {
        "spark": spark,
        "pages": spark.read.parquet(f"{tables}/pages.parquet"),
        "output_folder": str(tmp_path),
        "tokenizer_path": vocabulary_file(TOKENIZER),
    }
    exec(re.search(r"```python\n(.*?)```", readme, re.DOTALL)[1], namespace)
    assert re.search(r"\| +\d\| +0\|\[\d+", capsys.readouterr().out)


def test_job_runs_from_cli(spark, tables, tmp_path):
    main(
        [
            "run",
            "page_texts",
            "--input",
            tables,
            "--output",
            str(tmp_path),
            "--show",
            "0",
        ],
        JOBS,
    )
    assert pd.read_parquet(tmp_path / "page_texts").n_chars.min() > 0
