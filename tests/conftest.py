from __future__ import annotations

import os
from pathlib import Path

import pytest

from fitloom.runtime import BROADCAST_ROWS, CHUNK_ROWS
from fitloom.session import build_session
from tests.support.odd_tables import write_edge_case_tables
from tests.support.spark import settings


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "fitloom tests",
        {
            "spark.master": "local[4]",
            "spark.sql.shuffle.partitions": "4",
            "spark.driver.memory": "4g",
            "spark.ui.showConsoleProgress": "false",
            "spark.log.level": "ERROR",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        },
    )
    yield session
    session.stop()


@pytest.fixture(scope="session")
def tables() -> str:
    """Return the folder containing the sample tables."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds the sample tables in sf0.01 and sf0.1.",
            pytrace=False,
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def odd_tables(tmp_path_factory) -> str:
    """Return a folder of small tables with missing data, duplicates, skewed keys and edge-case values."""
    folder = tmp_path_factory.mktemp("odd")
    write_edge_case_tables(folder)
    return str(folder)


@pytest.fixture
def as_if_large(spark):
    """Lower the size thresholds so that a few hundred rows exercise the large-table code paths."""
    with settings(spark, {CHUNK_ROWS.setting: 20, BROADCAST_ROWS.setting: 3}):
        yield


@pytest.fixture(params=["small", "large"])
def either_size(request):
    """Run a test on both the small-table and large-table code paths."""
    if request.param == "large":
        request.getfixturevalue("as_if_large")
