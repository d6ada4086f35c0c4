import pytest

from fitloom.catalog import JOBS
from fitloom.sources import schemas
from tests.support.odd_tables import write_table

# Jobs that list every column or feature even when the input is empty.
FIXED_ROW_COUNTS = {
    "survey_describe": 34,
    "survey_null_counts": 36,
    "tree_feature_selection": 15,
    "approx_account_quartiles": 27,
    "forest_importances": 32,
    "consumption_importances": 32,
}


@pytest.fixture(scope="module")
def empty_tables(tmp_path_factory) -> str:
    folder = tmp_path_factory.mktemp("empty")
    for table in vars(schemas).values():
        if isinstance(table, schemas.Table):
            write_table(folder, table, [])
    return str(folder)


@pytest.mark.parametrize("name", JOBS)
def test_job_handles_empty_tables(spark, empty_tables, name):
    assert len(JOBS[name](spark, empty_tables).collect()) == FIXED_ROW_COUNTS.get(
        name, 0
    )
