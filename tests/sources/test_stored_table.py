from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException

from fitloom.runtime import create_parameter_table
from fitloom.sources.stored_table import Batch, CheckpointResetError, StoredTable

SCHEMA = "key long, version int, value string"


@pytest.fixture
def opened(spark, tmp_path):
    return lambda: StoredTable(spark, str(tmp_path), SCHEMA, "key")


@pytest.fixture
def upsert(spark):
    def upsert_rows(table, writer, rows):
        table.upsert(
            Batch(writer),
            create_parameter_table(spark, rows, SCHEMA),
            ["key"],
            ["version"],
        )

    return upsert_rows


def count_written_rows(table_dir):
    return sum(pq.read_metadata(file).num_rows for file in table_dir.rglob("*.parquet"))


def test_upsert_writes_only_rows_in_batch(opened, upsert, tmp_path):
    assert opened().read().collect() == []
    upsert(opened(), "all", [(key, 2, "first") for key in range(20_000)])
    updates = [(key, 3, None) for key in range(0, 20_000, 1_000)]
    upsert(opened(), "few", [*updates, (0, 1, "stale"), (5, 1, "stale")])
    assert (
        count_written_rows(tmp_path) == 20_000 + 21 and opened().unused_folders() == []
    )
    assert sorted(opened().read().collect()) == [
        (k, 2, "first") if k % 1_000 else (k, 3, None) for k in range(20_000)
    ]


def test_deleted_entities_stay_deleted_after_compaction(spark, opened):
    expected = {}
    batches = [
        dict.fromkeys(range(12), 2),
        {1: 0, 2: 1},
        {3: 0},
        {1: 1},
        dict.fromkeys(range(5, 14), 1),
        {13: 0},
    ]
    for batch_id, row_counts in enumerate(batches):
        rows = {
            key: [(key, batch_id, str(i)) for i in range(row_count)]
            for key, row_count in row_counts.items()
        }
        entities = create_parameter_table(spark, zip(row_counts), "key long")
        opened().replace_entities(
            Batch("a", batch_id),
            entities,
            create_parameter_table(spark, sum(rows.values(), []), SCHEMA),
        )
        expected |= rows
        assert sorted(opened().read().collect()) == sorted(sum(expected.values(), []))
        assert sorted(opened().read_entities(entities).collect()) == sum(
            rows.values(), []
        )
    assert opened().unused_folders()


def test_schema_is_persisted_and_validated(spark, opened, upsert, tmp_path):
    with pytest.raises(FileNotFoundError):
        StoredTable.open(spark, str(tmp_path))
    upsert(opened(), "first", [(1, 1, "kept")])
    assert StoredTable.open(spark, str(tmp_path)).read().collect() == [(1, 1, "kept")]
    with pytest.raises(ValueError, match="another table"):
        StoredTable(spark, str(tmp_path), "key long, other int", "key")


def test_replayed_batches_are_ignored_regardless_of_age(spark, opened):
    for batch in (
        Batch("a", 1),
        Batch("b", 1),
        Batch("a", 5_000),
        Batch("a", 1),
        Batch("a", 5_000),
    ):
        opened().append(
            batch,
            create_parameter_table(spark, [(1, batch.number, batch.writer)], SCHEMA),
        )
    assert sorted(opened().read().collect()) == [
        (1, 1, "a"),
        (1, 1, "b"),
        (1, 5_000, "a"),
    ]


def test_rejects_checkpoint_reset_and_merge_rule_change(spark, opened, upsert):
    df = create_parameter_table(spark, [(1, 1, "x")], SCHEMA)
    opened().append(Batch("stream", 3, "old"), df)
    with pytest.raises(CheckpointResetError):
        opened().append(Batch("stream", 0, "new"), df)
    with pytest.raises(ValueError, match="rule"):
        upsert(opened(), "other", [])


def test_appends_are_compacted_with_bounded_write_amplification(
    spark, opened, tmp_path
):
    for key in range(16):
        opened().append(
            Batch("a", key), create_parameter_table(spark, [(key, 1, "x")], SCHEMA)
        )
    assert opened().read().count() == 16 and count_written_rows(tmp_path) <= 5 * 16
    assert len({Path(file).parent for file in opened().read().inputFiles()}) <= 3


def test_failed_batch_leaves_table_unchanged(spark, opened, upsert):
    upsert(opened(), "first", [(1, 1, "kept")])
    failing = spark.range(9).selectExpr(
        "id AS key", "2 AS version", "if(id = 8, raise_error('stop'), 'lost') AS value"
    )
    with pytest.raises(PySparkException):
        opened().upsert(Batch("second"), failing, ["key"], ["version"])
    assert opened().read().collect() == [(1, 1, "kept")] and not opened().has_batch(
        Batch("second")
    )


def test_concurrent_writer_cannot_overwrite_existing_commit(opened, upsert):
    first_writer, second_writer = opened(), opened()
    upsert(first_writer, "a", [(1, 1, "first")])
    with pytest.raises(FileExistsError):
        upsert(second_writer, "b", [(2, 1, "second")])
    assert opened().read().collect() == [(1, 1, "first")]
