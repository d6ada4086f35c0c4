"""A merge-on-read Parquet table with atomic, idempotent batch commits.

Each batch writes only its own rows as a new layer, and newer rows supersede older ones at read time.
Once the newest layers reach half the size of the preceding layer, they are compacted together with it.
This keeps both the number of layers and the write amplification logarithmic.

A small commit file lists the active layers and each writer's last batch. A batch that fails partway
writes no commit and leaves the table unchanged. Concurrent writers are not supported.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Sequence
from typing import Any, NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, col
from pyspark.sql.types import StructType

from fitloom.functions.sql import quote, window_spec
from fitloom.operators.columns import aggregate, with_columns, project
from fitloom.operators.ranking import get_latest_records
from fitloom.runtime import BROADCAST_ROWS
from fitloom.sources.schemas import SchemaError
from fitloom.sources.storage import Location

# Each row stores its commit number and a tombstone flag; a tombstone only marks its entity's older rows as deleted.
_METADATA_SCHEMA = "_commit long, _erases boolean"


class Batch(NamedTuple):
    """Identifies a batch by ``writer`` and ``number``. Numbers increase and are comparable only within a ``sequence``."""

    writer: str
    number: int = 0
    sequence: str = ""


class CheckpointResetError(RuntimeError):
    """Raised when a writer's batch numbering has been reset, making replayed and new batches indistinguishable."""


class _Commit(NamedTuple):
    number: int
    schema: dict[str, Any]
    entity: str
    writers: dict[str, tuple[str, int]]
    layers: list[tuple[str, int]]
    rule: list | None = None


def _read_latest_commit(log_dir: Location) -> _Commit | None:
    commit_files = log_dir.names()
    return (
        _Commit(**json.loads((log_dir / commit_files[-1]).read_text()))
        if commit_files
        else None
    )


class StoredTable:
    """A table stored in ``folder`` and sorted by ``entity_col``. All batches must use the same merge rule."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        schema: StructType | str,
        entity_col: str,
    ) -> None:
        self._spark, self._entity = spark, entity_col
        self._schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        self._data = Location(spark, folder) / "data"
        self._log = Location(spark, folder) / "commits"
        self._last = _read_latest_commit(self._log) or _Commit(
            0, self._schema.toNullable().jsonValue(), entity_col, {}, []
        )
        stored_schema = StructType.fromJson(self._last.schema).simpleString()
        if (stored_schema, self._last.entity) != (
            self._schema.simpleString(),
            entity_col,
        ):
            raise SchemaError(
                f"{folder} holds another table: {stored_schema} by {self._last.entity}."
            )

    @classmethod
    def open(cls, spark: SparkSession, folder: str) -> StoredTable:
        """Open an existing table, which must have at least one commit."""
        commit = _read_latest_commit(Location(spark, folder) / "commits")
        if commit is None:
            raise FileNotFoundError(f"{folder} holds no committed table.")
        return cls(spark, folder, StructType.fromJson(commit.schema), commit.entity)

    def has_batch(self, batch: Batch) -> bool:
        """Return whether this batch, or a later one from the same writer, has been committed."""
        sequence, last_batch_number = self._last.writers.get(
            batch.writer, (batch.sequence, -1)
        )
        if sequence != batch.sequence:
            raise CheckpointResetError(
                f"{self._log.uri} was written by {batch.writer} {sequence}, not {batch.sequence}."
                " Restore that writer's progress, or start again in a new folder."
            )
        return batch.number <= last_batch_number

    def read(self) -> DataFrame:
        """Read the latest committed snapshot."""
        return self._current(self._scan(self._last.layers))

    def read_entities(self, entities_df: DataFrame) -> DataFrame:
        """Read rows for the entities in the materialized ``entities_df``, skipping files outside their key range."""
        key_col = quote(self._entity)
        keys_df = project(entities_df, self._entity)
        key_count, min_key, max_key = aggregate(
            keys_df, n="count(*)", low=f"min({key_col})", high=f"max({key_col})"
        ).first()
        pruned_df = self._scan(self._last.layers).filter(
            col(key_col).between(min_key, max_key)
        )
        can_broadcast = key_count <= BROADCAST_ROWS.of(self._spark)
        return self._current(
            pruned_df.join(
                broadcast(keys_df) if can_broadcast else keys_df, self._entity, "semi"
            )
        )

    def append(self, batch: Batch, df: DataFrame) -> None:
        """Append rows to the table."""
        self._commit(batch, ["append"], with_columns(df, _erases="false"))

    def replace_entities(
        self, batch: Batch, entities_df: DataFrame, df: DataFrame
    ) -> None:
        """Replace all rows for the entities in ``entities_df``, which must be distinct, with the rows in ``df``."""
        layer_df = with_columns(df, _erases="false")
        if self._last.layers:
            layer_df = layer_df.unionByName(
                project(entities_df, self._entity, _erases="true"),
                allowMissingColumns=True,
            )
        self._commit(batch, ["replace"], layer_df)

    def upsert(
        self, batch: Batch, df: DataFrame, keys: Sequence[str], version: Sequence[str]
    ) -> None:
        """Upsert rows, keeping the one with the highest ``version`` per key."""
        self._commit(
            batch,
            ["upsert", [*keys], [*version]],
            with_columns(get_latest_records(df, keys, version), _erases="false"),
        )

    def unused_folders(self) -> list[str]:
        """List directories orphaned by compaction or uncommitted batches, for a retention job to delete."""
        return [
            (self._data / name).uri
            for name in self._data.names()
            if name not in dict(self._last.layers)
        ]

    def _scan(self, layers: Sequence[tuple[str, int]]) -> DataFrame:
        schema = StructType(
            self._schema.fields + StructType.fromDDL(_METADATA_SCHEMA).fields
        )
        if not layers:
            return self._spark.createDataFrame([], schema).limit(0)
        return self._spark.read.schema(schema).parquet(
            *((self._data / name).uri for name, _ in layers)
        )

    def _current(self, df: DataFrame) -> DataFrame:
        latest_df = (
            self._newest(df, self._last.rule) if len(self._last.layers) > 1 else df
        )
        return project(latest_df.filter("NOT _erases"), *self._schema.names)

    def _newest(self, df: DataFrame, merge_rule: list) -> DataFrame:
        """Merge rows from multiple layers, dropping those superseded under ``merge_rule``."""
        if merge_rule[0] == "replace":
            commit_rank_sql = (
                f"rank() OVER ({window_spec([self._entity], ['_commit'])} DESC)"
            )
            return (
                with_columns(df, _age=commit_rank_sql).filter("_age = 1").drop("_age")
            )
        return (
            get_latest_records(df, *merge_rule[1:]) if merge_rule[0] == "upsert" else df
        )

    def _write(self, df: DataFrame) -> tuple[str, int]:
        layer_name = f"{self._last.number + 1:010d}-{uuid.uuid4().hex}"
        df.sortWithinPartitions(quote(self._entity)).write.parquet(
            (self._data / layer_name).uri
        )
        return layer_name, self._scan([(layer_name, 0)]).count()

    def _compacted(
        self, layers: list[tuple[str, int]], merge_rule: list
    ) -> list[tuple[str, int]]:
        row_counts = [count for _, count in layers]
        start_index = next(
            (
                i
                for i, count in enumerate(row_counts)
                if count <= 2 * sum(row_counts[i + 1 :])
            ),
            None,
        )
        if start_index is None:
            return layers
        merged_df = self._newest(
            self._scan(layers[start_index:]).repartitionByRange(quote(self._entity)),
            merge_rule,
        )
        return [
            *layers[:start_index],
            self._write(merged_df if start_index else merged_df.filter("NOT _erases")),
        ]

    def _commit(self, batch: Batch, merge_rule: list, df: DataFrame) -> None:
        if self.has_batch(batch):
            return
        if self._last.rule not in (None, merge_rule):
            raise SchemaError(
                f"{self._log.uri} is merged by the rule {self._last.rule}, not {merge_rule}."
            )
        commit_number = self._last.number + 1
        new_layer = self._write(
            project(
                df, *self._schema.names, _commit=f"{commit_number}L", _erases="_erases"
            )
        )
        commit = self._last._replace(
            number=commit_number,
            writers=self._last.writers | {batch.writer: (batch.sequence, batch.number)},
            layers=self._compacted(
                [layer for layer in [*self._last.layers, new_layer] if layer[1]],
                merge_rule,
            ),
            rule=merge_rule,
        )
        self._log.publish_text(
            f"{commit_number:010d}.json", json.dumps(commit._asdict())
        )
        self._last = commit
