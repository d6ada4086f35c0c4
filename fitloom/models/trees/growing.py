"""Spark jobs that grow a forest level by level, based on PLANET (Panda et al., 2009).

Each example has ``features``, integer ``sums`` (the number of identical rows it represents, followed
by their target sums) and a ``hash`` that seeds its bootstrap sampling. Regardless of input size, the
examples are sharded and packed to one byte per feature. Each level shuffles only histograms, whose
integer sums do not depend on the sharding.

Every shard emits a histogram for nearly every node, and for deep trees these are many times larger
than the examples. The shard count is therefore as low as task memory allows, and any remaining cores
are used to parallelize across groups of trees.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import groupby
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame

from fitloom.models.trees.nodes import (
    DRAWS,
    LEAF,
    SUMS,
    TreeRouter,
    bootstrap_counts,
    feature_matrix,
    batch_trees,
    node_dtype,
    root_keys,
    get_tree_ids,
    unpack_nodes,
)
from fitloom.models.trees.packing import HistogramCodec
from fitloom.models.trees.splitting import (
    Histogram,
    NodeAssignments,
    Splitter,
    merge_histograms,
    compute_row_stats,
)
from fitloom.operators.arrays import to_matrix
from fitloom.operators.columns import with_columns
from fitloom.runtime import (
    ConfigurableLimit,
    broadcast_with_code,
    collect_and_release,
    cores,
    materialize,
)

# Bytes of packed examples that one task aggregates per level.
TASK_BYTES = ConfigurableLimit("spark.fitloom.treeTaskBytes", 64 << 20)
# Above this many shards, histograms are aggregated in two stages.
_FAN_IN = 64
_ROWS_AT_ONCE = 1 << 14
_BLOCKS_SCHEMA = "share int, bins binary, sums binary, hashes binary"
_HISTOGRAMS_SCHEMA = "portion int, size long, lines array<array<binary>>"


class TaskPartitioning(NamedTuple):
    """The number of data shards (``shares``) and tree groups (``groves``), with one task per combination."""

    shares: int
    groves: int

    @property
    def tasks(self) -> int:
        """The number of tasks per level."""
        return self.shares * self.groves


@dataclass(frozen=True)
class Examples:
    """A materialized ``table`` of ``rows`` training examples with ``width`` features and ``outputs`` targets.

    Rounded targets differ by roughly integer multiples of ``unit``, which affects shuffle size but not the result.
    """

    table: DataFrame
    rows: int
    width: int
    outputs: int
    unit: float = 1.0

    def division(self, trees: int) -> TaskPartitioning:
        """Choose at least two shards by packed size, and enough tree groups for about one task per core or more."""
        spark = self.table.sparkSession
        packed_bytes = self.rows * (self.width + 8 * (2 + self.outputs))
        min_shards = max(math.ceil(packed_bytes / TASK_BYTES.of(spark)), 2)
        num_cores = cores(spark)
        num_tree_groups = max(min(num_cores // min_shards, trees), 1)
        return TaskPartitioning(
            max(min_shards, num_cores // num_tree_groups), num_tree_groups
        )


class _NodeBatch(NamedTuple):
    """The open node keys of a batch of trees, and the codec used to shuffle their histograms."""

    keys: np.ndarray
    packing: HistogramCodec


def grow_by_levels(examples: Examples, splitter: Splitter) -> np.ndarray:
    """Grow all trees level by level and return their nodes, sorted by key."""
    spark = examples.table.sparkSession
    partitioning = examples.division(splitter.settings.trees)
    blocks_df = _binned_blocks(examples, splitter, partitioning)
    finished_nodes = np.zeros(0, node_dtype(examples.outputs))
    open_nodes = np.zeros(splitter.settings.trees, finished_nodes.dtype)
    open_nodes["key"], open_nodes["feature"] = (
        root_keys(np.arange(len(open_nodes))),
        LEAF,
    )
    while len(open_nodes):
        all_nodes = unpack_nodes(
            [finished_nodes.tobytes(), open_nodes.tobytes()], examples.outputs
        )
        node_batches = _batch_open_nodes(open_nodes, examples, splitter)
        level = broadcast_with_code(
            spark, (TreeRouter(splitter.in_bins(all_nodes)), node_batches)
        )
        split_rows = collect_and_release(
            _split_level(blocks_df, partitioning, splitter, level, len(node_batches))
        )
        level.destroy()
        parents, children = (
            unpack_nodes((row[i] for row in split_rows), examples.outputs)
            for i in (0, 1)
        )
        is_open = splitter.is_open(children)
        finished_nodes = np.concatenate([finished_nodes, parents, children[~is_open]])
        open_nodes = children[is_open]
    return unpack_nodes([finished_nodes.tobytes()], examples.outputs)


def _batch_open_nodes(
    open_nodes: np.ndarray, examples: Examples, splitter: Splitter
) -> list[_NodeBatch]:
    tree_ids = get_tree_ids(open_nodes["key"])
    totals = open_nodes["totals"].T
    first_tree_ids = [
        batch[0] for batch in batch_trees(np.unique(tree_ids), examples.rows)
    ]
    offsets = np.searchsorted(tree_ids, first_tree_ids[1:])
    means = np.rint(totals[SUMS] / np.maximum(totals[DRAWS], 1) / examples.unit).astype(
        np.int64
    )
    batches = zip(
        np.split(open_nodes["key"], offsets), np.split(means, offsets, axis=1)
    )
    return [
        _NodeBatch(
            keys, HistogramCodec(examples.unit, batch_means, splitter.node_cells)
        )
        for keys, batch_means in batches
    ]


def _binned_blocks(
    examples: Examples, splitter: Splitter, partitioning: TaskPartitioning
) -> DataFrame:
    """Materialize each batch of binned examples as one row of raw arrays per tree group, for cheap reads per level."""

    def pack_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
        bins = splitter.binned(feature_matrix(batch["features"], splitter.width))
        arrays = {
            "bins": bins,
            "sums": to_matrix(batch["sums"], -1),
            "hashes": batch["hash"].to_numpy(),
        }
        return pa.record_batch(
            {"share": batch["share"][:1]}
            | {name: [arr.tobytes()] for name, arr in arrays.items()}
        )

    sharded_df = with_columns(
        examples.table, share=f"int(pmod(hash, {partitioning.shares}))"
    )
    blocks_df = sharded_df.repartitionById(partitioning.shares, "share").mapInArrow(
        lambda batches: map(pack_batch, batches), _BLOCKS_SCHEMA
    )
    replicated_df = with_columns(
        blocks_df, grove=f"explode(sequence(0, {partitioning.groves - 1}))"
    )
    partitioned_df = with_columns(
        replicated_df, task=f"grove * {partitioning.shares} + share"
    ).repartitionById(partitioning.tasks, "task")
    return materialize(partitioned_df)


def _split_level(
    blocks_df: DataFrame,
    partitioning: TaskPartitioning,
    splitter: Splitter,
    level: Broadcast,
    num_batches: int,
) -> DataFrame:
    """Split one level's open nodes and return a row of serialized parents and children per node batch."""

    def merge_partials(batch_id: int, partials: Iterable[pa.RecordBatch]) -> Histogram:
        codec = level.value[1][batch_id].packing
        rows = (row for batch in partials for row in zip(batch["size"], batch["lines"]))
        return merge_histograms(
            codec.unpack(size.as_py(), compressed.as_py()) for size, compressed in rows
        )

    def pre_aggregate(
        key: tuple[pa.Scalar, ...], partials: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        batch_id = key[0].as_py()
        yield _histogram_to_row(
            batch_id,
            level.value[1][batch_id].packing,
            merge_partials(batch_id, partials),
        )

    def split_nodes(
        key: tuple[pa.Scalar, ...], partials: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        batch_id = key[0].as_py()
        parents, children = splitter.split_reached(
            level.value[1][batch_id].keys, *merge_partials(batch_id, partials)
        )
        yield pa.record_batch(
            {"parents": [parents.tobytes()], "children": [children.tobytes()]}
        )

    histograms_df = blocks_df.mapInArrow(
        partial(_build_histograms, splitter, level, partitioning.groves),
        _HISTOGRAMS_SCHEMA,
    )
    if partitioning.shares > _FAN_IN:
        salted_df = with_columns(
            histograms_df,
            bundle=f"spark_partition_id() % {math.isqrt(partitioning.shares)}",
        )
        histograms_df = salted_df.groupBy("portion", "bundle").applyInArrow(
            pre_aggregate, _HISTOGRAMS_SCHEMA
        )
    by_batch = histograms_df.repartitionById(
        min(num_batches, partitioning.tasks), "portion"
    ).groupBy("portion")
    return by_batch.applyInArrow(split_nodes, "parents binary, children binary")


def _build_histograms(
    splitter: Splitter, level: Broadcast, groves: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield the partial histograms of one task's examples, as one sparse row per node batch in its tree group."""
    dtypes = {"bins": splitter.bin_type, "sums": np.int64, "hashes": np.int64}
    router, node_batches = level.value
    open_index = np.full(len(router.keys), -1)

    def assign_rows_to_nodes(start: int, trees: np.ndarray) -> NodeAssignments:
        sample_counts = bootstrap_counts(
            hashes[start : start + _ROWS_AT_ONCE], trees, splitter.settings
        )
        pairs = np.flatnonzero(sample_counts > 0)
        tree_indices = pairs // sample_counts.shape[1]
        rows = start + pairs - tree_indices * sample_counts.shape[1]
        nodes = open_index[router.follow(bins, rows, trees[tree_indices])]
        pairs = pairs[nodes >= 0]
        rows = rows[nodes >= 0]
        nodes = nodes[nodes >= 0]
        return NodeAssignments(
            rows,
            nodes,
            compute_row_stats(sums.take(rows, axis=0), sample_counts.take(pairs)),
        )

    for tree_group, blocks in groupby(
        (block for batch in batches for block in batch.to_pylist()), itemgetter("grove")
    ):
        columns = zip(*map(itemgetter(*dtypes), blocks))
        bins, sums, hashes = (
            np.frombuffer(b"".join(chunks), dtype)
            for chunks, dtype in zip(columns, dtypes.values())
        )
        bins, sums = bins.reshape(len(hashes), -1), sums.reshape(len(hashes), -1)
        for batch_id in range(tree_group, len(node_batches), groves):
            keys, codec = node_batches[batch_id]
            open_index[np.searchsorted(router.keys, keys)] = np.arange(len(keys))
            trees = np.unique(get_tree_ids(keys))
            chunks = (
                assign_rows_to_nodes(start, trees)
                for start in range(0, len(hashes), _ROWS_AT_ONCE)
            )
            histogram = splitter.add_up(bins, chunks, splitter.candidates(keys))
            if len(histogram.cells):
                yield _histogram_to_row(batch_id, codec, histogram)


def _histogram_to_row(
    batch_id: int, codec: HistogramCodec, histogram: Histogram
) -> pa.RecordBatch:
    packed = {"size": [len(histogram.cells)], "lines": [codec.pack(histogram)]}
    return pa.record_batch({"portion": pa.array([batch_id], pa.int32())} | packed)
