"""Tests for the data shuffled during forest training and for shuffle file cleanup."""

import numpy as np
import pandas as pd
import pytest

from fitloom.models.trees.forest import fit_forest
from fitloom.models.trees.growing import TASK_BYTES, Examples, grow_by_levels
from fitloom.models.trees.nodes import (
    TreeSettings,
    bootstrap_counts,
    root_keys,
    unpack_nodes,
)
from fitloom.models.trees.packing import HistogramCodec
from fitloom.models.trees.splitting import Histogram, Splitter, find_gaps
from tests.support.spark import from_pandas, list_shuffle_files, get_shuffle_write_bytes

FEATURES = list("abcdefgh")


@pytest.fixture(scope="module")
def rows() -> pd.DataFrame:
    rng = np.random.default_rng(0)
    rows = pd.DataFrame(rng.integers(0, 100, (8000, 8)), columns=FEATURES, dtype=float)
    return rows.assign(
        id=range(8000), y=(rows.a / 100 + rng.normal(size=8000)).round(1)
    )


def test_histogram_shuffle_size_does_not_scale_with_core_count(
    spark, rows, monkeypatch
):
    df = from_pandas(spark, rows)
    tree_settings = TreeSettings(trees=200, max_depth=6, min_leaf=50)
    shuffle_bytes, serialized_forests = [], []
    for num_cores in (2, 12):
        monkeypatch.setattr(
            "fitloom.models.trees.growing.cores",
            lambda _, num_cores=num_cores: num_cores,
        )
        bytes_before = get_shuffle_write_bytes(spark)
        serialized_forests.append(
            fit_forest(df, FEATURES, "y", ["id"], tree_settings).nodes.tobytes()
        )
        shuffle_bytes.append(get_shuffle_write_bytes(spark) - bytes_before)
    assert serialized_forests[0] == serialized_forests[1]
    assert 0 < shuffle_bytes[1] < 1.2 * shuffle_bytes[0]


@pytest.mark.parametrize("dense_cells", [0, 1 << 22])
def test_level_wise_training_cleans_up_shuffle_files_and_matches_local_training(
    spark, rows, monkeypatch, dense_cells
):
    monkeypatch.setattr("fitloom.models.trees.splitting._DENSE_CELLS", dense_cells)
    values = rows[FEATURES].to_numpy().copy()
    hashes = rows.id.to_numpy()
    tree_ids = np.arange(12)
    sums = np.column_stack([np.ones(len(rows)), 1000 * (rows.y - rows.y.min())]).astype(
        np.int64
    )
    df = from_pandas(
        spark,
        pd.DataFrame({"features": list(values), "sums": list(sums), "hash": hashes}),
    )
    examples = Examples(df.coalesce(1), len(rows), len(FEATURES), outputs=1)
    splitter = Splitter(TreeSettings(trees=12, max_depth=5), find_gaps(values))
    files_before = list_shuffle_files(spark)
    nodes = grow_by_levels(examples, splitter)
    # Only files from the two shuffles that distribute the training examples may remain.
    assert (
        len({name.split("_")[-3] for name in list_shuffle_files(spark) - files_before})
        <= 2
    )
    sample_counts = bootstrap_counts(hashes, tree_ids, splitter.settings)
    local_nodes = splitter.grow(
        values, splitter.binned(values), sums, sample_counts, root_keys(tree_ids)
    )
    assert nodes.tobytes() == unpack_nodes([local_nodes.tobytes()], outputs=1).tobytes()


@pytest.mark.parametrize("count", [10, 10**6, 10**7, 10**10])
def test_partition_size_is_bounded_and_no_task_holds_all_rows(spark, count):
    partitioning = Examples(spark.range(0), count, width=32, outputs=1).division(
        trees=500
    )
    assert (
        partitioning.shares >= 2
        and 48 * count / partitioning.shares <= TASK_BYTES.default
    )
    assert partitioning.tasks >= spark.sparkContext.defaultParallelism


@pytest.mark.parametrize("unit", [1.0, 3.7, 2**40 / 1253])
@pytest.mark.parametrize("greatest", [0, 127, 128, 2**15, 2**31, 2**61 - 1])
def test_histogram_codec_round_trip_is_lossless(unit, greatest):
    rng = np.random.default_rng(0)
    cells = np.sort(rng.choice(5 << 31, 500, replace=False))
    counts = rng.integers(1, 128, 500)
    sums = np.append(rng.integers(0, greatest + 1, 499), greatest)
    histogram = Histogram(
        cells, np.stack([counts, counts + rng.integers(0, 128, 500), sums])
    )
    codec = HistogramCodec(unit, rng.integers(0, 1000, (1, 5)), node_cells=1 << 31)
    for actual, expected in zip(codec.unpack(500, codec.pack(histogram)), histogram):
        np.testing.assert_array_equal(actual, expected, strict=True)
