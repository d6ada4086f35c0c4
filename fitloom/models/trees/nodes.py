"""Trees stored as flat node arrays. All randomness is derived from hashes, so any task can reproduce it."""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass
from math import exp, factorial

import numpy as np
import pyarrow as pa

from fitloom.operators.arrays import to_matrix

LEAF = -1
MAX_DEPTH = 30
MAX_BINS = 4096
# Layout of a node's totals: distinct row count, bootstrap sample count, then target sums over those samples.
ROWS, DRAWS, SUMS = 0, 1, slice(2, None)

_POISSON_THRESHOLDS = (
    np.cumsum([exp(-1) / factorial(k) for k in range(16)]) * 2.0**53
).astype(np.int64)


@dataclass(frozen=True)
class TreeSettings:
    """Tree and forest hyperparameters.

    Each split considers ``candidates`` features (all by default), and each leaf needs at least
    ``min_leaf`` distinct rows. A forest fitted on a whole table can split a feature between any two values
    if it has at most ``bins`` distinct values, and otherwise at ``bins - 1`` exact quantiles of all training rows.
    """

    trees: int = 1
    max_depth: int = MAX_DEPTH
    candidates: int | None = None
    min_leaf: int = 1
    bootstrap: bool = True
    seed: int = 42
    bins: int = 128

    def __post_init__(self) -> None:
        if not 1 <= self.max_depth <= MAX_DEPTH:
            raise ValueError(f"max_depth must lie between 1 and {MAX_DEPTH}.")
        if not 2 <= self.bins <= MAX_BINS:
            raise ValueError(f"bins must lie between 2 and {MAX_BINS}.")


def node_dtype(outputs: int) -> np.dtype:
    """Return a node's structured dtype. Its key has the tree ID in the high 32 bits and the node ID in the low 32.

    The root is node 1. Rows with ``feature`` at or below ``threshold`` go from node i to 2i, and the rest to 2i + 1.
    """
    totals_field = ("totals", "i8", (2 + outputs,))
    return np.dtype(
        [
            ("key", "i8"),
            ("feature", "i8"),
            ("threshold", "f8"),
            ("gain", "f8"),
            totals_field,
        ]
    )


def unpack_nodes(buffers: Iterable[bytes], outputs: int) -> np.ndarray:
    """Deserialize the node buffers returned by tasks into one array, sorted by key."""
    nodes = np.frombuffer(b"".join(buffers), node_dtype(outputs))
    return nodes[np.argsort(nodes["key"])]


def root_keys(tree_ids: np.ndarray) -> np.ndarray:
    """Return the key of each tree's root node."""
    return (tree_ids << 32) | 1


def get_tree_ids(keys: np.ndarray) -> np.ndarray:
    """Extract the tree ID from each node key."""
    return keys >> 32


def get_node_ids(keys: np.ndarray) -> np.ndarray:
    """Extract the node ID, unique within its tree, from each node key."""
    return keys & 0xFFFFFFFF


def left_child_keys(keys: np.ndarray) -> np.ndarray:
    """Return the key of each node's left child. Add 1 to get the right child's key."""
    return keys + get_node_ids(keys)


def splitmix_hash(seed: np.ndarray, counter: np.ndarray) -> np.ndarray:
    """Compute a uniform 53-bit hash of two integers using the SplitMix64 generator (Steele et al., 2014)."""
    bits = seed.astype(np.uint64) + (
        counter.astype(np.uint64) + np.uint64(1)
    ) * np.uint64(0x9E3779B97F4A7C15)
    for shift, multiplier in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        bits ^= bits >> np.uint64(shift)
        bits *= np.uint64(multiplier)
    return (bits >> np.uint64(11)).view(np.int64)


def bootstrap_counts(
    row_hashes: np.ndarray, tree_ids: np.ndarray, settings: TreeSettings
) -> np.ndarray:
    """Return how many times each tree samples each row. The Poisson(1) bootstrap needs no total row count."""
    if not settings.bootstrap:
        return np.ones((len(tree_ids), len(row_hashes)), np.int64)
    return np.searchsorted(
        _POISSON_THRESHOLDS, splitmix_hash(row_hashes[None, :], tree_ids[:, None])
    )


def is_out_of_bag(
    row_hashes: np.ndarray, tree_ids: np.ndarray, settings: TreeSettings
) -> np.ndarray:
    """Return a mask of the (tree, row) pairs for which ``bootstrap_counts`` is 0."""
    return (
        splitmix_hash(row_hashes[None, :], tree_ids[:, None]) <= _POISSON_THRESHOLDS[0]
    ) & settings.bootstrap


def feature_matrix(
    vectors: pa.Array | pa.ChunkedArray, num_features: int
) -> np.ndarray:
    """Convert feature vectors to a matrix of finite values, in which missing values sort last."""
    return as_finite(to_matrix(vectors, num_features))


def as_finite(features: np.ndarray) -> np.ndarray:
    """Clamp infinities to the finite double range and replace NaN with the largest double."""
    return np.nan_to_num(features, nan=np.finfo(float).max)


class TreeRouter:
    """Routes rows through trees to their leaves. ``nodes`` must be sorted by key."""

    def __init__(self, nodes: np.ndarray) -> None:
        self.keys = np.ascontiguousarray(nodes["key"])
        self.trees = np.unique(get_tree_ids(self.keys))
        self._roots = np.searchsorted(
            get_tree_ids(self.keys), np.arange(self.trees[-1] + 1)
        )
        is_split = nodes["feature"] != LEAF
        # Leaves point to themselves, so all rows can take the same number of traversal steps.
        self._left = np.where(
            is_split,
            np.searchsorted(self.keys, left_child_keys(self.keys)),
            np.arange(len(nodes)),
        )
        self._feature = np.where(is_split, nodes["feature"], 0)
        self._threshold = np.where(is_split, nodes["threshold"], np.inf)
        self._steps = int(get_node_ids(self.keys).max()).bit_length() - 1

    def leaves(self, features: np.ndarray, tree_ids: np.ndarray) -> np.ndarray:
        """Return the index of the leaf that each row reaches in each of the given trees."""
        return self.follow(features, np.arange(len(features)), tree_ids[:, None])

    def follow(
        self, features: np.ndarray, rows: np.ndarray, tree_ids: np.ndarray
    ) -> np.ndarray:
        """Return the leaf index for each given (row, tree) pair."""
        current = self._roots[tree_ids] + np.zeros_like(rows)
        values = features.ravel()
        row_offsets = rows * features.shape[1]
        for _ in range(self._steps):
            current = self._left[current] + (
                values[row_offsets + self._feature[current]] > self._threshold[current]
            )
        return current


def batch_trees(
    tree_ids: np.ndarray, num_rows: int, pairs_per_batch: int = 1 << 15
) -> list[np.ndarray]:
    """Split trees into batches of about ``pairs_per_batch`` (tree, row) pairs, so working arrays fit in CPU cache."""
    batch_size = max(pairs_per_batch // max(num_rows, 1), 1)
    return [
        tree_ids[start : start + batch_size]
        for start in range(0, len(tree_ids), batch_size)
    ]
