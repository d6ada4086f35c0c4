"""Find the best splits for many nodes at once from histograms of binned features.

Targets are integers, so histogram sums are exact in any order and a tree does not depend on how
its rows were partitioned. The best split minimizes the squared error summed over the target
columns. With one-hot encoded classes, this is equivalent to the Gini criterion.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

from fitloom.models.trees.nodes import (
    DRAWS,
    LEAF,
    ROWS,
    SUMS,
    TreeSettings,
    left_child_keys,
    splitmix_hash,
    node_dtype,
    get_node_ids,
)

# Relative differences below roughly this tolerance are treated as rounding error.
MIN_RELATIVE_GAP = 1e-12
_MAX_PENDING_CELLS = 1 << 22
# Histograms with up to this many cells, including empty ones, are accumulated in a dense array.
_DENSE_CELLS = 1 << 22


class Histogram(NamedTuple):
    """A sparse histogram: the sorted non-empty ``cells`` and their ``totals``, with one row per statistic."""

    cells: np.ndarray
    totals: np.ndarray


class NodeAssignments(NamedTuple):
    """Sampled ``rows``, the open ``nodes`` they are assigned to, and their ``amounts`` from ``compute_row_stats``."""

    rows: np.ndarray
    nodes: np.ndarray
    amounts: np.ndarray


def find_gaps(features: np.ndarray) -> np.ndarray:
    """Find the gaps between consecutive distinct values of each in-memory feature, in ``pad_gaps`` format."""
    gaps_per_feature = []
    for sorted_values in np.sort(features.T, axis=1):
        gap_indices = np.flatnonzero(
            np.diff(sorted_values / 2) > MIN_RELATIVE_GAP * np.abs(sorted_values[1:])
        )
        gaps_per_feature.append(sorted_values[gap_indices[:, None] + [0, 1]])
    return pad_gaps(gaps_per_feature)


def pad_gaps(gaps_per_feature: Sequence[np.ndarray]) -> np.ndarray:
    """Stack the (lower, upper) bounds of the gaps between each feature's bins, padding with infinity."""
    gaps = np.full(
        (len(gaps_per_feature), max(map(len, gaps_per_feature)) + 1, 2), np.inf
    )
    for padded, feature_gaps in zip(gaps, gaps_per_feature):
        padded[: len(feature_gaps)] = feature_gaps
    return gaps


def midpoint_threshold(lower: np.ndarray, upper: np.ndarray) -> np.ndarray:
    """Return a threshold just above the midpoint, so a value at the midpoint goes left despite rounding error."""
    return 0.499 * lower + 0.501 * upper


@dataclass(frozen=True)
class Splitter:
    """Builds histograms and selects splits. Each histogram cell is one (open node, candidate feature, bin).

    Nodes with at most ``small`` rows are left unsplit, for another job to finish.
    """

    settings: TreeSettings
    gaps: np.ndarray
    classes: bool = False
    small: int = 0

    @property
    def width(self) -> int:
        """The number of features."""
        return len(self.gaps)

    @property
    def tried(self) -> int:
        """The number of candidate features per node."""
        return min(self.settings.candidates or self.width, self.width)

    @property
    def bin_bits(self) -> int:
        """The number of low bits in a cell index that store the bin."""
        return (self.gaps.shape[1] - 1).bit_length()

    @property
    def node_cells(self) -> int:
        """The number of cells per node."""
        return self.tried << self.bin_bits

    @property
    def bin_type(self) -> np.dtype:
        """The smallest dtype that can hold a bin index."""
        return np.min_scalar_type(self.gaps.shape[1] - 1)

    def binned(self, features: np.ndarray) -> np.ndarray:
        """Map each feature value to its bin index."""
        bins = np.empty(features.shape, self.bin_type)
        for j, gaps in enumerate(self.gaps):
            bins[:, j] = np.searchsorted(midpoint_threshold(*gaps.T), features[:, j])
        return bins

    def in_bins(self, nodes: np.ndarray) -> np.ndarray:
        """Copy the nodes with thresholds converted to bin indices, so binned training rows are routed identically."""
        binned_nodes = nodes.copy()
        for j, gaps in enumerate(self.gaps):
            mask = nodes["feature"] == j
            binned_nodes["threshold"][mask] = np.searchsorted(
                midpoint_threshold(*gaps.T), nodes["threshold"][mask]
            )
        return binned_nodes

    def candidates(self, keys: np.ndarray) -> np.ndarray:
        """Sample each node's candidate features, in a random order that also breaks ties."""
        node_hashes = splitmix_hash(np.full(1, self.settings.seed), keys)
        return np.argsort(
            splitmix_hash(node_hashes[:, None], np.arange(self.width)), axis=1
        )[:, : self.tried]

    def cells(
        self,
        bins: np.ndarray,
        rows: np.ndarray,
        nodes: np.ndarray,
        candidates: np.ndarray,
    ) -> np.ndarray:
        """Return each row's histogram cell indices, one per candidate feature of its open node."""
        cell_offsets = (
            np.arange(candidates.size).reshape(candidates.shape) << self.bin_bits
        )
        flat_indices = candidates.take(nodes, axis=0)
        flat_indices += (rows * bins.shape[1])[:, None]
        cells = cell_offsets.take(nodes, axis=0)
        cells += bins.ravel()[flat_indices]
        return cells.ravel()

    def histogram(
        self, cells: np.ndarray, num_nodes: int, row_stats: np.ndarray
    ) -> Histogram:
        """Build a histogram by summing ``row_stats``, laid out like a node's totals, into each row's ``cells``."""
        return _sum_by_cell(
            cells,
            num_nodes * self.node_cells,
            [np.repeat(stat, self.tried) for stat in row_stats],
        )

    def add_up(
        self,
        bins: np.ndarray,
        chunks: Iterable[NodeAssignments],
        candidates: np.ndarray,
    ) -> Histogram:
        """Aggregate all ``chunks`` of a task's rows into one histogram."""
        num_nodes = len(candidates)
        if num_nodes * self.node_cells > _DENSE_CELLS:
            return merge_histograms(
                self.histogram(
                    self.cells(bins, rows, nodes, candidates), num_nodes, row_stats
                )
                for rows, nodes, row_stats in chunks
            )
        # Pack the row and sample counts into one 64-bit integer to save a pass per candidate feature.
        dense = None
        flat_bins = bins.ravel()
        features = np.ascontiguousarray(candidates.T)
        for rows, nodes, row_stats in chunks:
            packed_stats = [
                row_stats[DRAWS] << 32 | row_stats[ROWS],
                *np.ascontiguousarray(row_stats[SUMS]),
            ]
            if dense is None:
                dense = np.zeros(
                    (len(packed_stats), num_nodes * self.node_cells), np.int64
                )
            row_offsets = rows * bins.shape[1]
            cell_offsets = nodes * self.node_cells
            for candidate_index, feature in enumerate(features):
                cells = cell_offsets + flat_bins.take(row_offsets + feature.take(nodes))
                for total, stat in zip(dense, packed_stats):
                    np.add.at(total[candidate_index << self.bin_bits :], cells, stat)
        cells = np.flatnonzero(dense[0] > 0)
        counts, *sums = dense.take(cells, axis=1)
        return Histogram(cells, np.stack([counts & 0xFFFFFFFF, counts >> 32, *sums]))

    def split_reached(
        self, keys: np.ndarray, cells: np.ndarray, histogram: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Call ``split`` after dropping the roots of trees whose bootstrap sample is empty."""
        has_rows = (
            np.diff(np.searchsorted(cells, np.arange(len(keys) + 1) * self.node_cells))
            > 0
        )
        if not has_rows.all():
            cells = (
                cells - np.cumsum(~has_rows)[cells // self.node_cells] * self.node_cells
            )
        return self.split(
            keys[has_rows], self.candidates(keys[has_rows]), cells, histogram
        )

    def split(
        self,
        keys: np.ndarray,
        candidates: np.ndarray,
        cells: np.ndarray,
        histogram: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Split the open nodes using their sorted, non-empty cells, and return the parent and child records.

        Each cell represents the split just above its bin. ``histogram`` is overwritten in place.
        """
        segment_ids = cells >> self.bin_bits
        segment_starts = np.searchsorted(segment_ids, np.arange(candidates.size))
        left, segment_totals = _segmented_cumsum(histogram, segment_starts)
        node_starts = segment_starts[:: self.tried]
        totals = segment_totals[:, :: self.tried]
        cell_counts = np.diff(node_starts, append=len(cells))

        # The squared error decreases by residual_sum^2 * samples / (left samples * right samples), where
        # residual_sum is the sum of the left child's target deviations from the node's mean.
        left_samples = left[DRAWS].astype(float)
        residual_sums = left[SUMS] - left_samples * np.repeat(
            totals[SUMS] / totals[DRAWS], cell_counts, axis=1
        )
        denominator = left_samples * np.maximum(
            np.repeat(totals[DRAWS], cell_counts) - left_samples, 1.0
        )
        scores = (
            sum(residual_sum * residual_sum for residual_sum in residual_sums)
            / denominator
        )
        min_leaf = self.settings.min_leaf
        scores[
            (left[ROWS] < min_leaf)
            | (left[ROWS] > np.repeat(totals[ROWS] - min_leaf, cell_counts))
        ] = -1.0
        best_indices = _segmented_argmax(scores, node_starts, cell_counts)
        best_scores = scores[best_indices]

        # For classification, split impure nodes even at zero gain, since the gain may come at the next level.
        # For regression, the left child's mean must differ from the node's by more than one quantization step.
        should_split = (
            _is_impure(totals.T)
            if self.classes
            else np.abs(residual_sums[0, best_indices]) > left_samples[best_indices]
        )
        selected = np.flatnonzero(
            (best_scores >= 0)
            & should_split
            & (get_node_ids(keys) < 1 << self.settings.max_depth)
        )
        best_indices = best_indices[selected]
        feature = candidates.ravel()[segment_ids[best_indices]]
        bin_mask = (1 << self.bin_bits) - 1
        lower = self.gaps[feature, cells[best_indices] & bin_mask, 0]
        upper = self.gaps[feature, (cells[best_indices + 1] & bin_mask) - 1, 1]

        parents = _make_leaves(keys, totals.T)
        parents["feature"][selected] = feature
        parents["threshold"][selected] = midpoint_threshold(lower, upper)
        parents["gain"][selected] = (best_scores * totals[DRAWS])[selected]
        child_totals = np.stack(
            [left[:, best_indices].T, (totals[:, selected] - left[:, best_indices]).T],
            axis=1,
        )
        children = _make_leaves(
            (left_child_keys(keys[selected])[:, None] + [0, 1]).ravel(),
            child_totals.reshape(-1, len(totals)),
        )
        return parents, children

    def is_open(self, nodes: np.ndarray) -> np.ndarray:
        """Return a mask of the new nodes that are still eligible for splitting."""
        has_enough_rows = nodes["totals"][:, ROWS] >= max(
            2 * self.settings.min_leaf, self.small + 1
        )
        below_max_depth = get_node_ids(nodes["key"]) < 1 << self.settings.max_depth
        return (
            has_enough_rows
            & below_max_depth
            & (_is_impure(nodes["totals"]) if self.classes else True)
        )

    def grow(
        self,
        features: np.ndarray,
        bins: np.ndarray,
        sums: np.ndarray,
        sample_counts: np.ndarray,
        roots: np.ndarray,
    ) -> np.ndarray:
        """Fully grow the subtrees at ``roots`` from in-memory rows weighted by ``sample_counts``."""
        has_samples = sample_counts.any(axis=1)
        keys = roots[has_samples]
        sample_counts = sample_counts[has_samples]
        nodes, rows = sample_counts.nonzero()
        row_stats = compute_row_stats(sums[rows], sample_counts[nodes, rows])
        finished_nodes = [np.empty(0, node_dtype(sums.shape[1] - 1))]
        while len(keys):
            candidates = self.candidates(keys)
            cells, histogram = self.histogram(
                self.cells(bins, rows, nodes, candidates), len(keys), row_stats
            )
            parents, children = self.split(keys, candidates, cells, histogram)
            is_open = self.is_open(children)
            finished_nodes += [parents, children[~is_open]]

            # Reassign each row to its child's index among the open nodes, and drop rows that reached a leaf.
            is_split = parents["feature"] != LEAF
            child_indices = np.full((len(keys), 2), -1)
            child_indices[is_split] = np.where(
                is_open, is_open.cumsum() - 1, -1
            ).reshape(-1, 2)
            values = features.ravel()[
                rows * features.shape[1] + parents["feature"][nodes]
            ]
            nodes = child_indices.ravel()[
                2 * nodes + (values > parents["threshold"][nodes])
            ]
            active_indices = np.flatnonzero(nodes >= 0)
            keys = children["key"][is_open]
            nodes = nodes[active_indices]
            rows = rows[active_indices]
            row_stats = row_stats.take(active_indices, axis=1)
        return np.concatenate(finished_nodes)


def merge_histograms(histograms: Iterable[Histogram]) -> Histogram:
    """Sum one or more histograms, buffering only a bounded number of cells in addition to the running total."""

    def merge_pending(pending: list[Histogram]) -> Histogram:
        cells, totals = (np.concatenate(arrays, axis=-1) for arrays in zip(*pending))
        return _sum_by_cell(cells, cells.max(initial=0) + 1, totals)

    pending = []
    for histogram in histograms:
        pending.append(histogram)
        if sum(len(cells) for cells, _ in pending[1:]) > _MAX_PENDING_CELLS:
            pending = [merge_pending(pending)]
    return merge_pending(pending) if len(pending) > 1 else pending[0]


def _sum_by_cell(
    cells: np.ndarray, upper_bound: int, stats: Sequence[np.ndarray]
) -> Histogram:
    unique_cells, inverse = _unique_with_inverse(cells, upper_bound)
    totals = np.zeros((len(stats), len(unique_cells)), np.int64)
    for total, stat in zip(totals, stats):
        np.add.at(total, inverse, stat)
    return Histogram(unique_cells, totals)


def compute_row_stats(sums: np.ndarray, sample_counts: np.ndarray) -> np.ndarray:
    """Compute each row's contribution to node totals from its weight and target ``sums``, as one column per row."""
    return np.vstack([np.ones_like(sample_counts), sums.T * sample_counts])


def _segmented_cumsum(
    histogram: np.ndarray, starts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the cumulative sums within each segment of cells, computed in place, and each segment's total."""
    segment_totals = np.add.reduceat(histogram, starts, axis=1)
    histogram[:, starts[1:]] -= segment_totals[:, :-1]
    return np.cumsum(histogram, axis=1, out=histogram), segment_totals


def _segmented_argmax(
    values: np.ndarray, starts: np.ndarray, sizes: np.ndarray
) -> np.ndarray:
    """Return the index into ``values`` of the first maximum in each segment."""
    max_indices = np.flatnonzero(
        values == np.repeat(np.maximum.reduceat(values, starts), sizes)
    )
    return max_indices[np.searchsorted(max_indices, starts)]


def _is_impure(totals: np.ndarray) -> np.ndarray:
    return totals[:, SUMS].max(axis=1) < totals[:, DRAWS]


def _make_leaves(keys: np.ndarray, totals: np.ndarray) -> np.ndarray:
    nodes = np.zeros(len(keys), node_dtype(totals.shape[1] - 2))
    nodes["key"], nodes["feature"], nodes["totals"] = keys, LEAF, totals
    return nodes


def _unique_with_inverse(
    values: np.ndarray, upper_bound: int
) -> tuple[np.ndarray, np.ndarray]:
    """Compute ``numpy.unique`` with its inverse, avoiding the sort when values are dense in ``[0, upper_bound)``."""
    if upper_bound > 64 * len(values):
        return np.unique(values, return_inverse=True)
    is_present = np.zeros(upper_bound, dtype=bool)
    is_present[values] = True
    unique_values = is_present.nonzero()[0]
    index = np.empty(upper_bound, np.intp)
    index[unique_values] = np.arange(len(unique_values))
    return unique_values, index[values]
