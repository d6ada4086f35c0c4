"""Lossless histogram compression to reduce shuffle size."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from fitloom.models.trees.nodes import DRAWS, ROWS, SUMS
from fitloom.models.trees.splitting import Histogram


class HistogramCodec(NamedTuple):
    """Encodes the large cell totals of a batch of nodes as small deltas, which compress well.

    Each target sum is encoded as a delta, in whole ``unit``s, from the sum implied by its node's mean,
    plus a remainder. ``means`` has shape (targets, nodes) and is in the same units. The encoding is lossless
    for any unit and means; remainders are smallest when targets differ by integer multiples of ``unit``.
    """

    unit: float
    means: np.ndarray
    node_cells: int

    def pack(self, histogram: Histogram) -> list[list[bytes]]:
        """Encode a non-empty histogram as a list of compressed arrays."""
        cells, totals = histogram
        quantized_sums = np.rint(totals[SUMS] / self.unit).astype(np.int64)
        counts = np.diff(cells, prepend=0), totals[ROWS], totals[DRAWS] - totals[ROWS]
        deltas = quantized_sums - self._expected(cells, totals[DRAWS])
        remainders = totals[SUMS] - self._sums(quantized_sums)
        return [
            _compress_byte_planes(values) for values in (*counts, *deltas, *remainders)
        ]

    def unpack(
        self, num_cells: int, compressed: Sequence[Sequence[bytes]]
    ) -> Histogram:
        """Decode the output of ``pack`` into a histogram with ``num_cells`` cells."""
        cell_deltas, row_counts, repeats, *sums = (
            _decompress_byte_planes(planes, num_cells) for planes in compressed
        )
        deltas, remainders = np.split(np.array(sums), 2)
        cells = cell_deltas.cumsum(dtype=np.int64)
        sample_counts = np.add(row_counts, repeats, dtype=np.int64)
        sums = self._sums(deltas + self._expected(cells, sample_counts)) + remainders
        return Histogram(cells, np.vstack([row_counts, sample_counts, sums]))

    def _expected(self, cells: np.ndarray, sample_counts: np.ndarray) -> np.ndarray:
        node_starts = np.searchsorted(
            cells, np.arange(self.means.shape[1] + 1) * self.node_cells
        )
        return np.repeat(self.means, np.diff(node_starts), axis=1) * sample_counts

    def _sums(self, quantized_sums: np.ndarray) -> np.ndarray:
        return np.rint(quantized_sums * self.unit).astype(np.int64)


def _compress_byte_planes(values: np.ndarray) -> list[bytes]:
    """Compress each byte plane separately. Zigzag encoding puts the sign in the low bit, so high bytes are mostly 0."""
    downcast = values.astype(np.min_scalar_type(min(values.min(), -1 - values.max())))
    zigzag = (downcast + downcast) ^ -(downcast < 0).astype(downcast.dtype)
    planes = zigzag.view(np.uint8).reshape(len(values), -1).T
    return [
        pa.compress(np.ascontiguousarray(plane), "zstd", asbytes=True)
        for plane in planes
    ]


def _decompress_byte_planes(planes: Sequence[bytes], size: int) -> np.ndarray:
    columns = [
        np.frombuffer(pa.decompress(plane, size, "zstd"), np.uint8) for plane in planes
    ]
    zigzag = np.column_stack(columns).view(f"u{len(planes)}").ravel()
    return ((zigzag >> 1) ^ -(zigzag & 1)).view(f"i{len(planes)}")
