"""Sort each text's shingles by ascending document frequency, and choose its probe prefix length.

Document frequencies are counted over all texts. Each block of texts shuffles its distinct shingles,
packed into arrays, to hash buckets for counting, and gets back those that occur more than once.
A shingle present in every text therefore costs its bucket only one entry per block. Most shingles
are unique; they cost four bytes and are dropped after counting.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from fitloom.llm.common.batches import (
    list_array,
    ddl_to_arrow_type,
    slice_by_size,
    utf8,
)
from fitloom.llm.common.scratch import Store
from fitloom.llm.common.words import ngram_hashes, word_hashes
from fitloom.operators.columns import aggregate, project
from fitloom.runtime import get_shuffle_partitions

_BLOCK_TEXTS = 2_048
_BLOCK_BYTES = 8 << 20
# Approximate bytes of input text per counting bucket.
_BUCKET_BYTES = 4 << 20
_SETS_SCHEMA = (
    "node long, key binary, first_id long, size int, matches int, shared array<long>"
)


@dataclass(frozen=True)
class SimilarityConfig:
    """Settings for linking texts whose ``words``-word shingle sets have a Jaccard similarity of at least ``threshold``.

    ``max_matches`` caps the number of prefix shingles a candidate can be required to share. It affects
    only performance.
    """

    threshold: float = 0.75
    words: int = 5
    max_matches: int = 8

    def __post_init__(self) -> None:
        if not 0 < self.threshold <= 1 or min(self.words, self.max_matches) < 1:
            raise ValueError(
                "The threshold must lie in (0, 1], and words and matches must be positive."
            )

    @property
    def ratio(self) -> Fraction:
        """The threshold as a fraction, so that pairs exactly at the threshold are not lost to rounding."""
        return Fraction(self.threshold).limit_denominator(1_000_000)

    def shingles(self, text: bytes) -> np.ndarray:
        """Return the sorted hashes of a text's distinct shingles. A text shorter than ``words`` is a single shingle."""
        words = word_hashes(text.lower())
        hashes = np.sort(ngram_hashes(words, min(self.words, len(words))))
        return hashes[_run_starts(hashes)[:-1]]

    def choose_matches(self, frequencies: np.ndarray) -> int:
        """Choose how many prefix shingles a candidate must share, given a text's ascending shingle frequencies.

        Each extra match lengthens the prefix compared for every candidate. Unless the added shingle is
        common, it also lowers the upper bound on candidates to verify, as each must appear in that many
        postings. Returns the count with the lowest total cost, or 0 if too few shingles are shared for any link.
        """
        size = len(frequencies)
        min_prefix_length = size - math.ceil(self.ratio * size) + 1
        if not size or frequencies[min_prefix_length - 1] == 1:
            return 0
        posting_counts = np.cumsum(
            frequencies[: min_prefix_length + self.max_matches - 1] - 1
        )[min_prefix_length - 1 :]
        matches = np.arange(1, len(posting_counts) + 1)
        max_candidates = np.minimum.accumulate(posting_counts // matches)
        return int(
            matches[np.argmin(posting_counts[0] * matches + size * max_candidates)]
        )


def build_ordered_shingle_sets(
    texts: DataFrame, similarity: SimilarityConfig, store: Store
) -> DataFrame:
    """Return each stored text's set ``size``, required prefix ``matches`` and ``shared`` shingles, rarest first.

    Shingles unique to one text sort first and cannot match anything, so they are omitted.
    ``shared`` is null for a text that cannot link to any other.
    """
    total_bytes = aggregate(texts, total="sum(bytes)").first().total or 0
    bucket_bits = max(
        total_bytes // _BUCKET_BYTES, 4 * get_shuffle_partitions(texts.sparkSession)
    ).bit_length()
    blocks = project(
        texts, "node", "key", "first_id", "text", block=f"node DIV {_BLOCK_TEXTS}"
    )
    arrow_type = ddl_to_arrow_type(_SETS_SCHEMA)

    def to_cells(shingles: np.ndarray) -> np.ndarray:
        """Truncate hashes to the bucket id plus 32 bits. Colliding shingles share a count, which never loses a link."""
        return (shingles >> np.uint64(32 - bucket_bits)).view(np.int64)

    def count_cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block, block_texts in _group_by_block(batches):
            cells = np.sort(
                to_cells(
                    np.concatenate(
                        [similarity.shingles(text) for text in utf8(block_texts)]
                    )
                )
            )
            starts = _run_starts(cells)
            cells = cells[starts[:-1]]
            yield _pack_counts(
                cells >> 32,
                np.full(len(cells), block),
                cells.astype(np.int32),
                np.diff(starts),
            )

    def sort_shingles(block: pa.Table, packed_counts: pa.Table) -> pa.Table:
        buckets, _, cells, counts = _unpack_counts(packed_counts)
        cells = np.append(buckets << 32 | cells.view(np.uint32), np.iinfo(np.int64).max)
        cell_order = np.argsort(cells)
        cells = cells[cell_order]
        counts = np.append(counts, 1)[cell_order]
        sizes, matches, shared = [], [], []
        for text in utf8(block["text"]):
            shingles = similarity.shingles(text)
            indices = np.searchsorted(cells, to_cells(shingles))
            frequencies = np.where(
                cells[indices] == to_cells(shingles), counts[indices], 1
            )
            rarest_first = np.argsort(frequencies, kind="stable")
            sizes.append(len(shingles))
            matches.append(similarity.choose_matches(frequencies[rarest_first]))
            shared.append(
                shingles[rarest_first[frequencies[rarest_first] > 1]].view(np.int64)
                if matches[-1]
                else None
            )
        columns = [
            block["node"],
            block["key"],
            block["first_id"],
            sizes,
            matches,
            shared,
        ]
        return pa.table(columns, pa.schema(list(arrow_type)))

    ddl = "bucket long, block long, cells array<int>, counts array<int>"
    partial_counts = blocks.select("block", "text").mapInArrow(count_cells, ddl)
    shared_counts = store(
        partial_counts.groupBy("bucket").applyInArrow(_find_shared_cells, ddl)
    )
    return (
        blocks.groupBy("block")
        .cogroup(shared_counts.groupBy("block"))
        .applyInArrow(sort_shingles, _SETS_SCHEMA)
    )


def _group_by_block(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[int, pa.Array]]:
    for batch in batches:
        blocks = batch["block"].to_numpy()
        starts = _run_starts(blocks)
        for start, stop in zip(starts, starts[1:]):
            texts = batch["text"][start:stop]
            yield from (
                (blocks[start], texts[rows])
                for rows in slice_by_size(texts, _BLOCK_BYTES)
            )


def _find_shared_cells(questions: pa.Table) -> pa.Table:
    """Sum one bucket's partial counts and return, per block, the totals of cells that occur more than once."""
    buckets, blocks, cells, counts = _unpack_counts(questions)
    _, cell_indices = np.unique(cells, return_inverse=True)
    totals = np.bincount(cell_indices, counts).clip(max=np.iinfo(np.int32).max)[
        cell_indices
    ]
    is_shared = totals > 1
    return pa.table(
        _pack_counts(
            buckets[is_shared], blocks[is_shared], cells[is_shared], totals[is_shared]
        )
    )


def _run_starts(*columns: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal rows, followed by the row count."""
    is_boundary = np.zeros(len(columns[0]) + 1, bool)
    is_boundary[[0, -1]] = True
    for column in columns:
        is_boundary[1:-1] |= column[1:] != column[:-1]
    return np.flatnonzero(is_boundary)


def _pack_counts(
    buckets: np.ndarray, blocks: np.ndarray, cells: np.ndarray, counts: np.ndarray
) -> pa.RecordBatch:
    starts = _run_starts(buckets, blocks)
    list_columns = {
        "cells": list_array(cells, starts),
        "counts": list_array(counts.astype(np.int32), starts),
    }
    return pa.record_batch(
        {"bucket": buckets[starts[:-1]], "block": blocks[starts[:-1]], **list_columns}
    )


def _unpack_counts(packed: pa.Table) -> list[np.ndarray]:
    lengths = pc.list_value_length(packed["cells"]).to_numpy()
    key_columns = [
        np.repeat(packed[name].to_numpy(), lengths) for name in ("bucket", "block")
    ]
    return key_columns + [
        pc.list_flatten(packed[name]).to_numpy() for name in ("cells", "counts")
    ]
