"""BPE merging with segment trees: merge the leftmost lowest-rank pair until no ranked pair remains.

Leaf ``i`` of a piece's tree holds ``rank * width + i`` for the pair starting at byte ``i``. Each internal
node holds the minimum of its children, so the root identifies the next merge. A merge updates three
leaves (the two merged tokens and the preceding token), so n bytes take O(n log n). A piece that is
already in the vocabulary skips merging.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from itertools import repeat

import numpy as np
import pandas as pd

from fitloom.llm.tokens.chunks import Encoded

_NO_PAIR = float("inf")
# Pieces that fit one of these widths, with a padding leaf at each end, are merged in vectorized batches.
_WIDTHS = (8, 16, 32, 64, 128)
_LEAVES_PER_BATCH = 1 << 16


def merge_bytes(piece: bytes, ranks: Mapping[bytes, int]) -> list[int]:
    """Apply BPE merges to a single piece of any length and return its token ids."""
    if piece in ranks:
        return [ranks[piece]]
    size, get_rank = len(piece), ranks.get
    width = 1 << (size - 1).bit_length()
    tree = [_NO_PAIR] * (2 * width)
    tree[width : width + size - 1] = [
        get_rank(piece[i : i + 2], _NO_PAIR) * width + i for i in range(size - 1)
    ]
    level = width
    while level > 1:
        tree[level // 2 : level] = map(
            min, tree[level : 2 * level : 2], tree[level + 1 : 2 * level : 2]
        )
        level //= 2
    next_pos = list(range(1, size + 2))
    prev_pos = list(range(-1, size))

    def update(position: int, rank: float) -> None:
        node = width + position
        min_value = rank * width + position
        while node and tree[node] != min_value:
            tree[node] = min_value
            if tree[node ^ 1] < min_value:
                min_value = tree[node ^ 1]
            node >>= 1

    while tree[1] != _NO_PAIR:
        left = tree[1] % width
        predecessor = prev_pos[left]
        right = next_pos[left]
        next_pos[left] = successor = next_pos[right]
        prev_pos[successor] = left
        update(right, _NO_PAIR)
        if predecessor >= 0:
            update(predecessor, get_rank(piece[predecessor:successor], _NO_PAIR))
        update(
            left,
            (
                get_rank(piece[left : next_pos[successor]], _NO_PAIR)
                if successor < size
                else _NO_PAIR
            ),
        )

    ids, start = [], 0
    while start < size:
        ids.append(ranks[piece[start : next_pos[start]]])
        start = next_pos[start]
    return ids


class BatchMerger:
    """Applies BPE merges to a batch of pieces. Short pieces are vectorized, with one segment tree per array row."""

    def __init__(self, ranks: Mapping[bytes, int]) -> None:
        self._ranks = ranks
        self._none = max(ranks.values()) + 1
        self._byte_ids = np.array(
            [ranks[bytes([byte])] for byte in range(256)], np.int32
        )
        pairs = {
            self._pair_key(ranks[token[:split_pos]], ranks[token[split_pos:]]): rank
            for token, rank in ranks.items()
            for split_pos in range(1, len(token))
            if token[:split_pos] in ranks and token[split_pos:] in ranks
        }
        self._pairs, self._pair_ranks = pd.Index(pairs.keys(), np.int64), np.array(
            [*pairs.values(), self._none]
        )

    def merge(self, pieces: Sequence[bytes]) -> Encoded:
        """Apply BPE merges to every piece and return ``(ids, offsets)``."""
        sizes = np.fromiter(map(len, pieces), np.int64)
        starts = sizes.cumsum() - sizes
        whole_piece_ids = np.fromiter(
            map(self._ranks.get, pieces, repeat(-1)), np.int64
        )
        byte_ids = self._byte_ids[np.frombuffer(b"".join(pieces), np.uint8)]
        ids = np.full_like(byte_ids, self._none)
        is_pending = whole_piece_ids < 0
        ids[starts[~is_pending]] = whole_piece_ids[~is_pending]
        for width in _WIDTHS:
            bucket = np.flatnonzero(is_pending & (sizes <= width - 2))
            is_pending[bucket] = False
            for batch_start in range(0, len(bucket), _LEAVES_PER_BATCH // width):
                rows = bucket[
                    batch_start : batch_start + _LEAVES_PER_BATCH // width, None
                ]
                leaf_offsets = np.arange(width) - 1
                is_occupied = (leaf_offsets >= 0) & (leaf_offsets < sizes[rows])
                positions = (starts[rows] + leaf_offsets)[is_occupied]
                padded_ids = np.full(is_occupied.shape, self._none)
                padded_ids[is_occupied] = byte_ids[positions]
                ids[positions] = self._merge_rows(padded_ids)[is_occupied]
        for row in np.flatnonzero(is_pending):
            merged = merge_bytes(pieces[row], self._ranks)
            ids[starts[row] : starts[row] + len(merged)] = merged
        token_positions = np.flatnonzero(ids != self._none)
        return ids[token_positions], np.searchsorted(
            token_positions, np.append(starts, len(ids))
        )

    def _pair_key(
        self, left: np.ndarray | int, right: np.ndarray | int
    ) -> np.ndarray | int:
        return left * (self._none + 1) + right

    def _merge_rows(self, rows: np.ndarray) -> np.ndarray:
        """Fully merge each row of ids. A merged token is stored at its first byte, with the ``_none`` sentinel at the rest."""
        (n_rows, width), ids = rows.shape, rows.ravel()
        next_pos = np.arange(1, ids.size + 1)
        prev_pos = np.arange(-1, ids.size - 1)

        def compute_leaves(positions: np.ndarray) -> np.ndarray:
            pair_keys = self._pair_key(ids[positions], ids[next_pos[positions]])
            return (
                self._pair_ranks[self._pairs.get_indexer(pair_keys)] * width
                + positions % width
            )

        empty_leaf = self._none * width
        occupied = np.flatnonzero(ids != self._none)
        trees = np.full((n_rows, 2 * width), empty_leaf)
        trees[occupied // width, width + occupied % width] = compute_leaves(occupied)
        for level in width >> np.arange(1, width.bit_length()):
            children = trees[:, 2 * level : 4 * level]
            trees[:, level : 2 * level] = np.minimum(
                children[:, ::2], children[:, 1::2]
            )

        nodes, active = trees.ravel(), np.arange(n_rows)
        while len(active := active[trees[active, 1] < empty_leaf]):
            rank, position = np.divmod(trees[active, 1], width)
            left = active * width + position
            predecessor = prev_pos[left]
            right = next_pos[left]
            ids[left], ids[right] = rank, self._none
            next_pos[left] = next_pos[right]
            prev_pos[next_pos[right]] = left
            tree_offset = 2 * width * active
            node = width + np.stack([predecessor, left, right]) % width
            nodes[tree_offset + node] = (
                compute_leaves(predecessor),
                compute_leaves(left),
                np.full(len(active), empty_leaf),
            )
            for _ in range(1, width.bit_length()):
                min_value = np.minimum(
                    nodes[tree_offset + node], nodes[tree_offset + (node ^ 1)]
                )
                node >>= 1
                nodes[tree_offset + node] = min_value
        return rows
