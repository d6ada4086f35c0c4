"""Distributed connected components for graphs too large for a single machine."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import batched

from pyspark.sql import DataFrame

from fitloom.llm.common.batches import map_rows
from fitloom.llm.common.scratch import Store
from fitloom.operators.columns import aggregate, project
from fitloom.runtime import CHUNK_ROWS


def connected_components(edges: DataFrame, checkpoint: Store) -> DataFrame:
    """Map each non-root ``node`` in a two-column edge list to its ``root``, the smallest node in its component.

    Tasks contract bounded batches of edges with union-find, then large-star and small-star steps
    (Kiveris et al., SoCC 2014) merge the partial components in a logarithmic number of passes. Neighbours
    are only aggregated with ``min``, so a high-degree node's adjacency list is never collected.
    """
    batch_size = CHUNK_ROWS.of(edges.sparkSession)
    edges = edges.toDF("node", "root")
    while True:
        coalesced_df = edges.coalesce(edges.count() // batch_size + 1)
        edges = checkpoint(
            map_rows(
                coalesced_df,
                lambda rows: _contract(rows, batch_size),
                "node long, root long",
            )
        )
        if _is_forest_of_stars(edges):
            return edges
        edges = checkpoint(
            _small_star(checkpoint(_large_star(edges, checkpoint)), checkpoint)
        )


def _contract(
    edges: Iterator[tuple[int, int]], batch_size: int
) -> Iterator[tuple[int, int]]:
    """Contract each batch of edges into stars rooted at the smallest node of each local component."""
    for batch in batched(edges, batch_size):
        parents = {}
        for edge in batch:
            low, high = sorted(_find_root(parents, node) for node in edge)
            if low != high:
                parents[high] = low
        yield from ((node, _find_root(parents, node)) for node in parents)


def _find_root(parents: dict[int, int], node: int) -> int:
    while node in parents:
        parent = parents[node]
        parents[node] = parents.get(parent, parent)
        node = parent
    return node


def _is_forest_of_stars(edges: DataFrame) -> bool:
    endpoints_df = edges.selectExpr(
        "stack(2, node, true, root, false) AS (node, is_leaf)"
    )
    node_stats_df = aggregate(
        endpoints_df, ["node"], is_leaf="bool_or(is_leaf)", edges="count(*)"
    )
    return node_stats_df.filter("is_leaf AND edges > 1").count() == 0


def _min_neighbours(edges: DataFrame, checkpoint: Store) -> DataFrame:
    """Return the smallest neighbour of each node.

    The result is checkpointed because adaptive query execution cannot split skewed partitions in a
    join that reuses an aggregate's shuffle.
    """
    return checkpoint(aggregate(edges, ["node"], least="min(root)"))


def _large_star(edges: DataFrame, checkpoint: Store) -> DataFrame:
    """Connect each node's larger neighbours to the smallest node in its neighbourhood."""
    min_neighbours_df = _min_neighbours(edges, checkpoint).withColumnRenamed(
        "node", "root"
    )
    return project(
        edges.join(min_neighbours_df, "root", "left"),
        "node",
        root="coalesce(least, root)",
    )


def _small_star(edges: DataFrame, checkpoint: Store) -> DataFrame:
    """Connect each node and its smaller neighbours to its smallest neighbour."""
    joined_df = edges.join(_min_neighbours(edges, checkpoint), "node")
    return project(
        joined_df, node="if(root = least, node, root)", root="least"
    ).distinct()
