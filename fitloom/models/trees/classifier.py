"""A fully grown Gini classification tree, stored as a table because its size scales with the data.

Spark splits the top of the tree level by level, using cumulative class counts over all sorted values,
until every open node holds a small fraction of the rows. A single shuffle then groups the rows by
node, and tasks grow the remaining branches in parallel. Every split considers all thresholds, so the
tree does not depend on where the first phase ends.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, broadcast, expr

from fitloom.functions.sql import literal, quote
from fitloom.models.labels import Classes, find_classes
from fitloom.models.trees.growing import Examples
from fitloom.models.trees.nodes import (
    LEAF,
    MAX_DEPTH,
    SUMS,
    TreeRouter,
    TreeSettings,
    feature_matrix,
    root_keys,
    unpack_nodes,
)
from fitloom.models.trees.splitting import Splitter, find_gaps
from fitloom.models.trees.thresholds import find_exact_splits
from fitloom.operators.arrays import to_matrix, vector_sql
from fitloom.operators.columns import aggregate, with_columns, project
from fitloom.operators.joins import join_lookup
from fitloom.operators.pieces import MAX_CHUNKS
from fitloom.operators.ranking import rank_parameters
from fitloom.runtime import (
    BROADCAST_ROWS,
    CHUNK_ROWS,
    materialize,
    create_parameter_table,
    get_shuffle_partitions,
)

# Maximum fraction of the distinct rows in a branch grown by one task, even for small tables.
_BRANCH_SHARE = 0.25


@dataclass(frozen=True)
class ClassificationTree:
    """A tree stored as its ``top`` nodes and a ``branches`` table with one subtree per leaf of ``top``."""

    features: tuple[str, ...]
    classes: Classes
    top: np.ndarray
    branches: DataFrame
    size: int
    gains: np.ndarray

    @property
    def shares(self) -> np.ndarray:
        """Each feature's fraction of the total impurity decrease, or all zeros if the tree has no splits."""
        return self.gains / (self.gains.sum() or 1.0)

    def importances(self) -> DataFrame:
        """Return ranked feature importances, with columns ``feature``, ``importance`` and ``position``."""
        return rank_parameters(
            self.branches.sparkSession,
            self.features,
            self.shares,
            "feature",
            "importance",
        )

    def select(self, threshold: float) -> list[str]:
        """Return the features whose importance is strictly above ``threshold``."""
        return [
            feature
            for feature, importance in zip(self.features, self.shares)
            if importance > threshold
        ]

    def predict(self, df: DataFrame) -> DataFrame:
        """Add ``predicted``, the majority class of the row's leaf. Ties resolve to the smallest label.

        Returns an empty DataFrame if the tree had no training rows.
        """
        if not self.classes:
            return with_columns(df.limit(0), predicted=self.classes.at("0"))
        can_broadcast = self.size <= BROADCAST_ROWS.of(df.sparkSession)
        scored_df = (
            self._vote_everywhere(df) if can_broadcast else self._vote_by_branch(df)
        )
        return project(scored_df, *df.columns, predicted=self.classes.at("_vote"))

    def _vote_everywhere(self, df: DataFrame) -> DataFrame:
        packed_branches = self.branches.select("nodes").toArrow()["nodes"].to_pylist()
        nodes = unpack_nodes(
            [self.top[self.top["feature"] != LEAF].tobytes(), *packed_branches],
            len(self.classes),
        )
        return df.withColumn(
            "_vote",
            _leaf_value(df, nodes, _majority_classes(nodes), vector_sql(self.features)),
        )

    def _vote_by_branch(self, df: DataFrame) -> DataFrame:
        """Score distinct feature vectors by cogrouping them with their branch, salted to limit task size."""
        num_features = len(self.features)
        num_classes = len(self.classes)
        keyed_df = with_columns(df, _features=vector_sql(self.features))
        distinct_df = materialize(
            _with_branch(project(keyed_df, features="_features").distinct(), self.top)
        )
        # The top of the tree has a bounded number of leaves, so their row counts are safe to collect.
        max_rows = CHUNK_ROWS.of(df.sparkSession)
        salt_counts = [
            (branch, math.ceil(count / max_rows))
            for branch, count in distinct_df.groupBy("branch").count().collect()
        ]

        def with_salt_counts(input_df: DataFrame) -> DataFrame:
            salt_counts_df = create_parameter_table(
                df.sparkSession, salt_counts, "branch int, portions long"
            )
            return input_df.join(broadcast(salt_counts_df), "branch")

        salted_df = with_columns(
            with_salt_counts(distinct_df), portion="pmod(xxhash64(features), portions)"
        )
        replicated_df = with_columns(
            with_salt_counts(self.branches),
            portion="explode(sequence(0, portions - 1))",
        )

        def predict_group(rows: pa.Table, branch: pa.Table) -> pa.Table:
            nodes = unpack_nodes(branch["nodes"].to_pylist(), num_classes)
            leaves = TreeRouter(nodes).leaves(
                feature_matrix(rows["features"], num_features), np.zeros(1, int)
            )[0]
            vectors = rows["features"].cast(pa.list_(pa.float64()))
            return pa.table(
                {"_features": vectors, "_vote": _majority_classes(nodes)[leaves]}
            )

        cogrouped = salted_df.groupBy("branch", "portion").cogroup(
            replicated_df.groupBy("branch", "portion")
        )
        return join_lookup(
            keyed_df,
            cogrouped.applyInArrow(predict_group, "_features array<double>, _vote int"),
            ["_features"],
        )


def _majority_classes(nodes: np.ndarray) -> np.ndarray:
    return nodes["totals"][:, SUMS].argmax(axis=1).astype(np.int32)


def _feature_gains(nodes: np.ndarray, num_features: int) -> np.ndarray:
    splits = nodes[nodes["feature"] != LEAF]
    return np.bincount(splits["feature"], splits["gain"], num_features).astype(float)


def _leaf_value(
    df: DataFrame, nodes: np.ndarray, values: np.ndarray, vector_expr: str
) -> Column:
    """Return a column with the entry of ``values`` for the leaf that each row is routed to."""
    tree = df.sparkSession.sparkContext.broadcast((nodes, values.astype(np.int32)))

    @arrow_udf("int")
    def get_leaf_values(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        router = TreeRouter(tree.value[0])
        for vectors in batches:
            yield pa.array(
                tree.value[1][
                    router.leaves(feature_matrix(vectors, -1), router.trees)[0]
                ]
            )

    # Mark the UDF nondeterministic so that Spark does not re-evaluate it for a filter on its result.
    return get_leaf_values.asNondeterministic()(expr(vector_expr))


def _with_branch(df: DataFrame, top_nodes: np.ndarray) -> DataFrame:
    if len(top_nodes) <= 1:
        return with_columns(df, branch="1")
    return df.withColumn(
        "branch", _leaf_value(df, top_nodes, top_nodes["key"], "features")
    )


def _aggregate_examples(
    train_df: DataFrame, features: Sequence[str], label: str, classes: Classes
) -> Examples:
    """Aggregate rows with identical features into one example with class counts, as no split can separate them."""
    count_exprs = [
        "count(*)",
        *(f"count_if({quote(label)} = {literal(value)})" for value in classes.values),
    ]
    labelled_df = train_df.filter(f"{quote(label)} IS NOT NULL")
    counts_df = materialize(
        aggregate(labelled_df, features, _sums=f"array({', '.join(count_exprs)})")
    )
    examples_df = project(counts_df, features=vector_sql(features), sums="_sums")
    return Examples(examples_df, counts_df.count(), len(features), len(classes))


def _grow_top(examples: Examples, settings: TreeSettings) -> np.ndarray:
    """Grow the top levels of the tree until every open node is small enough for a single task."""
    target_rows = min(
        CHUNK_ROWS.of(examples.table.sparkSession), int(examples.rows * _BRANCH_SHARE)
    )
    max_branch_rows = max(target_rows, examples.rows // MAX_CHUNKS, 1)
    splitter = Splitter(
        settings, np.zeros((examples.width, 2, 2)), classes=True, small=max_branch_rows
    )
    top_nodes = unpack_nodes([], examples.outputs)
    open_keys = root_keys(np.arange(int(examples.rows > max_branch_rows)))
    while len(open_keys):
        parents, children = find_exact_splits(
            _with_branch(examples.table, top_nodes),
            open_keys,
            splitter,
            examples.outputs,
        )
        levels = top_nodes[~np.isin(top_nodes["key"], open_keys)], parents, children
        top_nodes = unpack_nodes(
            [nodes.tobytes() for nodes in levels], examples.outputs
        )
        open_keys = children["key"][splitter.is_open(children)]
    return top_nodes


def _grow_branches(
    examples: Examples, top_nodes: np.ndarray, settings: TreeSettings
) -> DataFrame:
    """Grow a subtree from each leaf of ``top_nodes``, returning one row of ``nodes``, ``size`` and ``gains`` each."""
    num_features = examples.width

    def grow_branch(branch_key: tuple[pa.Scalar], rows: pa.Table) -> pa.Table:
        values = feature_matrix(rows["features"], num_features)
        splitter = Splitter(settings, find_gaps(values), classes=True)
        root = np.array([branch_key[0].as_py()])
        unit_weights = np.ones((1, len(rows)), np.int64)
        nodes = splitter.grow(
            values,
            splitter.binned(values),
            to_matrix(rows["sums"], -1),
            unit_weights,
            root,
        )
        columns = {
            "nodes": [nodes.tobytes()],
            "size": [len(nodes)],
            "gains": [_feature_gains(nodes, num_features)],
        }
        return pa.table({"branch": pa.array(branch_key)} | columns)

    partitioned_df = _with_branch(examples.table, top_nodes).repartition(
        get_shuffle_partitions(examples.table.sparkSession), "branch"
    )
    return partitioned_df.groupBy("branch").applyInArrow(
        grow_branch, "branch int, nodes binary, size long, gains array<double>"
    )


def fit_tree(
    train_df: DataFrame,
    features: Sequence[str],
    label: str,
    max_depth: int = MAX_DEPTH,
    seed: int = 42,
) -> ClassificationTree:
    """Fit a tree on the labelled rows, splitting until each leaf is pure, cannot be split or reaches ``max_depth``."""
    classes = find_classes(train_df, label)
    examples = _aggregate_examples(train_df, features, label, classes)
    settings = TreeSettings(max_depth=max_depth, bootstrap=False, seed=seed)
    top_nodes = _grow_top(examples, settings)
    branches_df = materialize(_grow_branches(examples, top_nodes, settings))
    gain_sums = ", ".join(
        f"coalesce(sum(gains[{j}]), 0D)" for j in range(len(features))
    )
    size, gains = aggregate(
        branches_df,
        size=f"coalesce(sum(size), 0) + {len(top_nodes)}",
        gains=f"array({gain_sums})",
    ).first()
    return ClassificationTree(
        tuple(features),
        classes,
        top_nodes,
        branches_df,
        size,
        _feature_gains(top_nodes, len(features)) + gains,
    )
