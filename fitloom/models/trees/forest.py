"""Random forest regression with out-of-bag estimates, fitted on a whole table or per series."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from typing import Any, NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, broadcast, expr

from fitloom.functions.numbers import finite, round_half_even
from fitloom.functions.sql import literal, quote, quote_all
from fitloom.models.per_group import GroupModels, fit_per_group
from fitloom.models.trees.growing import Examples, grow_by_levels
from fitloom.models.trees.nodes import (
    DRAWS,
    LEAF,
    TreeRouter,
    TreeSettings,
    as_finite,
    bootstrap_counts,
    feature_matrix,
    batch_trees,
    splitmix_hash,
    is_out_of_bag,
    get_node_ids,
    root_keys,
    get_tree_ids,
    unpack_nodes,
)
from fitloom.models.trees.splitting import Splitter, find_gaps
from fitloom.models.trees.thresholds import compute_bin_gaps
from fitloom.operators.columns import aggregate, with_columns, project
from fitloom.operators.metrics import add_out_of_bag_r2
from fitloom.operators.ranking import rank_parameters, top_k
from fitloom.operators.scaling import fit_robust_scaler, scale_sql
from fitloom.operators.series import SeriesSpec
from fitloom.runtime import CHUNK_ROWS, materialize, create_parameter_table

# The forest is broadcast to every task, so its settings must not allow more nodes than this.
MAX_NODES = 1 << 23
_MAX_DECIMALS = 6


class TargetQuantizer(NamedTuple):
    """Quantizes targets to integer ``step``s above ``low``, so sums over rows or trees are exact in any order."""

    low: float
    high: float
    step: float

    @classmethod
    def covering(cls, low: float, high: float, num_rows: int) -> TargetQuantizer:
        """Return the highest-resolution quantizer whose sums fit in 64-bit integers."""
        return cls(
            low, high, (high - low) / 2 ** min(40, 60 - num_rows.bit_length()) or 1.0
        )

    def value(self, quantized: np.ndarray) -> np.ndarray:
        """Convert quantized values, or their means, back to the target's original units."""
        return np.minimum(self.low + self.step * quantized, self.high)


def _mean_steps(nodes: np.ndarray) -> np.ndarray:
    return nodes["totals"][:, -1] // nodes["totals"][:, DRAWS]


class _Scorer:
    """Scores rows within a task by averaging the trees' predictions."""

    def __init__(
        self, nodes: np.ndarray, quantizer: TargetQuantizer, settings: TreeSettings
    ) -> None:
        self.router = TreeRouter(nodes)
        self.means = _mean_steps(nodes)
        self.grid = quantizer
        self.settings = settings

    def __call__(
        self, features: np.ndarray, hashes: np.ndarray
    ) -> dict[str, np.ndarray]:
        total, oob_total, oob_count = np.zeros((3, len(features)), np.int64)
        for tree_ids in batch_trees(self.router.trees, len(features)):
            leaf_values = self.means[self.router.leaves(features, tree_ids)]
            is_oob = is_out_of_bag(hashes, tree_ids, self.settings)
            total += leaf_values.sum(axis=0)
            oob_total += (leaf_values * is_oob).sum(axis=0)
            oob_count += is_oob.sum(axis=0)
        return {
            "predicted": self.grid.value(total / len(self.router.trees)),
            "oob_trees": oob_count.astype(np.int32),
            "oob_predicted": self.grid.value(
                oob_total / np.where(oob_count > 0, oob_count, np.nan)
            ),
        }


def _importances(nodes: np.ndarray, num_features: int) -> np.ndarray:
    """Return each feature's fraction of a tree's total gain, averaged over trees with at least one split."""
    splits = nodes[nodes["feature"] != LEAF]
    tree_ids, tree_indices = np.unique(get_tree_ids(splits["key"]), return_inverse=True)
    normalized_gains = (
        splits["gain"] / np.bincount(tree_indices, splits["gain"])[tree_indices]
    )
    return np.bincount(splits["feature"], normalized_gains, num_features) / max(
        len(tree_ids), 1
    )


def _row_hash(id_cols: Sequence[str], settings: TreeSettings) -> str:
    return f"xxhash64({settings.seed}L, {quote_all(id_cols)})"


def _decimal_resolution(value: str) -> str:
    """Build SQL for a value's decimal resolution, such as 0.01 for 2.25, or 0 beyond ``_MAX_DECIMALS`` places."""
    cases = (
        f"WHEN {round_half_even(value, digits)} THEN 1e-{digits}D"
        for digits in range(_MAX_DECIMALS + 1)
    )
    return f"CASE {value} {' '.join(cases)} ELSE 0D END"


def _scaled_vector(
    features: Sequence[str], scales: Sequence[tuple[float, float]]
) -> str:
    return f"array({', '.join(scale_sql(quote(name), *scale) for name, scale in zip(features, scales, strict=True))})"


@dataclass(frozen=True)
class Forest:
    """A fitted random forest. The ``ids`` columns identify a row and determine which trees sampled it in training.

    Pass unscaled features: the model applies each feature's center and spread from ``scales``.
    """

    features: tuple[str, ...]
    scales: tuple[tuple[float, float], ...]
    target: str
    ids: tuple[str, ...]
    settings: TreeSettings
    grid: TargetQuantizer
    nodes: np.ndarray

    def predict(self, df: DataFrame, trained: str | None = None) -> DataFrame:
        """Add ``predicted``, the mean over all trees. A forest fitted on no rows returns an empty DataFrame.

        ``trained`` is an optional SQL predicate that identifies training rows. Matching rows also get
        ``oob_trees``, the number of trees that did not sample them, and ``oob_predicted``, the mean over those trees.
        """
        broadcast_nodes = df.sparkSession.sparkContext.broadcast(self.nodes)
        quantizer = self.grid
        settings = self.settings
        num_features = len(self.features)

        @arrow_udf("predicted double, oob_trees int, oob_predicted double")
        def score_batches(
            batches: Iterator[tuple[pa.Array, pa.Array]],
        ) -> Iterator[pa.Array]:
            scorer = _Scorer(broadcast_nodes.value, quantizer, settings)
            for vectors, hashes in batches:
                scores = scorer(
                    feature_matrix(vectors, num_features), hashes.to_numpy()
                )
                columns = [
                    pa.array(values, from_pandas=True) for values in scores.values()
                ]
                yield pa.StructArray.from_arrays(columns, list(scores))

        scored_df = (df if len(self.nodes) else df.limit(0)).withColumn(
            "_scores", score_batches(*self._inputs())
        )
        oob_exprs = {
            name: f"if({trained}, _scores.{name}, NULL)"
            for name in ("oob_trees", "oob_predicted")
            if trained
        }
        return project(
            scored_df, *df.columns, predicted="_scores.predicted", **oob_exprs
        )

    def out_of_bag(self, train_df: DataFrame) -> DataFrame:
        """Return each training row's IDs, ``actual``, ``oob_trees`` and ``oob_predicted``, plus the overall ``oob_r2``."""
        scored_df = with_columns(
            self.predict(train_df, trained="true"), actual=quote(self.target)
        )
        oob_df = materialize(
            project(scored_df, *self.ids, "actual", "oob_trees", "oob_predicted")
        )
        return add_out_of_bag_r2(oob_df, oob_df)

    def importances(self, spark: SparkSession) -> DataFrame:
        """Return ``feature``, ``importance`` and ``position``. Importances sum to 1 unless no tree has a split."""
        importances = _importances(self.nodes, len(self.features))
        return rank_parameters(
            spark, self.features, importances, "feature", "importance"
        )

    def tree_table(self, train_df: DataFrame, index: int = 0) -> DataFrame:
        """Return one row per node of a tree, with its split rule and training statistics.

        ``sample_rows`` counts the bootstrap samples that reach the node, and ``prediction`` and ``impurity``
        are the mean and population variance of their targets. ``train_rows`` counts every row once.
        ``threshold`` is in the feature's original, unscaled units.
        """
        tree_ids = np.unique(get_tree_ids(self.nodes["key"]))[index : index + 1]
        nodes = self.nodes[np.isin(get_tree_ids(self.nodes["key"]), tree_ids)]
        settings = self.settings
        num_features = len(self.features)
        root_mean = self.grid.value(_mean_steps(nodes)[0]) if len(nodes) else 0.0

        @arrow_udf("leaf long, drawn long")
        def assign_leaves(vectors: pa.Array, hashes: pa.Array) -> pa.Array:
            leaf_keys = nodes["key"][
                TreeRouter(nodes).leaves(
                    feature_matrix(vectors, num_features), tree_ids
                )[0]
            ]
            sample_counts = bootstrap_counts(hashes.to_numpy(), tree_ids, settings)[0]
            return pa.StructArray.from_arrays(
                [get_node_ids(leaf_keys), sample_counts], ["leaf", "drawn"]
            )

        labeled_df = with_columns(
            train_df, _y=f"{finite(quote(self.target))} - {literal(root_mean)}"
        ).where("_y IS NOT NULL")
        assigned_df = (labeled_df if len(nodes) else labeled_df.limit(0)).withColumn(
            "_at", assign_leaves(*self._inputs())
        )
        sums = {
            "train_rows": "1",
            "sample_rows": "drawn",
            "first": "drawn * _y",
            "second": "drawn * _y * _y",
        }
        leaf_stats_df = aggregate(
            assigned_df.selectExpr("_at.*", "_y"),
            ["leaf"],
            **{k: f"sum({v})" for k, v in sums.items()},
        )
        # The IDs of a leaf's ancestors are the binary prefixes of its own ID.
        paths_df = with_columns(
            leaf_stats_df, up="explode(sequence(0, length(bin(leaf)) - 1))"
        )
        paths_df = with_columns(paths_df, node_id="int(shiftright(leaf, up))")
        node_stats_df = aggregate(
            paths_df, ["node_id"], **{name: f"sum({name})" for name in sums}
        )

        splits = nodes[nodes["feature"] != LEAF]
        center, spread = np.array(self.scales)[splits["feature"]].T
        feature_names = (self.features[j] for j in splits["feature"])
        rules = zip(
            get_node_ids(splits["key"]),
            feature_names,
            center + spread * splits["threshold"],
        )
        rules = create_parameter_table(
            train_df.sparkSession,
            rules,
            "node_id int, feature string, threshold double",
        )
        return project(
            node_stats_df.join(broadcast(rules), "node_id", "left"),
            "node_id",
            depth="length(bin(node_id)) - 1",
            feature="feature",
            threshold="threshold",
            sample_rows="sample_rows",
            train_rows="train_rows",
            prediction=f"{literal(root_mean)} + first / sample_rows",
            impurity="greatest(second / sample_rows - pow(first / sample_rows, 2), 0D)",
        )

    def _inputs(self) -> list[Column]:
        return [
            expr(_scaled_vector(self.features, self.scales)),
            expr(_row_hash(self.ids, self.settings)),
        ]


def fit_forest(
    train_df: DataFrame,
    features: Sequence[str],
    target: str,
    id_cols: Sequence[str],
    settings: TreeSettings,
    *,
    robust_scale: bool = False,
) -> Forest:
    """Fit a forest on the rows with a finite target. ``train_df`` must be materialized and unique on ``id_cols``.

    The result is deterministic regardless of row order and partitioning. With ``robust_scale``,
    features are first scaled by their median and interquartile range over those rows.
    """
    labeled_df = with_columns(train_df, _y=finite(quote(target))).where(
        "_y IS NOT NULL"
    )
    target_stats_df = aggregate(
        labeled_df,
        rows="count(*)",
        low="min(_y)",
        high="max(_y)",
        place=f"min({_decimal_resolution('_y')})",
    )
    num_rows, low, high, resolution = target_stats_df.first()
    if (
        settings.trees * min(2 << settings.max_depth, 2 * num_rows // settings.min_leaf)
        > MAX_NODES
    ):
        raise ValueError(
            f"These settings allow more than {MAX_NODES} nodes; use fewer or smaller trees."
        )
    quantizer = TargetQuantizer.covering(low or 0.0, high or 0.0, num_rows)
    scales = dict.fromkeys(features, (0.0, 1.0))
    if robust_scale:
        scaler_df = fit_robust_scaler(
            labeled_df, features, short=num_rows <= CHUNK_ROWS.of(train_df.sparkSession)
        )
        scales |= {row.feature: (row.center, row.spread) for row in scaler_df.collect()}
    scales = tuple(scales.values())
    examples_df = project(
        labeled_df,
        features=_scaled_vector(features, scales),
        sums=f"array(1L, bigint(rint((_y - {literal(quantizer.low)}) / {literal(quantizer.step)})))",
        hash=_row_hash(id_cols, settings),
    )
    examples = Examples(
        examples_df,
        num_rows,
        len(features),
        outputs=1,
        unit=max((resolution or 0.0) / quantizer.step, 1.0),
    )
    nodes = unpack_nodes([], examples.outputs)
    if num_rows:
        nodes = grow_by_levels(
            examples,
            Splitter(
                settings, compute_bin_gaps(examples_df, len(features), settings.bins)
            ),
        )
    return Forest(
        tuple(features), scales, target, tuple(id_cols), settings, quantizer, nodes
    )


def _grow_series(
    features: np.ndarray, sums: np.ndarray, hashes: np.ndarray, settings: TreeSettings
) -> np.ndarray:
    """Grow a forest for one short series within a single task and return its nodes."""
    splitter = Splitter(settings, find_gaps(features))
    bins = splitter.binned(features)
    node_buffers = (
        splitter.grow(
            features,
            bins,
            sums,
            bootstrap_counts(hashes, tree_ids, settings),
            root_keys(tree_ids),
        ).tobytes()
        for tree_ids in batch_trees(np.arange(settings.trees), len(bins))
    )
    return unpack_nodes(node_buffers, outputs=1)


def _fit_series(
    features: np.ndarray,
    target: np.ndarray,
    is_train: np.ndarray,
    settings: TreeSettings,
) -> dict[str, Any] | None:
    is_train = is_train & np.isfinite(target)
    if not is_train.any():
        return None
    features = as_finite(features)
    actual = target[is_train]
    quantizer = TargetQuantizer.covering(actual.min(), actual.max(), len(actual))
    sums = np.column_stack(
        [np.ones(len(actual)), np.rint((actual - quantizer.low) / quantizer.step)]
    ).astype(np.int64)
    hashes = splitmix_hash(np.full(1, settings.seed), is_train.cumsum())
    nodes = _grow_series(features[is_train], sums, hashes[is_train], settings)
    if not len(nodes):
        return None

    scores = _Scorer(nodes, quantizer, settings)(features, hashes)
    has_oob = scores["oob_trees"][is_train] > 0
    residuals = (actual - scores["oob_predicted"][is_train])[has_oob]
    has_variance = has_oob.any() and np.ptp(actual[has_oob]) ** 2 > 0
    return {
        "predicted": scores["predicted"],
        "train_rows": len(actual),
        "oob_r2": (
            1 - np.mean(residuals**2) / actual[has_oob].var() if has_variance else None
        ),
        "importance": _importances(nodes, features.shape[1]),
    }


def fit_forest_per_series(
    df: DataFrame,
    series: SeriesSpec,
    features: Sequence[str],
    target: str,
    settings: TreeSettings,
) -> GroupModels:
    """Fit a separate forest for each series that has training rows, and report its ``train_rows`` and ``oob_r2``."""
    model_schema = "train_rows long, oob_r2 double, importance array<double>"
    return fit_per_group(
        df,
        series,
        features,
        target,
        partial(_fit_series, settings=settings),
        model_schema,
    )


def series_importances(
    models: GroupModels, features: Sequence[str], k: int
) -> DataFrame:
    """Return the ``k`` most important features of each model fitted by ``fit_forest_per_series``."""
    keys = models.series.keys
    models_df = with_columns(models.table, feature=literal(features))
    importances_df = models_df.selectExpr(
        *map(quote, keys), "inline(arrays_zip(feature, importance))"
    )
    return top_k(importances_df, k, ["importance"], keys, tie_break=["feature"])
