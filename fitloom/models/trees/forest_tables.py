"""Save a forest as a table and load it back with identical predictions."""

from __future__ import annotations

from dataclasses import asdict

import numpy as np
import pyarrow as pa

from fitloom.models.trees.forest import Forest, TargetQuantizer
from fitloom.models.trees.nodes import TreeSettings, node_dtype
from fitloom.operators.arrays import to_matrix, to_vectors
from fitloom.runtime import create_parameter_table
from fitloom.sources.output import Output

_NODES_SCHEMA = (
    "key long, feature long, threshold double, gain double, totals array<long>"
)
_METADATA_SCHEMA = """
    features array<string>, scales array<struct<center double, spread double>>, target string, ids array<string>,
    settings struct<trees int, max_depth int, candidates int, min_leaf int, bootstrap boolean, seed long, bins int>,
    grid struct<low double, high double, step double>"""


def store_forest(forest: Forest, writer: Output, name: str = "model") -> None:
    """Write one row per node, plus a metadata row with a null ``key`` for the features, scaling and settings.

    Nodes and metadata share a table so that a rerun overwrites them together.
    """
    columns = {field: forest.nodes[field] for field in forest.nodes.dtype.names}
    nodes_df = writer.spark.createDataFrame(
        pa.table(columns | {"totals": to_vectors(columns["totals"])}), _NODES_SCHEMA
    )
    metadata = (
        forest.features,
        forest.scales,
        forest.target,
        forest.ids,
        asdict(forest.settings),
        tuple(forest.grid),
    )
    writer.table(
        name,
        nodes_df.unionByName(
            create_parameter_table(writer.spark, [metadata], _METADATA_SCHEMA),
            allowMissingColumns=True,
        ),
    )


def load_forest(writer: Output, name: str = "model") -> Forest:
    """Load a forest that ``store_forest`` wrote to an output directory."""
    if not writer.has(name):
        raise FileNotFoundError(f"{writer.path(name)} holds no stored forest.")
    model_df = writer.read(name)
    dtype = node_dtype(outputs=1)
    table = (
        model_df.filter("key IS NOT NULL").select(*dtype.names).toArrow().sort_by("key")
    )
    nodes = np.zeros(len(table), dtype)
    for field in dtype.names:
        nodes[field] = (
            to_matrix(table[field], *dtype[field].shape)
            if dtype[field].shape
            else table[field].to_numpy()
        )
    metadata = model_df.filter("key IS NULL").first()
    scales = tuple(map(tuple, metadata.scales))
    settings = TreeSettings(**metadata.settings.asDict())
    return Forest(
        tuple(metadata.features),
        scales,
        metadata.target,
        tuple(metadata.ids),
        settings,
        TargetQuantizer(*metadata.grid),
        nodes,
    )
