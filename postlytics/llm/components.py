"""Distributed union-find."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, greatest, lit

from postlytics.llm.batches import Batches, Columns, map_batches
from postlytics.llm.workspace import Workspace

_BATCHES_PER_MERGE = 100
_FOREST_SCHEMA = "node long, root long"


def find_connected_components(edges_df: DataFrame, workspace: Workspace) -> DataFrame:
    """Return ``(node, root)`` rows, where ``root`` is the smallest node in the component.

    ``edges_df`` must have two long columns. Root nodes get no row of their own.

    Each iteration merges the edges within every partition into star graphs, then applies
    pointer jumping. The edge count never grows, path lengths halve with every iteration, and
    stars are partitioned by leaf rather than by root.
    """
    forest_df = map_batches(edges_df, _merge_local_components, _FOREST_SCHEMA)
    while True:
        repartitioned_df = forest_df.repartition(greatest("node", "root"))
        forest_df = workspace.table(
            map_batches(repartitioned_df, _merge_local_components, _FOREST_SCHEMA)
        )
        unconverged_df = workspace.table(_find_unconverged_nodes(forest_df))
        if unconverged_df.isEmpty():
            return forest_df
        forest_df = forest_df.join(
            unconverged_df.toDF("root", "above"), "root", "left"
        ).select("node", coalesce("above", "root").alias("root"))


def _find_unconverged_nodes(forest_df: DataFrame) -> DataFrame:
    """Return the smallest parent of each node with multiple parents, or both a parent and a child."""
    parents_df = forest_df.select(
        col("root").alias("node"), lit(None).cast("long").alias("root")
    )
    role_count = count("root") + F.max(col("root").isNull().cast("int"))
    return (
        forest_df.unionByName(parents_df)
        .groupBy("node")
        .agg(F.min("root").alias("parent"), role_count.alias("roles"))
        .filter("roles > 1")
        .drop("roles")
    )


def _merge_local_components(batches: Batches) -> Iterator[Columns]:
    while batch_group := list(islice(batches, _BATCHES_PER_MERGE)):
        edges = pa.concat_batches(batch_group)
        endpoints = np.concatenate([column.to_numpy() for column in edges.columns])
        nodes, endpoints = np.unique(endpoints, return_inverse=True)
        endpoints = endpoints.reshape(2, -1)
        parent = np.arange(len(nodes))
        while endpoints.size:
            np.minimum.at(parent, endpoints.max(axis=0), endpoints.min(axis=0))
            while not np.array_equal(parent, grandparent := parent[parent]):
                parent = grandparent
            endpoints = parent[endpoints]
            endpoints = endpoints[:, endpoints[0] != endpoints[1]]
        roots = nodes[parent]
        yield {"node": nodes[nodes != roots], "root": roots[nodes != roots]}
