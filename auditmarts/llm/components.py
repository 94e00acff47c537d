"""Connected components of a graph stored as an edge list."""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from auditmarts.llm.runtime import Batches, Workspace
from auditmarts.operators.joins import lookup_join


def connected_components(
    edges_df: DataFrame, workspace: Workspace, edges_per_task: int = 500_000
) -> DataFrame:
    """Return ``(node, root)`` for every non-root node, where ``root`` is the smallest id in its component.

    ``edges_df`` has two node id columns. Each iteration contracts the edges in every partition into star graphs,
    then applies pointer jumping to halve path lengths. Edges are partitioned by source node rather than by
    destination, so the centre of a large star does not cause partition skew.
    """
    endpoint_cols = edges_df.columns
    edges_df = edges_df.select(
        F.greatest(*endpoint_cols).alias("node"), F.least(*endpoint_cols).alias("root")
    ).where("node != root")
    num_partitions = max(1, math.ceil(edges_df.count() / edges_per_task))
    while True:
        stars_df = workspace.table(
            edges_df.repartition(num_partitions, "node").mapInArrow(
                _contract_edges, "node long, root long"
            )
        )
        parents_df = stars_df.groupBy(F.col("node").alias("parent")).agg(
            F.min("root").alias("grandparent"), F.max("root").alias("rival")
        )
        joined_df = lookup_join(
            stars_df.withColumnRenamed("root", "parent"), parents_df, "parent"
        )
        root_conflicts_df = parents_df.where("grandparent != rival").select("parent")
        if root_conflicts_df.union(
            joined_df.where("grandparent IS NOT NULL").select("parent")
        ).isEmpty():
            return stars_df.distinct()
        edges_df = joined_df.select(
            "node", F.coalesce("grandparent", "parent").alias("root")
        )


def find_component_roots(
    num_nodes: int, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return the smallest node id in each node's component, for nodes ``0`` to ``num_nodes - 1``."""
    roots = np.arange(num_nodes)
    while len(left):
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
        roots_differ = roots[left] != roots[right]
        left = roots[left[roots_differ]]
        right = roots[right[roots_differ]]
    return roots


def _contract_edges(batches: Batches) -> Batches:
    edge_arrays = [
        np.stack([batch["node"].to_numpy(), batch["root"].to_numpy()])
        for batch in batches
    ]
    if edge_arrays:
        nodes, endpoint_indices = np.unique(np.hstack(edge_arrays), return_inverse=True)
        roots = nodes[
            find_component_roots(len(nodes), *endpoint_indices.reshape(2, -1))
        ]
        yield pa.record_batch(
            {"node": nodes[nodes != roots], "root": roots[nodes != roots]}
        )
