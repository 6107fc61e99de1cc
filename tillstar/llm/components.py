"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014)."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstar.operators.lookup import lookup
from tillstar.sources.scratch import materialize_to_parquet


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each non-root ``node`` to its ``root``, the smallest node in its component.

    ``edges`` holds integer node IDs with ``high`` > ``low``. The edge count never grows, each step is materialised,
    and the root of a large component is split like any skewed key. Chains converge in O(log n) steps.
    """
    edges = materialize_to_parquet(edges.distinct())
    while not _is_star_forest(edges):
        edges = materialize_to_parquet(_small_star(_large_star(edges)))
    return edges.select(F.col("high").alias("node"), F.col("low").alias("root"))


def local_star_edges(
    left: np.ndarray, right: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Reduce a task's edges to one per non-root node, pointing to the smallest node in its component."""
    nodes, node_indices = np.unique(np.concatenate([left, right]), return_inverse=True)
    endpoints = node_indices.reshape(2, -1)
    roots = np.arange(len(nodes))
    while endpoints.size:
        np.minimum.at(roots, endpoints.max(axis=0), endpoints.min(axis=0))
        while (roots != roots[roots]).any():
            roots = roots[roots]
        endpoints = roots[endpoints]
        endpoints = endpoints[:, endpoints[0] != endpoints[1]]
    is_non_root = roots != np.arange(len(nodes))
    return nodes[is_non_root], nodes[roots[is_non_root]]


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace each edge's lower endpoint with that endpoint's smallest lower neighbour, if it has one."""
    parents = edges.groupBy(F.col("high").alias("node")).agg(
        F.min("low").alias("parent")
    )
    joined = lookup(edges.withColumnRenamed("low", "node"), parents, "node")
    return materialize_to_parquet(
        joined.select("high", F.coalesce("parent", "node").alias("low"))
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its lower neighbours to the smallest of those neighbours."""
    joined = lookup(
        edges, edges.groupBy("high").agg(F.min("low").alias("least")), "high", "inner"
    )
    high = F.when(F.col("low") == F.col("least"), F.col("high")).otherwise(F.col("low"))
    return joined.select(high.alias("high"), F.col("least").alias("low")).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a lower neighbour has degree 1."""
    endpoints = edges.select(
        F.posexplode(F.array("low", "high")).alias("is_high", "node")
    )
    degrees = endpoints.groupBy("node").agg(
        F.max("is_high").alias("is_high"), F.count("*").alias("degree")
    )
    return not degrees.filter("is_high = 1 AND degree > 1").count()
