"""Connected components of a graph stored as an edge list with integer columns ``a`` and ``b``."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    greatest,
    least,
    min_by,
    when,
    xxhash64,
)

from churnloom.storage.workspace import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Return ``node`` and ``root`` for every node with an edge. Nodes in the same component share a root.

    Each iteration merges every node into the minimum of itself and its neighbours, until no edges remain. Nodes are
    ordered by hash, so even a path graph shrinks by a constant fraction per iteration. The edges of high-degree nodes
    are partially aggregated before the shuffle, and adaptive query execution handles their skew in the joins.
    """
    mappings = []
    while not mappings or not edges.isEmpty():
        mappings.append(materialize(_find_min_hash_neighbours(edges)))
        edges = materialize(_contract_edges(edges, mappings[-1]))
    roots = mappings.pop()
    for mapping in reversed(mappings):
        roots = _map_to_roots(mapping, "root", roots)
    return roots


def build_star_forest(edges: np.ndarray) -> np.ndarray:
    """Reduce a graph to a star forest with the same connectivity and fewer edges than nodes.

    The input and output arrays both have one column per edge.
    """
    nodes, endpoints = np.unique(edges, return_inverse=True)
    root = np.arange(len(nodes))
    while (endpoints := endpoints[:, endpoints[0] != endpoints[1]]).size:
        np.minimum.at(root, endpoints.max(0), endpoints.min(0))
        while (root != root[root]).any():
            root = root[root]
        endpoints = root[endpoints]
    return np.stack([nodes, nodes[root]])[:, nodes != nodes[root]]


def _find_min_hash_neighbours(edges: DataFrame) -> DataFrame:
    min_endpoint = when(xxhash64("a") < xxhash64("b"), col("a")).otherwise(col("b"))
    candidates = edges.select(
        explode(array("a", "b")).alias("node"), min_endpoint.alias("root")
    )
    return candidates.groupBy("node").agg(
        min_by("root", xxhash64("root")).alias("root")
    )


def _contract_edges(edges: DataFrame, roots: DataFrame) -> DataFrame:
    contracted = _map_to_roots(_map_to_roots(edges, "a", roots), "b", roots).filter(
        col("a") != col("b")
    )
    return contracted.select(
        least("a", "b").alias("a"), greatest("a", "b").alias("b")
    ).distinct()


def _map_to_roots(df: DataFrame, column: str, roots: DataFrame) -> DataFrame:
    """Replace each node in ``column`` with its root, leaving unmatched nodes unchanged."""
    joined = df.join(
        roots.select(col("node").alias(column), col("root").alias("merged_into")),
        column,
        "left",
    )
    return joined.withColumn(column, coalesce("merged_into", column)).select(
        *df.columns
    )
