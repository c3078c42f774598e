"""Initialize NN-descent neighbour lists from the leaves of a few random-projection trees.

Vectors on the same side of several random hyperplanes are more likely to be close than random pairs. Starting from
them lets NN-descent skip its first iterations, which are the most expensive because nearly every candidate improves
on the current list.
"""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    ceil,
    coalesce,
    count,
    explode,
    lit,
    pmod,
    xxhash64,
)

from churnloom.llm.ranked_lists import LIST_SCHEMA, UNSCORED, Entries
from churnloom.llm.vectors import decode_unit_vectors
from churnloom.operators.joins import join_lookup


def generate_leaf_candidates(
    codes: DataFrame, num_nodes: int, trees: int, leaf_nodes: int, most: int, seed: int
) -> DataFrame:
    """Return one list per node and tree, with up to ``most`` nearest neighbours from the node's leaf.

    Each cell formed by the hyperplanes is hash-partitioned into leaves of at most about ``leaf_nodes`` nodes,
    regardless of skew. The first tree has no hyperplanes, so even a node that is alone in all its other cells gets
    candidates.
    """
    num_planes = (num_nodes // leaf_nodes).bit_length()
    cell_assignments = codes.select(
        "node",
        "code",
        explode(_assign_cells("code", trees, num_planes, seed)).alias("cell"),
    )
    oversized_cells = (
        cell_assignments.groupBy("cell")
        .agg(ceil(count("*") / leaf_nodes).alias("leaves"))
        .filter("leaves > 1")
    )
    leaf = pmod(xxhash64(lit(seed), "cell", "node"), coalesce("leaves", lit(1))).alias(
        "leaf"
    )

    def search_leaf(members: pa.Table) -> pa.Table:
        return pa.Table.from_batches(
            [_find_leaf_neighbours(members.sort_by("node"), most).as_lists()]
        )

    leaf_assignments = join_lookup(cell_assignments, oversized_cells, "cell").select(
        "cell", leaf, "node", "code"
    )
    return leaf_assignments.groupBy("cell", "leaf").applyInArrow(
        search_leaf, LIST_SCHEMA
    )


def _assign_cells(code_col: str, trees: int, num_planes: int, seed: int) -> Column:
    """Return a vector's cell id in each tree: the tree index followed by one sign bit per hyperplane."""

    @arrow_udf("array<long>")
    def compute_cell_ids(column: pa.Array) -> pa.Array:
        vectors = decode_unit_vectors(column)
        normals = np.random.default_rng(seed).normal(
            size=(trees, vectors.shape[1], num_planes)
        )
        normals[0] = 0
        cells = (vectors @ normals > 0) @ (1 << np.arange(num_planes)) | np.arange(
            trees
        )[:, None] << num_planes
        return pa.ListArray.from_arrays(
            np.arange(0, cells.size + 1, trees, np.int32), cells.T.ravel()
        )

    return compute_cell_ids(code_col)


def _find_leaf_neighbours(members: pa.Table, most: int) -> Entries:
    ids = members["node"].to_numpy()
    vectors = decode_unit_vectors(members["code"])
    scores = vectors @ vectors.T
    most = min(most, len(ids) - 1)
    np.fill_diagonal(scores, UNSCORED)
    owner = np.arange(len(ids)).repeat(most)
    neighbour = np.argpartition(-scores, most)[:, :most].ravel()
    return Entries.offers(ids[owner], ids[neighbour], scores[owner, neighbour])
