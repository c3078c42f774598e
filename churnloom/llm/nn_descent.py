"""Build an approximate nearest-neighbour graph with NN-descent (Dong, Charikar and Li, 2011).

Neighbour lists are initialized from the leaves of a few random-projection trees. In each iteration, a node's
neighbourhood consists of its forward neighbours and its closest reverse neighbours. A local join compares pairs within
each neighbourhood and proposes them as candidates for each other's lists. Neighbourhoods are joined to their members'
vectors by shard, so each vector is shuffled once per shard that needs it.
"""

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_append, array_remove, col, explode, size

from churnloom.llm.projection_leaves import generate_leaf_candidates
from churnloom.llm.ranked_lists import (
    LIST_SCHEMA,
    UNSCORED,
    Entries,
    merge_top_k,
    score_threshold,
    mark_visited,
    merge_lists,
)
from churnloom.llm.vectors import decode_unit_vectors
from churnloom.storage.workspace import IterationCheckpointer

_NEIGHBOURHOOD_BATCH_SIZE = 128


class NNDescentConfig(NamedTuple):
    """Tuning parameters for NN-descent.

    ``degree`` is the neighbour list length, and ``offers`` limits the candidates that one neighbourhood proposes to
    each member per iteration. Initialization uses ``trees`` trees with a leaf size of ``leaf_nodes``, each supplying
    half a list of candidates. Iteration stops when the fraction of new entries is at most ``min_change``.

    A shard has at most ``shard_nodes`` neighbourhoods. A task holds all their members' vectors in memory, so lower it
    for vectors with many hundreds of dimensions.
    """

    degree: int = 32
    offers: int = 4
    trees: int = 8
    leaf_nodes: int = 1024
    min_change: float = 0.05
    max_iterations: int = 30
    shard_nodes: int = 4096
    seed: int = 0


def choose_shard_count(spark: SparkSession, num_rows: int, rows_per_shard: int) -> int:
    """Return a shard count large enough to use all cores and stay within ``rows_per_shard``."""
    return max(
        2 * spark.sparkContext.defaultParallelism, math.ceil(num_rows / rows_per_shard)
    )


def build_neighbour_graph(
    codes: DataFrame, num_nodes: int, config: NNDescentConfig = NNDescentConfig()
) -> DataFrame:
    """Return each ``node`` with its forward and reverse ``neighbours``.

    ``codes`` must contain ``num_nodes`` nodes, numbered from 0.
    """
    num_shards = choose_shard_count(codes.sparkSession, num_nodes, config.shard_nodes)
    list_checkpointer = IterationCheckpointer()
    neighbourhood_checkpointer = IterationCheckpointer()
    candidates = generate_leaf_candidates(
        codes,
        num_nodes,
        config.trees,
        config.leaf_nodes,
        math.ceil(config.degree / 2),
        config.seed,
    )
    lists = list_checkpointer.materialize(
        merge_lists(candidates, config.degree, num_shards)
    )
    for _ in range(config.max_iterations):
        nodes = codes.join(
            lists.select(col("owner").alias("node"), score_threshold(config.degree)),
            "node",
        )
        neighbourhoods = neighbourhood_checkpointer.materialize(
            _build_neighbourhoods(lists, config.degree, num_shards).drop("scores")
        )
        candidates = mark_visited(lists).union(
            _local_join(neighbourhoods, nodes, config, num_shards)
        )
        lists = list_checkpointer.materialize(
            merge_lists(candidates, config.degree, num_shards)
        )
        new_entries = (
            lists.agg(F.sum(size(array_remove("fresh", False)))).first()[0] or 0
        )
        if new_entries <= config.min_change * num_nodes * config.degree:
            break
    neighbourhoods = _build_neighbourhoods(lists, config.degree, num_shards)
    return neighbourhoods.select(
        col("owner").alias("node"), col("nodes").alias("neighbours")
    )


def _build_neighbourhoods(lists: DataFrame, degree: int, num_shards: int) -> DataFrame:
    """Return each node's closest forward and reverse neighbours, capped at ``2 * degree`` regardless of in-degree."""

    def reverse_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for entries in map(Entries.of, batches):
            yield entries._replace(owner=entries.node, node=entries.owner).best(
                2 * degree
            ).as_lists()

    return merge_lists(
        lists.union(lists.mapInArrow(reverse_edges, LIST_SCHEMA)),
        2 * degree,
        num_shards,
    )


def _local_join(
    neighbourhoods: DataFrame,
    nodes: DataFrame,
    config: NNDescentConfig,
    num_shards: int,
) -> DataFrame:
    """Compare the members of each neighbourhood pairwise and return their candidate lists."""
    neighbourhoods = neighbourhoods.select(
        (col("owner") % num_shards).alias("shard"),
        array_append("nodes", col("owner")).alias("nodes"),
        array_append("fresh", False).alias("fresh"),
    )
    required_nodes = neighbourhoods.select(
        col("shard").alias("wanted_by"), explode("nodes").alias("node")
    ).distinct()

    def join_shard(shard_neighbourhoods: pa.Table, members: pa.Table) -> pa.Table:
        return pa.Table.from_batches(
            merge_top_k(
                _generate_candidates(
                    shard_neighbourhoods, members.sort_by("node"), config.offers
                ),
                config.degree,
            )
        )

    members = required_nodes.join(nodes, "node").groupBy("wanted_by")
    return (
        neighbourhoods.groupBy("shard")
        .cogroup(members)
        .applyInArrow(join_shard, LIST_SCHEMA)
    )


def _generate_candidates(
    neighbourhoods: pa.Table, members: pa.Table, k: int
) -> Iterator[Entries]:
    """Yield each member's top ``k`` candidates per neighbourhood that exceed its score threshold.

    Pairs are skipped if neither node is fresh in that neighbourhood.
    """
    ids = members["node"].to_numpy()
    vectors = decode_unit_vectors(members["code"])
    thresholds = members["floor"].to_numpy()
    for batch in neighbourhoods.to_batches(_NEIGHBOURHOOD_BATCH_SIZE):
        sizes = batch["nodes"].value_lengths().to_numpy()
        valid_mask = np.arange(sizes.max()) < sizes[:, None]
        rows = np.zeros(valid_mask.shape, np.int64)
        fresh = np.zeros_like(valid_mask)
        rows[valid_mask] = np.searchsorted(ids, batch["nodes"].flatten().to_numpy())
        fresh[valid_mask] = batch["fresh"].flatten().to_numpy(zero_copy_only=False)

        member_vectors = vectors[rows]
        scores = member_vectors @ member_vectors.transpose(0, 2, 1)
        is_new_pair = fresh[:, :, None] & valid_mask[:, None, :]
        is_new_pair = (is_new_pair | is_new_pair.transpose(0, 2, 1)) & ~np.eye(
            sizes.max(), dtype=bool
        )
        scores = np.where(is_new_pair, scores, np.float32(UNSCORED))
        cutoff = np.sort(scores)[:, :, -min(k, sizes.max()), None]
        neighbourhood, owner, candidate = np.nonzero(
            (scores >= cutoff) & (scores > thresholds[rows][:, :, None])
        )
        yield Entries.offers(
            ids[rows[neighbourhood, owner]],
            ids[rows[neighbourhood, candidate]],
            scores[neighbourhood, owner, candidate],
        )
