"""Batched greedy beam search over a nearest-neighbour graph.

Each query keeps a beam of its best nodes so far. Each hop joins the beams' unvisited nodes to the graph, scores their
neighbours on the shards that hold those neighbours' vectors, and merges the top candidates into the beams. A query
converges when a hop adds no new nodes to its beam.
"""

from collections.abc import Iterator
from functools import reduce
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_except,
    coalesce,
    col,
    collect_list,
    explode,
    flatten,
    isnull,
    lit,
)

from churnloom.llm.ranked_lists import (
    LIST_SCHEMA,
    UNSCORED,
    Entries,
    score_threshold,
    mark_visited,
    merge_lists,
)
from churnloom.llm.vectors import decode_unit_vectors
from churnloom.storage.workspace import materialize

_REQUEST_SCHEMA = (
    "owner long, target binary, floor float, wanted array<long>, shard long"
)
_QUERY_BATCH_SIZE = 128


def greedy_search(
    queries: DataFrame,
    graph: DataFrame,
    codes: DataFrame,
    beam_width: int,
    node_shards: int,
    query_shards: int,
) -> DataFrame:
    """Run the search and return the final beams as ranked lists.

    ``queries`` holds each query's id (``owner``), encoded vector (``target``) and entry nodes (``wanted``).
    """
    query_vectors = queries.select("owner", "target")
    converged = []
    candidates = _score_candidates(
        queries.withColumn("floor", lit(UNSCORED).cast("float")),
        codes,
        beam_width,
        node_shards,
    )
    while True:
        beams = materialize(merge_lists(candidates, beam_width, query_shards))
        has_unvisited = array_contains("fresh", True)
        converged.append(beams.filter(~has_unvisited))
        beams = beams.filter(has_unvisited)
        if beams.isEmpty():
            return reduce(DataFrame.union, converged)
        requests = beams.join(_expand_beams(beams, graph), "owner", "left").join(
            query_vectors, "owner"
        )
        new_nodes = array_except(coalesce("reached", "nodes"), "nodes").alias("wanted")
        requests = requests.select(
            "owner", "target", score_threshold(beam_width), new_nodes
        )
        candidates = mark_visited(beams).union(
            _score_candidates(requests, codes, beam_width, node_shards)
        )


def _expand_beams(beams: DataFrame, graph: DataFrame) -> DataFrame:
    frontier = F.filter("nodes", lambda _, index: col("fresh")[index])
    expanded = beams.select("owner", explode(frontier).alias("node")).join(
        graph, "node"
    )
    return expanded.groupBy("owner").agg(
        flatten(collect_list("neighbours")).alias("reached")
    )


def _score_candidates(
    requests: DataFrame, codes: DataFrame, beam_width: int, num_shards: int
) -> DataFrame:
    """Return ranked lists of the candidate nodes (``wanted``) that score above their query's threshold (``floor``).

    Each query is shuffled once to every shard that holds one of its candidates. A task loads a shard's vectors first
    and then streams its requests, so memory usage is independent of the number of queries.
    """

    def shard_requests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), _QUERY_BATCH_SIZE):
                yield _split_by_shard(batch.slice(start, _QUERY_BATCH_SIZE), num_shards)

    def score_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for run, slices in groupby(
            _slice_by_run(batches), lambda batch: batch["run"][0].as_py()
        ):
            if run % 2 == 0:
                shard_codes = pa.Table.from_batches(slices).sort_by("node")
                ids, vectors = shard_codes["node"].to_numpy(), decode_unit_vectors(
                    shard_codes["code"]
                )
            else:
                yield from (
                    _score_above_threshold(batch, ids, vectors)
                    .best(beam_width)
                    .as_lists()
                    for batch in slices
                )

    sharded = requests.select("owner", "target", "floor", "wanted").mapInArrow(
        shard_requests, _REQUEST_SCHEMA
    )
    combined = codes.withColumn("shard", col("node") % num_shards).unionByName(
        sharded, allowMissingColumns=True
    )
    partitioned = combined.repartition("shard").withColumn(
        "run", 2 * col("shard") + isnull("node").cast("long")
    )
    return partitioned.sortWithinPartitions("run").mapInArrow(
        score_partition, LIST_SCHEMA
    )


def _split_by_shard(requests: pa.RecordBatch, num_shards: int) -> pa.RecordBatch:
    nodes = requests["wanted"].flatten().to_numpy()
    keys = (
        np.repeat(np.arange(len(requests)), requests["wanted"].value_lengths())
        * num_shards
        + nodes % num_shards
    )
    order = np.argsort(keys)
    unique_keys, starts = np.unique(keys[order], return_index=True)
    node_lists = pa.ListArray.from_arrays(
        np.append(starts, len(nodes)).astype(np.int32), nodes[order]
    )
    sharded = requests.drop_columns("wanted").take(unique_keys // num_shards)
    return sharded.append_column("wanted", node_lists).append_column(
        "shard", pa.array(unique_keys % num_shards)
    )


def _slice_by_run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split batches into slices of at most ``_QUERY_BATCH_SIZE`` rows, each with a single ``run`` value."""
    for batch in batches:
        run_boundaries = np.flatnonzero(np.diff(batch["run"].to_numpy())) + 1
        starts = np.union1d(run_boundaries, np.arange(0, len(batch), _QUERY_BATCH_SIZE))
        yield from (
            batch.slice(start, end - start)
            for start, end in pairwise([*starts, len(batch)])
        )


def _score_above_threshold(
    requests: pa.RecordBatch, ids: np.ndarray, vectors: np.ndarray
) -> Entries:
    request_idx = np.repeat(
        np.arange(len(requests)), requests["wanted"].value_lengths()
    )
    nodes = requests["wanted"].flatten().to_numpy()
    scores = np.einsum(
        "ij,ij->i",
        decode_unit_vectors(requests["target"])[request_idx],
        vectors[np.searchsorted(ids, nodes)],
    )
    candidates = Entries.offers(
        requests["owner"].to_numpy()[request_idx], nodes, scores
    )
    return candidates.pick(scores > requests["floor"].to_numpy()[request_idx])
