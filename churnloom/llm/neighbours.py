"""Approximate nearest neighbours by cosine similarity, using greedy search over an NN-descent graph of all rows."""

import warnings
from dataclasses import dataclass

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_repeat,
    array_union,
    col,
    dense_rank,
    desc,
    explode,
    lit,
    shiftrightunsigned,
    transform,
    xxhash64,
)

from churnloom.llm.graph_search import greedy_search
from churnloom.llm.nn_descent import (
    NNDescentConfig,
    build_neighbour_graph,
    choose_shard_count,
)
from churnloom.llm.vectors import (
    cosine_similarity,
    encode_unit_vector,
    find_exact_neighbours,
    rank_top_k,
    select_valid_vectors,
)
from churnloom.operators.joins import left_join_salted_facts
from churnloom.operators.ranking import with_cumulative_weights
from churnloom.operators.skew import HotKeys
from churnloom.storage.workspace import (
    IterationCheckpointer,
    materialize,
    eager_shuffle_cleanup,
)

_QUERIES_PER_SHARD = 4096

# Beams are ranked on half-precision vectors, so over-fetch nodes by this factor and rescore them at full precision.
_RESCORE_FACTOR = 4
_SCORE_TOLERANCE = 1e-9


@dataclass(frozen=True)
class SearchResult:
    """Search results with the ``recall`` measured at ``beam_width``.

    ``nearest`` has the columns ``query_id``, ``rank``, ``id`` and ``score``.
    """

    nearest: DataFrame
    recall: float
    beam_width: int


@dataclass(frozen=True)
class NeighbourIndex:
    """An index of the valid ``rows``, their distinct unit vectors (``nodes``) and the neighbour ``graph`` over them.

    Duplicate vectors share a node, so they neither fill up adjacency lists nor add computation.
    """

    rows: DataFrame
    nodes: DataFrame
    graph: DataFrame
    size: int
    dimensions: int
    shards: int

    @classmethod
    def build(
        cls,
        embeddings: DataFrame,
        key: str = "vec_id",
        vector: str = "embedding",
        descent: NNDescentConfig = NNDescentConfig(),
    ) -> "NeighbourIndex":
        """Index every row with an integer key, skipping vectors that are null, zero or contain non-finite values.

        Shorter vectors are treated as zero-padded. Other columns are ignored, and the index may be empty.
        """
        checkpointer = IterationCheckpointer()
        valid_vectors = checkpointer.materialize(
            select_valid_vectors(embeddings, key, vector)
        )
        dimensions = valid_vectors.agg(F.max(F.size("vector"))).first()[0] or 1
        rows = checkpointer.materialize(
            valid_vectors.withColumn("code", encode_unit_vector("vector", dimensions))
        )
        distinct_codes = rows.groupBy("code").agg(
            F.min("id").alias("first_id"), lit(0).alias("all")
        )
        indexed_codes = with_cumulative_weights(
            distinct_codes, "all", ["first_id", "code"], lit(1)
        )
        nodes = materialize(indexed_codes.select(col("before").alias("node"), "code"))
        size = nodes.count()
        with eager_shuffle_cleanup(rows.sparkSession):
            graph = materialize(build_neighbour_graph(nodes, size, descent))
        return cls(
            rows,
            nodes,
            graph,
            size,
            dimensions,
            choose_shard_count(rows.sparkSession, size, descent.shard_nodes),
        )

    def search(
        self,
        queries: DataFrame,
        count: int,
        key: str = "vec_id",
        vector: str = "embedding",
        beam_width: int = 96,
        min_recall: float = 0.95,
        recall_sample_size: int = 200,
    ) -> SearchResult:
        """Return each query's ``count`` approximate nearest neighbours with their exact cosine similarity.

        The query's own id is excluded, and ties are broken by ascending id. Duplicate ids in the index count once, with
        their best score. Queries are deduplicated by id, keeping the minimum vector. Invalid queries return no rows.

        Recall is measured against brute-force search on a hash-based sample of ``recall_sample_size`` queries. The beam
        width is doubled until recall reaches ``min_recall``; a warning is issued if recall stops improving first.
        """
        query_df = (
            select_valid_vectors(queries, key, vector)
            .groupBy("id")
            .agg(F.min("vector").alias("vector"))
        )
        query_df = query_df.withColumn(
            "code", encode_unit_vector("vector", self.dimensions)
        )
        query_df = materialize(query_df.join(self.nodes, "code", "left"))
        query_sample = (
            query_df.orderBy(xxhash64("id")).limit(recall_sample_size).toArrow()
        )
        ground_truth = materialize(
            find_exact_neighbours(self.rows, query_sample, count, self.dimensions)
        )
        query_shards = choose_shard_count(
            query_df.sparkSession, query_df.count(), _QUERIES_PER_SHARD
        )

        def run_search(width: int) -> SearchResult:
            entry_points = self._starts(query_df, width)
            with eager_shuffle_cleanup(query_df.sparkSession):
                beams = greedy_search(
                    entry_points,
                    self.graph,
                    self.nodes,
                    width,
                    self.shards,
                    query_shards,
                )
                nearest = materialize(self._rescored(beams, query_df, count))
            return SearchResult(nearest, recall(nearest, ground_truth), width)

        result = run_search(max(beam_width, _RESCORE_FACTOR * (count + 1)))
        while result.recall < min_recall:
            next_result = run_search(2 * result.beam_width)
            if next_result.recall <= result.recall:
                warnings.warn(
                    f"Recall stays at {result.recall:.3f}; the index needs a higher degree",
                    stacklevel=2,
                )
                break
            result = next_result
        return result

    def _starts(self, queries: DataFrame, width: int) -> DataFrame:
        """Choose each query's entry points: its own node, if any, plus up to ``width`` pseudorandom nodes.

        There is no fixed entry point shared by all queries.
        """
        offset = shiftrightunsigned(xxhash64("id"), 2)
        stride = max(1, self.size // width)
        steps = array_repeat(lit(stride).cast("long"), min(self.size, width))
        sampled_nodes = transform(
            steps, lambda step, i: (offset + i * step) % self.size
        )
        entry_points = array_union(sampled_nodes, array_compact(array("node")))
        return queries.select(
            col("id").alias("owner"),
            col("code").alias("target"),
            entry_points.alias("wanted"),
        )

    def _rescored(self, beams: DataFrame, queries: DataFrame, count: int) -> DataFrame:
        """Rerank the rows of each beam's top nodes by exact cosine similarity.

        Among identical vectors, only the ``count + 1`` smallest ids can appear in the result. A node may still
        represent many vectors that are equal only at half precision. These are all scored through a salted join, and
        only each task's top rows per query are shuffled downstream.
        """
        top_node = explode(F.slice("nodes", 1, _RESCORE_FACTOR * (count + 1))).alias(
            "node"
        )
        targets = queries.select(
            col("id").alias("query_id"), col("vector").alias("target")
        )
        top_nodes = beams.select(col("owner").alias("query_id"), top_node).join(
            self.nodes, "node"
        )
        candidates = _top_k_per_group(
            self.rows, Window.partitionBy("code", "vector").orderBy("id"), count + 1
        ).distinct()
        hot_keys = HotKeys.find(self.rows, "code")
        pairs = left_join_salted_facts(
            top_nodes.join(targets, "query_id"), hot_keys.scatter(candidates), hot_keys
        )
        scored = pairs.filter("id != query_id").select(
            "query_id", "id", cosine_similarity("target", "vector").alias("score")
        )
        max_rows_per_id = (
            self.rows.groupBy("id").count().agg(F.max("count")).first()[0] or 1
        )
        by_score = Window.partitionBy("query_id").orderBy(desc("score"), "id")
        return rank_top_k(
            _top_k_per_group(scored, by_score, count * max_rows_per_id), count
        )


def recall(retrieved: DataFrame, ground_truth: DataFrame) -> float:
    """Return the fraction of true neighbours retrieved, counting ties as hits, or 1 if the ground truth is empty."""
    thresholds = ground_truth.groupBy("query_id").agg(F.min("score").alias("bar"))
    hits = retrieved.join(thresholds, "query_id").filter(
        col("score") >= col("bar") - _SCORE_TOLERANCE
    )
    n_expected = ground_truth.count()
    return min(1.0, hits.count() / n_expected) if n_expected else 1.0


def _top_k_per_group(df: DataFrame, window: WindowSpec, k: int) -> DataFrame:
    """Keep rows with a dense rank of at most ``k`` over ``window``. Spark prunes within each task before shuffling."""
    return (
        df.withColumn("place", dense_rank().over(window))
        .filter(col("place") <= k)
        .drop("place")
    )
