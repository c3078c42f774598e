"""Column and matrix utilities for embeddings, and exact nearest neighbour search by cosine similarity."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    arrow_udf,
    col,
    desc,
    least,
    lit,
    row_number,
    size,
    sqrt,
    zip_with,
)

from churnloom.llm.texts import Texts

_BLOCK_ROWS = 2048


def select_valid_vectors(df: DataFrame, key_col: str, vector_col: str) -> DataFrame:
    """Select ``id`` and ``vector`` (as doubles) for rows with a key and a finite, non-zero vector without nulls."""
    vectors_df = df.select(
        col(key_col).cast("long").alias("id"),
        col(vector_col).cast("array<double>").alias("vector"),
    )
    squared_norm = _dot("vector", "vector")
    return vectors_df.filter(
        col("id").isNotNull() & (squared_norm > 0) & (squared_norm < float("inf"))
    )


def cosine_similarity(left: str, right: str) -> Column:
    """Compute cosine similarity in double precision, treating the shorter vector as zero-padded."""
    min_size = least(size(left), size(right))
    norm_product = sqrt(_dot(left, left)) * sqrt(_dot(right, right))
    return _dot(F.slice(left, 1, min_size), F.slice(right, 1, min_size)) / norm_product


def encode_unit_vector(vector_col: str, dimensions: int) -> Column:
    """L2-normalize a vector, pad or truncate it to ``dimensions``, and encode it as float16 bytes."""

    @arrow_udf("binary")
    def encode_float16(vectors: pa.Array) -> pa.Array:
        return pa.array(
            [
                row.tobytes()
                for row in _normalize_rows(vectors, dimensions).astype(np.float16)
            ],
            pa.binary(),
        )

    return encode_float16(vector_col)


def decode_unit_vectors(encoded: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Decode one or more ``encode_unit_vector`` values into a float32 matrix with one unit vector per row."""
    packed = Texts.of(
        encoded.combine_chunks() if isinstance(encoded, pa.ChunkedArray) else encoded
    )
    matrix = packed.data.view(np.float16).reshape(len(encoded), -1).astype(np.float32)
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True).clip(1e-6)


def rank_top_k(scored_df: DataFrame, k: int) -> DataFrame:
    """Return ``query_id``, ``rank``, ``id`` and ``score`` for the top ``k`` ids per query.

    Self-matches are excluded, and ties go to the smaller id.
    """
    deduped_df = (
        scored_df.filter(col("id") != col("query_id"))
        .groupBy("query_id", "id")
        .agg(F.max("score").alias("score"))
    )
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "id")
    )
    return deduped_df.select("query_id", rank.alias("rank"), "id", "score").filter(
        col("rank") <= k
    )


def find_exact_neighbours(
    candidates: DataFrame, queries: pa.Table, k: int, dimensions: int
) -> DataFrame:
    """Find the ``k`` nearest neighbours for a small set of queries with a blockwise brute-force scan.

    Both inputs need ``id`` and ``vector`` columns. The result is ranked by ``rank_top_k``.
    """
    query_ids = queries["id"].to_numpy()
    query_vectors = _normalize_rows(queries["vector"].combine_chunks(), dimensions)

    def scan_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids = np.empty((len(query_vectors), 0), np.int64)
        scores = np.empty((len(query_vectors), 0))
        for block in (
            batch.slice(i, _BLOCK_ROWS)
            for batch in batches
            for i in range(0, len(batch), _BLOCK_ROWS)
        ):
            ids = np.hstack(
                [ids, np.tile(block["id"].to_numpy(), (len(query_vectors), 1))]
            )
            scores = np.hstack(
                [scores, query_vectors @ _normalize_rows(block["vector"], dimensions).T]
            )
            top_indices = np.lexsort((ids, -scores, ids == query_ids[:, None]))[:, :k]
            ids = np.take_along_axis(ids, top_indices, 1)
            scores = np.take_along_axis(scores, top_indices, 1)
        yield pa.record_batch(
            {
                "query_id": query_ids.repeat(ids.shape[1]),
                "id": ids.ravel(),
                "score": scores.ravel(),
            }
        )

    return rank_top_k(
        candidates.select("id", "vector").mapInArrow(
            scan_partition, "query_id long, id long, score double"
        ),
        k,
    )


def _dot(left: Column | str, right: Column | str) -> Column:
    return aggregate(
        zip_with(left, right, lambda x, y: x * y), lit(0.0), lambda acc, x: acc + x
    )


def _normalize_rows(vectors: pa.Array, dimensions: int) -> np.ndarray:
    lengths = vectors.value_lengths().to_numpy()
    matrix = np.zeros((len(vectors), lengths.max(initial=dimensions)))
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = vectors.flatten().to_numpy()
    return (matrix / np.linalg.norm(matrix, axis=1, keepdims=True))[:, :dimensions]
