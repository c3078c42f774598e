import math

import numpy as np
import pyarrow.parquet as pq
import pytest

from churnloom.llm import jobs
from churnloom.llm.neighbours import NeighbourIndex
from churnloom.llm.nn_descent import NNDescentConfig
from churnloom.llm.projection_leaves import generate_leaf_candidates
from churnloom.llm.ranked_lists import Entries
from churnloom.llm.vectors import encode_unit_vector
from churnloom.operators.skew import HOT_KEY_ROWS_SETTING, HotKeys
from churnloom.session import changed_settings
from churnloom.storage.workspace import create_local_dataframe
from tests.helpers import assert_same_rows
from tests.llm.corpus import with_clashing_columns

EMBEDDING_SCHEMA = "vec_id long, embedding array<double>"

# Few trees and small leaves give a poor initial graph, so recall depends on NN-Descent.
WEAK_INIT_PARAMS = {"trees": 2, "leaf_nodes": 8}


def brute_force_neighbours(vectors, query_ids, k):
    def cosine_similarity(left, right):
        return sum(x * y for x, y in zip(left, right)) / (
            math.hypot(*left) * math.hypot(*right)
        )

    rows = []
    for query_id in query_ids:
        ranked = sorted(
            (-cosine_similarity(vectors[query_id], vector), vec_id)
            for vec_id, vector in vectors.items()
            if vec_id != query_id
        )
        rows += [
            (query_id, rank, vec_id, -neg_score)
            for rank, (neg_score, vec_id) in enumerate(ranked[:k], start=1)
        ]
    return rows


def compute_recall(actual, expected):
    return len(
        {(row[0], row[2]) for row in actual} & {(row[0], row[2]) for row in expected}
    ) / len(expected)


def test_ranked_lists_keep_top_k_distinct_entries_and_visited_state():
    candidates = [
        (-7, 1, -0.5, 1),
        (9, 3, 0.25, 1),
        (-7, 2, -0.25, 1),
        (9, 2, 0.25, 1),
        (9, 3, 0.25, 0),
        (9, 4, -1, 1),
    ]
    columns = (
        np.array(column, dtype)
        for column, dtype in zip(
            zip(*candidates), (np.int64, np.int64, np.float32, bool)
        )
    )
    assert Entries(*columns).best(2).as_lists().to_pylist() == [
        {"owner": -7, "nodes": [2, 1], "scores": [-0.25, -0.5], "fresh": [True, True]},
        {"owner": 9, "nodes": [2, 3], "scores": [0.25, 0.25], "fresh": [True, False]},
    ]


def test_dense_cluster_is_split_into_small_leaves_that_differ_between_trees(spark):
    points = [
        *(1 + np.random.default_rng(2).normal(size=(400, 8)) / 1000).tolist(),
        [-1.0] * 8,
    ]
    vectors_df = create_local_dataframe(
        spark, enumerate(points), "node long, vector array<double>"
    )
    codes_df = vectors_df.select("node", encode_unit_vector("vector", 8).alias("code"))
    candidate_lists = generate_leaf_candidates(
        codes_df, len(points), trees=3, leaf_nodes=20, most=len(points), seed=0
    ).collect()
    assert {row.owner for row in candidate_lists} == set(range(len(points)))
    assert all(
        len(row.nodes) < 40 and row.owner not in row.nodes for row in candidate_lists
    )
    assert len({frozenset(row.nodes) for row in candidate_lists if row.owner == 0}) == 3


def test_nn_descent_graph_and_search_for_unseen_queries_have_high_recall(spark):
    points = np.random.default_rng(0).normal(size=(1530, 6))
    embeddings_df = create_local_dataframe(
        spark, enumerate(points.tolist()), EMBEDDING_SCHEMA
    )
    index = NeighbourIndex.build(
        embeddings_df.filter("vec_id < 1500"),
        descent=NNDescentConfig(degree=12, min_change=0.1, **WEAK_INIT_PARAMS),
    )
    unit_vectors = points / np.linalg.norm(points, axis=1, keepdims=True)
    true_neighbours = np.argsort(-unit_vectors @ unit_vectors[:1500].T)
    assert (
        np.mean(
            [
                np.isin(true_neighbours[node, 1:6], neighbours)
                for node, neighbours in index.graph.collect()
            ]
        )
        > 0.97
    )

    result = index.search(
        embeddings_df.filter("vec_id >= 1500"), count=3, beam_width=16
    )
    expected = [
        (query_id, None, vec_id)
        for query_id in range(1500, 1530)
        for vec_id in true_neighbours[query_id, :3]
    ]
    assert result.recall == pytest.approx(
        compute_recall(result.nearest.collect(), expected)
    )
    assert result.recall >= 0.95 and result.beam_width == 16


def test_search_handles_edge_case_vectors_duplicates_and_ties(spark):
    valid_vectors = {
        -50: [1e30, 1e29],
        0: [1.0, 2.0],
        1: [2.0, 4.0],
        2: [-1.0, 1e-30],
        3: [3.0],
        4: [1.0, 1.0, 1.0],
    }
    valid_vectors |= {vec_id: [1.0, 2.0] for vec_id in range(100, 400)}
    invalid_rows = [
        (5, None),
        (6, []),
        (7, [0.0, -0.0]),
        (8, [1.0, None]),
        (9, [math.nan, 1.0]),
        (10, [math.inf, 1.0]),
    ]
    embeddings_df = create_local_dataframe(
        spark,
        [*valid_vectors.items(), *invalid_rows, (None, [1.0, 2.0]), (0, [1.0, 2.0])],
        EMBEDDING_SCHEMA,
    )
    index = NeighbourIndex.build(with_clashing_columns(embeddings_df))
    actual_df = index.search(
        embeddings_df.filter("vec_id < 102 OR vec_id = 399"), count=5
    ).nearest
    assert_same_rows(
        actual_df,
        brute_force_neighbours(valid_vectors, [-50, 0, 1, 2, 3, 4, 100, 101, 399], 5),
    )


def test_hot_key_of_half_precision_collisions_is_split_and_ranked_exactly(spark):
    offsets = np.random.default_rng(1).uniform(0, 1e-5, 600)
    vectors = {vec_id: [3.0, 4.0 + offset] for vec_id, offset in enumerate(offsets)} | {
        600: [1.0, 0.0],
        601: [-1.0, 3.0],
    }
    vectors[602] = [1.0, -0.1]
    lower_scoring_duplicates = [(602, [1.0, -0.1 - step / 100]) for step in range(1, 7)]
    embeddings_df = create_local_dataframe(
        spark, [*vectors.items(), *lower_scoring_duplicates], EMBEDDING_SCHEMA
    )
    with changed_settings(spark, {HOT_KEY_ROWS_SETTING: "50"}):
        index = NeighbourIndex.build(embeddings_df)
        assert HotKeys.find(index.rows, "code").slices
        actual_df = index.search(
            embeddings_df.filter("vec_id IN (600, 601)"), count=5
        ).nearest
    assert_same_rows(actual_df, brute_force_neighbours(vectors, [600, 601], 5))


@pytest.mark.parametrize("size", [0, 1, 2])
def test_returns_all_candidates_when_fewer_than_k(spark, size):
    vectors = {vec_id: [1.0, float(vec_id)] for vec_id in range(size)}
    embeddings_df = create_local_dataframe(spark, vectors.items(), EMBEDDING_SCHEMA)
    assert_same_rows(
        NeighbourIndex.build(embeddings_df).search(embeddings_df, count=5).nearest,
        brute_force_neighbours(vectors, vectors, 5),
    )


def test_job_meets_recall_target_with_exact_scores(spark, small):
    vectors = {
        row["vec_id"]: row["embedding"]
        for row in pq.read_table(f"{small}/embeddings.parquet").to_pylist()
    }
    full_ranking = brute_force_neighbours(
        vectors, [vec_id for vec_id in vectors if vec_id % 50 == 0], len(vectors)
    )
    scores = {(row[0], row[2]): row[3] for row in full_ranking}
    expected = [row for row in full_ranking if row[1] <= 5]
    actual = jobs.nearest_embeddings(spark, small).collect()
    assert len(actual) == len(expected) and compute_recall(actual, expected) >= 0.95
    assert all(
        row.score == pytest.approx(scores[row.query_id, row.vec_id], abs=1e-12)
        for row in actual
    )
