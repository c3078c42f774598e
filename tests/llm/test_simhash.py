import random
import re
import string

import numpy as np
import pyarrow.parquet as pq
import pytest
import xxhash

from churnloom.llm import jobs
from churnloom.llm.components import connected_components, build_star_forest
from churnloom.llm.hamming_tiles import choose_part_count, find_hamming_edges
from churnloom.llm.simhash import drop_near_duplicates, group_near_duplicates, simhash
from churnloom.storage.workspace import create_local_dataframe
from tests.helpers import LARGE_DATA_SETTINGS, assert_same_rows, physical_plan, settings
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents,
    make_prose,
    with_clashing_columns,
)

LOWER_CASE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def reference_simhash(text, shingle_size=3):
    words = re.findall("[^\x20\x09-\x0d]+", (text or "").translate(LOWER_CASE))
    shingles = (
        [
            words[i : i + shingle_size]
            for i in range(max(1, len(words) - shingle_size + 1))
        ]
        if words
        else []
    )
    hashes = np.array(
        [
            xxhash.xxh64_intdigest(" ".join(shingle).encode(), 42)
            for shingle in shingles
        ],
        np.uint64,
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def reference_components(edges):
    component_by_node = {}
    for src, dst in edges:
        merged = component_by_node.get(src, {src}) | component_by_node.get(dst, {dst})
        component_by_node.update(dict.fromkeys(merged, merged))
    return {
        frozenset(members) for members in component_by_node.values() if len(members) > 1
    }


def brute_force_hamming_pairs(values, radius):
    return [
        (a, b)
        for a in values
        for b in values
        if a < b and ((a ^ b) % 2**64).bit_count() <= radius
    ]


@pytest.mark.parametrize("size", [1, 3, 5])
def test_simhash_matches_bitwise_majority_of_shingle_hashes(spark, size):
    texts = [
        *EDGE_CASE_TEXTS,
        make_prose(1),
        make_prose(2, 90_000),
        "one" + " " * 600_000 + "two",
    ]
    actual = (
        make_documents(spark, enumerate(texts))
        .select("doc_id", simhash("text", size))
        .collect()
    )
    assert [value % 2**64 for _, value in sorted(actual)] == [
        reference_simhash(text, size) for text in texts
    ]


@pytest.mark.parametrize(
    "radius, tile_size, parts", [(2, 8, None), (3, 2, 3), (2, 100, 7)]
)
def test_tiled_hamming_search_matches_brute_force_components(
    spark, radius, tile_size, parts
):
    rng = random.Random(radius)
    values = [0, 2**64 - 1, 2**63]
    for _ in range(600):
        flip_mask = sum(
            1 << bit for bit in rng.sample(range(64), rng.choice([1, 2, 3, 4, 30]))
        )
        values.append(rng.choice(values) ^ flip_mask)
    signed_values = np.unique(np.array(values, np.uint64).view(np.int64)).tolist()
    edges_df = find_hamming_edges(
        create_local_dataframe(spark, zip(signed_values), "fingerprint long"),
        radius,
        tile_size,
        parts,
    )
    assert reference_components(edges_df.collect()) == reference_components(
        brute_force_hamming_pairs(signed_values, radius)
    )


def test_part_count_grows_with_fingerprint_count():
    part_counts = [choose_part_count(10**power, 2) for power in range(2, 12)]
    assert (
        part_counts == sorted(part_counts)
        and part_counts[0] == 1
        and part_counts[-1] > 10
    )


def test_connected_components_of_chain_star_and_random_graphs(spark):
    rng = random.Random(0)
    edges = (
        [(node, node + 1) for node in range(60)]
        + [(100, node) for node in range(101, 300)]
        + [(500, 500)]
    )
    edges += [(rng.randrange(-400, -1), rng.randrange(-400, -1)) for _ in range(200)]
    assert reference_components(
        connected_components(
            create_local_dataframe(spark, edges, "a long, b long")
        ).collect()
    ) == reference_components(edges)
    assert reference_components(
        build_star_forest(np.array(edges).T).T.tolist()
    ) == reference_components(edges)


def test_edge_case_rows_are_grouped_and_deduplicated(spark):
    long_text = make_prose(3, 5000)
    other_text = make_prose(4)
    unique_rows = [
        (1, long_text),
        (3, None),
        (5, other_text),
        (5, make_prose(5)),
        (None, make_prose(6)),
    ]
    duplicate_rows = [
        (2, f"{long_text} end"),
        (None, long_text),
        (4, " "),
        (5, other_text),
        (None, make_prose(6)),
    ]
    docs_df = with_clashing_columns(
        make_documents(
            spark,
            unique_rows
            + duplicate_rows
            + [(doc_id, other_text) for doc_id in range(10, 200)],
        )
    )
    with settings(spark, LARGE_DATA_SETTINGS):
        groups = group_near_duplicates(docs_df).drop("fingerprint").collect()
    expected = [
        (1, 1),
        (3, 3),
        (5, 5),
        (5, 5),
        (None, None),
        (2, 1),
        (None, 1),
        (4, 3),
        (5, 5),
        (None, None),
    ]
    assert_same_rows(groups, expected + [(doc_id, 5) for doc_id in range(10, 200)])
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
        deduplicated_df = drop_near_duplicates(docs_df)
        assert physical_plan(deduplicated_df).count(
            "Exchange hashpartitioning(name"
        ) == len(["texts", "leaders"])
    assert_same_rows(
        deduplicated_df, with_clashing_columns(make_documents(spark, unique_rows))
    )


def test_empty_input_returns_no_rows(spark):
    assert drop_near_duplicates(make_documents(spark, [])).collect() == []


def test_job_matches_brute_force(spark, small):
    docs = pq.read_table(f"{small}/documents.parquet").to_pylist()
    fingerprints = {row["doc_id"]: reference_simhash(row["text"]) for row in docs}
    group_by_fingerprint = {
        value: group
        for group in reference_components(
            brute_force_hamming_pairs(set(fingerprints.values()), 2)
        )
        for value in group
    }
    expected = [
        (
            doc_id,
            f"{value:016x}",
            min(
                other_id
                for other_id in fingerprints
                if fingerprints[other_id] in group_by_fingerprint.get(value, {value})
            ),
        )
        for doc_id, value in fingerprints.items()
    ]
    assert_same_rows(jobs.simhash_groups(spark, small), expected)
