import numpy as np
import pytest
import xxhash

from churnloom.llm.fingerprints import (
    GEAR_TABLE,
    LENGTH_MASK,
    WINDOW_BYTES,
    ChunkingConfig,
    containment,
    fingerprint,
)
from churnloom.storage.workspace import create_local_dataframe
from tests.helpers import physical_plan
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents,
    make_prose,
    with_clashing_columns,
)


def reference_chunks(text, chunking):
    data, (early_threshold, late_threshold), gear = (
        (text or "").encode(),
        chunking.thresholds,
        GEAR_TABLE.tolist(),
    )
    chunks, start, rolling_hash = set(), 0, 0
    for end, byte in enumerate(data, start=1):
        rolling_hash = (2 * rolling_hash + gear[byte]) % 2**32
        size = end - start
        is_cut_candidate = end >= WINDOW_BYTES and rolling_hash < (
            early_threshold if size < chunking.normal else late_threshold
        )
        if (
            (is_cut_candidate and size >= chunking.least)
            or size == chunking.most
            or end == len(data)
        ):
            chunks.add(xxhash.xxh3_64_intdigest(data[start:end]) & ~LENGTH_MASK | size)
            start = end
    return chunks


def compute_containment(spark, pairs):
    pairs_df = create_local_dataframe(
        spark, pairs, "part string, whole string"
    ).coalesce(1)
    fingerprints_df = pairs_df.select(
        fingerprint("part").alias("part"), fingerprint("whole").alias("whole")
    )
    return [
        score
        for (score,) in fingerprints_df.select(containment("part", "whole")).collect()
    ]


@pytest.mark.parametrize(
    "chunking",
    [ChunkingConfig(), ChunkingConfig(least=1, normal=8, most=12, normalisation=2)],
)
def test_chunks_match_bytewise_rolling_hash_reference(spark, chunking):
    texts = [*EDGE_CASE_TEXTS, make_prose(1), make_prose(2, 40_000), make_prose(1)]
    docs_df = with_clashing_columns(make_documents(spark, enumerate(texts)))
    fingerprints_df = docs_df.select("doc_id", fingerprint("text", chunking))
    actual = [
        {chunk % 2**64 for chunk in chunks}
        for _, chunks in sorted(fingerprints_df.collect())
    ]
    assert actual == [reference_chunks(text, chunking) for text in texts]
    assert "Exchange" not in physical_plan(fingerprints_df)


def test_normalisation_reduces_chunk_size_variance():
    def chunk_size_std(normalisation):
        chunks = reference_chunks(
            make_prose(3, 20_000), ChunkingConfig(normalisation=normalisation)
        )
        return np.std([chunk & LENGTH_MASK for chunk in chunks])

    assert chunk_size_std(4) < 0.6 * chunk_size_std(1)


def test_containment_is_shift_resistant_and_asymmetric(spark):
    text = make_prose(4, 2000)
    other = make_prose(5, 6000)
    pairs = [
        (text, text),
        (text, f"x{text}"),
        (text, other + text),
        (other + text, text),
        (text, other),
    ]
    assert compute_containment(spark, pairs) == pytest.approx(
        [1, 1, 1, 0.25, 0], abs=0.05
    )


def test_containment_handles_empty_input_and_fingerprint_rejects_invalid_chunk_sizes(
    spark,
):
    assert compute_containment(
        spark, [(None, ""), ("", "a"), ("a", None), ("a", "a")]
    ) == [1, 0, 0, 1]
    assert compute_containment(spark, []) == []
    with pytest.raises(ValueError, match="Chunk sizes"):
        fingerprint("text", ChunkingConfig(most=10_000))
