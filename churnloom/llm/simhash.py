"""Near-duplicate detection with SimHash.

Fingerprints are deduplicated before comparison, so comparison cost doesn't depend on the number of exact copies.
"""

import re
from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    count,
    isnull,
    row_number,
    struct,
    to_json,
    xxhash64,
)

from churnloom.llm.columns import restore_columns, stash_columns, encode_utf8
from churnloom.llm.components import connected_components
from churnloom.llm.hamming_tiles import find_hamming_edges
from churnloom.operators.joins import join_lookup
from churnloom.storage.workspace import materialize

SHINGLE_WORDS = 3
MAX_DISTANCE = 2
HASH_SEED = 42

_BLOCK_BYTES = 1 << 18
_WHITESPACE_PATTERN = re.compile(rb"\s")


def simhash(text: Column | str, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Compute a text's SimHash fingerprint as a bigint.

    A bit is set if it is set in more than half of the shingles' XXH64 hashes, counting duplicates. Words are split on
    ASCII whitespace, and A to Z are lowercased. A text with fewer than ``shingle_words`` words forms a single shingle.
    Null texts and texts without words hash to 0.
    """

    @arrow_udf("long")
    def simhash_udf(column: pa.Array) -> pa.Array:
        return pa.array(
            [_compute_simhash(value.as_py(), shingle_words) for value in column],
            pa.int64(),
        )

    return simhash_udf(encode_utf8(text))


def group_near_duplicates(
    docs: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return each row's key, ``fingerprint`` and ``component_id``, the minimum key in its connected component.

    Fingerprints are connected if their Hamming distance is at most ``max_distance``, including those of texts without
    words. Duplicate rows are preserved. Null keys are ignored when choosing the id, so a component with only null keys
    has a null id. Other columns are ignored.
    """
    fingerprints = docs.select(
        col(key).alias("member"), simhash(text, shingle_words).alias("fingerprint")
    )
    grouped = _with_representatives(fingerprints, max_distance)
    return grouped.select(
        col("member").alias(key), "fingerprint", col("leader").alias("component_id")
    )


def drop_near_duplicates(
    docs: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep exactly one unchanged row per group from ``group_near_duplicates``, even with duplicate rows or keys.

    The row with the minimum key is kept, nulls last. Ties are broken by a hash of the text.
    """
    member = struct(
        isnull(key).alias("unnamed"),
        col(key).alias("key"),
        xxhash64(text).alias("digest"),
    )
    fingerprints = docs.select(
        member.alias("member"), simhash(text, shingle_words).alias("fingerprint")
    )
    representatives = _with_representatives(fingerprints, max_distance).filter(
        col("member") == col("leader")
    )
    # A JSON string join key needs no cast, so the join can reuse the window's partitioning.
    keyed = stash_columns(docs, name=to_json(member))
    deduplicated = keyed.withColumn(
        "copy", row_number().over(Window.partitionBy("name").orderBy("name"))
    ).filter("copy = 1")
    return restore_columns(
        deduplicated.join(
            representatives.select(to_json("member").alias("name")).distinct(),
            "name",
            "left_semi",
        ),
        docs,
    )


def _with_representatives(fingerprints: DataFrame, max_distance: int) -> DataFrame:
    """Add ``leader``, the minimum ``member`` of each row's group. Only groups with multiple rows need a lookup."""
    fingerprints = materialize(fingerprints)
    distinct = materialize(
        fingerprints.groupBy("fingerprint").agg(
            F.min("member").alias("least"), count("*").alias("n")
        )
    )
    components = connected_components(
        materialize(find_hamming_edges(distinct, max_distance))
    )
    duplicates = materialize(
        distinct.join(
            components.withColumnRenamed("node", "fingerprint"), "fingerprint", "left"
        )
        .filter(col("root").isNotNull() | (col("n") > 1))
        .select("fingerprint", "least", coalesce("root", "fingerprint").alias("root"))
    )
    representatives = join_lookup(
        duplicates,
        duplicates.groupBy("root").agg(F.min("least").alias("leader")),
        "root",
    )
    joined = join_lookup(
        fingerprints, representatives.select("fingerprint", "leader"), "fingerprint"
    )
    return joined.withColumn("leader", coalesce("leader", "member"))


def _compute_simhash(text: bytes, shingle_words: int) -> int:
    bit_counts = np.zeros(64, np.int64)
    num_shingles = 0
    for shingles in _iter_shingles(text, shingle_words):
        hashes = np.fromiter(
            map(xxhash.xxh64_intdigest, shingles, repeat(HASH_SEED)), "<u8"
        )
        bit_counts += (
            np.unpackbits(hashes.view(np.uint8)).reshape(-1, 64).sum(0, dtype=np.int32)
        )
        num_shingles += len(hashes)
    return int.from_bytes(
        np.packbits(2 * bit_counts > num_shingles).tobytes(), "little", signed=True
    )


def _iter_shingles(text: bytes, shingle_words: int) -> Iterator[Iterator[bytes]]:
    """Yield shingles one block of text at a time, to avoid holding all words of a long text in memory."""
    words, start, has_shingles = [], 0, False
    while start < len(text):
        separator = _WHITESPACE_PATTERN.search(text, start + _BLOCK_BYTES)
        end = separator.end() if separator else len(text)
        words = (
            words[max(0, len(words) - shingle_words + 1) :]
            + text[start:end].lower().split()
        )
        has_shingles = has_shingles or len(words) >= shingle_words
        start = end
        yield map(b" ".join, zip(*(words[shift:] for shift in range(shingle_words))))
    if words and not has_shingles:
        yield iter([b" ".join(words)])
