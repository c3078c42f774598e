"""Document fingerprinting with content-defined chunking.

A rolling gear hash over the last 32 bytes determines chunk boundaries, so an insertion moves only nearby boundaries.
As in FastCDC (Xia et al., 2016), chunking is normalised: a boundary is less likely before the normal size and more
likely after it, which reduces the variance in chunk size. Both public functions are projections and need no shuffle.
"""

from collections.abc import Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    array_intersect,
    arrow_udf,
    coalesce,
    lit,
    size,
    try_divide,
)

from churnloom.llm.columns import encode_utf8
from churnloom.llm.texts import Texts

WINDOW_BYTES = 32
GEAR_TABLE = np.array(
    [xxhash.xxh32_intdigest(bytes([value])) for value in range(256)], np.uint32
)

# Each chunk is encoded as one bigint: its digest, with these low bits replaced by its length.
LENGTH_MASK = (1 << 12) - 1

_BLOCK_BYTES = 1 << 16


class ChunkingConfig(NamedTuple):
    """Minimum, normal and maximum chunk sizes in bytes.

    Boundaries are ``normalisation`` times less likely before the normal size, and as many times more likely after it.
    """

    least: int = 16
    normal: int = 64
    most: int = 256
    normalisation: int = 4

    @property
    def thresholds(self) -> tuple[int, int]:
        """The strict and loose boundary thresholds. A gear hash below the active threshold ends a chunk.

        The strict threshold applies before the normal size, and the loose one from that size on.
        """
        base_threshold = (1 << WINDOW_BYTES) // self.normal
        return base_threshold // self.normalisation, base_threshold * self.normalisation


def fingerprint(
    text: Column | str, config: ChunkingConfig = ChunkingConfig()
) -> Column:
    """Return the sorted, distinct chunk digests of the full text as a bigint array, empty for null or empty text.

    The result depends only on the text, so identical texts have identical fingerprints.
    """
    if not 0 < config.least <= config.normal <= config.most <= LENGTH_MASK:
        raise ValueError(
            f"Chunk sizes must rise from least to most, within 1 to {LENGTH_MASK}"
        )

    @arrow_udf("array<long>")
    def chunk_digests(column: pa.Array) -> pa.Array:
        return pa.array(
            _iter_chunk_sets(Texts.of(column), config), pa.list_(pa.int64())
        )

    return chunk_digests(encode_utf8(text))


def containment(query: Column | str, reference: Column | str) -> Column:
    """Return the fraction (0 to 1) of the ``query`` fingerprint's chunk bytes that also appear in ``reference``.

    An empty ``query`` scores 1 if ``reference`` is also empty, and 0 otherwise.
    """
    fraction = try_divide(
        _total_chunk_bytes(array_intersect(query, reference)), _total_chunk_bytes(query)
    )
    return coalesce(fraction, (size(reference) == 0).cast("double"))


def _total_chunk_bytes(chunks: Column | str) -> Column:
    return aggregate(
        chunks,
        lit(0).cast("long"),
        lambda total, chunk: total + chunk.bitwiseAND(LENGTH_MASK),
    )


def _iter_chunk_sets(texts: Texts, config: ChunkingConfig) -> Iterator[np.ndarray]:
    strict, loose = _find_boundary_candidates(texts, config)
    data, digest, (min_size, normal_size, max_size, _) = (
        texts.data.data,
        xxhash.xxh3_64_intdigest,
        config,
    )
    for start, text_end in pairwise(texts.bounds.tolist()):
        chunks = []
        while start < text_end:
            end = strict.find(1, start + min_size - 1, start + normal_size - 1) + 1
            end = min(
                end
                or loose.find(1, start + normal_size - 1, start + max_size) + 1
                or start + max_size,
                text_end,
            )
            chunks.append(digest(data[start:end]) & ~LENGTH_MASK | end - start)
            start = end
        yield np.unique(np.array(chunks, np.uint64).view(np.int64))


def _find_boundary_candidates(texts: Texts, config: ChunkingConfig) -> list[bytearray]:
    """Return one mask per threshold, with 1 at each byte that may end a chunk.

    A byte qualifies only if its hash window lies entirely within the same text.
    """
    masks = [bytearray(len(texts.data)) for _ in config.thresholds]
    views = [np.frombuffer(mask, bool) for mask in masks]
    for start in range(0, len(texts.data), _BLOCK_BYTES):
        overlap = min(start, WINDOW_BYTES)
        hashes = _gear_hashes(texts.data[start - overlap : start + _BLOCK_BYTES])[
            overlap:
        ]
        for view, threshold in zip(views, config.thresholds):
            view[start : start + _BLOCK_BYTES] = hashes < threshold
    partial_window_indices = (
        texts.bounds[:-1, None] + np.arange(WINDOW_BYTES - 1)
    ).ravel()
    for view in views:
        view[partial_window_indices[partial_window_indices < len(view)]] = False
    return masks


def _gear_hashes(data: np.ndarray) -> np.ndarray:
    """Compute ``hash = (hash << 1) + GEAR_TABLE[byte]`` at every position.

    Doubles the window on each pass to avoid looping over bytes.
    """
    hashes, width = GEAR_TABLE.take(data), 1
    while width < WINDOW_BYTES:
        hashes[width:] += hashes[:-width] << width
        width *= 2
    return hashes
