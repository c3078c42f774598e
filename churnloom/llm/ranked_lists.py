"""Top-k lists of scored nodes, used for graph neighbours and search beams.

In a DataFrame, each list is a row of ``owner``, ``nodes``, ``scores`` and ``fresh``, which flags the entries that
haven't been visited yet. Within a task, the entries of many lists are stored in flat, parallel arrays.
"""

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array_repeat, coalesce, get, lit, pmod, size, xxhash64

from churnloom.llm.texts import segment_positions, sizes_to_offsets

LIST_COLUMNS = ("owner", "nodes", "scores", "fresh")
LIST_SCHEMA = "owner long, nodes array<long>, scores array<float>, fresh array<boolean>"

# Sentinel lower than any cosine similarity.
UNSCORED = -2.0

_ENTRIES_PER_MERGE = 1 << 19


class Entries(NamedTuple):
    owner: np.ndarray
    node: np.ndarray
    score: np.ndarray
    fresh: np.ndarray

    @classmethod
    def of(cls, lists: pa.RecordBatch) -> "Entries":
        owner = np.repeat(
            lists["owner"].to_numpy(), lists["nodes"].value_lengths().to_numpy()
        )
        return cls(
            owner,
            *(
                lists[name].flatten().to_numpy(zero_copy_only=False)
                for name in LIST_COLUMNS[1:]
            )
        )

    @classmethod
    def offers(
        cls, owner: np.ndarray, node: np.ndarray, score: np.ndarray
    ) -> "Entries":
        return cls(owner, node, score, np.ones(len(owner), bool))

    @classmethod
    def joined(cls, chunks: Iterable["Entries"]) -> "Entries":
        return cls(*map(np.concatenate, zip(*chunks)))

    def pick(self, rows: np.ndarray) -> "Entries":
        return Entries(*(column[rows] for column in self))

    def best(self, k: int) -> "Entries":
        """Return each owner's top ``k`` distinct nodes by descending score, breaking ties by lowest node id.

        A deduplicated entry stays fresh only if all its duplicates are fresh.
        """
        if not len(self.owner):
            return self
        group_ids = (
            pa.array(self.owner).dictionary_encode().indices.to_numpy().astype(np.int64)
        )
        pair_keys = group_ids * (self.node.max() + 1) + self.node
        order = np.argsort(2 * pair_keys + self.fresh)
        order = order[np.diff(pair_keys[order], prepend=-1) != 0]
        order = order[
            np.argsort(
                group_ids[order] << 32 | _descending_sort_keys(self.score[order]),
                kind="stable",
            )
        ]
        return self.pick(order[segment_positions(np.bincount(group_ids[order])) < k])

    def as_lists(self) -> pa.RecordBatch:
        """Return one row per run of consecutive entries with the same owner."""
        starts = np.flatnonzero(np.diff(self.owner, prepend=self.owner[:1] - 1))
        offsets = sizes_to_offsets(np.diff(starts, append=len(self.owner))).astype(
            np.int32
        )
        lists = (pa.ListArray.from_arrays(offsets, column) for column in self[1:])
        return pa.record_batch([self.owner[starts], *lists], names=LIST_COLUMNS)


def merge_top_k(chunks: Iterable[Entries], k: int) -> Iterator[pa.RecordBatch]:
    """Incrementally merge a stream of entries into a top-``k`` list per owner, as ranked by ``Entries.best``."""
    buffer, num_pending = [], 0
    for chunk in chunks:
        buffer.append(chunk)
        num_pending += len(chunk.owner)
        if num_pending > max(_ENTRIES_PER_MERGE, len(buffer[0].owner)):
            buffer = [Entries.joined(buffer).best(k)]
            num_pending = 0
    if buffer:
        yield Entries.joined(buffer).best(k).as_lists()


def merge_lists(lists: DataFrame, k: int, num_shards: int) -> DataFrame:
    """Merge lists into one top-``k`` list per owner. Task memory doesn't grow with the number of lists merged."""

    def merge_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return merge_top_k(map(Entries.of, batches), k)

    return (
        lists.select(*LIST_COLUMNS)
        .groupBy(pmod(xxhash64("owner"), num_shards))
        .applyInArrow(merge_shard, LIST_SCHEMA)
    )


def mark_visited(lists: DataFrame) -> DataFrame:
    """Set ``fresh`` to false for every entry."""
    return lists.withColumn("fresh", array_repeat(lit(False), size("nodes")))


def score_threshold(k: int) -> Column:
    """Return the score that a candidate must exceed to enter a top-``k`` list."""
    return coalesce(get("scores", k - 1), lit(UNSCORED).cast("float")).alias("floor")


def _descending_sort_keys(scores: np.ndarray) -> np.ndarray:
    """Map float32 scores to non-negative integer keys below 2 ** 32 that sort in descending score order."""
    bits = scores.view(np.int32).astype(np.int64)
    return np.where(bits < 0, bits + (1 << 32), (1 << 31) - 1 - bits)
