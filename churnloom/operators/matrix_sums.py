"""Repeated summation of fixed-size matrices over all rows of a numeric table.

This is for iterative fits whose totals have far more cells than an aggregation could have columns. The functions
that tasks run are closures over numpy and Arrow only, so executors don't need this package installed.
"""

import math
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from churnloom.storage.workspace import cached

# Approximate number of partial sums merged per task, and the maximum total cells for collecting several unmerged.
FAN_IN = 32
MAX_FETCHED_CELLS = 1 << 17

Batches = Iterator[pa.RecordBatch]


@dataclass(frozen=True)
class RowBlocks:
    """A numeric table cached as blocks of doubles, which numpy can read without per-row processing."""

    blocks: DataFrame
    partitions: int
    width: int

    def sum(
        self, block_fn: Callable[[np.ndarray], np.ndarray], shape: tuple[int, ...]
    ) -> np.ndarray:
        """Sum ``block_fn`` over all blocks. It takes a 2-D array of rows, and its output must fill ``shape``.

        Each partition emits one partial sum, and these are merged by tree aggregation with one shuffle per level.
        """
        width, partitions = self.width, self.partitions
        partial_sums = _sum_per_partition(
            self.blocks, lambda values: block_fn(values.reshape(-1, width))
        )
        while partitions > max(1, MAX_FETCHED_CELLS // math.prod(shape)):
            partitions = math.ceil(partitions / FAN_IN)
            partial_sums = _sum_per_partition(
                partial_sums.repartition(partitions), np.asarray
            )
        return sum(
            np.frombuffer(row.doubles) for row in partial_sums.collect()
        ).reshape(shape)


@contextmanager
def row_blocks(rows: DataFrame, partitions: int) -> Iterator[RowBlocks]:
    """Evenly repartition a non-empty, null-free numeric table and cache it as blocks until the context exits."""

    def serialize_batches(batches: Batches) -> Batches:
        for batch in filter(len, batches):
            block = np.column_stack(
                [column.to_numpy() for column in batch.columns]
            ).astype(float, copy=False)
            yield pa.record_batch({"doubles": [block.tobytes()]})

    with cached(
        rows.repartition(partitions).mapInArrow(serialize_batches, "doubles binary")
    ) as blocks:
        yield RowBlocks(blocks, partitions, len(rows.columns))


def _sum_per_partition(
    blocks: DataFrame, block_fn: Callable[[np.ndarray], np.ndarray]
) -> DataFrame:
    def sum_batches(batches: Batches) -> Batches:
        total = sum(
            block_fn(np.frombuffer(values.as_buffer()))
            for batch in batches
            for values in batch["doubles"]
        )
        if isinstance(total, np.ndarray):
            yield pa.record_batch({"doubles": [total.tobytes()]})

    return blocks.mapInArrow(sum_batches, "doubles binary")
