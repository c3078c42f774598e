"""Link all 64-bit fingerprints within a Hamming radius using exact tile-by-tile comparison.

A tile holds fingerprints with the same population count (popcount). Each pair of tiles is compared exhaustively with
XOR and popcount, unless their popcounts differ by more than the radius.

A single popcount per fingerprint would leave a third of all pairs to compare, so larger inputs use a separate popcount
for each of several parts of the word. The sum of the per-part differences is a lower bound on the Hamming distance, so
the same rule prunes far more tile pairs with no false negatives. The work per fingerprint then grows only as
O(log^2 n) for n fingerprints.
"""

import math
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    ceil,
    coalesce,
    col,
    collect_list,
    explode,
    from_json,
    lit,
    pmod,
    sequence,
    shiftleft,
    shiftrightunsigned,
    struct,
    xxhash64,
    zip_with,
)

from churnloom.llm.components import build_star_forest
from churnloom.operators.joins import join_lookup
from churnloom.storage.workspace import materialize

TILE_SIZE = 4096

_MAX_PARTS = 16
_ROWS_PER_BATCH = 64

# Approximate cost of shuffling one fingerprint to another tile, measured in comparisons.
_SHUFFLE_COST = 500


def find_hamming_edges(
    fingerprints: DataFrame,
    radius: int,
    tile_size: int = TILE_SIZE,
    num_parts: int | None = None,
) -> DataFrame:
    """Return edges ``a``, ``b`` over distinct ``fingerprint`` values.

    Two values are connected if and only if a path of pairs within ``radius`` links them. ``tile_size`` and
    ``num_parts`` affect only how the work is partitioned.
    """
    num_parts = num_parts or choose_part_count(fingerprints.count(), radius)
    bucketed = fingerprints.select(
        "fingerprint", _population_counts(col("fingerprint"), num_parts).alias("cell")
    )
    cells = materialize(
        bucketed.groupBy("cell").agg(ceil(F.count("*") / tile_size).alias("tiles"))
    )
    tiles = materialize(_assign_tiles(bucketed, cells))

    offsets = from_json(
        lit(str(_neighbour_cell_offsets(num_parts, radius))), "array<array<int>>"
    )
    probe_tiles = (
        tiles.select(
            struct("cell", "tile").alias("home"),
            col("members").alias("visitors"),
            explode(offsets),
        )
        .withColumn(
            "cell", zip_with("home.cell", "col", lambda count, delta: count + delta)
        )
        .join(cells, "cell")
        .withColumn("tile", explode(sequence(lit(0), col("tiles") - 1)))
        .filter(col("home") <= struct("cell", "tile"))
    )

    def compare_tile_pairs(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            pairs = zip(batch["visitors"], batch["members"])
            edges = [
                _compare_tiles(left.values.to_numpy(), right.values.to_numpy(), radius)
                for left, right in pairs
            ]
            yield pa.record_batch(
                list(build_star_forest(np.hstack(edges))), names=["a", "b"]
            )

    return (
        probe_tiles.join(tiles, ["cell", "tile"])
        .select("visitors", "members")
        .mapInArrow(compare_tile_pairs, "a long, b long")
    )


def choose_part_count(num_fingerprints: int, radius: int) -> int:
    """Return the part count that minimizes shuffle and comparison cost for uniformly distributed fingerprints."""

    def estimate_cost(num_parts: int) -> float:
        num_neighbours = sum(
            2**k * math.comb(num_parts, k) * math.comb(radius, k)
            for k in range(num_parts + 1)
        )
        occupied_cells = (math.pi * (64 / num_parts + 0.5)) ** (num_parts / 2)
        return (num_neighbours + 1) * (
            num_fingerprints / occupied_cells + _SHUFFLE_COST
        )

    return min(range(1, _MAX_PARTS + 1), key=estimate_cost)


def _population_counts(fingerprint: Column, num_parts: int) -> Column:
    bit_ranges = pairwise(64 * part // num_parts for part in range(num_parts + 1))
    parts = (
        shiftleft(shiftrightunsigned(fingerprint, low), 64 - (high - low))
        for low, high in bit_ranges
    )
    return array(*map(bit_count, parts))


def _assign_tiles(bucketed: DataFrame, cells: DataFrame) -> DataFrame:
    """Hash-partition each cell's fingerprints into tiles, so a skewed cell is not collected in a single task."""
    join_key = col("cell").cast("string").alias("name")
    skewed_cells = cells.filter(col("tiles") > 1).select(join_key, "tiles")
    tile = pmod(xxhash64("fingerprint"), coalesce("tiles", lit(1))).alias("tile")
    joined = join_lookup(bucketed.select("*", join_key), skewed_cells, "name")
    return joined.groupBy("cell", tile).agg(
        collect_list("fingerprint").alias("members")
    )


def _neighbour_cell_offsets(num_parts: int, radius: int) -> list[list[int]]:
    """Return the popcount offsets with an L1 norm of at most ``radius``, keeping the greater of each opposite pair."""
    offsets = [[]]
    for _ in range(num_parts):
        extended = (
            [*offset, delta]
            for offset in offsets
            for delta in range(-radius, radius + 1)
        )
        offsets = [offset for offset in extended if sum(map(abs, offset)) <= radius]
    return [offset for offset in offsets if offset >= [0] * num_parts]


def _compare_tiles(left: np.ndarray, right: np.ndarray, radius: int) -> np.ndarray:
    edges = []
    for start in range(0, len(left), _ROWS_PER_BATCH):
        distances = np.bitwise_count(
            (left[start : start + _ROWS_PER_BATCH, None] ^ right).view(np.uint64)
        )
        rows, columns = np.divmod(np.flatnonzero(distances <= radius), len(right))
        edges.append(np.stack([left[start + rows], right[columns]]))
    return build_star_forest(np.hstack(edges))
