"""Pack documents into fixed-length training sequences using online, bounded-space best-fit bin packing.

Each partition keeps a limited number of open bins. A piece goes into the fullest bin that can hold it. If it fits in
none and the limit has been reached, the fullest bin is emitted. Only the bins that are still open at the end of a
partition are shuffled, to be merged with those of other partitions.
"""

from bisect import bisect_left, insort
from collections.abc import Iterable, Iterator
from itertools import batched, chain, count, pairwise
from typing import NamedTuple

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_sort,
    bit_count,
    call_function,
    col,
    collect_list,
    concat,
    floor,
    lit,
    shiftright,
    struct,
    when,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from churnloom.llm.columns import encode_utf8
from churnloom.llm.encoding import ID_BYTES, TextEncoder, serialize_token_ids
from churnloom.storage.workspace import materialize

SEQUENCE_TOKENS = 1024
MAX_OPEN_BINS = 256

# Number of partitions whose leftover bins are merged by one task.
MERGE_FAN_IN = 16

# Sequence id layout, from high to low bits: partition id, a flag for merged leftovers, serial number.
_MERGED_ID_OFFSET = 1 << 32
_PARTITION_SHIFT = 33
_ROWS_PER_BATCH = 2000
_LONGEST_FIRST = [
    ("length", "descending"),
    ("sequence_id", "ascending"),
    ("offset", "ascending"),
]
_PIECE_SCHEMA = "start long, doc_tokens long, token_ids binary, length long, sequence_id long, offset long"


class Piece(NamedTuple):
    key: object
    start: int
    doc_tokens: int
    token_ids: bytes
    length: int


class BinPacker:
    """Best-fit packer with at most ``limit`` open bins of ``capacity`` tokens, sorted by remaining capacity."""

    def __init__(self, capacity: int, limit: int):
        self._capacity = capacity
        self._limit = limit
        self._serial = count()
        self._windows: list[tuple[int, int, list[Piece]]] = []

    def place(self, pieces: Iterable[Piece]) -> Iterator[list[Piece]]:
        """Place each piece in its best-fit bin, yielding bins as they fill up or are evicted."""
        for piece in pieces:
            best_fit_index = bisect_left(self._windows, (piece.length,))
            fits = best_fit_index < len(self._windows)
            remaining, serial, bin_pieces = (
                self._windows.pop(best_fit_index)
                if fits
                else (self._capacity, next(self._serial), [])
            )
            bin_pieces.append(piece)
            if remaining == piece.length:
                yield bin_pieces
                continue
            if len(self._windows) == self._limit:
                yield self._windows.pop(0)[2]
            insort(self._windows, (remaining - piece.length, serial, bin_pieces))

    def drain(self) -> Iterator[list[Piece]]:
        while self._windows:
            yield self._windows.pop()[2]


def pack_documents(
    docs: DataFrame,
    encoder: TextEncoder,
    eos_id: int,
    key: str = "doc_id",
    text: str = "text",
    capacity: int = SEQUENCE_TOKENS,
    open_windows: int = MAX_OPEN_BINS,
) -> DataFrame:
    """Tokenize documents and pack them into sequences of at most ``capacity`` tokens.

    Returns one row per piece: key, ``start``, ``doc_tokens``, ``token_ids``, ``length``, ``sequence_id`` and
    ``offset``.

    ``eos_id`` is appended to every document, so a null or empty text produces only that token. Only documents longer
    than ``capacity`` are split, into full sequences and a remainder. Every row is treated as a separate document,
    including duplicates and rows with null keys. Other columns are ignored. Ties between equally full bins go to the
    oldest. Sequence ids depend on input order and aren't consecutive.
    """
    if capacity < 1 or open_windows < 1:
        raise ValueError("Packing needs at least one open window with room for a token")
    texts = docs.select(col(key).alias("key"), encode_utf8(text).alias("text"))
    schema = StructType.fromDDL(
        f"key {texts.dtypes[0][1]}, {_PIECE_SCHEMA}, leftover boolean"
    )
    arrow_schema = to_arrow_schema(schema)
    broadcast_encoder = encoder.broadcast(docs.sparkSession)

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        packer = BinPacker(capacity, open_windows)
        sequence_ids = count(TaskContext.get().partitionId() << _PARTITION_SHIFT)
        pieces = chain.from_iterable(
            _split_into_pieces(batch, broadcast_encoder.value, eos_id, capacity)
            for batch in batches
        )
        yield from _to_record_batches(
            packer.place(pieces), sequence_ids, arrow_schema, leftover=False
        )
        yield from _to_record_batches(
            packer.drain(), sequence_ids, arrow_schema, leftover=True
        )

    def merge_leftovers(group_key: tuple, leftovers: pa.Table) -> pa.Table:
        pieces = [
            Piece(**row)
            for row in leftovers.sort_by(_LONGEST_FIRST)
            .select(Piece._fields)
            .to_pylist()
        ]
        last_partition = (group_key[0].as_py() + 1) * MERGE_FAN_IN - 1
        packer = BinPacker(capacity, len(pieces))
        sequence_ids = count(last_partition << _PARTITION_SHIFT | _MERGED_ID_OFFSET)
        merged_bins = chain(packer.place(pieces), packer.drain())
        return pa.Table.from_batches(
            _to_record_batches(merged_bins, sequence_ids, arrow_schema, leftover=False),
            arrow_schema,
        )

    packed = materialize(texts.mapInArrow(pack_partition, schema))
    merge_group = floor(shiftright("sequence_id", _PARTITION_SHIFT) / MERGE_FAN_IN)
    merged = (
        packed.where("leftover")
        .groupBy(merge_group)
        .applyInArrow(merge_leftovers, schema)
    )
    return (
        packed.where("NOT leftover")
        .union(merged)
        .drop("leftover")
        .withColumnRenamed("key", key)
    )


def assemble_sequences(
    pieces: DataFrame, pad_id: int, capacity: int = SEQUENCE_TOKENS
) -> DataFrame:
    """Return one row per sequence: ``sequence_id``, unpadded ``length``, piece ``offsets`` and ``token_ids``.

    A sequence is padded to ``capacity``, unless its length is a power of two.
    """
    sorted_pieces = array_sort(collect_list(struct("offset", "token_ids")))
    sequences = pieces.groupBy("sequence_id").agg(
        F.sum("length").alias("length"), sorted_pieces.alias("pieces")
    )
    concatenated = aggregate(
        "pieces.token_ids", lit(b""), lambda acc, ids: concat(acc, ids)
    )
    padded_length = (
        when(bit_count("length") == 1, col("length")).otherwise(capacity).cast("int")
    )
    padded = call_function(
        "rpad", concatenated, padded_length * ID_BYTES, lit(serialize_token_ids(pad_id))
    )
    return sequences.select(
        "sequence_id",
        "length",
        col("pieces.offset").alias("offsets"),
        padded.alias("token_ids"),
    )


def _split_into_pieces(
    batch: pa.RecordBatch, encoder: TextEncoder, eos_id: int, capacity: int
) -> Iterator[Piece]:
    encoded = encoder.encode(batch["text"])
    eos_bytes = serialize_token_ids(eos_id)
    for key, (byte_start, byte_end) in zip(
        batch["key"].to_pylist(), pairwise(encoded.bounds.tolist())
    ):
        token_ids = encoded.data[byte_start:byte_end].tobytes() + eos_bytes
        num_tokens = len(token_ids) // ID_BYTES
        for start in range(0, num_tokens, capacity):
            length = min(capacity, num_tokens - start)
            yield Piece(
                key,
                start,
                num_tokens,
                token_ids[start * ID_BYTES : (start + length) * ID_BYTES],
                length,
            )


def _to_record_batches(
    bins: Iterable[list[Piece]],
    sequence_ids: Iterator[int],
    schema: pa.Schema,
    leftover: bool,
) -> Iterator[pa.RecordBatch]:
    def iter_rows() -> Iterator[tuple]:
        for pieces, sequence_id in zip(bins, sequence_ids):
            offset = 0
            for piece in pieces:
                yield *piece, sequence_id, offset, leftover
                offset += piece.length

    for rows in batched(iter_rows(), _ROWS_PER_BATCH):
        yield pa.record_batch([list(column) for column in zip(*rows)], schema=schema)
