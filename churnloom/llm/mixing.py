"""Interleave sources at target weights using proportionate-fair (Pfair) scheduling.

Each source's documents are randomly ordered and split into blocks, and each slot in the mix holds one block. Block
``j`` of a source with weight ``w`` is released at slot ``floor(j / w)`` and is due before ``ceil((j + 1) / w)``. Each
slot is assigned the released block with the earliest deadline. After any ``t`` slots, a source has therefore
contributed more than ``w * t - 1`` and fewer than ``w * t + 1`` blocks (Baruah, Cohen, Plaxton and Varvel, 1996).

Weights are specified as integer shares of any granularity. The schedule is computed in parallel for as many slots as
the documents require. It repeats with a period equal to the sum of the shares, so at most one period is computed.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    call_function,
    ceil,
    coalesce,
    col,
    count_if,
    desc,
    explode,
    greatest,
    isnull,
    least,
    lit,
    sequence,
    shiftright,
    when,
    xxhash64,
)

from churnloom.llm.columns import restore_columns, stash_columns
from churnloom.llm.deadlines import schedule_earliest_deadline_first
from churnloom.operators.joins import join_lookup
from churnloom.operators.ranking import with_running_sums
from churnloom.operators.skew import get_shuffle_partitions
from churnloom.storage.workspace import materialize

BLOCK_SIZE = 4
MAX_IDLE = 0.01

# Tempered shares are in millionths of a block, which keeps each source's rounding error well below one document.
_SHARES_PER_BLOCK = 1_000_000

# Generate each source's turns in chunks of this size to distribute them across tasks.
_TURNS_PER_RUN = 256

# Buckets are hash-partitioned, so each source needs several per task to balance the load.
_BUCKETS_PER_TASK = 4


def compute_tempered_shares(
    docs: DataFrame,
    source: str = "source",
    size: str | None = None,
    exponent: float = 0.5,
    *,
    block_size: int = BLOCK_SIZE,
) -> DataFrame:
    """Compute a target ``share`` per ``source`` that downsamples large sources without oversampling any source.

    Up to the mean size, a source's weight is proportional to its size. Above the mean, it grows with size raised to
    ``exponent``. Every source gets its own share, regardless of how small it is or how many sources there are.

    A partial final block occupies a full slot and counts as a full block. When interleaved with the same ``size`` and
    ``block_size``, sources up to the mean size therefore have all their blocks in the mix.
    """
    sizes = docs.select(col(source).alias("source"), _row_size(size).alias("size"))
    sizes = materialize(
        sizes.groupBy("source").agg(F.sum("size").alias("size")).filter(col("size") > 0)
    )
    relative_size = col("size") / sizes.agg(avg("size")).scalar()
    target_blocks = _ceil_div(col("size"), block_size) * least(
        lit(1), relative_size ** (exponent - 1)
    )
    return sizes.select(
        "source", ceil(target_blocks * _SHARES_PER_BLOCK).alias("share")
    )


def interleave_sources(
    docs: DataFrame,
    shares: DataFrame,
    key: str = "doc_id",
    source: str = "source",
    size: str | None = None,
    block_size: int = BLOCK_SIZE,
    max_idle: float = MAX_IDLE,
    seed: int = 0,
) -> DataFrame:
    """Add or overwrite the ``weight``, ``block``, ``release``, ``deadline``, ``slot`` and ``in_mix`` columns.

    Each row of ``shares`` holds a ``source`` and its integer ``share``. Null and unlisted sources are pooled under the
    null source's share. Rows without a positive share get nulls and are excluded from the mix.

    Each block contains ``block_size`` documents. If ``size`` names a column, such as a token count, ``block_size`` is
    measured in that unit and each document belongs to the block in which it starts. Null sizes count as 0.

    An exhausted source's slots stay empty. The mix ends once exhausted sources account for more than ``max_idle`` of
    the total weight, so 0 ends it at the first empty slot. Later rows keep their slots, but ``in_mix`` is false. All
    rows are preserved; rows with duplicate or null keys are consecutive, in unspecified order.
    """
    return _build_schedule(
        docs, shares, key, source, size, block_size, max_idle, seed, beyond_mix=True
    )


def build_mixed_corpus(
    docs: DataFrame, shares: DataFrame, key: str = "doc_id", source: str = "source"
) -> DataFrame:
    """Return the rows that ``interleave_sources`` includes in the mix, unchanged and ordered by slot."""
    df = stash_columns(docs, key=key, source=source)
    scheduled = _build_schedule(
        df,
        shares,
        "key",
        "source",
        None,
        BLOCK_SIZE,
        MAX_IDLE,
        seed=0,
        beyond_mix=False,
    )
    return restore_columns(scheduled.filter("in_mix").orderBy("slot", "key"), docs)


def _build_schedule(
    docs: DataFrame,
    shares: DataFrame,
    key: str,
    source: str,
    size: str | None,
    block_size: int,
    max_idle: float,
    seed: int,
    beyond_mix: bool,
) -> DataFrame:
    """Implement ``interleave_sources``. If ``beyond_mix`` is false, rows outside the mix may have a null slot."""
    lanes, period = _assign_lanes(shares)
    df = stash_columns(
        docs, source=source, draw=xxhash64(lit(seed), key), size=_row_size(size)
    )
    df = _with_lanes(df, lanes).withColumn("bucket", _range_bucket(df))
    bucket_sizes = materialize(
        df.groupBy("lane", "bucket").agg(F.sum("size").alias("size"))
    )

    block, share = col("block"), col("share")
    release = _release_time(block, share, period)
    deadline = _deadline(block, share, period)
    exhaustion_blocks = materialize(
        _find_exhaustion_blocks(bucket_sizes, lanes, block_size).withColumn(
            "deadline", deadline
        )
    )
    max_cutoff = (
        None
        if beyond_mix
        else _find_mix_cutoff(exhaustion_blocks, "deadline", period, max_idle)
    )
    horizon = max_cutoff or exhaustion_blocks.agg(F.max("deadline")).first()[0] or 0
    turns = _schedule_turns(exhaustion_blocks, period, min(horizon, period))
    cutoff = _find_mix_cutoff(
        _with_slots(exhaustion_blocks, turns, period), "slot", period, max_idle
    )

    blocks = _with_positions(df, bucket_sizes).withColumn(
        "block", _floor_div(col("position"), block_size)
    )
    return restore_columns(
        _with_slots(blocks, turns, period),
        docs,
        weight=share / period,
        block=when(share.isNotNull(), block),
        release=release,
        deadline=deadline,
        slot="slot",
        in_mix=coalesce(col("slot") < cutoff, col("slot").isNotNull()),
    )


def _row_size(size: str | None) -> Column:
    return (greatest(size, lit(0)) if size else lit(1)).cast("long")


def _widen_precision(value: Column) -> Column:
    """Cast an integer to decimal so that multiplying it by a large share does not overflow."""
    return value.cast("decimal(19, 0)")


def _floor_div(dividend: Column, divisor: Column | int) -> Column:
    return call_function("div", dividend, lit(divisor).cast("long"))


def _ceil_div(dividend: Column, divisor: Column | int) -> Column:
    return _floor_div(dividend + divisor - 1, divisor)


def _release_time(block: Column, share: Column, period: int) -> Column:
    return _floor_div(_widen_precision(block) * period, share)


def _deadline(block: Column, share: Column, period: int) -> Column:
    return _ceil_div(_widen_precision(block + 1) * period, share)


def _with_cumulative_share(df: DataFrame, *order_by: Column | str) -> DataFrame:
    return with_running_sums(df.withColumn("all", lit(0)), "all", order_by, ["share"])


def _assign_lanes(shares: DataFrame) -> tuple[DataFrame, int]:
    """Assign a ``lane`` to each listed source, and return the assignments and the schedule period.

    A lane is the sum of the preceding shares, in descending share order. Sources without a positive share get a null
    share and lane -1.
    """
    share = col("share")
    totals = materialize(
        shares.groupBy("source").agg(coalesce(F.sum(share), lit(0)).alias("share"))
    )
    period, n_invalid = totals.agg(
        F.sum(share), count_if((share < 0) | (share % 1 != 0))
    ).first()
    if n_invalid:
        raise ValueError("Shares must be whole numbers from 0 up")
    cumulative = _with_cumulative_share(
        totals.withColumn("share", share.cast("long")), desc("share"), "source"
    )
    lane = when(share > 0, col("share_before")).otherwise(-1)
    lanes = cumulative.select(
        "source", when(share > 0, share).alias("share"), lane.alias("lane")
    )
    return materialize(lanes), int(period or 1)


def _schedule_turns(lanes: DataFrame, period: int, n_slots: int) -> DataFrame:
    """Return the ``offset`` of each ``turn`` in a period's first ``n_slots`` slots.

    Each lane's turns are numbered consecutively, starting at ``lane``.
    """
    block = col("block")
    share = col("share")
    first = col("first")
    last = _ceil_div(_widen_precision(share) * n_slots, period) - 1
    chunks = lanes.select(
        "lane",
        "share",
        explode(sequence(lit(0), last, lit(_TURNS_PER_RUN))).alias("first"),
    )
    chunks = chunks.repartition(
        get_shuffle_partitions(lanes.sparkSession), "lane", "first"
    )
    blocks = chunks.withColumn(
        "block", explode(sequence(first, least(first + _TURNS_PER_RUN - 1, last)))
    )
    jobs = blocks.select(
        col("lane") + block,
        _release_time(block, share, period),
        _deadline(block, share, period),
    )
    return schedule_earliest_deadline_first(
        jobs.toDF("job", "release", "deadline"), n_slots
    ).toDF("turn", "offset")


def _with_lanes(df: DataFrame, lanes: DataFrame) -> DataFrame:
    """Add each row's ``lane`` and its ``share``."""
    default_lane, default_share = lanes.filter(isnull("source")).select(
        "lane", "share"
    ).first() or (-1, None)
    share = when(isnull("lane"), lit(default_share)).otherwise(col("share"))
    return join_lookup(df, lanes, "source").withColumns(
        {"lane": coalesce("lane", lit(default_lane)), "share": share}
    )


def _range_bucket(df: DataFrame) -> Column:
    """Bucket by the high bits of the ``draw`` hash, splitting even the largest source into task-sized ranges."""
    return shiftright(
        "draw",
        64 - (_BUCKETS_PER_TASK * get_shuffle_partitions(df.sparkSession)).bit_length(),
    )


def _with_positions(df: DataFrame, bucket_sizes: DataFrame) -> DataFrame:
    """Add ``position``, the cumulative size of the preceding rows in the same lane, ordered by ``draw``."""

    def sum_preceding_sizes(order_by: str, *keys: str) -> Column:
        window = (
            Window.partitionBy(*keys)
            .orderBy(order_by)
            .rowsBetween(Window.unboundedPreceding, Window.currentRow)
        )
        return F.sum("size").over(window) - col("size")

    bucket_offsets = bucket_sizes.select(
        "lane", "bucket", sum_preceding_sizes("bucket", "lane").alias("start")
    )
    position = col("start") + sum_preceding_sizes("draw", "lane", "bucket")
    return df.join(bucket_offsets, ["lane", "bucket"]).withColumn("position", position)


def _with_slots(blocks: DataFrame, turns: DataFrame, period: int) -> DataFrame:
    """Add the ``slot`` for each row's ``block``. Rows without a share get negative join keys to avoid null-key skew."""
    block, share = col("block"), col("share")
    return (
        blocks.withColumn("turn", coalesce(col("lane") + block % share, -1 - block))
        .join(turns, "turn", "left")
        .withColumn("slot", _floor_div(block, share) * period + col("offset"))
    )


def _find_exhaustion_blocks(
    bucket_sizes: DataFrame, lanes: DataFrame, block_size: int
) -> DataFrame:
    """Return the first ``block`` past the end of the data for each ``lane`` that has a ``share``."""
    sizes = lanes.dropna(subset="share").join(
        bucket_sizes.groupBy("lane").agg(F.sum("size").alias("size")), "lane", "left"
    )
    return sizes.select(
        "lane", "share", _ceil_div(coalesce("size", lit(0)), block_size).alias("block")
    )


def _find_mix_cutoff(
    exhaustion_blocks: DataFrame, time_col: str, period: int, max_idle: float
) -> int | None:
    """Return the earliest ``time_col`` value at which exhausted lanes exceed ``max_idle`` of the total weight."""
    exhausted = _with_cumulative_share(
        exhaustion_blocks.select("lane", "share", time_col).dropna(), time_col, "lane"
    )
    return (
        exhausted.filter((col("share_before") + col("share")) / period > max_idle)
        .agg(F.min(time_col))
        .first()[0]
    )
