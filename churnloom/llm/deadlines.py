"""Earliest-deadline-first scheduling for any number of unit-length jobs, without iterating over slots.

The slots used by the higher-priority half of the jobs depend only on their release times: they use every slot in which
one of them is pending. The lower-priority half gets the remaining slots. Recursively bisecting both halves determines
the rank of each slot's job one bit at a time, with one running sum per bit.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    getbit,
    isnull,
    least,
    lit,
    shiftleft,
    shiftright,
    spark_partition_id,
    when,
)

from churnloom.operators.ranking import with_cumulative_weights
from churnloom.operators.skew import get_hot_key_threshold
from churnloom.storage.workspace import (
    IterationCheckpointer,
    materialize,
    eager_shuffle_cleanup,
)


def schedule_earliest_deadline_first(jobs: DataFrame, num_slots: int) -> DataFrame:
    """Assign a ``job`` to each ``slot`` below ``num_slots``, omitting slots with no pending job.

    ``jobs`` has a unique numeric ``job`` id, a ``release`` and a ``deadline`` per row. Ties go to the lower id.
    """
    spark = jobs.sparkSession
    ranked = with_cumulative_weights(
        jobs.withColumn("all", lit(0)), "all", ["deadline", "job"], lit(1)
    )
    release_events = ranked.select(
        "job", (2 * col("release")).alias("time"), col("before").alias("rank")
    )
    slot_events = spark.range(num_slots).select(
        (2 * col("id") + 1).alias("time"), lit(0).alias("rank")
    )
    events = release_events.unionByName(slot_events, allowMissingColumns=True)

    rank_bits = jobs.count().bit_length()
    task_bits = min(rank_bits, (get_hot_key_threshold(spark) // 8).bit_length())
    if rank_bits > task_bits:
        events = _bisect_large_groups(events, range(task_bits, rank_bits))
    events = events.withColumn("part", shiftright("rank", task_bits)).repartition(
        "part"
    )
    for bit in reversed(range(task_bits)):
        events = _reassign_unused_slots(
            _with_running_balance(events, bit), bit, col("lowest")
        )
    slot = F.max(when(isnull("job"), shiftright("time", 1)))
    assignments = events.groupBy("part", "rank").agg(
        F.max("job").alias("job"), slot.alias("slot")
    )
    return materialize(assignments.select("job", "slot").dropna())


def _bisect_large_groups(events: DataFrame, bits: range) -> DataFrame:
    """Bisect groups too large for one task. Each time range needs only the number of jobs pending at its start."""
    checkpointer = IterationCheckpointer()
    preceding_window = (
        Window.partitionBy("group")
        .orderBy("part")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    with eager_shuffle_cleanup(events.sparkSession):
        events = checkpointer.materialize(
            events.repartitionByRange("time", "rank").withColumn(
                "part", spark_partition_id()
            )
        )
        for bit in reversed(bits):
            balances = checkpointer.materialize(_with_running_balance(events, bit))
            ranges = balances.groupBy("group", "part").agg(
                F.sum("step").alias("total"), F.min("balance").alias("dip")
            )
            ranges = ranges.withColumn(
                "start", coalesce(F.sum("total").over(preceding_window), lit(0))
            )
            backlog = col("start") - least(
                F.min(col("start") + col("dip")).over(preceding_window), lit(0)
            )
            joined = balances.join(
                ranges.select("group", "part", backlog.alias("waiting")),
                ["group", "part"],
            )
            events = _reassign_unused_slots(
                joined, bit, least("lowest", -col("waiting"))
            )
    return events


def _with_running_balance(events: DataFrame, bit: int) -> DataFrame:
    """Add the running ``balance`` (higher-priority jobs minus slots) per ``group`` and ``part``.

    ``lowest`` is the minimum balance before the current event.
    """
    running_window = (
        Window.partitionBy("part", "group")
        .orderBy("time")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    delta = when(isnull("job"), -1).otherwise(1 - getbit("rank", lit(bit)))
    return (
        events.withColumns({"group": shiftright("rank", bit + 1), "step": delta})
        .withColumn("balance", F.sum("step").over(running_window))
        .withColumn("lowest", F.min(col("balance") - col("step")).over(running_window))
    )


def _reassign_unused_slots(
    balances: DataFrame, bit: int, min_balance: Column
) -> DataFrame:
    """Reassign unused slots to the lower-priority half.

    If a slot lowers the balance to a new minimum, no higher-priority job is pending for it.
    """
    is_unused = (col("balance") < min_balance).cast("long")
    return balances.select(
        "job", "time", "part", (col("rank") + shiftleft(is_unused, bit)).alias("rank")
    )
