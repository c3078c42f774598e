"""Mitigate data skew by detecting and salting hot keys."""

import math
from collections.abc import Hashable, Iterable
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    count,
    desc,
    explode,
    lit,
    pmod,
    sequence,
    spark_partition_id,
)

from churnloom.storage.workspace import create_local_dataframe

# A key is hot if its row count exceeds the average per shuffle partition, clamped to these bounds.
HOT_KEY_ROWS_SETTING = "spark.churnloom.hotKeyRows"
DEFAULT_HOT_KEY_ROWS = 20_000
_ALWAYS_HOT_ROWS = 10_000_000

# Caps the number of keys collected and broadcast. Any further key holds under 0.1% of the rows and is
# still processed correctly, just without salting.
MAX_HOT_KEYS = 1_000

# Expected number of sampled rows for a key right at the hot key threshold.
_SAMPLES_PER_HOT_KEY = 200

# Salt buckets are hash-partitioned across tasks, which is only balanced with several buckets per task.
_SALT_BUCKETS_PER_TASK = 8

# Tables larger than this many bytes times the hot key threshold are assumed to be large without counting rows.
_BYTES_PER_ROW = 64

SALT_COLUMN = "_slice"
_SALT_BUCKETS_COLUMN = "_slices"
_HOT_KEY_COLUMN = "_hot_key"


def get_hot_key_threshold(spark: SparkSession) -> int:
    """Return the number of rows per key that a single task can always handle."""
    return int(spark.conf.get(HOT_KEY_ROWS_SETTING, str(DEFAULT_HOT_KEY_ROWS)))


def get_shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def file_bytes(rows: DataFrame) -> int:
    """Return the optimizer's estimate of a table's size in bytes, based on file sizes without a scan."""
    return int(str(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def fits_one_task(rows: DataFrame) -> bool:
    """Check whether a table is too small for skew to matter. Small files can hold many rows, so rows are counted too."""
    threshold = get_hot_key_threshold(rows.sparkSession)
    return file_bytes(rows) <= threshold * _BYTES_PER_ROW and rows.count() <= threshold


@dataclass(frozen=True)
class HotKeys:
    """The values of ``key`` with more than ``limit`` rows. ``slices`` maps each to its number of salt buckets.

    Hot keys only affect partitioning: results are the same whichever keys are chosen. Without hot
    keys, every method leaves the query plan unchanged.
    """

    key: str
    limit: int
    slices: dict[Hashable, int]

    @classmethod
    def find(cls, rows: DataFrame, key: str) -> "HotKeys":
        """Detect hot keys from estimated row counts, scanning the key column and shuffling only a small sample."""
        spark, row_count = rows.sparkSession, rows.count()
        empty = cls.none_among(spark, key, row_count)
        if row_count <= empty.limit:
            return empty
        fraction = min(1.0, _SAMPLES_PER_HOT_KEY / empty.limit)
        estimates = (
            rows.select(key)
            .sample(fraction, seed=0)
            .groupBy(key)
            .agg((count("*") / fraction).alias("n"))
        )
        return empty.given(
            spark,
            estimates.filter(col("n") > empty.limit)
            .orderBy(desc("n"))
            .take(MAX_HOT_KEYS),
        )

    @classmethod
    def none_among(cls, spark: SparkSession, key: str, row_count: int) -> "HotKeys":
        """Create an instance with no hot keys and the threshold for a table of ``row_count`` rows."""
        rows_per_partition = row_count // get_shuffle_partitions(spark)
        return cls(
            key,
            max(
                get_hot_key_threshold(spark), min(rows_per_partition, _ALWAYS_HOT_ROWS)
            ),
            {},
        )

    def given(
        self, spark: SparkSession, key_counts: Iterable[tuple[Hashable, float]]
    ) -> "HotKeys":
        """Return a copy whose hot keys are those in ``key_counts`` that exceed the same threshold."""
        max_tasks = get_shuffle_partitions(spark)
        tasks_per_key = {
            value: min(math.ceil(n / self.limit), max_tasks)
            for value, n in key_counts
            if n > self.limit
        }
        return replace(
            self,
            slices={
                value: num_tasks * _SALT_BUCKETS_PER_TASK
                for value, num_tasks in tasks_per_key.items()
            },
        )

    @property
    def shuffle_keys(self) -> list[str]:
        """The partitioning columns for the output of ``scatter`` and ``replicate``."""
        return [self.key, SALT_COLUMN] if self.slices else [self.key]

    def scatter(self, rows: DataFrame) -> DataFrame:
        """Assign each row of a hot key to a salt bucket, numbered from 1; other rows get bucket 0.

        The salt is derived from the row's values and its input partition ID. Duplicate rows are therefore
        spread too, and the assignment is deterministic across task retries. Null can be a hot key.
        """
        if not self.slices:
            return rows
        row_hash = F.hash(*rows.columns).cast("bigint") + spark_partition_id()
        salt = coalesce(
            pmod(row_hash, col(_SALT_BUCKETS_COLUMN)).cast("int") + 1, lit(0)
        )
        join_condition = col(self.key).eqNullSafe(col(_HOT_KEY_COLUMN))
        return rows.join(self._table(rows), join_condition, "left").select(
            *rows.columns, salt.alias(SALT_COLUMN)
        )

    def replicate(self, rows: DataFrame) -> DataFrame:
        """Replicate each hot key's row once per salt bucket."""
        if not self.slices:
            return rows
        salts = coalesce(sequence(lit(1), col(_SALT_BUCKETS_COLUMN)), array(lit(0)))
        joined = rows.join(
            self._table(rows), col(self.key) == col(_HOT_KEY_COLUMN), "left"
        )
        return joined.select(*rows.columns, explode(salts).alias(SALT_COLUMN))

    def _table(self, rows: DataFrame) -> DataFrame:
        ddl = f"{_HOT_KEY_COLUMN} {dict(rows.dtypes)[self.key]}, {_SALT_BUCKETS_COLUMN} int"
        return broadcast(
            create_local_dataframe(rows.sparkSession, self.slices.items(), ddl)
        )
