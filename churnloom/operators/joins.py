"""Joins and unions for tables with unique keys and fact tables with potentially skewed keys."""

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, lit, octet_length, struct, to_json

from churnloom.operators.skew import SALT_COLUMN, HotKeys, file_bytes, fits_one_task
from churnloom.storage.workspace import materialize

BROADCAST_BYTES_SETTING = "spark.churnloom.broadcastBytes"
DEFAULT_BROADCAST_BYTES = 64 << 20

_MIN_SIZE_RATIO = 5


def union_with_source(
    tables: Mapping[str, DataFrame], source_column: str = "table_name"
) -> DataFrame:
    """Union tables that share a schema, prepending a column with each row's source table name."""
    return reduce(
        DataFrame.union,
        (df.select(lit(name).alias(source_column), "*") for name, df in tables.items()),
    )


def left_join_all(subjects: DataFrame, key: str, *tables: DataFrame) -> DataFrame:
    """Left-join tables that have one row per key onto ``subjects``. All joins share the same partitioning."""
    return reduce(lambda acc, df: acc.join(df, key, "left"), tables, subjects)


def outer_join_all(key: str, *tables: DataFrame) -> DataFrame:
    """Full-outer-join tables that have one row per key and share only the key column.

    A union followed by an aggregation needs one shuffle for any number of tables and leaves the result partitioned
    by key. Each full outer join would lose that partitioning.
    """
    unioned = reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), tables
    )
    return unioned.groupBy(key).agg(
        *(F.max(name).alias(name) for name in unioned.columns if name != key)
    )


def prefilter_by_subjects(
    tables: Sequence[DataFrame], subjects: Sequence[DataFrame], key: str
) -> list[DataFrame]:
    """Drop rows that match no subject before any shuffle, if a broadcast semi join is worthwhile.

    The subjects' files must be small enough to broadcast and much smaller than every table.
    Otherwise the tables are returned unchanged, and downstream joins drop the unmatched rows.
    """
    subject_bytes = sum(map(file_bytes, subjects))
    if subject_bytes * _MIN_SIZE_RATIO > min(
        _get_broadcast_threshold(subjects[0]), *map(file_bytes, tables)
    ):
        return list(tables)
    subject_keys = reduce(DataFrame.union, (df.select(key) for df in subjects))
    if all(map(fits_one_task, tables)) or not _fits_broadcast(subject_keys):
        return list(tables)
    return [df.join(broadcast(subject_keys), key, "left_semi") for df in tables]


def left_join_facts(subjects: DataFrame, facts: DataFrame, key: str) -> DataFrame:
    """Left-join facts onto subjects, salting hot keys. A subject without facts gets one null-padded row."""
    hot_keys = HotKeys.find(facts, key)
    return left_join_salted_facts(subjects, hot_keys.scatter(facts), hot_keys)


def left_join_salted_facts(
    subjects: DataFrame, salted_facts: DataFrame, hot_keys: HotKeys
) -> DataFrame:
    """Like ``left_join_facts``, but for facts already salted by ``hot_keys``."""
    if not hot_keys.slices:
        return subjects.join(salted_facts, hot_keys.key, "left")
    flagged_facts = salted_facts.withColumn("_is_fact", lit(True))
    joined = hot_keys.replicate(subjects).join(
        flagged_facts, hot_keys.shuffle_keys, "left"
    )
    # A hot key always has facts, so its empty salt buckets must not produce null-padded rows.
    return joined.filter(col("_is_fact") | (col(SALT_COLUMN) == 0)).drop(
        "_is_fact", SALT_COLUMN
    )


def join_lookup(facts: DataFrame, lookup: DataFrame, key: str) -> DataFrame:
    """Left-join ``lookup``, which must have one row per key, onto ``facts``.

    The strategy depends on the lookup table's size. A small one is broadcast to avoid shuffling the facts;
    a larger one uses a sort-merge join with salted hot keys.
    """
    if fits_one_task(facts):
        return facts.join(lookup, key, "left")
    lookup = materialize(lookup)
    if _fits_broadcast(lookup):
        return facts.join(broadcast(lookup), key, "left")
    hot_keys = HotKeys.find(facts, key)
    replicated = hot_keys.replicate(lookup).hint("merge")
    return (
        hot_keys.scatter(facts)
        .join(replicated, hot_keys.shuffle_keys, "left")
        .drop(SALT_COLUMN)
    )


def anti_join(facts: DataFrame, excluded_keys: DataFrame, key: str) -> DataFrame:
    """Return the facts whose key is not in ``excluded_keys``, which must have no duplicate keys."""
    if not file_bytes(excluded_keys):
        return facts
    flagged_facts = join_lookup(
        facts, excluded_keys.select(key, lit(True).alias("_listed")), key
    )
    return flagged_facts.filter(col("_listed").isNull()).select(*facts.columns)


def _get_broadcast_threshold(df: DataFrame) -> int:
    return int(
        df.sparkSession.conf.get(BROADCAST_BYTES_SETTING, str(DEFAULT_BROADCAST_BYTES))
    )


def _fits_broadcast(df: DataFrame) -> bool:
    """Check both file size and serialized size against the threshold, since small files can be large uncompressed."""
    threshold = _get_broadcast_threshold(df)
    serialized_bytes = F.sum(octet_length(to_json(struct("*"))))
    return (
        file_bytes(df) <= threshold
        and (df.agg(serialized_bytes).first()[0] or 0) <= threshold
    )
