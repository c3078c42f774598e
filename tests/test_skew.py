"""Test that results stay correct and partitions stay balanced when a third of the rows are duplicates of one hot key."""

from collections import Counter

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit, nullif, spark_partition_id
from churnloom.operators.joins import (
    BROADCAST_BYTES_SETTING,
    anti_join,
    left_join_facts,
    join_lookup,
    outer_join_all,
    prefilter_by_subjects,
)
from churnloom.operators.latest import join_latest_rows, get_max_row_per_key
from churnloom.operators.skew import HOT_KEY_ROWS_SETTING, HotKeys, fits_one_task
from churnloom.storage.workspace import create_local_dataframe
from tests.helpers import LARGE_DATA_SETTINGS, assert_same_rows, physical_plan, settings

MAX_PARTITION_SHARE = 0.15


@pytest.fixture(autouse=True)
def many_partitions(spark):
    skew_settings = {
        "spark.sql.shuffle.partitions": 16,
        "spark.sql.adaptive.enabled": False,
        HOT_KEY_ROWS_SETTING: 50,
    }
    with settings(spark, {**LARGE_DATA_SETTINGS, **skew_settings}):
        yield


@pytest.fixture
def facts(spark):
    return spark.range(9000, numPartitions=48).selectExpr(
        "if(id % 3 = 0, 0, id % 997 + 1) AS key", "if(id % 3 = 0, 7, id % 5) AS day"
    )


@pytest.fixture
def subjects(spark):
    return spark.range(-100, 900).selectExpr("id AS key", "id * 2 AS detail")


def largest_partition_share(df) -> float:
    partition_sizes = Counter(
        row.part for row in df.withColumn("part", spark_partition_id()).collect()
    )
    return max(partition_sizes.values()) / partition_sizes.total()


def test_detects_only_the_hot_key(facts):
    salt_buckets = HotKeys.find(facts, "key").slices
    assert list(salt_buckets) == [0] and 3000 / salt_buckets[0] < 9000 / 16 / 4


def test_detects_hot_key_in_highly_compressed_data(spark, tmp_path):
    spark.range(200_000, numPartitions=1).selectExpr("'same' AS key").write.parquet(
        str(tmp_path / "rows")
    )
    df = spark.read.parquet(str(tmp_path / "rows"))
    with settings(spark, {HOT_KEY_ROWS_SETTING: 20_000}):
        assert list(HotKeys.find(df, "key").slices) == ["same"] and not fits_one_task(
            df
        )


def test_left_join_facts_salts_hot_key_without_extra_rows_for_empty_buckets(
    subjects, facts
):
    unsalted_df = subjects.join(facts, "key", "left")
    assert_same_rows(left_join_facts(subjects, facts, "key"), unsalted_df)
    assert (
        largest_partition_share(left_join_facts(subjects, facts, "key"))
        < MAX_PARTITION_SHARE
        < 1 / 3
        < largest_partition_share(unsalted_df)
    )


def test_join_lookup_salts_hot_key_when_lookup_is_too_large_to_broadcast(
    subjects, facts
):
    joined_df = join_lookup(facts, subjects, "key")
    assert_same_rows(joined_df, facts.join(subjects, "key", "left"))
    assert "SortMergeJoin" in physical_plan(joined_df)
    assert largest_partition_share(joined_df) < MAX_PARTITION_SHARE


def test_join_lookup_distributes_null_keys_across_partitions(subjects, facts):
    null_key_df = facts.withColumn("key", nullif("key", lit(0)))
    joined_df = join_lookup(null_key_df, subjects, "key")
    assert_same_rows(joined_df, null_key_df.join(subjects, "key", "left"))
    assert largest_partition_share(joined_df) < MAX_PARTITION_SHARE


def test_join_lookup_avoids_shuffle_below_broadcast_threshold(spark, subjects, facts):
    with settings(spark, {BROADCAST_BYTES_SETTING: 1_000_000}):
        assert "Exchange hashpartitioning" not in physical_plan(
            join_lookup(facts, subjects, "key")
        )


def test_facts_are_prefiltered_before_shuffle_only_for_small_subject_sets(
    spark, subjects, facts
):
    assert prefilter_by_subjects([facts], [subjects], "key") == [facts]
    with settings(spark, {BROADCAST_BYTES_SETTING: 1_000_000}):
        assert prefilter_by_subjects([facts, subjects], [subjects], "key") == [
            facts,
            subjects,
        ]
        (filtered_df,) = prefilter_by_subjects([facts], [subjects], "key")
    assert_same_rows(filtered_df, facts.filter("key < 900"))
    assert "Exchange hashpartitioning" not in physical_plan(filtered_df)


def test_outer_join_all_matches_full_outer_join(subjects, facts):
    counts_df = facts.groupBy("key").count()
    assert_same_rows(
        outer_join_all("key", subjects, counts_df),
        subjects.join(counts_df, "key", "full"),
    )


def test_anti_join_matches_left_anti_join(subjects, facts):
    assert_same_rows(
        anti_join(facts, subjects, "key"), facts.join(subjects, "key", "left_anti")
    )


@pytest.mark.parametrize("hot_day", ["7", "NULL", "if(spark_partition_id() = 3, 9, 7)"])
def test_join_latest_rows_keeps_all_ties_and_balances_partitions(
    subjects, facts, hot_day
):
    facts = facts.selectExpr("key", f"if(key = 0, {hot_day}, day) AS day")
    days_by_key = {}
    for key, day in facts.collect():
        days_by_key.setdefault(key, []).append(day)
    latest_by_key = {
        key: max(days, key=lambda day: -1 if day is None else day)
        for key, days in days_by_key.items()
    }
    expected = [
        (key, detail, day)
        for key, detail in subjects.collect()
        for day in days_by_key.get(key, [None])
        if day == latest_by_key.get(key)
    ]
    for key_stats_df in (
        None,
        facts.groupBy("key").agg(F.max("day").alias("day"), count("*").alias("rows")),
    ):
        joined_df = join_latest_rows(subjects, facts, "key", "day", key_stats_df)
        assert_same_rows(joined_df, expected)
        assert largest_partition_share(joined_df) < MAX_PARTITION_SHARE


def test_max_row_per_key_returns_intact_rows_and_ranks_nulls_lowest(spark):
    records = [
        (9, "a", 1),
        (None, "a", 2),
        (-1, "a", 2),
        (5, "b", None),
        (None, "b", None),
        (None, "c", None),
    ]
    max_rows_df = get_max_row_per_key(
        create_local_dataframe(spark, records, "amount int, key string, day int"),
        "key",
        ["day"],
    )
    assert_same_rows(max_rows_df, [(-1, "a", 2), (5, "b", None), (None, "c", None)])
