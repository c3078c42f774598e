import random

import numpy as np
import pytest
from pyspark.sql.functions import col, desc

from churnloom.operators.profiling import count_category_levels
from churnloom.operators.ranking import quantile_summary, top_per_group
from churnloom.storage.workspace import create_local_dataframe
from tests.helpers import assert_same_rows, settings

QUARTILES = {"q1": 0.25, "median": 0.5, "q3": 0.75}


@pytest.fixture(autouse=True)
def several_ranges(spark):
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": False}):
        yield


def test_quantiles_are_exact_across_range_partitions(spark):
    rng = random.Random(1)
    groups = {
        "spread": [rng.random() for _ in range(2002)],
        "a third alike": [0.5] * 500 + [rng.random() for _ in range(1000)],
        "four": [1.0, 2.0, 4.0, 8.0],
        "one": [3.0],
    }
    records = [
        (name, value) for name, values in groups.items() for value in [*values, None]
    ]
    summary_df = quantile_summary(
        create_local_dataframe(spark, records, "name string, value double"),
        "name",
        "value",
        QUARTILES,
    )
    quartiles = {
        name: np.quantile(values, list(QUARTILES.values())).tolist()
        for name, values in groups.items()
    }
    expected = [
        (
            name,
            len(values),
            min(values),
            sum(values) / len(values),
            max(values),
            *quartiles[name],
        )
        for name, values in groups.items()
    ]
    assert_same_rows(summary_df, expected)
    assert expected[2][-3:] == (1.75, 3.0, 5.0)


def test_quantile_summary_treats_weights_as_frequencies(spark):
    df = create_local_dataframe(
        spark,
        [("g", 1.0, 3), ("g", 5.0, 1), ("g", 9.0, 0)],
        "name string, value double, times int",
    )
    summary_df = quantile_summary(df, "name", "value", QUARTILES, "times")
    assert_same_rows(summary_df, [("g", 4, 1.0, 2.0, 5.0, 1.0, 1.0, 2.0)])


def test_high_cardinality_levels_get_consecutive_indices(spark):
    numbers = range(-500, 500)
    texts = {number: "aZ😀ｍ"[number % 4] + str(number) for number in numbers}
    df = create_local_dataframe(
        spark, [*texts.items(), (None, None)], "number bigint, text string"
    )
    expected = [
        ("number", str(level), index, 1) for index, level in enumerate(numbers, start=1)
    ]
    expected += [
        ("text", level, index, 1)
        for index, level in enumerate(sorted(texts.values()), start=1)
    ]
    assert_same_rows(count_category_levels(df, ["number", "text"]), expected)


def test_top_per_group_ranks_across_partitions(spark):
    df = spark.range(1000, numPartitions=20).selectExpr(
        "if(id = 5, 'rare', 'common') AS kind", "id"
    )
    top_df = top_per_group(df, "kind", [desc(col("id") % 100), col("id")], 3, "place")
    assert_same_rows(
        top_df,
        [("rare", 5, 1), ("common", 99, 1), ("common", 199, 2), ("common", 299, 3)],
    )
