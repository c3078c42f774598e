import math

import numpy as np
import pytest

from churnloom.operators import audit, profiling
from churnloom.plans import audits
from churnloom.schemas import MEMBERS, PAYMENTS, USER_LOGS
from churnloom.storage.workspace import create_local_dataframe
from tests.helpers import assert_same_rows, read_rows


def read_non_missing_values(folder):
    """Return the non-null, non-NaN values and the total row count for each raw column."""
    return {
        (table.name, name): (
            [value for value in column if value is not None and value == value],
            len(column),
        )
        for table in (MEMBERS, PAYMENTS, USER_LOGS)
        for name, column in zip(table.columns, zip(*read_rows(folder, table)))
    }


@pytest.mark.parametrize("tables", ["medium", "awkward"])
def test_approximate_statistics_are_within_tolerance_of_exact_values(
    spark, request, tables
):
    folder = request.getfixturevalue(tables)
    columns = read_non_missing_values(folder)

    estimates = audits.approx_distinct_counts(spark, folder).collect()
    assert {(row.table_name, row.column_name) for row in estimates} == set(columns)
    for row in estimates:
        values, row_count = columns[row.table_name, row.column_name]
        assert (row.row_count, row.null_count) == (row_count, row_count - len(values))
        assert row.approx_distinct == pytest.approx(len(set(values)), rel=0.03)

    summaries = audits.approx_column_quartiles(spark, folder).collect()
    assert len(summaries) == 8
    for row in summaries:
        table = USER_LOGS if row.column_name in USER_LOGS.columns else PAYMENTS
        values = np.sort(columns[table.name, row.column_name][0])
        assert (row.value_count, row.min_value, row.max_value) == (
            len(values),
            values[0],
            values[-1],
        )
        assert row.mean == pytest.approx(values.mean())
        for quantile, estimate in ((0.25, row.q1), (0.5, row.median), (0.75, row.q3)):
            ranks = np.flatnonzero(values == estimate) + 1
            assert (
                np.abs(ranks - quantile * len(values)).min() <= 0.001 * len(values) + 1
            )


def test_is_continuous_requires_over_two_distinct_values_and_max_above_one(spark):
    columns = {
        "three": ([1, 2, 3], True),
        "two_and_null": ([5, 9, None], True),
        "huge": ([2**60, 2**60 + 1, 2**60 + 2], True),
        "two": ([5, 9, 9], False),
        "one_and_null": ([7, None, 7], False),
        "flag": ([0, 1, None], False),
        "low": ([-3, -2, 1], False),
        "empty": ([None] * 3, False),
    }
    ddl = ", ".join(f"{name} bigint" for name in columns)
    df = create_local_dataframe(
        spark, zip(*(values for values, _ in columns.values())), ddl
    )
    actual = {
        profile.name: profile.is_continuous
        for profile in profiling.profile_columns(df, df.columns)
    }
    assert actual == {name: expected for name, (_, expected) in columns.items()}


def test_constant_column_has_exactly_zero_stddev(spark):
    df = spark.range(1001, numPartitions=7).selectExpr(
        "0.1d AS constant", "if(id = 0, 2d, NULL) AS single"
    )
    stats_df = profiling.aggregate_per_column(df, df.columns, profiling.moments).select(
        "column_name", "stddev"
    )
    assert_same_rows(stats_df, [("constant", 0.0), ("single", None)], tolerance=0)


def test_profiling_handles_empty_table(spark):
    empty_df = spark.range(0)
    assert_same_rows(
        profiling.approximate_quartiles(empty_df, ["id"]), [("id", 0, *[None] * 6)]
    )
    assert_same_rows(profiling.estimate_distinct_counts(empty_df), [("id", 0, 0, 0)])
    assert_same_rows(profiling.shape(empty_df, "id"), [(0, 0, 1, "id")])
    assert_same_rows(profiling.count_category_levels(empty_df, ["id"]), [])
    assert_same_rows(
        audit.compute_key_statistics(empty_df, "id", unique=True),
        [(0, 0, 0, 0, 0, 0, True)],
    )


def test_sketches_merge_within_error_bounds_with_more_partitions_than_groups(
    spark, monkeypatch
):
    monkeypatch.setattr(profiling, "SKETCH_GROUPS", 4)
    df = spark.range(1_000_000, numPartitions=10).selectExpr(
        "id", "if(id < 5, id, NULL) AS rare"
    )
    id_stats, rare_stats = (
        profiling.approximate_quartiles(df, df.columns).orderBy("column_name").collect()
    )
    assert (
        id_stats.value_count,
        id_stats.min_value,
        id_stats.mean,
        id_stats.max_value,
    ) == (1_000_000, 0, 499_999.5, 999_999)
    assert (id_stats.q1, id_stats.median, id_stats.q3) == pytest.approx(
        (250_000, 500_000, 750_000), abs=1_000
    )
    assert rare_stats == ("rare", 5, 0, 1, 2, 2, 3, 4)

    estimates, union_estimates = (
        sorted(profiling.estimate_distinct_counts(input_df).collect())
        for input_df in (df, df.union(df))
    )
    assert estimates == [
        ("id", 0, 1_000_000, pytest.approx(1_000_000, rel=0.03)),
        ("rare", 999_995, 1_000_000, 5),
    ]
    assert [row.approx_distinct for row in union_estimates] == [
        row.approx_distinct for row in estimates
    ]


def test_null_and_duplicate_keys_are_counted_and_rejected(spark):
    records = [
        ("a", math.nan),
        ("a", math.nan),
        ("a", None),
        ("A", None),
        (None, 1.0),
        (None, 1.0),
    ]
    df = create_local_dataframe(spark, records, "key string, value double")
    assert_same_rows(
        audit.compute_key_statistics(df, "key", unique=False),
        [(6, 2, 2, 1, 3, 2, False)],
    )
    for unique in (False, True):
        assert (
            audit.compute_key_statistics(df.dropna(subset="key"), "key", unique)
            .first()
            .passes
            != unique
        )
    with pytest.raises(ValueError, match="things has 2 null and 1 repeated keys"):
        audit.require_unique_keys({"things": df}, "key")
