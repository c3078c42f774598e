"""Ranks and exact quantiles within groups that may each be far too large for one task."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, count, floor, spark_partition_id, when

from churnloom.operators.skew import get_shuffle_partitions
from churnloom.storage.workspace import materialize


def with_cumulative_weights(
    df: DataFrame, group_key: str, order_by: Sequence[str], weight: Column
) -> DataFrame:
    """Add ``before``, the cumulative weight of the group's preceding rows, and ``total``, the group's total weight."""
    summed = with_running_sums(
        df.withColumn("_weight", weight), group_key, order_by, ["_weight"]
    )
    return summed.select(
        *df.columns,
        col("_weight_before").alias("before"),
        col("_weight_total").alias("total"),
    )


def with_running_sums(
    df: DataFrame,
    group_key: str,
    order_by: Sequence[Column | str],
    columns: Sequence[str],
) -> DataFrame:
    """Sum each column over the group's preceding rows as ``<name>_before`` and over all its rows as ``<name>_total``.

    ``order_by`` must be unique within a group, and ``group_key`` must not be null. Rows are range-partitioned and
    each partition is summed independently; only the partition totals are accumulated per group.
    """
    partitioned = materialize(
        df.repartitionByRange(group_key, *order_by).withColumn(
            "_range", spark_partition_id()
        )
    )
    group_window = Window.partitionBy(group_key)
    range_window = Window.partitionBy(group_key, "_range").orderBy(*order_by)

    def sum_preceding(name: str, window: WindowSpec) -> Column:
        return F.sum(name).over(window) - col(name)

    offsets = (
        partitioned.groupBy(group_key, "_range")
        .agg(*(F.sum(name).alias(name) for name in columns))
        .withColumns(
            {
                f"{name}_before": sum_preceding(name, group_window.orderBy("_range"))
                for name in columns
            }
        )
        .withColumns(
            {f"{name}_total": F.sum(name).over(group_window) for name in columns}
        )
        .drop(*columns)
    )
    running_sums = {
        f"{name}_before": col(f"{name}_before") + sum_preceding(name, range_window)
        for name in columns
    }
    return (
        partitioned.join(offsets, [group_key, "_range"])
        .withColumns(running_sums)
        .drop("_range")
    )


def quantile_summary(
    df: DataFrame,
    group_key: str,
    value_column: str,
    quantiles: Mapping[str, float],
    weight_column: str | None = None,
) -> DataFrame:
    """Return ``count``, ``min``, ``mean``, ``max`` and the named exact, linearly interpolated quantiles per group.

    ``weight_column`` holds frequency weights; without it each row counts once. Nulls are ignored.
    """
    value_counts = (
        df.filter(col(value_column).isNotNull())
        .groupBy(group_key, value_column)
        .agg((F.sum(weight_column) if weight_column else count("*")).alias("_times"))
        .filter(col("_times") > 0)
    )
    cumulative_counts = with_cumulative_weights(
        value_counts, group_key, [value_column], col("_times")
    )

    def get_value_at(position: Column) -> Column:
        return F.max(when(col("before") <= position, col(value_column)))

    def interpolate_quantile(probability: float) -> Column:
        position = probability * (col("total") - 1)
        lower = get_value_at(floor(position))
        upper = get_value_at(ceil(position))
        return lower + (position - floor(position)) * (upper - lower)

    return (
        cumulative_counts.groupBy(group_key, "total")
        .agg(
            F.min(value_column).alias("min"),
            (F.sum(col(value_column) * col("_times")) / col("total")).alias("mean"),
            F.max(value_column).alias("max"),
            *(
                interpolate_quantile(probability).alias(name)
                for name, probability in quantiles.items()
            ),
        )
        .withColumnRenamed("total", "count")
    )


def top_per_group(
    df: DataFrame, group_key: str, order_by: Sequence[Column], n: int, rank_column: str
) -> DataFrame:
    """Return the top ``n`` rows of each group, numbered from 1 in ``rank_column``.

    Groups are first ranked within salt buckets, so the final ranking only processes each bucket's top rows.
    """

    def select_top_n(candidates: DataFrame, *partition_columns: str) -> DataFrame:
        row_number = F.row_number().over(
            Window.partitionBy(*partition_columns).orderBy(*order_by)
        )
        return candidates.withColumn(rank_column, row_number).filter(
            col(rank_column) <= n
        )

    salted = df.withColumn(
        "_part", spark_partition_id() % get_shuffle_partitions(df.sparkSession)
    )
    return select_top_n(select_top_n(salted, group_key, "_part"), group_key).drop(
        "_part"
    )
