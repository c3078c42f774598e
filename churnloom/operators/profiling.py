"""Column profiling. Statistics for all columns are computed in the same pass."""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    bool_or,
    coalesce,
    col,
    count_if,
    inline,
    kll_merge_agg_double,
    kll_sketch_agg_double,
    kll_sketch_get_quantile_double,
    lit,
    spark_partition_id,
    struct,
    theta_sketch_estimate,
    theta_union_agg,
    try_divide,
    when,
)
from pyspark.sql.types import NumericType

from churnloom.functions.statistics import SKETCH_BITS, distinct_sketch, sample_stddev
from churnloom.operators.ranking import with_cumulative_weights

Measures = Callable[[Column], Mapping[str, Column]]

# KLL sketch size. Approximate quantiles have a rank error below 0.02% with 99% confidence.
QUANTILE_SKETCH_SIZE = 16_384

# Per-task sketches are first merged into this many groups, so that no single task has to read them all.
SKETCH_GROUPS = 256


def get_numeric_columns(rows: DataFrame, excluding: Sequence[str] = ()) -> list[str]:
    return [
        f.name
        for f in rows.schema
        if isinstance(f.dataType, NumericType) and f.name not in excluding
    ]


def aggregate_per_column(
    rows: DataFrame, columns: Sequence[str], measures: Measures
) -> DataFrame:
    """Return one row per ``column_name``, with the named aggregates that ``measures`` defines for the column."""
    return aggregate_per_name(rows, {name: measures(col(name)) for name in columns})


def aggregate_per_name(
    rows: DataFrame,
    measures: Mapping[str, Mapping[str, Column]],
    label: str = "column_name",
) -> DataFrame:
    """Return one row per entry of ``measures`` from a single aggregation, even if the input is empty."""
    records = [
        _to_struct({label: lit(name), **aggregates})
        for name, aggregates in measures.items()
    ]
    return rows.agg(array(*records).alias("records")).select(inline("records"))


def collect_per_column(
    rows: DataFrame, columns: Sequence[str], measures: Measures
) -> dict[str, Row]:
    """Like ``aggregate_per_column``, but collect the results to the driver and preserve each column's type."""
    if not columns:
        return {}
    return (
        rows.agg(*(_to_struct(measures(col(name))).alias(name) for name in columns))
        .first()
        .asDict()
    )


def shape(rows: DataFrame, key: str) -> DataFrame:
    """Return the row, distinct key and column counts, and the column names."""
    return (
        rows.groupBy(key)
        .count()
        .agg(
            coalesce(F.sum("count"), lit(0)).alias("row_count"),
            F.count(key).alias("key_count"),
            lit(len(rows.columns)).alias("column_count"),
            lit(",".join(rows.columns)).alias("column_names"),
        )
    )


def null_counts(column: Column) -> dict[str, Column]:
    return {"null_count": count_if(column.isNull()), "row_count": F.count("*")}


def moments(column: Column) -> dict[str, Column]:
    return {
        "value_count": F.count(column),
        "mean": avg(column),
        "stddev": sample_stddev(column),
    }


def estimate_distinct_counts(rows: DataFrame) -> DataFrame:
    """Return exact row and null counts and an approximate distinct count for every column."""

    def build_partials(column: Column) -> dict[str, Column]:
        return {**null_counts(column), "sketch": distinct_sketch(column)}

    def merge_partials(partial: Column) -> dict[str, Column]:
        return {
            "null_count": coalesce(F.sum(partial.null_count), lit(0)),
            "row_count": coalesce(F.sum(partial.row_count), lit(0)),
            "approx_distinct": theta_sketch_estimate(
                theta_union_agg(partial.sketch, SKETCH_BITS)
            ),
        }

    return _aggregate_in_two_stages(rows, rows.columns, build_partials, merge_partials)


def approximate_quartiles(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return each column's exact count, min, max and mean, and approximate quartiles taken from its values.

    The sketch is randomized, so the quartiles of a large table may differ slightly between runs.
    """

    def build_partials(column: Column) -> dict[str, Column]:
        value = column.cast("double")
        sketch = kll_sketch_agg_double(value, QUANTILE_SKETCH_SIZE)
        return {
            "n": F.count(value),
            "low": F.min(value),
            "high": F.max(value),
            "total": F.sum(value),
            "sketch": sketch,
        }

    def merge_partials(partial: Column) -> dict[str, Column]:
        count = coalesce(F.sum(partial.n), lit(0))
        sketch = kll_merge_agg_double(partial.sketch, QUANTILE_SKETCH_SIZE)
        quartiles = when(
            count > 0, kll_sketch_get_quantile_double(sketch, lit([0.25, 0.5, 0.75]))
        )
        return {
            "value_count": count,
            "min_value": F.min(partial.low),
            "q1": quartiles[0],
            "median": quartiles[1],
            "mean": try_divide(F.sum(partial.total), count),
            "q3": quartiles[2],
            "max_value": F.max(partial.high),
        }

    return _aggregate_in_two_stages(rows, columns, build_partials, merge_partials)


def count_category_levels(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Count the rows per distinct non-null value of string or integer columns, and number the levels from 1.

    Integers sort numerically and strings by code point. Free text can have as many levels as rows, so the levels
    are numbered without moving them to a single partition.
    """
    numeric_columns = get_numeric_columns(rows)
    level_structs = [
        _to_struct(
            {
                "column_name": lit(name),
                "number": (col(name) if name in numeric_columns else lit(None)).cast(
                    "bigint"
                ),
                "level": col(name).cast("string"),
            }
        )
        for name in columns
    ]
    level_counts = (
        rows.select(inline(array(*level_structs)))
        .filter(col("level").isNotNull())
        .groupBy("column_name", "number", "level")
        .agg(F.count("*").alias("row_count"))
    )
    ranked = with_cumulative_weights(
        level_counts, "column_name", ["number", "level"], lit(1)
    )
    return ranked.select(
        "column_name", "level", (col("before") + 1).alias("level_no"), "row_count"
    )


def compute_drift(
    train: DataFrame, score: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Return each column's training and scoring statistics, and its mean shift in training standard deviations."""

    def summarize(rows: DataFrame, prefix: str) -> DataFrame:
        return aggregate_per_column(
            rows,
            columns,
            lambda column: {
                f"{prefix}_mean": avg(column),
                f"{prefix}_stddev": sample_stddev(column),
                f"{prefix}_null_share": avg(column.isNull().cast("int")),
            },
        )

    mean_shift = try_divide(col("score_mean") - col("train_mean"), col("train_stddev"))
    return (
        summarize(train, "train")
        .join(summarize(score, "score"), "column_name")
        .withColumn("mean_shift", mean_shift)
    )


@dataclass(frozen=True)
class ColumnProfile:
    """Statistics that determine whether and how to scale a numeric column."""

    name: str
    row_count: int
    value_count: int
    mean: float | None
    stddev: float | None
    highest: float | None
    over_two_values: bool

    @property
    def is_continuous(self) -> bool:
        """Whether the column needs scaling. Binary flags and ratios of at most 1 are already on a usable scale."""
        return self.over_two_values and self.highest > 1


def profile_columns(rows: DataFrame, columns: Sequence[str]) -> list[ColumnProfile]:
    """Profile numeric columns in at most two passes, neither of which shuffles raw values.

    Counting null as a value, a column has more than two distinct values if and only if its min and max differ and
    it has either a null or a value strictly between them. This avoids a distinct count.
    """

    def build_aggregates(column: Column) -> dict[str, Column]:
        extremes = {
            "low": F.min(column),
            "high": F.max(column),
            "highest": F.max(column).cast("double"),
        }
        return {**moments(column), **extremes, "row_count": F.count("*")}

    column_stats = collect_per_column(rows, columns, build_aggregates)
    non_constant_stats = {
        name: stats for name, stats in column_stats.items() if stats.low != stats.high
    }
    has_third_value = {
        name: stats.value_count < stats.row_count
        for name, stats in non_constant_stats.items()
    }
    interior_value_checks = [
        bool_or((col(name) > stats.low) & (col(name) < stats.high)).alias(name)
        for name, stats in non_constant_stats.items()
        if not has_third_value[name]
    ]
    if interior_value_checks:
        has_third_value.update(rows.agg(*interior_value_checks).first().asDict())
    return [
        ColumnProfile(
            name,
            s.row_count,
            s.value_count,
            s.mean,
            s.stddev,
            s.highest,
            has_third_value.get(name, False),
        )
        for name, s in column_stats.items()
    ]


def _aggregate_in_two_stages(
    rows: DataFrame,
    columns: Sequence[str],
    build_partials: Measures,
    merge_partials: Measures,
) -> DataFrame:
    """Like ``aggregate_per_column``, but in two stages for aggregates with large intermediate state.

    ``build_partials`` aggregates each group of partitions, and ``merge_partials`` receives its output as a struct.
    """
    groups = rows.groupBy((spark_partition_id() % SKETCH_GROUPS).alias("_task_group"))
    partials = groups.agg(
        *(_to_struct(build_partials(col(name))).alias(name) for name in columns)
    )
    return aggregate_per_column(partials, columns, merge_partials)


def _to_struct(fields: Mapping[str, Column]) -> Column:
    return struct(*(value.alias(name) for name, value in fields.items()))
