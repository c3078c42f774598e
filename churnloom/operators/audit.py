"""Data quality checks for the inputs to joins and date rules."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_if,
    inline,
    lit,
    struct,
    when,
)

from churnloom.functions.dates import is_valid_date
from churnloom.operators.joins import union_with_source


def compute_key_statistics(df: DataFrame, key: str, unique: bool) -> DataFrame:
    """Return a single row with exact counts of null keys, duplicate keys and duplicate rows, and a ``passes`` flag."""
    key_counts_df = (
        df.groupBy(*df.columns)
        .agg(F.count("*").alias("_copies"))
        .groupBy(key)
        .agg(F.sum("_copies").alias("all_rows"), F.count("*").alias("different_rows"))
    )
    rows_per_key = col("all_rows")
    has_key = col(key).isNotNull()
    counts = {
        "row_count": F.sum(rows_per_key),
        "null_keys": F.sum(when(~has_key, rows_per_key)),
        "distinct_keys": F.count(key),
        "repeated_keys": count_if(has_key & (rows_per_key > 1)),
        "max_rows_per_key": F.max(when(has_key, rows_per_key)),
        "duplicate_rows": F.sum(rows_per_key - col("different_rows")),
    }
    violation_count = col("null_keys") + (col("repeated_keys") if unique else 0)
    totals_df = key_counts_df.agg(
        *(coalesce(count, lit(0)).alias(name) for name, count in counts.items())
    )
    return totals_df.withColumn("passes", violation_count == 0)


def require_unique_keys(tables: Mapping[str, DataFrame], key: str) -> None:
    """Raise ``ValueError`` if any table has duplicate or null keys."""
    audits_df = union_with_source(
        {
            name: compute_key_statistics(df.select(key), key, unique=True)
            for name, df in tables.items()
        }
    )
    errors = [
        f"{audit.table_name} has {audit.null_keys} null and {audit.repeated_keys} repeated keys"
        for audit in audits_df.filter(~col("passes")).collect()
    ]
    if errors:
        raise ValueError("; ".join(errors))


def compute_join_coverage(
    cohorts: Mapping[str, DataFrame], sources: Mapping[str, DataFrame], join_key: str
) -> DataFrame:
    """Count matched and unmatched keys, and the source rows a join would keep and drop, per cohort and source.

    All pairs are computed from one aggregation over the join keys of all tables, so each table is read once.
    """
    tables = {**cohorts, **sources}
    key_counts_df = (
        union_with_source({name: df.select(join_key) for name, df in tables.items()})
        .groupBy(join_key)
        .agg(*(count_if(col("table_name") == name).alias(name) for name in tables))
    )

    def build_coverage_struct(cohort: str, source: str) -> Column:
        in_cohort = col(cohort) > 0
        source_count = col(source)
        return struct(
            lit(cohort).alias("cohort"),
            lit(source).alias("source_table"),
            count_if(in_cohort & (source_count > 0)).alias("matched_subscribers"),
            count_if(in_cohort & (source_count == 0)).alias("unmatched_subscribers"),
            coalesce(F.sum(when(in_cohort, source_count)), lit(0)).alias("rows_used"),
            coalesce(F.sum(when(~in_cohort, source_count)), lit(0)).alias(
                "rows_outside"
            ),
            count_if(~in_cohort & (source_count > 0)).alias("keys_outside"),
        )

    pairs = array(
        *(
            build_coverage_struct(cohort, source)
            for cohort in cohorts
            for source in sources
        )
    )
    return key_counts_df.agg(pairs.alias("pairs")).select(inline("pairs"))


def count_invalid_dates(df: DataFrame, key: str, date_cols: Sequence[str]) -> DataFrame:
    """Count invalid integer-encoded dates by column, key and value, ignoring nulls."""
    value = col("bad_value")
    return (
        df.unpivot(key, list(date_cols), "column_name", "bad_value")
        .filter(value.isNotNull() & ~is_valid_date(value))
        .groupBy("column_name", key, "bad_value")
        .agg(F.count("*").alias("row_count"))
    )
