"""Data quality reports on the raw inputs: join key integrity, rows dropped by joins, and issues the features mask."""

from pyspark.sql import DataFrame, SparkSession

from churnloom.features.payments import summarize_tied_payments
from churnloom.operators import audit
from churnloom.operators.joins import union_with_source
from churnloom.operators.profiling import (
    approximate_quartiles,
    estimate_distinct_counts,
)
from churnloom.schemas import (
    KEY,
    MEMBERS,
    PAYMENTS,
    SCORING_COHORT,
    TRAINING_COHORT,
    USAGE_MEASURES,
    USER_LOGS,
    Table,
)
from churnloom.sources.tables import read_tables

COHORTS = (TRAINING_COHORT, SCORING_COHORT)
SOURCES = (MEMBERS, PAYMENTS, USER_LOGS)

PACKED_DATE_COLUMNS = {
    MEMBERS.name: ("registration_init_time",),
    PAYMENTS.name: ("transaction_date", "membership_expire_date"),
    USER_LOGS.name: ("log_date",),
}
PAYMENT_MEASURES = ("payment_plan_days", "plan_list_price", "actual_amount_paid")


def key_audit(spark: SparkSession, input_dir: str) -> DataFrame:
    """Report each input table's null and duplicate keys, duplicate rows, maximum rows per key, and pass/fail status."""
    tables = (*COHORTS, *SOURCES)
    dfs = read_tables(spark, input_dir, *tables, keep_nan=True)
    return union_with_source(
        {
            table.name: audit.compute_key_statistics(df, KEY, table.unique_key)
            for table, df in zip(tables, dfs)
        }
    )


def cohort_coverage(spark: SparkSession, input_dir: str) -> DataFrame:
    """Report, per cohort and source, how many subscribers the source covers and how many of its rows the joins drop."""
    dfs = _read_tables_by_name(spark, input_dir, *COHORTS, *SOURCES)
    cohorts, sources = (
        {table.name: dfs[table.name] for table in tables}
        for tables in (COHORTS, SOURCES)
    )
    return audit.compute_join_coverage(cohorts, sources, KEY)


def invalid_dates(spark: SparkSession, input_dir: str) -> DataFrame:
    """Count packed dates that are not valid calendar dates, which the features replace with the as-of date."""
    dfs = _read_tables_by_name(spark, input_dir, *SOURCES)
    return union_with_source(
        {
            name: audit.count_invalid_dates(df, KEY, PACKED_DATE_COLUMNS[name])
            for name, df in dfs.items()
        }
    )


def tied_payment_audit(spark: SparkSession, input_dir: str) -> DataFrame:
    """Report subscribers whose tied latest payments fan out their training rows, and how much those payments differ."""
    return summarize_tied_payments(
        *read_tables(spark, input_dir, TRAINING_COHORT, PAYMENTS)
    )


def approx_column_quartiles(spark: SparkSession, input_dir: str) -> DataFrame:
    """Report the min, max, mean and approximate quartiles of the raw usage and payment measures."""
    logs, payments = read_tables(spark, input_dir, USER_LOGS, PAYMENTS)
    return approximate_quartiles(logs, list(USAGE_MEASURES)).union(
        approximate_quartiles(payments, PAYMENT_MEASURES)
    )


def approx_distinct_counts(spark: SparkSession, input_dir: str) -> DataFrame:
    """Report each raw column's null count and approximate distinct count, to distinguish flags, codes and measures."""
    estimates = {
        name: estimate_distinct_counts(df)
        for name, df in _read_tables_by_name(spark, input_dir, *SOURCES).items()
    }
    return union_with_source(estimates).select(
        "table_name", "column_name", "row_count", "null_count", "approx_distinct"
    )


def _read_tables_by_name(
    spark: SparkSession, input_dir: str, *tables: Table
) -> dict[str, DataFrame]:
    return {
        table.name: df
        for table, df in zip(tables, read_tables(spark, input_dir, *tables))
    }
