"""Joined, filtered and aggregated views of the raw tables, for analyses that the feature tables don't cover."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from churnloom.features.activity import PAYMENT_ACTIVITY
from churnloom.features.cases import FOREST_PREDICTORS
from churnloom.features.payments import select_current_payments, with_latest_payments
from churnloom.features.tables import TRAIN_ENCODED, read_history
from churnloom.functions.dates import AS_OF
from churnloom.operators.joins import left_join_all, left_join_facts
from churnloom.schemas import (
    KEY,
    LABEL,
    MEMBERS,
    PAYMENTS,
    SCORING_COHORT,
    TRAINING_COHORT,
    USER_LOGS,
)
from churnloom.sources.tables import read_table, read_tables

# In a payment summary, these columns hold aggregates but have the same names as the raw payment columns.
AGGREGATE_NAMES = {
    "transaction_date": "last_transaction_date",
    "actual_amount_paid": "total_paid",
    "is_cancel": "cancellations",
}


def join_members(spark: SparkSession, input_dir: str) -> DataFrame:
    """Left join the scoring cohort to the raw profiles, with nulls for subscribers who have no profile."""
    cohort, members = read_tables(spark, input_dir, SCORING_COHORT, MEMBERS)
    return left_join_all(cohort.select(KEY), KEY, members)


def join_facts(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the training cohort's usage rows with labels, plus a null-padded row for each inactive subscriber."""
    cohort, logs = read_tables(spark, input_dir, TRAINING_COHORT, USER_LOGS)
    joined_df = left_join_facts(cohort, logs.withColumn("has_log", lit(True)), KEY)
    return joined_df.fillna(False, "has_log").select(
        KEY, LABEL, "has_log", *USER_LOGS.columns[1:]
    )


def latest_rows(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the scoring cohort's latest payments, including the ties that the scoring tables deduplicate."""
    cohort, payments = read_tables(spark, input_dir, SCORING_COHORT, PAYMENTS)
    return with_latest_payments(cohort.select(KEY), payments)


def dedup_by_key(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return one current payment per subscriber, breaking ties deterministically."""
    return select_current_payments(read_table(spark, input_dir, PAYMENTS))


def join_features(
    spark: SparkSession, input_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Return the training cohort with every raw and derived column available to feature tables."""
    history, cohort = read_history(spark, input_dir, TRAINING_COHORT)
    return history.training_rows(cohort, as_of)


def select_columns(
    spark: SparkSession,
    input_dir: str,
    as_of: date = AS_OF,
    columns: Sequence[str] = FOREST_PREDICTORS,
) -> DataFrame:
    """Build a training table with the given features. Unused input columns are pruned from the scan."""
    return join_features(spark, input_dir, as_of).select(KEY, LABEL, *columns)


def drop_columns(
    spark: SparkSession,
    input_dir: str,
    as_of: date = AS_OF,
    columns: Sequence[str] = (KEY,),
) -> DataFrame:
    """Drop columns that shouldn't be passed downstream (by default, the key) from the encoded training table."""
    return TRAIN_ENCODED.from_folder(spark, input_dir, as_of).drop(*columns)


def rename_columns(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return per-subscriber payment aggregates, renamed to avoid collisions when joined to payment rows."""
    return PAYMENT_ACTIVITY.summarize(
        read_table(spark, input_dir, PAYMENTS)
    ).withColumnsRenamed(AGGREGATE_NAMES)
