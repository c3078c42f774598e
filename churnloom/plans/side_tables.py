"""Jobs that each write one feature group for the training cohort, as CSV shards."""

from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from churnloom.features.activity import PAYMENT_ACTIVITY, USAGE_ACTIVITY
from churnloom.features.payments import with_latest_payments, with_payment_features
from churnloom.features.profile import with_profile_features
from churnloom.functions.dates import AS_OF
from churnloom.operators.joins import left_join_all
from churnloom.schemas import KEY, LABEL, MEMBERS, PAYMENTS, TRAINING_COHORT, USER_LOGS
from churnloom.session import run_concurrently
from churnloom.sources.csv_files import make_csv_writer, write_csv_shards
from churnloom.sources.tables import read_tables
from churnloom.storage.workspace import get_job_folder, materialize


def member_features(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    as_of: date = AS_OF,
    single_file: bool = True,
) -> DataFrame:
    """Write each subscriber's cleaned age, gender and channel flags, and tenure; by default also as one CSV file."""
    cohort, members = read_tables(spark, input_dir, TRAINING_COHORT, MEMBERS)
    folder = get_job_folder(spark, output_dir, "member_features")
    write_single_file = make_csv_writer(spark, f"{folder}/members.csv", single_file)
    features = materialize(
        with_profile_features(left_join_all(cohort, KEY, members), as_of)
    )
    write_shards = partial(write_csv_shards, features, f"{folder}/members")
    run_concurrently(
        spark,
        (
            [write_shards, partial(write_single_file, features)]
            if single_file
            else [write_shards]
        ),
    )
    return features


def latest_transaction_features(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    as_of: date = AS_OF,
) -> DataFrame:
    """Write each subscriber's latest payments, ties included, with recency, expiry and plan flags."""
    latest_payments = with_latest_payments(
        *read_tables(spark, input_dir, TRAINING_COHORT, PAYMENTS)
    )
    return _export(
        with_payment_features(latest_payments, as_of),
        output_dir,
        "latest_transaction_features",
    )


def last_transaction_date(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    as_of: date = AS_OF,
) -> DataFrame:
    """Write each subscriber's last payment date and recency in days."""
    features = _build_payment_summary(spark, input_dir).select(
        KEY, LABEL, *PAYMENT_ACTIVITY.last_date_columns(as_of)
    )
    return _export(features, output_dir, "last_transaction_date")


def transaction_count(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    cap: int = PAYMENT_ACTIVITY.cap,
) -> DataFrame:
    """Write each subscriber's raw and capped count of dated payments, and a flag for having any."""
    features = _build_payment_summary(spark, input_dir).select(
        KEY, LABEL, *PAYMENT_ACTIVITY.count_columns(cap)
    )
    return _export(features, output_dir, "transaction_count")


def transaction_totals(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    empty_sum: int | None = None,
) -> DataFrame:
    """Write each subscriber's total amount paid and number of cancellations."""
    features = _build_payment_summary(spark, input_dir).select(
        KEY, LABEL, *PAYMENT_ACTIVITY.total_columns(empty_sum)
    )
    return _export(features, output_dir, "transaction_totals")


def last_log_date(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    as_of: date = AS_OF,
) -> DataFrame:
    """Write each subscriber's last usage date and recency in days."""
    return _export(
        _build_usage_summary(spark, input_dir).select(
            KEY, *USAGE_ACTIVITY.last_date_columns(as_of)
        ),
        output_dir,
        "last_log_date",
    )


def log_count(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    cap: int = USAGE_ACTIVITY.cap,
) -> DataFrame:
    """Write each subscriber's raw and capped count of dated usage rows."""
    return _export(
        _build_usage_summary(spark, input_dir).select(
            KEY, *USAGE_ACTIVITY.count_columns(cap)
        ),
        output_dir,
        "log_count",
    )


def log_totals(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    empty_sum: int | None = None,
) -> DataFrame:
    """Write each subscriber's total plays and usage time in seconds."""
    return _export(
        _build_usage_summary(spark, input_dir).select(
            KEY, *USAGE_ACTIVITY.total_columns(empty_sum)
        ),
        output_dir,
        "log_totals",
    )


def _build_payment_summary(spark: SparkSession, input_dir: str) -> DataFrame:
    cohort, payments = read_tables(spark, input_dir, TRAINING_COHORT, PAYMENTS)
    return left_join_all(cohort, KEY, PAYMENT_ACTIVITY.summarize(payments))


def _build_usage_summary(spark: SparkSession, input_dir: str) -> DataFrame:
    cohort, logs = read_tables(spark, input_dir, TRAINING_COHORT, USER_LOGS)
    return left_join_all(cohort, KEY, USAGE_ACTIVITY.summarize(logs))


def _export(rows: DataFrame, output_dir: str | None, job_name: str) -> DataFrame:
    """Write shards from a materialized copy and return it, so downstream actions don't rescan the fact tables."""
    materialized = materialize(rows)
    write_csv_shards(
        materialized, get_job_folder(rows.sparkSession, output_dir, job_name)
    )
    return materialized
