"""Jobs that incrementally merge deliveries into stored tables.

The first run in an output folder initializes the table from historical data. Every run then merges any unprocessed
data from the input folder, so the jobs are idempotent and safe to schedule and retry.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from churnloom.features.incremental import (
    MemberStore,
    PaymentSummaryStore,
    ScoringFeatureStore,
    UsageSummaryStore,
)
from churnloom.features.tables import read_history
from churnloom.functions.dates import AS_OF
from churnloom.schemas import LATE_LOGS, MEMBERS, PAYMENTS, SCORING_COHORT, USER_LOGS
from churnloom.sources.deliveries import MEMBER_FEED, PAYMENT_FEED
from churnloom.sources.tables import read_table
from churnloom.storage.workspace import get_job_folder


def members_upsert(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert delivered profiles into the member table, inserting new subscribers and replacing corrected ones."""
    store = MemberStore(spark, get_job_folder(spark, output_dir, "members_upsert"))
    if not store.exists():
        store.create(read_table(spark, input_dir, MEMBERS))
    store.merge(MEMBER_FEED.read(spark, input_dir))
    return store.read()


def payment_summary_merge(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Update the per-subscriber payment aggregates from delivered files, without rescanning historical payments."""
    store = PaymentSummaryStore(
        spark, get_job_folder(spark, output_dir, "payment_summary_merge")
    )
    if not store.exists():
        store.create(read_table(spark, input_dir, PAYMENTS))
    store.merge(PAYMENT_FEED.read(spark, input_dir))
    return store.read()


def log_summary_merge(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    received_before: date | None = None,
) -> DataFrame:
    """Deduplicate late-arriving usage records and merge them into the per-subscriber usage aggregates.

    Records received on or after ``received_before`` are deferred to a later run.
    """
    store = UsageSummaryStore(
        spark, get_job_folder(spark, output_dir, "log_summary_merge")
    )
    if not store.exists():
        store.create(read_table(spark, input_dir, USER_LOGS))
    late_logs = read_table(spark, input_dir, LATE_LOGS)
    if received_before:
        late_logs = late_logs.filter(
            late_logs.received_at.cast("date") < received_before
        )
    store.merge(late_logs)
    return store.read()


def score_features_refresh(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    as_of: date = AS_OF,
) -> DataFrame:
    """Update the narrow scoring table from new profiles, payments and usage, rewriting only the affected rows.

    The cohort and the as-of date are fixed when the table is created.
    """
    store = ScoringFeatureStore(
        spark, get_job_folder(spark, output_dir, "score_features_refresh")
    )
    if not store.exists():
        store.create(*read_history(spark, input_dir, SCORING_COHORT), as_of)
    late_logs = read_table(spark, input_dir, LATE_LOGS)
    store.merge(
        MEMBER_FEED.read(spark, input_dir),
        PAYMENT_FEED.read(spark, input_dir),
        late_logs,
    )
    return store.read()
