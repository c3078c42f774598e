"""Streaming jobs for usage records. None uses a watermark, because late records must never be dropped."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if

from churnloom.features.activity import USAGE_ACTIVITY
from churnloom.features.late_records import LATE_RECORDS, new_records
from churnloom.functions.dates import is_valid_date
from churnloom.functions.statistics import estimate_distinct_count
from churnloom.schemas import KEY, LATE_LOGS, SCORING_COHORT, USER_LOGS
from churnloom.sources.hashed_table import HashedTable
from churnloom.sources.keyed_table import KeyedTable
from churnloom.sources.tables import read_table
from churnloom.storage.files import ManagedFolder
from churnloom.storage.workspace import get_job_folder, get_checkpoint_folder
from churnloom.streaming.runner import (
    AVAILABLE_NOW,
    Pace,
    read_batches,
    read_stream,
    run_streams,
    store_batch,
    make_upsert_writer,
)

# The date key has low cardinality regardless of log volume, and each state partition adds overhead to every batch.
DAILY_STATE_PARTITIONS = 8

# All of a day's partial sketches are merged into one state row, so cap the tasks that produce them per batch.
MAX_SKETCH_TASKS = 8_192


def stream_log_summary(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Upsert the scoring cohort's usage aggregates into ``table`` as log rows arrive.

    Rows are aggregated before the cohort join, so a hot key never skews it. The cohort is hash-partitioned by key
    once per run, so each micro-batch reads only the partitions that can contain its subscribers.
    """
    summary_df = USAGE_ACTIVITY.summarize(
        read_stream(spark, input_dir, USER_LOGS, pace)
    ).select(*USAGE_ACTIVITY.summary_columns())
    folder = get_job_folder(spark, output_dir, "stream_log_summary")
    table = KeyedTable.for_rows(summary_df, f"{folder}/table")
    with ManagedFolder(spark, get_checkpoint_folder(spark), "cohort") as scratch_path:
        cohort_table = HashedTable.write(
            read_table(spark, input_dir, SCORING_COHORT).select(KEY), scratch_path, KEY
        )
        cohort_df = cohort_table.open(spark)

        def filter_to_cohort(batch_df: DataFrame) -> DataFrame:
            return batch_df.join(
                cohort_table.candidates(cohort_df, batch_df), KEY, "left_semi"
            )

        run_streams(
            spark,
            folder,
            pace,
            {"table": make_upsert_writer(table, summary_df, filter_to_cohort)},
        )
    return table.read()


def stream_daily_usage(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Upsert daily row counts, total seconds and approximate active subscriber counts into ``table``.

    Rows without a valid date are written to ``quarantine``.
    """
    logs_df = read_stream(spark, input_dir, USER_LOGS, pace)
    has_valid_date = is_valid_date(col("log_date"))
    daily_usage_df = (
        logs_df.filter(has_valid_date)
        .coalesce(MAX_SKETCH_TASKS)
        .groupBy("log_date")
        .agg(
            count("*").alias("row_count"),
            F.sum("total_secs").alias("total_secs"),
            count_if(col("total_secs").isNull()).alias("missing_secs"),
            estimate_distinct_count(col(KEY)).alias("active_subscribers"),
        )
    )
    folder = get_job_folder(spark, output_dir, "stream_daily_usage")
    table = KeyedTable.for_rows(daily_usage_df, f"{folder}/table")
    quarantine_writer = (
        logs_df.filter(~has_valid_date)
        .writeStream.format("parquet")
        .option("path", f"{folder}/quarantine")
    )
    run_streams(
        spark,
        folder,
        pace,
        {
            "table": make_upsert_writer(table, daily_usage_df),
            "quarantine": quarantine_writer,
        },
        DAILY_STATE_PARTITIONS,
    )
    return table.read()


def stream_late_logs(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Deduplicate late usage records and append them to ``table`` with their arrival delay.

    Duplicates can arrive arbitrarily late, so deduplicate against the table itself to avoid unbounded stream state.
    """
    folder = get_job_folder(spark, output_dir, "stream_late_logs")

    def append_new_records(batch_df: DataFrame, batch_id: int) -> None:
        existing_df = read_batches(
            spark, f"{folder}/table", LATE_RECORDS.ddl, before=batch_id
        )
        store_batch(new_records(batch_df, existing_df), f"{folder}/table", batch_id)

    stream_df = read_stream(spark, input_dir, LATE_LOGS, pace)
    run_streams(
        spark,
        folder,
        pace,
        {"table": stream_df.writeStream.foreachBatch(append_new_records)},
    )
    return read_batches(spark, f"{folder}/table", LATE_RECORDS.ddl)
