"""Test stream recovery by splitting the input into three files and restarting just after the second batch is written."""

import time
from concurrent.futures import ThreadPoolExecutor
from datetime import date

import pytest
from pyspark.errors import StreamingQueryException

from churnloom.plans.scoring import lasso_refit_score
from churnloom.schemas import (
    LATE_LOGS,
    MEMBERS,
    PAYMENT_CSV,
    PAYMENTS,
    SCORING_COHORT,
    TRAINING_COHORT,
    USER_LOGS,
)
from churnloom.storage import files
from churnloom.streaming.payments import stream_csv_ingest, stream_latest_payment
from churnloom.streaming.runner import Pace
from churnloom.streaming.scoring import stream_score_cohort
from churnloom.streaming.usage import (
    stream_daily_usage,
    stream_late_logs,
    stream_log_summary,
)
from tests.helpers import (
    as_tuples,
    assert_same_rows,
    run_sql_spec,
    read_rows,
    settings,
    inject_failure_at,
    write_rows,
)
from tests.inputs import PAYMENT_FILES, write_files

ONE_FILE_PER_BATCH = Pace(files_per_batch=1)


@pytest.fixture(autouse=True)
def few_state_partitions(spark):
    with settings(spark, {"spark.sql.shuffle.partitions": 2}):
        yield


def run_with_restart(spark, job, table, batches, folder):
    """Run the job, simulate a crash by deleting the second batch's commit file (its final write), and restart."""
    job_args = spark, str(folder / "input"), str(folder)
    for batch_id, batch_rows in enumerate(batches[:2]):
        write_rows(folder / "input", table, batch_rows, str(batch_id))
    job(*job_args, pace=ONE_FILE_PER_BATCH)
    commit_files = list((folder / job.__name__ / "progress").glob("*/commits/*1*"))
    assert commit_files
    for commit_file in commit_files:
        commit_file.unlink()
    write_rows(folder / "input", table, batches[2], "2")
    return job(*job_args, pace=ONE_FILE_PER_BATCH)


def split_into_thirds(rows):
    return [rows[start::3] for start in range(3)]


def test_every_usage_row_is_aggregated_by_day_or_quarantined(spark, awkward, tmp_path):
    logs = read_rows(awkward, USER_LOGS)
    daily_usage_df = run_with_restart(
        spark, stream_daily_usage, USER_LOGS, split_into_thirds(logs), tmp_path
    )
    assert_same_rows(daily_usage_df, run_sql_spec(awkward, "exact_daily_usage"))
    quarantined_count = spark.read.parquet(
        str(tmp_path / "stream_daily_usage" / "quarantine")
    ).count()
    assert quarantined_count + sum(
        row.row_count for row in daily_usage_df.collect()
    ) == len(logs)


def test_every_csv_line_is_loaded_or_quarantined_exactly_once(spark, awkward, tmp_path):
    lines = read_rows(awkward, PAYMENT_CSV)
    file_batches = [
        [line for line in lines if int(line[0][1]) % 3 == batch_id]
        for batch_id in range(3)
    ]
    ingest_log_df = run_with_restart(
        spark, stream_csv_ingest, PAYMENT_CSV, file_batches, tmp_path
    )
    assert_same_rows(ingest_log_df, run_sql_spec(awkward, "stream_csv_ingest"))
    job_dir = tmp_path / "stream_csv_ingest"
    loaded_df, quarantine_df = (
        spark.read.parquet(str(job_dir / name)) for name in ("table", "quarantine")
    )
    assert_same_rows(loaded_df.drop("batch"), run_sql_spec(awkward, "csv_scan"))
    expected_rejects = [
        line
        for line in as_tuples(run_sql_spec(awkward, "csv_rejects"))
        if line[0] == "payment_csv"
    ]
    assert_same_rows(quarantine_df.drop("batch"), expected_rejects)


def test_csv_files_load_incrementally_without_leaking_scratch_files(
    spark, awkward, tmp_path
):
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    file_names = list(PAYMENT_FILES)
    scratch_before = files.glob_sizes(spark, checkpoint_dir, "scratch-*")
    for new_files in ([], file_names[:1], file_names[1:]):
        write_files(
            tmp_path / "input" / "payment_csv",
            {name: PAYMENT_FILES[name] for name in new_files},
        )
        ingest_log_df = stream_csv_ingest(spark, str(tmp_path / "input"), str(tmp_path))
    assert_same_rows(
        ingest_log_df,
        [
            row
            for row in as_tuples(run_sql_spec(awkward, "stream_csv_ingest"))
            if row[0] in file_names
        ],
    )
    assert files.glob_sizes(spark, checkpoint_dir, "scratch-*") == scratch_before


def test_streaming_scores_match_batch_scores(spark, awkward, tmp_path):
    for table in (TRAINING_COHORT, MEMBERS, PAYMENTS, USER_LOGS):
        write_rows(tmp_path / "input", table, read_rows(awkward, table))
    batches = split_into_thirds(read_rows(awkward, SCORING_COHORT))
    scores_df = run_with_restart(
        spark, stream_score_cohort, SCORING_COHORT, batches, tmp_path
    )
    assert_same_rows(scores_df, lasso_refit_score(spark, awkward))
    for overrides in ({"penalty": 0.05}, {"as_of": date(2017, 4, 30)}):
        with pytest.raises(ValueError, match="was prepared with"):
            stream_score_cohort(
                spark, str(tmp_path / "input"), str(tmp_path), **overrides
            )


def test_stream_reads_date_partitioned_table(spark, awkward, tmp_path):
    logs_df = spark.read.parquet(f"{awkward}/user_logs.parquet").withColumnRenamed(
        "log_date", "date"
    )
    logs_df.coalesce(1).write.parquet(str(tmp_path / "user_logs"), partitionBy="date")
    assert_same_rows(
        stream_daily_usage(spark, str(tmp_path)),
        run_sql_spec(awkward, "exact_daily_usage"),
    )


def test_batch_is_reprocessed_after_write_failure(spark, awkward, tmp_path):
    with inject_failure_at(files, "write_text"), pytest.raises(StreamingQueryException):
        stream_daily_usage(spark, awkward, str(tmp_path), pace=Pace(every="1 second"))
    assert not spark.streams.active
    assert_same_rows(
        stream_daily_usage(spark, awkward, str(tmp_path)),
        run_sql_spec(awkward, "exact_daily_usage"),
    )


def test_running_stream_picks_up_new_files(spark, awkward, tmp_path):
    first_chunk, *remaining_chunks = split_into_thirds(read_rows(awkward, LATE_LOGS))
    write_rows(tmp_path / "input", LATE_LOGS, first_chunk)
    write_rows(tmp_path / "outbox", LATE_LOGS, sum(remaining_chunks, []), "next")

    def wait_for_batch(batch_id):
        deadline = time.monotonic() + 120
        while not (
            tmp_path
            / "stream_late_logs"
            / "progress"
            / "table"
            / "commits"
            / str(batch_id)
        ).exists():
            assert time.monotonic() < deadline and not future.done()
            time.sleep(0.1)

    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(
            stream_late_logs,
            spark,
            str(tmp_path / "input"),
            str(tmp_path),
            Pace(every="1 second"),
        )
        try:
            wait_for_batch(0)
            new_file = "late_logs.parquet/part-next.parquet"
            (tmp_path / "input" / new_file).hardlink_to(tmp_path / "outbox" / new_file)
            wait_for_batch(1)
        finally:
            for query in spark.streams.active:
                query.stop()
    assert_same_rows(future.result(), run_sql_spec(awkward, "stream_late_logs"))
