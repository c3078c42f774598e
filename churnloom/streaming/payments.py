"""Streaming jobs for payments."""

from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if, lit, when

from churnloom.features.payments import select_current_payments, expiry_features
from churnloom.functions.dates import AS_OF
from churnloom.schemas import PAYMENT_CSV, PAYMENTS
from churnloom.session import run_concurrently
from churnloom.sources.deliveries import ACCEPTED, EMPTY, PAYMENT_FEED, is_rejected
from churnloom.sources.keyed_table import KeyedTable
from churnloom.sources.lines import number_lines, with_file_metadata
from churnloom.sources.tables import is_parquet
from churnloom.storage.workspace import cached, get_job_folder, scratch_scope
from churnloom.streaming.runner import (
    AVAILABLE_NOW,
    Pace,
    read_batches,
    read_stream,
    run_streams,
    store_batch,
    make_upsert_writer,
    to_stream_path,
)

LEDGER_SCHEMA = "file_name string, accepted_lines bigint, rejected_lines bigint, empty_lines bigint, amount_paid bigint"


def stream_latest_payment(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    as_of: date = AS_OF,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Upsert each subscriber's current payment and its days to expiry into ``table``, regardless of arrival order."""
    current_payments_df = select_current_payments(
        read_stream(spark, input_dir, PAYMENTS, pace)
    )
    output_df = current_payments_df.withColumn(
        "days2texp", expiry_features(as_of)["days2texp"]
    )
    folder = get_job_folder(spark, output_dir, "stream_latest_payment")
    table = KeyedTable.for_rows(output_df, f"{folder}/table")
    run_streams(spark, folder, pace, {"table": make_upsert_writer(table, output_df)})
    return table.read()


def stream_csv_ingest(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Ingest payment files into ``table`` and ``quarantine`` as they arrive, and return the per-file ``ledger``.

    The input is either CSV files or Parquet files of CSV lines. A CSV file must not span multiple Parquet files.
    """
    source_path = PAYMENT_FEED.locate(spark, input_dir, own_folder=True)
    folder = get_job_folder(spark, output_dir, "stream_csv_ingest")
    if is_parquet(spark, source_path):
        stream_df = read_stream(spark, input_dir, PAYMENT_CSV, pace)
    else:
        stream_df = with_file_metadata(
            pace.reader(spark).text(
                to_stream_path(spark, source_path), recursiveFileLookup=True
            ),
            source_path,
        )
    run_streams(
        spark,
        folder,
        pace,
        {"files": stream_df.writeStream.foreachBatch(partial(_ingest_batch, folder))},
    )
    return read_batches(spark, f"{folder}/ledger", LEDGER_SCHEMA)


@scratch_scope()
def _ingest_batch(folder: str, arrived: DataFrame, batch: int) -> None:
    lines_df = arrived if "line_no" in arrived.columns else number_lines(arrived)
    with cached(PAYMENT_FEED.parse(lines_df), eager=True) as parsed_df:
        outputs = {
            "table": PAYMENT_FEED.accepted(parsed_df),
            "quarantine": PAYMENT_FEED.rejected(parsed_df),
            "ledger": _build_ledger(parsed_df),
        }
        writes = [
            partial(store_batch, output_df, f"{folder}/{name}", batch)
            for name, output_df in outputs.items()
        ]
        run_concurrently(arrived.sparkSession, writes)


def _build_ledger(parsed_df: DataFrame) -> DataFrame:
    is_accepted = col("verdict") == ACCEPTED
    return parsed_df.groupBy("file_name").agg(
        count_if(is_accepted).alias("accepted_lines"),
        count_if(is_rejected()).alias("rejected_lines"),
        count_if(col("verdict") == EMPTY).alias("empty_lines"),
        coalesce(F.sum(when(is_accepted, col("actual_amount_paid"))), lit(0)).alias(
            "amount_paid"
        ),
    )
