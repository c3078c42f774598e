"""Jobs that ingest delivered CSV files and export tables as CSV."""

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession

from churnloom.operators.joins import left_join_all, union_with_source
from churnloom.schemas import KEY, MEMBERS, TRAINING_COHORT, USER_LOGS
from churnloom.session import run_concurrently
from churnloom.sources.csv_files import (
    read_csv_export,
    write_csv_file,
    write_csv_shards,
)
from churnloom.sources.deliveries import MEMBER_FEED, PAYMENT_FEED, Feed, infer_layouts
from churnloom.sources.tables import read_table, read_tables
from churnloom.storage.workspace import cached, get_job_folder, store

FEEDS = (PAYMENT_FEED, MEMBER_FEED)


def csv_scan(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load payment files with different schemas into one typed table and quarantine malformed lines."""
    return _load_feed(
        spark, PAYMENT_FEED, input_dir, get_job_folder(spark, output_dir, "csv_scan")
    )


def csv_scan_indexed(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load profile files, with or without a leading unnamed index column, into one typed table."""
    return _load_feed(
        spark,
        MEMBER_FEED,
        input_dir,
        get_job_folder(spark, output_dir, "csv_scan_indexed"),
    )


def csv_rejects(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Quarantine each rejected payment and profile line with its source location and rejection reason."""
    rejected_dfs = (
        feed.rejected(feed.parse(feed.read(spark, input_dir))) for feed in FEEDS
    )
    return store(
        reduce(DataFrame.union, rejected_dfs),
        get_job_folder(spark, output_dir, "csv_rejects"),
    )


def csv_infer_schema(spark: SparkSession, input_dir: str) -> DataFrame:
    """Infer each delivered file's schema from all of its values to expose schema drift between files."""
    return union_with_source(
        {feed.lines.name: infer_layouts(feed.read(spark, input_dir)) for feed in FEEDS},
        "source_table",
    )


def csv_sink_sharded(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export the usage logs as CSV shards and read them back."""
    logs = read_table(spark, input_dir, USER_LOGS)
    folder = get_job_folder(spark, output_dir, "csv_sink_sharded")
    write_csv_shards(logs, folder)
    return read_csv_export(spark, folder, logs.schema)


def csv_sink_single(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export the training cohort with its raw profiles as a single CSV file and read it back.

    Most tools can't distinguish empty strings from nulls, so both are written as empty fields.
    """
    cohort, members = read_tables(spark, input_dir, TRAINING_COHORT, MEMBERS)
    profiles = left_join_all(cohort, KEY, members).replace("", None)
    path = f"{get_job_folder(spark, output_dir, 'csv_sink_single')}/profiles.csv"
    write_csv_file(profiles, path)
    return read_csv_export(spark, path, profiles.schema)


def _load_feed(
    spark: SparkSession, feed: Feed, input_dir: str, folder: str
) -> DataFrame:
    """Parse the feed once and write ``table`` and ``quarantine`` from the cached result."""
    with cached(
        feed.parse(feed.read(spark, input_dir, own_folder=True)), eager=True
    ) as parsed_df:
        outputs = {
            "table": feed.accepted(parsed_df),
            "quarantine": feed.rejected(parsed_df),
        }
        return run_concurrently(
            spark,
            [partial(store, df, f"{folder}/{name}") for name, df in outputs.items()],
        )[0]
