"""Read input tables as streams and run checkpointed streaming queries."""

from collections.abc import Callable, Mapping
from dataclasses import dataclass
from threading import Lock

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader, DataStreamWriter

from churnloom.schemas import Table
from churnloom.session import changed_settings
from churnloom.sources.csv_files import replace_nan_with_null
from churnloom.sources.keyed_table import KeyedTable
from churnloom.sources.tables import conform_to_schema, is_csv, locate
from churnloom.storage import files
from churnloom.storage.workspace import cached, create_local_dataframe, store

# Per-subscriber or per-record state outgrows the executor heap. Session settings override these defaults.
ROCKSDB_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

_POLL_INTERVAL_SECONDS = 1

# Serialize query startup, because jobs in different threads share the session's settings.
_query_start_lock = Lock()


@dataclass(frozen=True)
class Pace:
    """Trigger interval and micro-batch size for a streaming job.

    If ``every`` is set, a batch starts at that interval until the job is stopped; otherwise the job ends once it has
    processed all available input. ``files_per_batch`` splits a backlog into separately checkpointed batches.
    """

    every: str | None = None
    files_per_batch: int | None = None

    def reader(self, spark: SparkSession) -> DataStreamReader:
        rate_limit_options = (
            {"maxFilesPerTrigger": self.files_per_batch} if self.files_per_batch else {}
        )
        # With the default maxFileAge, Spark skips files modified more than a week before the newest file.
        return spark.readStream.options(maxFileAge="36500d", **rate_limit_options)


AVAILABLE_NOW = Pace()


def to_stream_path(spark: SparkSession, path: str) -> str:
    """Return a folder path unchanged or a file path as a glob, since streams only accept a single file as a glob."""
    folder, _, name = path.rpartition("/")
    return f"{folder or '.'}/{{{name}}}" if files.is_file(spark, path) else path


def read_stream(
    spark: SparkSession, input_dir: str, table: Table, trigger_options: Pace
) -> DataFrame:
    """Stream a Parquet table's existing and new files, with the same schema and NaN handling as ``read_table``."""
    path = locate(spark, input_dir, table)
    if is_csv(spark, path):
        raise ValueError(
            f"Table {table.name} can be streamed from Parquet only, but {path} is CSV"
        )
    schema = (
        spark.read.parquet(path).schema
        if files.get_total_bytes(spark, path)
        else table.ddl
    )
    return replace_nan_with_null(
        conform_to_schema(
            trigger_options.reader(spark)
            .schema(schema)
            .parquet(to_stream_path(spark, path)),
            table,
        )
    )


def make_upsert_writer(
    table: KeyedTable,
    aggregates_df: DataFrame,
    batch_filter: Callable[[DataFrame], DataFrame] | None = None,
) -> DataStreamWriter:
    """Return a writer that upserts each micro-batch's updated aggregates into ``table``.

    If ``batch_filter`` is given, the batch is cached and filtered first. The aggregates are totals rather than
    increments, so replaying a batch after a restart is idempotent.
    """

    def upsert_batch(batch_df: DataFrame, _: int) -> None:
        if batch_filter:
            with cached(batch_df):
                table.upsert(batch_filter(batch_df))
        else:
            table.upsert(batch_df)
        table.expire_own_versions()

    return aggregates_df.writeStream.outputMode("update").foreachBatch(upsert_batch)


def store_batch(rows: DataFrame, folder: str, batch: int) -> None:
    """Write a micro-batch to its own partition, so a replayed batch only overwrites its own output."""
    store(rows, f"{folder}/batch={batch}")


def read_batches(
    spark: SparkSession, folder: str, ddl: str, before: int | None = None
) -> DataFrame:
    """Read the rows that ``store_batch`` wrote to a folder, optionally limited to batch IDs less than ``before``."""
    if not files.exists(spark, folder):
        return create_local_dataframe(spark, [], ddl)
    df = spark.read.schema(f"{ddl}, batch bigint").parquet(folder)
    return (df if before is None else df.filter(df.batch < before)).drop("batch")


def run_streams(
    spark: SparkSession,
    folder: str,
    trigger_options: Pace,
    writers: Mapping[str, DataStreamWriter],
    state_partitions: int | None = None,
) -> None:
    """Run streaming queries, each checkpointed under its name, until all terminate or one fails.

    ``state_partitions`` overrides the session's shuffle partition count for their state stores.
    """
    trigger = (
        {"processingTime": trigger_options.every}
        if trigger_options.every
        else {"availableNow": True}
    )
    active_queries = []
    try:
        with _query_start_lock, changed_settings(
            spark, _state_settings(spark, state_partitions)
        ):
            for name, writer in writers.items():
                checkpoint_path = f"{folder}/progress/{name}"
                active_queries.append(
                    writer.option("checkpointLocation", checkpoint_path)
                    .trigger(**trigger)
                    .start()
                )
        while active_queries:
            active_queries = [
                query
                for query in active_queries
                if not query.awaitTermination(_POLL_INTERVAL_SECONDS)
            ]
    finally:
        for query in active_queries:
            query.stop()


def _state_settings(
    spark: SparkSession, state_partitions: int | None
) -> dict[str, str]:
    """Return the session settings to apply during query startup. A query retains the settings it started with."""
    settings = {
        name: spark.conf.get(name, default)
        for name, default in ROCKSDB_STATE_SETTINGS.items()
    }
    if state_partitions:
        settings["spark.sql.shuffle.partitions"] = str(state_partitions)
    return settings
