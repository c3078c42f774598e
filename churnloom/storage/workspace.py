"""Checkpointing and caching for intermediate results that jobs reuse.

Intermediate data is written to the shared folder set by ``spark.checkpoint.dir``, so it survives executor
loss.
"""

import re
import tempfile
from collections.abc import Iterable, Iterator, Sequence
from contextlib import AbstractContextManager, ExitStack, contextmanager
from contextvars import ContextVar

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from churnloom.session import changed_settings
from churnloom.storage.files import ManagedFolder, normalize_path, safe_overwrite_writer

_scratch_scope: ContextVar[ExitStack | None] = ContextVar("scratch_scope", default=None)


def get_checkpoint_folder(spark: SparkSession) -> str:
    """Return the session's checkpoint folder. Only local sessions may fall back to a temporary folder."""
    sc = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if folder:
        return folder
    if not re.fullmatch(r"local(\[.*\])?", sc.master):
        raise ValueError(
            "Set spark.checkpoint.dir to a folder that every executor can reach"
        )
    temp_folder = ManagedFolder(spark, tempfile.gettempdir(), "churnloom")
    sc.setCheckpointDir(temp_folder.path)
    temp_folder.remove_when_application_ends()
    return sc.getCheckpointDir()


def get_job_folder(spark: SparkSession, output_dir: str | None, job_name: str) -> str:
    """Return ``<output_dir>/<job_name>``, or a unique path in the checkpoint folder if ``output_dir`` is None."""
    if output_dir is None:
        return ManagedFolder(spark, get_checkpoint_folder(spark), job_name).path
    return f"{normalize_path(output_dir)}/{job_name}"


def store(rows: DataFrame, folder: str) -> DataFrame:
    """Write rows as Parquet, overwriting previous output, and read them back."""
    safe_overwrite_writer(rows, folder).parquet(folder)
    return rows.sparkSession.read.schema(rows.schema).parquet(folder)


def materialize(rows: DataFrame) -> DataFrame:
    """Checkpoint rows and truncate their lineage. The data lasts until the ``scratch_scope`` or application ends."""
    return IterationCheckpointer().materialize(rows)


class IterationCheckpointer:
    """Checkpoints each iteration of a loop, deleting the previous checkpoint once the new one is fully written."""

    def __init__(self) -> None:
        self._latest: ManagedFolder | None = None

    def materialize(self, rows: DataFrame) -> DataFrame:
        spark = rows.sparkSession
        scratch_folder = ManagedFolder(spark, get_checkpoint_folder(spark), "scratch")
        checkpointed_df = store(rows, scratch_folder.path)
        if scope := _scratch_scope.get():
            scope.enter_context(scratch_folder)
        else:
            scratch_folder.remove_when_application_ends()
        if self._latest:
            self._latest.remove()
        self._latest = scratch_folder
        return checkpointed_df


def eager_shuffle_cleanup(spark: SparkSession) -> AbstractContextManager[None]:
    """Within this context, delete shuffle files when each action ends instead of at the next garbage collection.

    A loop that checkpoints every iteration never reuses them, so it only needs executor disk for one iteration.
    """
    return changed_settings(
        spark, {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"}
    )


@contextmanager
def scratch_scope() -> Iterator[None]:
    """On exit, delete data materialized in this context. Required for each micro-batch of a long-running stream."""
    with ExitStack() as scope:
        scope.callback(_scratch_scope.reset, _scratch_scope.set(scope))
        yield


@contextmanager
def cached(rows: DataFrame, eager: bool = False) -> Iterator[DataFrame]:
    """Cache rows on the executors for the duration of the context. Lost blocks are recomputed from lineage.

    ``eager`` populates the cache up front, so concurrent actions don't each compute the rows.
    """
    rows.persist()
    try:
        if eager:
            rows.write.format("noop").mode("append").save()
        yield rows
    finally:
        rows.unpersist()


def create_local_dataframe(
    spark: SparkSession, records: Iterable[Sequence], ddl: str
) -> DataFrame:
    """Create a DataFrame from driver-side records, such as statistics or model parameters, without running tasks."""
    schema = StructType.fromDDL(ddl)
    row_dicts = [dict(zip(schema.names, record, strict=True)) for record in records]
    return spark.createDataFrame(
        pa.Table.from_pylist(row_dicts, to_arrow_schema(schema)), schema
    )
