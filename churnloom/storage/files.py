"""File utilities for any file system that Spark can access."""

import math
import re
import shutil
import uuid
from collections.abc import Mapping, Sequence
from contextlib import closing
from itertools import accumulate
from pathlib import Path

from pyspark.sql import DataFrame, DataFrameWriter, Row, SparkSession

_CONCAT_CAPABILITY = "fs.capability.paths.concat"
_SPARK_OUTPUT_GLOB = "{part-*,_SUCCESS,_temporary,.*.crc}"
_COPIED_BYTES_PER_TASK = 128 << 20


def normalize_path(path: str) -> str:
    """Strip trailing slashes. Reject paths that Spark would treat literally on write but as a glob on read."""
    if re.search(r"[*?\[\]{}\\]", path):
        raise ValueError(
            f"Spark would read the path {path} as a pattern; use one without * ? [ ] {{ }} or \\"
        )
    return path.rstrip("/")


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _resolve(spark, normalize_path(path))
    return fs.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _resolve(spark, path)
    return fs.getFileStatus(hadoop_path).isFile()


def depth(spark: SparkSession, path: str) -> int:
    """Return the number of path components below the file system root."""
    fs, hadoop_path = _resolve(spark, path)
    return fs.makeQualified(hadoop_path).depth()


def glob_sizes(spark: SparkSession, folder: str, pattern: str) -> dict[str, int]:
    """Map each path under ``folder`` that matches a glob pattern to its size, sorted by path."""
    return dict(
        sorted(
            (status.getPath().toString(), status.getLen())
            for status in _glob(spark, folder, pattern)
        )
    )


def get_total_bytes(spark: SparkSession, path: str) -> int:
    """Return the total size of the files under a path, or 0 if it does not exist."""
    fs, hadoop_path = _resolve(spark, path)
    return (
        fs.getContentSummary(hadoop_path).getLength() if fs.exists(hadoop_path) else 0
    )


def list_data_files(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    """List ``path``, ``modificationTime`` and ``length`` for each data file under ``paths`` without reading it."""
    reader = spark.read.format("binaryFile").option("recursiveFileLookup", True)
    return reader.load(list(paths)).drop("content")


def read_text(spark: SparkSession, path: str) -> str:
    fs, hadoop_path = _resolve(spark, path)
    with closing(fs.open(hadoop_path)) as stream:
        return bytes(stream.readAllBytes()).decode()


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small file atomically, so readers never see partial content."""
    folder, _, name = path.rpartition("/")
    temp_path = f"{folder or '.'}/_{name}.{uuid.uuid4().hex}"
    fs, hadoop_path = _resolve(spark, temp_path)
    with closing(fs.create(hadoop_path, False)) as stream:
        stream.write(text.encode())
    publish(spark, temp_path, path)


def can_concatenate(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _resolve(spark, path)
    return fs.getUri().getScheme() == "file" or fs.hasPathCapability(
        hadoop_path, _CONCAT_CAPABILITY
    )


def concatenate(spark: SparkSession, sizes: Mapping[str, int], path: str) -> None:
    """Concatenate the files in ``sizes`` into a new file in the same folder. The source files may be removed.

    HDFS only relinks their blocks. On a mounted file system, the executors that wrote the files copy them into the
    target in parallel.
    """
    fs, hadoop_path = _resolve(spark, path)
    if fs.hasPathCapability(hadoop_path, _CONCAT_CAPABILITY):
        path_class = spark._jvm.org.apache.hadoop.fs.Path
        source_paths = [
            path_class(part_path) for part_path, size in sizes.items() if size
        ]
        fs.create(hadoop_path, False).close()
        fs.concat(hadoop_path, _to_java_array(spark, path_class, source_paths))
    else:
        _copy_parts_at_offsets(
            spark, sizes, fs.makeQualified(hadoop_path).toUri().getPath()
        )


def publish(spark: SparkSession, draft: str, path: str) -> None:
    """Atomically rename the completed file ``draft`` to ``path``, overwriting any existing file."""
    fs, target_path = _resolve(spark, path)
    fs_package = spark._jvm.org.apache.hadoop.fs
    file_context = fs_package.FileContext.getFileContext(fs.getUri(), fs.getConf())
    rename_enum = getattr(fs_package, "Options$Rename")
    file_context.rename(
        fs_package.Path(draft),
        target_path,
        _to_java_array(spark, rename_enum, [rename_enum.OVERWRITE]),
    )


def safe_overwrite_writer(rows: DataFrame, folder: str) -> DataFrameWriter:
    """Return a writer that overwrites ``folder``, provided it contains only previous Spark output.

    Raise ``FileExistsError`` if the path has any other content, since Spark's overwrite mode would delete it.
    """
    spark = rows.sparkSession
    if exists(spark, folder) and (
        is_file(spark, folder)
        or len(_glob(spark, folder, "*"))
        > len(_glob(spark, folder, _SPARK_OUTPUT_GLOB))
    ):
        raise FileExistsError(
            f"{folder} holds something other than the output of a Spark write"
        )
    return rows.write.mode("overwrite")


class ManagedFolder:
    """A folder with a new, unique name. These are the only folders that the library ever removes."""

    def __init__(self, spark: SparkSession, parent: str, purpose: str):
        self.name = f"{purpose}-{uuid.uuid4().hex}"
        self.path = f"{parent.rstrip('/')}/{self.name}"
        self._file_system, self._location = _resolve(spark, self.path)

    def __enter__(self) -> str:
        return self.path

    def __exit__(self, *_) -> None:
        self.remove()

    def remove(self) -> None:
        self._file_system.delete(self._location, True)

    def remove_when_application_ends(self) -> None:
        self._file_system.deleteOnExit(self._location)


def _copy_parts_at_offsets(
    spark: SparkSession, sizes: Mapping[str, int], path: str
) -> None:
    """Copy each part file to its own byte range of the target, which makes task retries idempotent."""
    part_paths = list(sizes)
    offsets = list(accumulate(sizes.values(), initial=0))

    def copy_part(row: Row) -> None:
        with open(part_paths[row.id].removeprefix("file:"), "rb") as source, open(
            path, "r+b"
        ) as target:
            target.seek(offsets[row.id])
            shutil.copyfileobj(source, target)

    Path(path).touch(exist_ok=False)
    num_tasks = max(
        1, min(len(part_paths), math.ceil(offsets[-1] / _COPIED_BYTES_PER_TASK))
    )
    spark.range(len(part_paths), numPartitions=num_tasks).foreach(copy_part)


def _resolve(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def _glob(spark: SparkSession, folder: str, pattern: str) -> Sequence:
    fs, hadoop_path = _resolve(spark, f"{normalize_path(folder)}/{pattern}")
    return fs.globStatus(hadoop_path) or []


def _to_java_array(spark: SparkSession, element_class, elements: Sequence):
    array = spark.sparkContext._gateway.new_array(element_class, len(elements))
    for i, element in enumerate(elements):
        array[i] = element
    return array
