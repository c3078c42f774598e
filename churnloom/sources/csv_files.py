"""Read and write well-formed CSV for exchange with other tools: UTF-8, a header and RFC 4180 quoting.

Null is an empty field, and an empty string is a pair of quotes. For delivered files that may be malformed or have
differing schemas, see ``deliveries``.
"""

import csv
import io
import uuid
from collections.abc import Callable, Mapping, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_size,
    coalesce,
    col,
    concat,
    from_csv,
    isnull,
    left,
    length,
    lit,
    raise_error,
    regexp_replace,
    when,
)
from pyspark.sql.types import StringType, StructField, StructType

from churnloom.functions.cleaning import nan_to_null
from churnloom.functions.csv_fields import is_missing, split_fields
from churnloom.sources.lines import (
    LINE_KEY_COLUMNS,
    assemble_csv_records,
    number_lines,
    with_file_metadata,
)
from churnloom.storage import files
from churnloom.storage.workspace import materialize

_WRITE_OPTIONS = {
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
_RECORDS_PER_SHARD = 1_000_000

# Spark would read a quoted empty string as null, so map it to a sentinel that won't occur in any file.
_EMPTY_STRING_SENTINEL = uuid.uuid4().hex
_RECORD_OPTIONS = {
    "escape": '"',
    "mode": "FAILFAST",
    "emptyValue": _EMPTY_STRING_SENTINEL,
}
_READ_OPTIONS = {**_RECORD_OPTIONS, "header": True, "enforceSchema": False}

# Spark's name for a first column with a blank header, which is how a row index is exported.
_ROW_INDEX_COLUMN = "_c0"


def write_csv_shards(rows: DataFrame, folder: str) -> None:
    """Write all partitions as CSV shards, each with a header, overwriting any existing shards."""
    writer = files.safe_overwrite_writer(replace_nan_with_null(rows), folder)
    writer.options(**_WRITE_OPTIONS, maxRecordsPerFile=_RECORDS_PER_SHARD).csv(
        folder, header=True
    )


def write_csv_file(rows: DataFrame, path: str) -> None:
    """Atomically write a DataFrame as a single CSV file.

    Executors write part files in parallel, which are then concatenated in place. Filesystems without concatenation
    support fall back to ``write_csv_report``, so large tables should be written to them as shards.
    """
    spark = rows.sparkSession
    if not files.can_concatenate(spark, path):
        write_csv_report(rows.repartition(1), path)
        return
    header = io.StringIO()
    csv.writer(header, lineterminator="\n").writerow(rows.columns)
    with _create_staging_folder(spark, path) as staging:
        replace_nan_with_null(rows).write.options(**_WRITE_OPTIONS).csv(staging)
        files.write_text(spark, f"{staging}/header", header.getvalue())
        files.concatenate(
            spark,
            files.glob_sizes(spark, staging, "{header,part-*}"),
            f"{staging}/whole",
        )
        files.publish(spark, f"{staging}/whole", path)


def write_csv_report(rows: DataFrame, path: str) -> None:
    """Atomically write a small DataFrame as one CSV file, using a single task."""
    spark = rows.sparkSession
    with _create_staging_folder(spark, path) as staging:
        replace_nan_with_null(rows).coalesce(1).write.options(
            **_WRITE_OPTIONS, maxRecordsPerFile=0
        ).csv(staging, header=True)
        (part_file,) = files.glob_sizes(spark, staging, "part-*")
        files.publish(spark, part_file, path)


def make_csv_writer(
    spark: SparkSession, path: str, single_file: bool
) -> Callable[[DataFrame], None]:
    """Return a function that writes a DataFrame to ``path``, as a single file or a folder of shards.

    Neither layout can overwrite the other, so this fails fast if ``path`` already exists with the other layout.
    """
    if files.exists(spark, path) and files.is_file(spark, path) != single_file:
        layout = "a folder of shards" if single_file else "a single file"
        raise FileExistsError(
            f"{path} is {layout}, which this run would not replace; use another output folder"
        )
    return (
        partial(write_csv_file, path=path)
        if single_file
        else partial(write_csv_shards, folder=path)
    )


def read_csv_export(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read CSV whose headers exactly match the columns of ``schema``, as produced by this module's writers."""
    raw_df = _read_fields(spark, path, schema.names).toDF(*schema.names)
    return cast_columns(
        raw_df, {field.name: field.dataType.simpleString() for field in schema}
    )


def read_csv(
    spark: SparkSession, path: str, types: Mapping[str, str] | None = None
) -> DataFrame:
    """Read a CSV file or a folder of shards that share a schema, dropping any row index column.

    ``types`` is applied by header name, regardless of column order; unlisted columns remain strings. If it is
    omitted, types are inferred. Malformed quoting, a wrong field count, a non-numeric value in a numeric column, or a
    mismatched shard header raises an error.
    """
    inferred_df = spark.read.csv(
        path, multiLine=True, inferSchema=types is None, **_READ_OPTIONS
    )
    header = ["" if name == _ROW_INDEX_COLUMN else name for name in inferred_df.columns]
    raw_df = (
        _read_fields(spark, path, header)
        .toDF(*inferred_df.columns)
        .drop(_ROW_INDEX_COLUMN, _EMPTY_STRING_SENTINEL)
    )
    return cast_columns(raw_df, dict(inferred_df.dtypes) if types is None else types)


def cast_columns(df: DataFrame, types: Mapping[str, str]) -> DataFrame:
    """Cast the string columns listed in ``types`` to their declared types."""
    columns_to_cast = [
        name for name in df.columns if types.get(name, "string") != "string"
    ]
    return df.withColumns(
        {name: _parse_column(name, types[name]) for name in columns_to_cast}
    )


def replace_nan_with_null(rows: DataFrame) -> DataFrame:
    """Replace NaN with null in every floating-point column."""
    float_columns = {
        name: nan_to_null(col(name))
        for name, dtype in rows.dtypes
        if dtype in ("float", "double")
    }
    return rows.withColumns(float_columns) if float_columns else rows


def _create_staging_folder(spark: SparkSession, path: str) -> files.ManagedFolder:
    return files.ManagedFolder(spark, path.rpartition("/")[0] or ".", "_parts")


def _parse_column(name: str, dtype: str) -> Column:
    text = col(f"`{name}`")
    int_text = when(text.contains("."), regexp_replace(text, r"\.0+\z", "")).otherwise(
        text
    )
    cast_error = raise_error(
        concat(lit(f"Column {name} must be {dtype}, but holds: "), text)
    )
    return when(
        ~is_missing(text),
        coalesce((text if dtype == "double" else int_text).try_cast(dtype), cast_error),
    )


def _read_fields(spark: SparkSession, path: str, header: Sequence[str]) -> DataFrame:
    """Read all fields as strings. Files of any size are split across tasks and validated by the same rules.

    Uses Spark's CSV reader if every line is a complete record. Otherwise records are first reassembled with a shuffle.
    """
    lines = spark.read.text(path, lineSep="\n")
    line = _strip_carriage_return("value")
    is_single_line_record = (
        _has_field_count(line, len(header))
        & ~line.contains("\r")
        & line.rlike(r"[^\x00-\x20]")
    )
    if lines.filter((line != "") & ~is_single_line_record).count():
        fields = _read_multiline_records(with_file_metadata(lines, path), path, header)
    else:
        schema = StructType([StructField(name, StringType()) for name in header])
        fields = spark.read.csv(path, schema, **_READ_OPTIONS).toDF(
            *_field_names(header)
        )
    return fields.replace(_EMPTY_STRING_SENTINEL, "")


def _read_multiline_records(
    lines: DataFrame, path: str, header: Sequence[str]
) -> DataFrame:
    record = _strip_carriage_return("line_text")
    names = _field_names(header)
    parsed = from_csv(
        record, ", ".join(f"{name} string" for name in names), _RECORD_OPTIONS
    )
    fields = when(_has_field_count(record, len(names)), parsed).alias("fields")
    records = materialize(
        assemble_csv_records(number_lines(lines))
        .filter(record != "")
        .select(*LINE_KEY_COLUMNS, fields)
    )
    raw_values = array(*(coalesce(f"fields.{name}", lit("")) for name in names))
    is_header_mismatch = (col("line_no") == 1) & (raw_values != lit(list(header)))
    if (
        bad_row := records.filter(isnull("fields") | is_header_mismatch)
        .orderBy(*LINE_KEY_COLUMNS)
        .first()
    ):
        reason = (
            "the header does not conform"
            if bad_row.line_no == 1
            else "bad quoting or a wrong number of fields"
        )
        raise ValueError(
            f"Line {bad_row.line_no} of {bad_row.file_name} in {path}: {reason}"
        )
    return records.filter(col("line_no") > 1).select("fields.*")


def _field_names(header: Sequence[str]) -> list[str]:
    return [f"field_{index}" for index in range(len(header))]


def _strip_carriage_return(column: str) -> Column:
    return when(col(column).endswith("\r"), left(column, length(column) - 1)).otherwise(
        col(column)
    )


def _has_field_count(record: Column, count: int) -> Column:
    return array_size(split_fields(record)).eqNullSafe(count)
