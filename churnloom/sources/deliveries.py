"""Ingest delivered CSV files that have differing schemas and may contain malformed lines.

Files are read into a DataFrame with one row per line. Each line is joined to its file's header, so columns are
resolved by name per file. Each line gets a validation status (``verdict``), so invalid lines don't fail the load.
"""

import operator
from collections.abc import Mapping
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    coalesce,
    col,
    count_if,
    get,
    lit,
    posexplode,
    size,
    when,
)

from churnloom.functions import csv_fields
from churnloom.functions.barrier import optimization_barrier
from churnloom.operators.joins import join_lookup
from churnloom.schemas import KEY, MEMBER_CSV, MEMBERS, PAYMENT_CSV, PAYMENTS, Table
from churnloom.sources.lines import LINE_KEY_COLUMNS, number_lines, with_file_metadata
from churnloom.sources.tables import conform_to_schema, is_csv, is_parquet, locate
from churnloom.storage import files

_NESTED_FILES = "{*/*,*/*/*,*/*/*/*}.csv*"

# Any other validation status is a rejection reason.
HEADER = "header"
EMPTY = "empty"
ACCEPTED = "accepted"

QUARANTINE = Table(
    "quarantine",
    {
        "source_table": "string",
        "file_name": "string",
        "line_no": "bigint",
        "reason": "string",
        "line_text": "string",
    },
)


@dataclass(frozen=True)
class Feed:
    """A CSV feed, defined by its source table of raw lines and the target table for its parsed records."""

    lines: Table
    records: Table

    def locate(
        self, spark: SparkSession, input_dir: str, own_folder: bool = False
    ) -> str:
        """Return the path of the feed's raw lines table or CSV folder in ``input_dir``.

        Jobs that read only this feed can set ``own_folder`` to allow ``input_dir`` itself to be the CSV folder.
        """
        try:
            return locate(spark, input_dir, self.lines)
        except FileNotFoundError:
            if own_folder and (
                is_csv(spark, input_dir)
                or files.glob_sizes(spark, input_dir, _NESTED_FILES)
            ):
                return input_dir
            raise

    def read(
        self, spark: SparkSession, input_dir: str, own_folder: bool = False
    ) -> DataFrame:
        """Read the lines of all the feed's files, including those in subfolders."""
        path = self.locate(spark, input_dir, own_folder)
        if is_parquet(spark, path):
            return conform_to_schema(spark.read.parquet(path), self.lines)
        return number_lines(
            with_file_metadata(spark.read.text(path, recursiveFileLookup=True), path)
        )

    def parse(self, lines: DataFrame) -> DataFrame:
        """Return each line with its ``verdict``, plus its typed values if accepted or its raw text otherwise."""
        types = self.records.types
        positions = {
            f"_at_{name}": array_position("_header", name).cast("int") - 1
            for name in types
        }
        # Extract, validate and cast fields in separate steps. A single step would generate a method too
        # large for the JVM to compile.
        fields = (
            csv_fields.missing_to_null(get("_fields", f"_at_{name}")).alias(name)
            for name in types
        )
        structural_status = _structural_verdict().alias("verdict")
        extracted = _split_lines(lines, positions).select(
            *LINE_KEY_COLUMNS, "line_text", structural_status, *fields
        )

        # The numeric check is null for a missing value, so it doesn't reject the line.
        type_checks = [
            csv_fields.is_number(col(name), dtype)
            for name, dtype in types.items()
            if dtype != "string"
        ]
        content_status = when(col(KEY).isNull(), "no_key").when(
            ~reduce(operator.and_, type_checks), "bad_number"
        )
        validated = extracted.withColumn(
            "verdict",
            optimization_barrier(
                coalesce("verdict", content_status.otherwise(ACCEPTED))
            ),
        )

        is_accepted = col("verdict") == ACCEPTED
        values = {
            name: when(is_accepted, csv_fields.cast_field(col(name), dtype))
            for name, dtype in types.items()
        }
        return validated.withColumns(
            {"line_text": when(~is_accepted, col("line_text")), **values}
        )

    def accepted(self, parsed: DataFrame) -> DataFrame:
        """Return the accepted, typed records with their source file and line number."""
        return parsed.filter(col("verdict") == ACCEPTED).select(
            *LINE_KEY_COLUMNS, *self.records.columns
        )

    def rejected(self, parsed: DataFrame) -> DataFrame:
        """Return the rejected lines in the ``QUARANTINE`` schema."""
        return parsed.filter(is_rejected()).select(
            lit(self.lines.name).alias("source_table"),
            *LINE_KEY_COLUMNS,
            col("verdict").alias("reason"),
            "line_text",
        )


PAYMENT_FEED = Feed(PAYMENT_CSV, PAYMENTS)
MEMBER_FEED = Feed(MEMBER_CSV, MEMBERS)


def is_rejected() -> Column:
    """Return whether the ``verdict`` column holds a rejection reason."""
    return ~col("verdict").isin(HEADER, EMPTY, ACCEPTED)


def infer_layouts(lines: DataFrame) -> DataFrame:
    """Infer each file's schema, using the narrowest type per column that fits all values on well-formed lines."""
    type_no = col("type_no")
    column_stats = (
        _split_lines(lines, {})
        .filter(_structural_verdict().isNull())
        .select("file_name", posexplode("_fields").alias("position", "field"))
        .withColumn("type_no", csv_fields.infer_type_index(col("field")))
        .groupBy("file_name", "position")
        .agg(
            F.max(type_no).alias("type_no"),
            count_if(type_no > 0).alias("value_count"),
            count_if(type_no == 0).alias("null_count"),
        )
    )
    column_names = _parse_headers(lines).select(
        "file_name", posexplode("_header").alias("position", "name")
    )
    columns = column_names.join(column_stats, ["file_name", "position"], "left").fillna(
        0
    )
    return columns.select(
        "file_name",
        (col("position") + 1).alias("column_no"),
        csv_fields.unescape_field(col("name")).alias("column_name"),
        lit(list(csv_fields.INFERRED_TYPES))[type_no].alias("inferred_type"),
        "value_count",
        "null_count",
    )


def _parse_headers(lines: DataFrame) -> DataFrame:
    header_lines = lines.filter((col("line_no") == 1) & (col("line_text") != ""))
    header = optimization_barrier(csv_fields.split_fields(col("line_text")))
    return header_lines.select("file_name", header.alias("_header")).filter(
        col("_header").isNotNull()
    )


def _split_lines(lines: DataFrame, header_exprs: Mapping[str, Column]) -> DataFrame:
    layouts = (
        _parse_headers(lines)
        .withColumns({"_width": size("_header"), **header_exprs})
        .drop("_header")
    )
    fields = optimization_barrier(csv_fields.split_fields(col("line_text")))
    return join_lookup(lines, layouts, "file_name").withColumn("_fields", fields)


def _structural_verdict() -> Column:
    return (
        when(col("line_no") == 1, HEADER)
        .when(col("line_text") == "", EMPTY)
        .when(col("_width").isNull(), "no_header")
        .when(col("_fields").isNull(), "bad_quoting")
        .when(size("_fields") != col("_width"), "field_count")
    )
