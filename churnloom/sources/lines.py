"""Convert text files of any size into a DataFrame of numbered lines."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    collect_list,
    count,
    explode,
    floor,
    lit,
    monotonically_increasing_id,
    regexp_count,
    regexp_replace,
    replace,
    sequence,
    sort_array,
    struct,
    url_decode,
)

from churnloom.operators.joins import join_lookup
from churnloom.operators.ranking import with_cumulative_weights
from churnloom.storage import files
from churnloom.storage.workspace import materialize

LINE_KEY_COLUMNS = ("file_name", "line_no")


def with_file_metadata(text_df: DataFrame, source_path: str) -> DataFrame:
    """Add the file name and block offset to each row read from Spark's text source.

    File names are relative to ``source_path``, so files with the same name in different folders remain distinct.
    """
    prefix_pattern = rf"\A[^:/]+:(//[^/]*)?/([^/]+/){{0,{files.depth(text_df.sparkSession, source_path)}}}"
    relative_path = regexp_replace("_metadata.file_path", prefix_pattern, "")
    return text_df.select(
        # The path is a URI in which "+" is literal, so escape it to stop url_decode from turning it into a space.
        url_decode(replace(relative_path, lit("+"), lit("%2B"))).alias("file_name"),
        col("_metadata.file_block_start").alias("block"),
        col("value").alias("line_text"),
    )


def number_lines(text_df: DataFrame) -> DataFrame:
    """Add line numbers to the output of ``with_file_metadata`` without shuffling a whole file into one task.

    Lines are numbered within the block that each task reads, then offset by the line counts of the file's
    preceding blocks. The window therefore runs over blocks rather than lines.
    """
    indexed_df = materialize(
        text_df.select(
            struct("file_name", "block").alias("origin"),
            monotonically_increasing_id().alias("serial"),
            "line_text",
        )
    )
    block_window = Window.partitionBy("origin.file_name").orderBy("origin.block")
    preceding_line_count = F.sum("lines").over(block_window) - col("lines")
    offsets_df = (
        indexed_df.groupBy("origin")
        .agg(count("*").alias("lines"), F.min("serial").alias("first_serial"))
        .select(
            "origin", (preceding_line_count + 1 - col("first_serial")).alias("shift")
        )
    )
    line_no = col("serial") + col("shift")
    return join_lookup(indexed_df, offsets_df, "origin").select(
        "origin.file_name", line_no.alias("line_no"), "line_text"
    )


def has_unpaired_quote(text: Column) -> Column:
    return regexp_count(text, lit('"')) % 2 == 1


def assemble_csv_records(lines_df: DataFrame) -> DataFrame:
    """Merge the lines of each multiline CSV record into one row, keeping the first line's number.

    In well-formed CSV, lines with an unpaired quote alternately open and close a multiline record, so only those
    lines need sorting. A stray quote produces a record with malformed quoting, which the caller must detect.
    """
    boundaries_df = lines_df.filter(has_unpaired_quote(col("line_text"))).select(
        *LINE_KEY_COLUMNS
    )
    multiline_keys_df = (
        with_cumulative_weights(boundaries_df, "file_name", ["line_no"], lit(1))
        .groupBy("file_name", floor(col("before") / 2))
        .agg(F.min("line_no").alias("first"), F.max("line_no").alias("last"))
        .select(
            "file_name", "first", explode(sequence("first", "last")).alias("line_no")
        )
    )
    sorted_lines = sort_array(collect_list(struct("line_no", "line_text")))["line_text"]
    merged_df = (
        lines_df.join(multiline_keys_df, list(LINE_KEY_COLUMNS))
        .groupBy("file_name", "first")
        .agg(array_join(sorted_lines, "\n"))
    )
    return lines_df.join(multiline_keys_df, list(LINE_KEY_COLUMNS), "left_anti").union(
        merged_df
    )
