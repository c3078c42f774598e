"""Remove boilerplate lines that appear on many different sites.

HyperLogLog sketches estimate the distinct site count in bounded memory per line. Exact counts are computed only for
lines whose estimate is near the threshold. All counting operates on hashes. The input text is read twice and shuffled
at most once.
"""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_distinct,
    array_join,
    array_size,
    broadcast,
    btrim,
    coalesce,
    col,
    collect_set,
    count,
    desc,
    exists,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    lit,
    split,
    transform,
    when,
    xxhash64,
)

from churnloom.functions.barrier import optimization_barrier
from churnloom.llm.columns import restore_columns, stash_columns
from churnloom.storage.workspace import materialize

MIN_SITES = 5
SKETCH_BITS = 12

# Broadcast up to this many of the most frequent boilerplate lines as 8-byte hashes; the rest use a shuffle join.
MAX_BROADCAST_LINES = 100_000

# Skip the exact count when an estimate is more than this many standard errors, plus one site, from the threshold.
_STANDARD_ERRORS = 6
_TRIM_CHARS = " \t\r"


def remove_boilerplate(
    docs: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    site: Column | str = "source",
    min_sites: int = MIN_SITES,
    sketch_bits: int = SKETCH_BITS,
    broadcast_lines: int = MAX_BROADCAST_LINES,
    spare_copies: bool = False,
) -> DataFrame:
    """Remove lines that occur on at least ``min_sites`` sites from each document, preserving all rows.

    Adds or overwrites ``n_lines`` and ``removed_lines``. Lines are split on line feeds and compared after trimming
    spaces, tabs and carriage returns. Blank lines are always kept, as are lines found on too few sites, however often
    they repeat. Null sites are not counted. Null text stays null and has zero lines, and text that is entirely
    boilerplate becomes empty. Keys are only used for partitioning, so they may be duplicated or null.

    With ``spare_copies``, a document that would be left blank is treated as a widely copied page and kept unchanged.
    """
    row_hash = xxhash64(key, text)
    occurrences = materialize(
        _extract_line_occurrences(
            docs.select(row_hash, site, text).toDF("row", "site", "text")
        )
    )
    boilerplate = materialize(
        find_boilerplate_lines(occurrences, min_sites, sketch_bits)
    )
    matches = _match_boilerplate(occurrences, boilerplate, broadcast_lines)
    boilerplate_by_row = matches.groupBy("row").agg(
        collect_set("line").alias("unwanted")
    )

    def should_keep(line: Column) -> Column:
        return ~coalesce(array_contains("unwanted", _line_hash(line)), lit(False))

    cleaned = (
        stash_columns(docs, row=row_hash, text=text)
        .join(boilerplate_by_row, "row", "left")
        .withColumn("lines", optimization_barrier(split("text", "\n")))
        .withColumn("kept", F.filter("lines", should_keep))
    )
    if spare_copies:
        has_content = exists("kept", lambda line: line.rlike(r"\S"))
        cleaned = cleaned.withColumn(
            "kept", when(has_content, col("kept")).otherwise(col("lines"))
        )
    n_lines, n_kept = (
        coalesce(array_size(column), lit(0)) for column in ("lines", "kept")
    )
    return restore_columns(
        cleaned,
        docs,
        **{text: array_join("kept", "\n")},
        n_lines=n_lines,
        removed_lines=n_lines - n_kept,
    )


def find_boilerplate_lines(
    occurrences: DataFrame, min_sites: int, sketch_bits: int = SKETCH_BITS
) -> DataFrame:
    """Return each ``line`` with at least ``min_sites`` distinct ``site`` values, and its row count as ``rows``."""
    margin = 1 + min_sites * _STANDARD_ERRORS * 1.04 / math.sqrt(1 << sketch_bits)
    estimate = hll_sketch_estimate(hll_sketch_agg("site", sketch_bits))
    line_stats = occurrences.groupBy("line").agg(
        estimate.alias("estimate"), count("*").alias("rows")
    )
    candidates = materialize(line_stats.filter(col("estimate") >= min_sites - margin))

    is_above_margin = col("estimate") > min_sites + margin
    confirmed = (
        occurrences.select("line", "site")
        .distinct()
        .join(candidates.filter(~is_above_margin), "line")
        .groupBy("line", "rows")
        .agg(count("site").alias("sites"))
        .filter(col("sites") >= min_sites)
    )
    return (
        candidates.filter(is_above_margin)
        .select("line", "rows")
        .union(confirmed.select("line", "rows"))
    )


def _line_hash(line: Column) -> Column:
    return xxhash64(btrim(line, lit(_TRIM_CHARS)))


def _extract_line_occurrences(df: DataFrame) -> DataFrame:
    """Return the ``row``, ``site`` and ``line`` hashes for each distinct non-blank line in each row."""
    site_hash = when(col("site").isNotNull(), xxhash64("site"))
    lines = explode(array_distinct(transform(split("text", "\n"), _line_hash)))
    return df.select("row", site_hash.alias("site"), lines.alias("line")).filter(
        col("line") != _line_hash(lit(""))
    )


def _match_boilerplate(
    occurrences: DataFrame, boilerplate: DataFrame, broadcast_lines: int
) -> DataFrame:
    """Filter occurrences to boilerplate lines, broadcasting the most frequent lines to avoid a skewed shuffle."""
    hot_lines = broadcast(
        boilerplate.orderBy(desc("rows"), "line").limit(broadcast_lines).select("line")
    )
    tail_lines = materialize(boilerplate.join(hot_lines, "line", "left_anti"))
    tail_matches = occurrences.join(hot_lines, "line", "left_anti").join(
        tail_lines, "line", "left_semi"
    )
    return occurrences.join(hot_lines, "line", "left_semi").union(tail_matches)
