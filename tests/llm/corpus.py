"""Synthetic documents for the tests."""

import random
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from churnloom.storage.workspace import create_local_dataframe

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "\n\n",
    "a",
    "Two WORDS",
    " leading and trailing ",
    "tabs\tand\x0bfeeds\x0cand\r\nreturns  twice   thrice\n\n end",
    "no-break  space   and　\n\nwide  ones\u0085  too\x1c x",
    "ÉCOLE école İstanbul 男性 😀😀 ｍａｌｅ",
    "it's  <|endoftext|> we'll\x00 see <|endoftext|>",
    "x" * 5000,
]

# Names that collide with the operators' internal columns, or that Spark would parse as nested fields or expressions.
CLASHING_NAMES = (
    "_kept0",
    "a.b",
    "best",
    "block",
    "bucket",
    "content",
    "fingerprint",
    "key",
    "lane",
    "line",
    "lines",
    "member",
    "row",
    "score",
    "size",
    "start",
    "totals",
    "vector",
    "x y`",
)

_SYLLABLES = (
    "an",
    "ble",
    "co",
    "der",
    "é",
    "fi",
    "gu",
    "ho",
    "ing",
    "lo",
    "mi",
    "ne",
    "ost",
    "ra",
    "tion",
    "ü",
)


def make_prose(seed: int, num_words: int = 120) -> str:
    """Generate text from random pseudo-words, fifteen per line."""
    rng = random.Random(seed)
    words = [
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(num_words)
    ]
    return "\n".join(
        " ".join(words[i : i + 15]).capitalize() + "." for i in range(0, num_words, 15)
    )


def make_junk_text(seed: int, num_words: int = 120) -> str:
    return " ".join(
        f"{word.upper()}$$$" for word in make_prose(seed, num_words).split()
    )


def make_documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Build a documents DataFrame from (doc_id, text) or (doc_id, text, source) tuples."""
    records = [
        (doc_id, text, None, source[0] if source else "s", len(text or ""))
        for doc_id, text, *source in rows
    ]
    return create_local_dataframe(spark, records, DOCUMENT_SCHEMA).coalesce(3)


def with_clashing_columns(df: DataFrame) -> DataFrame:
    return df.select("*", *(lit("mine").alias(name) for name in CLASHING_NAMES))
