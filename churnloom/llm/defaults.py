"""Defaults shared by the corpus jobs and the pipeline: input paths, the holdout split and tokenizers."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32

from churnloom.llm.encoding import TextEncoder
from churnloom.llm.packing import pack_documents
from churnloom.llm.quality import QualityClassifier

TOKEN_COUNT_VOCABULARY = "piece_bpe_32k.model"
PACKING_TOKENIZER = "byte_bpe_50k.json"
END_OF_DOCUMENT_ID = 0


def read_corpus_table(
    spark: SparkSession, input_dir: str, table_name: str
) -> DataFrame:
    return spark.read.parquet(f"{input_dir.rstrip('/')}/{table_name}.parquet")


def resolve_tokenizer_path(filename: str, tokenizer_dir: str | None = None) -> str:
    """Return the path of a file in ``tokenizer_dir``, which defaults to the ``TOKENIZER_DIR`` environment variable."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], filename)


def is_held_out() -> Column:
    """Return true for a deterministic third of ``doc_id`` values. Null ids are never held out."""
    return (crc32(col("doc_id").cast("string")) % 3).eqNullSafe(1)


def fit_quality_classifier(docs: DataFrame, labels: DataFrame) -> QualityClassifier:
    """Fit a quality classifier, excluding the held-out labels."""
    return QualityClassifier.fit(docs, labels.filter(~is_held_out()))


def pack_for_training(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Pack documents into sequences of 1,024 byte-level BPE tokens.

    Returns one row per document segment, with its token ids and their checksum.
    """
    encoder = TextEncoder.from_file(
        resolve_tokenizer_path(PACKING_TOKENIZER, tokenizer_dir)
    )
    checksum = crc32("token_ids").alias("ids_crc32")
    segments = pack_documents(docs, encoder, END_OF_DOCUMENT_ID)
    return segments.select(
        "doc_id",
        "start",
        "length",
        checksum,
        "doc_tokens",
        "sequence_id",
        "offset",
        "token_ids",
    )
