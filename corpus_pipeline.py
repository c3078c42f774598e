"""Turn raw documents into packed training sequences: filter, remove boilerplate, deduplicate, mix and pack.

Each stage takes a session, the previous stage's output and the input folder. Extra columns are preserved until
packing, regardless of their names. Null IDs and duplicate rows are allowed, and empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from churnloom.llm.columns import restore_columns, stash_columns
from churnloom.llm.defaults import (
    fit_quality_classifier,
    pack_for_training,
    read_corpus_table,
)
from churnloom.llm.line_dedup import remove_boilerplate
from churnloom.llm.mixing import build_mixed_corpus, compute_tempered_shares
from churnloom.llm.simhash import drop_near_duplicates
from churnloom.storage.workspace import materialize


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by a classifier trained on the ``labels`` table, including null and empty texts."""
    return fit_quality_classifier(
        docs, read_corpus_table(spark, sf_dir, "labels")
    ).accepted(docs)


def strip_shared_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove boilerplate lines shared by many sources and recompute ``n_chars``.

    No documents are dropped. A document that would lose every word is a widespread duplicate rather than a page with
    boilerplate, so it is left intact for the next stage to deduplicate. Null and empty texts pass through unchanged.
    """
    cleaned_df = remove_boilerplate(
        stash_columns(docs, doc_id="doc_id", text="text", source="source"),
        spare_copies=True,
    )
    return restore_columns(
        cleaned_df, docs, text="text", n_chars=length("text").cast("long")
    )


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row per near-duplicate cluster: the one with the lowest ID, nulls last.

    Documents are linked when their SimHashes over 3-word shingles are within a Hamming distance of 2.
    """
    return drop_near_duplicates(docs, shingle_words=3, max_distance=2)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Interleave sources by temperature-scaled weight, downsampling any over their share. Null counts as a source."""
    return build_mixed_corpus(docs, compute_tempered_shares(docs))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the mixed documents in order. Return one row per document chunk, with its token IDs."""
    return pack_for_training(docs)


STAGES = [
    ("quality_classifier", keep_good_quality),
    ("line_dedup", strip_shared_lines),
    ("simhash_near_dedup", keep_one_of_each_group),
    ("source_mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing intermediate results as Parquet in the checkpoint folder."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    *intermediate_stages, (_, last_stage) = STAGES
    for _, stage in intermediate_stages:
        docs = materialize(stage(spark, docs, sf_dir))
    return last_stage(spark, docs, sf_dir)
