"""Corpus jobs. Each job applies one operator to a full table in the input directory.

The directory contains the ``documents``, ``labels``, ``pages`` and ``embeddings`` Parquet tables. Tokenizer files are
loaded from ``tokenizer_dir``, which defaults to the ``TOKENIZER_DIR`` environment variable.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, lower, lpad

from churnloom.llm.defaults import (
    TOKEN_COUNT_VOCABULARY,
    fit_quality_classifier,
    is_held_out,
    pack_for_training,
    read_corpus_table,
    resolve_tokenizer_path,
)
from churnloom.llm.line_dedup import remove_boilerplate
from churnloom.llm.mixing import interleave_sources, compute_tempered_shares
from churnloom.llm.neighbours import NeighbourIndex
from churnloom.llm.quality import ACCEPTANCE_THRESHOLD
from churnloom.llm.simhash import group_near_duplicates
from churnloom.llm.token_counts import UnigramModel, count_tokens
from churnloom.llm.url_filter import ALLOW, BLOCK, UrlRule, apply_url_rules

URL_RULES = (
    UrlRule(BLOCK, "net", "/"),
    UrlRule(ALLOW, "example.net", "/en/"),
    UrlRule(BLOCK, "example.com", "/de/"),
    UrlRule(ALLOW, "org", "/fr/"),
)

# Equivalent DuckDB SQL for the url_verdicts and documents_without_boilerplate jobs.
URL_VERDICTS_SQL = """
WITH rules (verdict, host, path) AS (
    VALUES ('block', 'net', '/'), ('allow', 'example.net', '/en/'), ('block', 'example.com', '/de/'),
           ('allow', 'org', '/fr/')
), urls AS (
    SELECT page_id, parts.path AS path,
           translate(parts.host, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host
    FROM (SELECT page_id, regexp_extract(coalesce(url, ''), '://([^/?#]*)([^?#]*)', ['host', 'path']) parts FROM pages)
)
SELECT page_id, urls.host, urls.path, rules.host || rules.path AS rule, coalesce(verdict, 'allow') AS verdict
FROM urls
LEFT JOIN rules ON ends_with('.' || urls.host, '.' || rules.host) AND starts_with(urls.path, rules.path)
QUALIFY row_number() OVER (PARTITION BY page_id ORDER BY length(rule) DESC) = 1
"""

WITHOUT_BOILERPLATE_SQL = """
WITH lines AS (
    SELECT doc_id, source, unnest(parts) AS line, generate_subscripts(parts, 1) AS number
    FROM (SELECT *, string_split(text, chr(10)) AS parts FROM documents)
), judged AS (
    SELECT *, bare <> '' AND count(DISTINCT source) OVER (PARTITION BY bare) >= 5 AS is_shared
    FROM (SELECT *, trim(line, ' ' || chr(9) || chr(13)) AS bare FROM lines)
)
SELECT doc_id,
       coalesce(string_agg(line, chr(10) ORDER BY number) FILTER (NOT is_shared), min(left(line, 0))) AS text,
       count(line)::int AS n_lines,
       (count(line) FILTER (is_shared))::int AS removed_lines
FROM documents LEFT JOIN judged USING (doc_id)
GROUP BY doc_id
"""


def quality_scores(spark: SparkSession, input_dir: str) -> DataFrame:
    """Score every document for quality. A third are ``held_out`` from training to evaluate the classifier."""
    docs, labels = (
        read_corpus_table(spark, input_dir, name) for name in ("documents", "labels")
    )
    score = fit_quality_classifier(docs, labels).score("text")
    scored = docs.select(
        "doc_id", is_held_out().alias("held_out"), score.alias("score")
    )
    return scored.withColumn(
        "predicted", (col("score") >= ACCEPTANCE_THRESHOLD).cast("int")
    )


def url_verdicts(spark: SparkSession, input_dir: str) -> DataFrame:
    """Allow or block every page using the longest matching rule in ``URL_RULES``. Unmatched pages are allowed."""
    pages = read_corpus_table(spark, input_dir, "pages")
    return apply_url_rules(pages, URL_RULES).select(
        "page_id", "host", "path", "rule", "verdict"
    )


def simhash_groups(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each document's hexadecimal SimHash and the minimum id in its near-duplicate group."""
    groups = group_near_duplicates(read_corpus_table(spark, input_dir, "documents"))
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))


def nearest_embeddings(
    spark: SparkSession, input_dir: str, query_every: int = 50, count: int = 5
) -> DataFrame:
    """Index all embeddings and find the nearest neighbours of those whose id is divisible by ``query_every``."""
    embeddings = read_corpus_table(spark, input_dir, "embeddings")
    result = NeighbourIndex.build(embeddings).search(
        embeddings.filter(col("vec_id") % query_every == 0), count
    )
    return result.nearest.withColumnRenamed("id", "vec_id").withColumn(
        "measured_recall", lit(result.recall)
    )


def document_token_counts(
    spark: SparkSession, input_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Count the words and tokens in each document, using a unigram model with a 32,000-piece vocabulary."""
    model = UnigramModel.from_sentencepiece(
        resolve_tokenizer_path(TOKEN_COUNT_VOCABULARY, tokenizer_dir)
    )
    token_counts = count_tokens(read_corpus_table(spark, input_dir, "documents"), model)
    return token_counts.select("doc_id", "n_pre_tokens", "n_tokens")


def documents_without_boilerplate(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return every document after removing lines that appear in five or more sources."""
    cleaned = remove_boilerplate(read_corpus_table(spark, input_dir, "documents"))
    return cleaned.select("doc_id", "text", "n_lines", "removed_lines")


def source_schedule(spark: SparkSession, input_dir: str) -> DataFrame:
    """Assign each document a slot in an interleaved schedule that downweights the largest sources."""
    docs = read_corpus_table(spark, input_dir, "documents").select("doc_id", "source")
    return interleave_sources(docs, compute_tempered_shares(docs))


def packing_layout(
    spark: SparkSession, input_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack all documents into sequences and return the position of each segment."""
    return pack_for_training(
        read_corpus_table(spark, input_dir, "documents"), tokenizer_dir
    ).drop("token_ids")
