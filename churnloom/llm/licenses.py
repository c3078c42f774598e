"""Detect each file's license from its header, falling back to the nearest license file up the directory tree.

Headers and license files are matched to templates by cosine similarity of sparse TF-IDF vectors, computed as a join on
terms. The input text is read once, and only license-related passages are shuffled.
"""

import json
import math
import re
from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    array_distinct,
    array_join,
    broadcast,
    call_function,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    exists,
    explode,
    flatten,
    from_json,
    inline,
    lit,
    log,
    lower,
    max_by,
    md5,
    posexplode,
    regexp_extract_all,
    sequence,
    size,
    split,
    sqrt,
    struct,
    to_json,
    transform,
    when,
    xxhash64,
)

from churnloom.llm.license_templates import (
    FULL_TEXTS,
    PROPRIETARY,
    TEMPLATES,
    LicenseText,
    LicenseTemplate,
)
from churnloom.operators.joins import join_lookup
from churnloom.storage.workspace import materialize

MIN_SIMILARITY = 0.7
UNRECOGNISED = "NOASSERTION"

# A line or paragraph containing any of these keywords is treated as a header, regardless of its position in the file.
LEGAL_KEYWORDS = (
    "licen",
    "copyright",
    "rights",
    "permission",
    "redistribut",
    "public domain",
    "unencumbered",
    "cc by",
)

_LICENSE_FILE_PATTERN = r"(?i)(^|/)(licen[sc]e|unlicense|copying)([-_][^/.]+(\.\d+)*)?(\.(txt|md|rst|lesser))?$"
_TERM_PATTERN = r"\p{L}+|\d+(?:\.\d+)?"

# A line containing only comment markers ends a paragraph, just like a blank line.
_PARAGRAPH_BREAK_PATTERN = r"\n[^\p{L}\d\n]*+\n"
_SENTENCE_BREAK_PATTERN = r"[.!?;]\s+"
_LICENSE_REFERENCE_PATTERN = r"\b(licen[sc]e|copying)(\.(txt|md|rst)|\W+file)\b|\b(see|in the file)\W+(licen[sc]e|copying)\b"


def scan_licenses(
    files: DataFrame,
    key: str = "doc_id",
    path: str = "path",
    text: str = "text",
    templates: Sequence[LicenseTemplate] = TEMPLATES,
    legal_keywords: Sequence[str] = LEGAL_KEYWORDS,
    min_similarity: float = MIN_SIMILARITY,
    full_texts: Sequence[LicenseText] = FULL_TEXTS,
) -> DataFrame:
    """Return each row's key and path with its ``license``, ``origin``, ``license_path`` and cosine ``similarity``.

    ``origin`` is ``header``, ``license_file`` (the row is itself a license file) or ``inherited``. If none applies, all
    four columns are null. Each passage is assigned its most similar template. Among a file's passages or a directory's
    license files, the one with the most matching text wins, with ties broken by descending license name. An unmatched
    license file yields ``NOASSERTION`` and still blocks inheritance from parent directories.

    A notice may share a line with other text, such as a copyright holder and year. In that case, an "All rights
    reserved" notice is overridden by any other notice in the file or by a reference to a license file. License files
    are also compared with the ``full_texts`` entries whose titles they contain.

    Null and empty texts have no header, and long texts are not truncated. Rows with a null path do not inherit a
    license. Duplicate keys and rows are allowed, and other columns are ignored.
    """
    if undetectable := [
        name
        for name, body in templates
        if not any(word in body.lower() for word in legal_keywords)
    ]:
        raise ValueError(
            f"Templates of {', '.join(undetectable)} have none of the legal words that mark a header"
        )
    input_df = files.select(key, path, text).toDF("key", "path", "text")
    is_license_file = coalesce(col("path").rlike(_LICENSE_FILE_PATTERN), lit(False))
    scanned = materialize(
        input_df.select(
            "key",
            "path",
            is_license_file.alias("is_license_file"),
            _extract_legal_passages(col("text"), is_license_file, legal_keywords).alias(
                "passages"
            ),
        ).withColumn("content", md5(to_json(struct("is_license_file", "passages"))))
    )
    matches = _score_notices(scanned, templates, legal_keywords)
    if full_texts:
        matches = matches.unionByName(
            _score_full_texts(scanned.filter("is_license_file"), full_texts)
        )
    matches = matches.filter(col("similarity") >= min_similarity)
    file_matches = materialize(
        join_lookup(scanned.drop("passages"), _select_best_matches(matches), "content")
    )

    with_directory = file_matches.withColumn(
        "directory", _parent_directory(col("path"))
    )
    resolved = join_lookup(
        with_directory, _find_nearest_license_files(with_directory), "directory"
    )
    has_own_license = col("match").isNotNull() | col("is_license_file")
    finding = when(has_own_license, _file_finding()).otherwise(col("finding"))
    origin = (
        when(col("is_license_file"), "license_file")
        .when(has_own_license, "header")
        .when(col("finding").isNotNull(), "inherited")
    )
    result = resolved.select(
        "key", "path", finding.license, origin, finding.path, finding.similarity
    )
    return result.toDF(key, path, "license", "origin", "license_path", "similarity")


def _extract_legal_passages(
    text: Column, is_license_file: Column, legal_keywords: Sequence[str]
) -> Column:
    """Extract distinct, lowercased passages to match against the templates.

    These are the lines and paragraphs containing a legal keyword, the concatenation of those paragraphs and, for
    license files, the entire text.
    """

    def has_keyword(passage: Column) -> Column:
        return exists(lit(list(legal_keywords)), passage.contains)

    def extract_passages(lowered: Column) -> Column:
        lines, paragraphs = (
            F.filter(split(lowered, sep), has_keyword)
            for sep in ("\n", _PARAGRAPH_BREAK_PATTERN)
        )
        combined = array(array_join(paragraphs, "\n"), when(is_license_file, lowered))
        return when(
            has_keyword(lowered) | is_license_file,
            array_compact(concat(lines, paragraphs, combined)),
        )

    return array_distinct(transform(array(lower(text)), extract_passages)[0])


def _build_verbatim_pattern(
    phrases: Iterable[str], first_terms: int | None = None
) -> str:
    """Build a regex matching any lowercased phrase, longest first, allowing any separators between terms."""
    tokenized = {
        tuple(re.findall(r"[^\W\d_]+|\d+(?:\.\d+)?", phrase.lower())[:first_terms])
        for phrase in phrases
    }
    alternatives = (
        r"[^\p{L}\d]*+".join(map(re.escape, terms))
        for terms in sorted(tokenized, reverse=True)
    )
    return rf"(?<![\p{{L}}\d])(?<!not )(?:{'|'.join(alternatives)})(?![\p{{L}}\d]|\.\d)"


def _score_notices(
    scanned: DataFrame,
    templates: Sequence[LicenseTemplate],
    legal_keywords: Sequence[str],
) -> DataFrame:
    """Score whole passages (flagged by ``is_whole``) and their parts against the templates by cosine similarity.

    Parts are the sentences containing a legal keyword, their suffixes starting at a template's first words, and any
    verbatim template matches.
    """
    template_texts = [text for _, text in templates]
    prefix = _build_verbatim_pattern(template_texts, first_terms=2)
    sentences = F.filter(
        split("passage", _SENTENCE_BREAK_PATTERN),
        lambda s: exists(lit([*legal_keywords]), s.contains),
    )
    suffixes = transform(
        sentences, lambda s: regexp_extract_all(s, lit(f"(?s){prefix}.*"), 0)
    )
    verbatim = regexp_extract_all(
        "passage", lit(f"(?={prefix}){_build_verbatim_pattern(template_texts)}"), 0
    )
    part = explode(
        array_distinct(concat(array("passage"), sentences, flatten(suffixes), verbatim))
    )

    has_reference = exists(
        "passages", lambda passage: passage.rlike(_LICENSE_REFERENCE_PATTERN)
    ).alias("refers")
    passages = scanned.select("content", has_reference, "passages").withColumn(
        "passage", explode("passages")
    )
    parts = (
        passages.drop("passages")
        .withColumn("part", part)
        .groupBy("content", "refers", "part")
    )
    parts = parts.agg(
        F.max(col("part") == col("passage")).alias("is_whole")
    ).withColumnRenamed("part", "passage")
    return (
        _compute_cosine_similarities(parts, templates)
        .filter(~(col("refers") & _is_partial_proprietary_match()))
        .drop("refers")
    )


def _score_full_texts(
    license_files: DataFrame, full_texts: Sequence[LicenseText]
) -> DataFrame:
    """Score license file passages by cosine similarity to the full texts whose titles they contain."""
    passage = col("passage")
    titles = array(
        *(
            when(passage.rlike(_build_verbatim_pattern([title])), name)
            for name, title, _ in full_texts
        )
    )
    passages = license_files.select(
        "content", explode("passages").alias("passage")
    ).distinct()
    with_titles = passages.withColumn("titles", array_compact(titles)).filter(
        size("titles") > 0
    )
    scores = _compute_cosine_similarities(
        with_titles, [LicenseTemplate(name, text) for name, _, text in full_texts]
    )
    title_matches = scores.filter(array_contains("titles", col("license")))
    return title_matches.drop("titles").withColumn("is_whole", lit(True))


def _is_partial_proprietary_match() -> Column:
    return (col("license") == PROPRIETARY) & ~col("is_whole")


def _compute_term_frequencies(df: DataFrame, text: str, *keys: str) -> DataFrame:
    """Return each distinct ``term`` in a text with its log-scaled ``frequency``."""
    terms = df.select(
        *keys, explode(regexp_extract_all(text, lit(_TERM_PATTERN), 0)).alias("term")
    )
    return terms.groupBy(*keys, "term").agg((1 + log(count("*"))).alias("frequency"))


def _build_inverted_index(
    spark: SparkSession, templates: Sequence[LicenseTemplate]
) -> DataFrame:
    """Index the templates by ``term``, with each term's ``idf`` and ``postings`` of L2-normalized TF-IDF weights."""
    templates_json = json.dumps(
        [{"license": name, "text": text.lower()} for name, text in templates]
    )
    parsed = from_json(
        lit(templates_json), "array<struct<license string, text string>>"
    )
    df = (
        spark.range(1)
        .select(posexplode(parsed).alias("template", "entry"))
        .select("template", "entry.*")
    )
    idf = 1 + log(
        (1 + len(templates)) / (1 + count("*").over(Window.partitionBy("term")))
    )
    weight = col("frequency") * col("idf")
    norm = sqrt(F.sum(weight**2).over(Window.partitionBy("template")))
    vectors = (
        _compute_term_frequencies(df, "text", "template", "license")
        .withColumn("idf", idf)
        .withColumn("norm", norm)
    )
    posting = struct(
        "template", "license", "norm", (weight / col("norm")).alias("unit_weight")
    )
    return vectors.groupBy("term", "idf").agg(collect_list(posting).alias("postings"))


def _compute_cosine_similarities(
    passages: DataFrame, templates: Sequence[LicenseTemplate]
) -> DataFrame:
    """Compute the ``similarity`` of each passage-template pair that shares a term, preserving other columns."""
    keys = [*passages.drop("passage").columns, "number"]
    inverted_index = broadcast(
        materialize(_build_inverted_index(passages.sparkSession, templates))
    )
    hashed = passages.withColumn("number", xxhash64("passage")).repartition(
        "content", "number"
    )
    weight = col("frequency") * coalesce("idf", lit(1 + math.log(1 + len(templates))))
    passage_norm = sqrt(F.sum(weight**2).over(Window.partitionBy("content", "number")))
    vectors = _compute_term_frequencies(hashed, "passage", *keys).join(
        inverted_index, "term", "left"
    )
    products = vectors.withColumn("share", weight / passage_norm).select(
        *keys, "share", inline("postings")
    )
    similarity = F.round(F.sum(col("share") * col("unit_weight")), 9).alias(
        "similarity"
    )
    return products.groupBy(*keys, "template", "license", "norm").agg(similarity)


def _select_best_matches(matches: DataFrame) -> DataFrame:
    """Select the ``match`` with the highest evidence score for each content hash.

    The reported similarity comes from a partial match only if no whole passage matches the same license.
    """
    evidence = when(_is_partial_proprietary_match(), 0.0).otherwise(
        F.round(col("similarity") * col("norm"), 6)
    )
    match = struct("evidence", "license", "similarity")
    by_passage = matches.withColumn("evidence", evidence).groupBy(
        "content", "number", "is_whole"
    )
    best_per_passage = by_passage.agg(
        max_by(match, struct("similarity", match)).alias("match")
    )
    similarity = max_by(
        "similarity", struct("is_whole", "evidence", "similarity")
    ).alias("similarity")
    by_license = best_per_passage.select("content", "is_whole", "match.*").groupBy(
        "content", "license"
    )
    licenses = by_license.agg(F.max("evidence").alias("evidence"), similarity)
    return licenses.groupBy("content").agg(F.max(match).alias("match"))


def _file_finding() -> Column:
    name = coalesce("match.license", lit(UNRECOGNISED)).alias("license")
    return struct("match.evidence", name, "match.similarity", "path")


def _parent_directory(path: Column) -> Column:
    """Return the path up to its last slash, dropping empty and ``.`` segments. The root is an empty string."""
    segments = split(path, "/")
    return array_join(
        F.filter(F.slice(segments, 1, size(segments) - 1), lambda s: ~s.isin("", ".")),
        "/",
    )


def _find_nearest_license_files(files: DataFrame) -> DataFrame:
    """Return the nearest license file's ``finding`` for each ``directory`` that has one in or above it."""
    license_files_by_dir = files.filter("is_license_file").groupBy(
        col("directory").alias("ancestor")
    )
    depth = explode(sequence(lit(0), size(split("directory", "/")))).alias("depth")
    ancestor = call_function(
        "substring_index", col("directory"), lit("/"), col("depth")
    )
    ancestors = (
        files.select("directory")
        .distinct()
        .select("directory", depth)
        .withColumn("ancestor", ancestor)
    )
    candidates = join_lookup(
        ancestors,
        license_files_by_dir.agg(F.max(_file_finding()).alias("finding")),
        "ancestor",
    ).dropna(subset="finding")
    return candidates.groupBy("directory").agg(
        max_by("finding", "depth").alias("finding")
    )
