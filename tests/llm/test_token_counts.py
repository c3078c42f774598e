from functools import cache

import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer, models

from churnloom.llm import jobs
from churnloom.llm.defaults import TOKEN_COUNT_VOCABULARY
from churnloom.llm.token_counts import PrefixTrie, UnigramModel, count_tokens
from tests.helpers import assert_same_rows, physical_plan
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents,
    make_prose,
    with_clashing_columns,
)

PIECES = st.dictionaries(
    st.text("abé", min_size=1, max_size=4), st.integers(-6, -1).map(float), max_size=12
)


def brute_force_segmentation(model, word):
    """Return the token count of the highest-scoring segmentation, found by exhaustive search."""

    @cache
    def score_segmentations(suffix):
        if not suffix:
            return {(0, 0)}
        steps = [
            (end, model.scores[suffix[:end]], 1)
            for end in range(1, len(suffix) + 1)
            if suffix[:end] in model.scores
        ]
        if suffix[0] not in model.scores:
            steps.append((1, model.fallback_score, len(suffix[0].encode())))
        return {
            (score + tail_score, count - n)
            for end, score, n in steps
            for tail_score, count in score_segmentations(suffix[end:])
        }

    return -max(score_segmentations(word))[1]


@pytest.fixture(scope="module")
def model(tokenizer_dir):
    return UnigramModel.from_sentencepiece(f"{tokenizer_dir}/{TOKEN_COUNT_VOCABULARY}")


@pytest.fixture(scope="module")
def tokens_in(model):
    """Return a reference token counter that segments whole texts using Hugging Face's implementation of the model."""
    byte_tokens = [(f"<0x{value:02X}>", 0.0) for value in range(256)]
    tokenizer = Tokenizer(
        models.Unigram(
            [("<unk>", 0.0), *byte_tokens, *model.scores.items()], 0, byte_fallback=True
        )
    )
    return lambda text: len(tokenizer.encode(f" {text}")) if text else 0


@settings(database=None, deadline=None)
@given(
    PIECES,
    st.lists(st.text("abé😀", max_size=9), max_size=20),
    st.sampled_from([3, 1000]),
)
def test_trie_counts_match_brute_force(pieces, words, max_nodes):
    synthetic_model = UnigramModel(pieces)
    trie = PrefixTrie(synthetic_model, max_nodes)
    assert [trie.count(word) for word in words * 2] == [
        brute_force_segmentation(synthetic_model, word) for word in words * 2
    ]


def test_trie_shares_prefixes_and_limits_nodes_for_long_words():
    trie = PrefixTrie(UnigramModel({"a": -1.0, "b": -1.0, "ab": -1.5}))
    assert [trie.count(word) for word in ("abab", "abb", "ab", "abab")] == [2, 2, 1, 2]
    assert len(trie) == len(["", "a", "ab", "aba", "abab", "abb"])
    assert (
        trie.count("ab" * 50_000) == trie.count("ab" * 50_000) == 50_000
        and len(trie) < 100
    )


def test_count_tokens_handles_edge_case_long_and_duplicate_texts(
    spark, model, tokens_in
):
    texts = [*EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS, make_prose(1, 50_000)]
    docs_df = with_clashing_columns(
        make_documents(spark, [(None, text) for text in texts])
    )
    counts_df = count_tokens(
        docs_df.selectExpr("*", "'stale' AS n_tokens"), model, max_trie_nodes=5000
    )
    assert_same_rows(
        counts_df.select("text", "n_tokens"),
        [(text, tokens_in(text)) for text in texts],
    )
    assert_same_rows(counts_df.drop("n_tokens", "n_pre_tokens"), docs_df)
    assert counts_df.filter("text = 'Two WORDS'").first().n_pre_tokens == 2
    assert "Exchange" not in physical_plan(counts_df)
    assert count_tokens(make_documents(spark, []), model).collect() == []


def test_token_count_job_matches_reference_tokenizer(spark, tiny, tokens_in):
    expected = [
        (row["doc_id"], tokens_in(row["text"]))
        for row in pq.read_table(f"{tiny}/documents.parquet").to_pylist()
    ]
    assert_same_rows(
        jobs.document_token_counts(spark, tiny).drop("n_pre_tokens"), expected
    )
