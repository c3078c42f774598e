import re

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from churnloom.llm import jobs
from churnloom.llm.texts import Texts
from churnloom.llm.url_filter import (
    ALLOW,
    BLOCK,
    GlobAutomaton,
    UrlRule,
    apply_url_rules,
)
from churnloom.storage.workspace import create_local_dataframe
from tests.helpers import assert_same_rows, assert_same_table, physical_plan, run_sql
from tests.llm.corpus import CLASHING_NAMES, with_clashing_columns

GLOBS = st.lists(st.text("abé*?#", min_size=3, max_size=9), max_size=40)
LONG_HOST = "a." * 3000 + "org"
LONG_PATH = "/fr/" + "b" * 2_000_000

# Synthetic URLs with their expected host, path, matching rule and verdict.
URL_VERDICT_CASES = [
    ("http://a.net/", "a.net", "/", "net/", BLOCK),
    ("http://net/x", "net", "/x", "net/", BLOCK),
    ("http://a.net", "a.net", "", None, ALLOW),
    ("http://a.net?q=/", "a.net", "", None, ALLOW),
    ("http://planet/", "planet", "/", None, ALLOW),
    ("http://a.net:80/", "a.net:80", "/", None, ALLOW),
    ("http://a.com/b.net/", "a.com", "/b.net/", None, ALLOW),
    (
        "HTTPS://Ü.Example.NET/en/A#x?y",
        "Ü.example.net",
        "/en/A",
        "example.net/en/",
        ALLOW,
    ),
    ("https://example.net/EN/", "example.net", "/EN/", "net/", BLOCK),
    ("https://myexample.net/en/", "myexample.net", "/en/", "net/", BLOCK),
    (
        "x?u=ftp://example.com/de/\nhttp://b.org/fr/",
        "example.com",
        "/de/\nhttp://b.org/fr/",
        "example.com/de/",
        BLOCK,
    ),
    (f"http://{LONG_HOST}{LONG_PATH}", LONG_HOST, LONG_PATH, "org/fr/", ALLOW),
    ("file:///a.net/", "", "/a.net/", None, ALLOW),
    ("a.net/", "", "", None, ALLOW),
    ("", "", "", None, ALLOW),
    (None, "", "", None, ALLOW),
]


def make_pages(spark, urls):
    return create_local_dataframe(spark, [(url,) for url in urls], "url string")


@settings(database=None, deadline=None, max_examples=200)
@given(GLOBS, st.lists(st.text("abé#", max_size=7), max_size=20))
def test_automaton_matches_sequential_glob_search(globs, texts):
    patterns = [
        re.compile(glob.replace("*", "[^#]*").replace("?", "[^#]")) for glob in globs
    ]
    expected = [
        next((i for i, pattern in enumerate(patterns) if pattern.match(text)), -1)
        for text in texts
    ]
    column = pa.array([text.encode() for text in texts], pa.binary())
    assert (
        GlobAutomaton.of([glob.encode() for glob in globs])
        .first_match(Texts.of(column))
        .tolist()
        == expected
    )


def test_automaton_handles_rules_spanning_multiple_words_and_blocks():
    hosts = [f"site{i}.test".encode() for i in range(3000)]
    matches = GlobAutomaton.of([b"*" + host for host in hosts]).first_match(
        Texts.of(pa.array(hosts[::7]))
    )
    assert matches.tolist() == list(range(0, 3000, 7))


def test_edge_case_and_duplicate_urls_get_expected_verdicts(spark):
    verdicts_df = apply_url_rules(
        make_pages(spark, [row[0] for row in URL_VERDICT_CASES * 2]), jobs.URL_RULES
    )
    assert_same_rows(verdicts_df, URL_VERDICT_CASES * 2)
    assert "Exchange" not in physical_plan(verdicts_df)


def test_wildcards_tie_breaking_and_default_verdict(spark):
    rules = [
        UrlRule(ALLOW, "a?.test"),
        UrlRule(BLOCK, "?B.test"),
        UrlRule(ALLOW, "*", "/*.txt"),
    ]
    urls = [
        "http://aé.test",
        "http://ab.test/",
        "http://a.test/c/d.txt",
        "http://ac.tests",
    ]
    expected = zip(
        urls, ["a?.test", "?B.test", "*/*.txt", None], [ALLOW, BLOCK, ALLOW, BLOCK]
    )
    assert_same_rows(
        apply_url_rules(make_pages(spark, urls), rules, default=BLOCK).drop(
            "host", "path"
        ),
        expected,
    )
    with pytest.raises(ValueError, match="verdict"):
        apply_url_rules(make_pages(spark, urls), [UrlRule("maybe", "test")])


def test_preserves_other_columns_and_accepts_empty_input_or_rules(spark):
    input_df = with_clashing_columns(make_pages(spark, ["http://a.net/"])).selectExpr(
        "*", "1 AS HOST"
    )
    actual = apply_url_rules(input_df, []).first().asDict()
    url_fields = {
        "url": "http://a.net/",
        "host": "a.net",
        "path": "/",
        "rule": None,
        "verdict": ALLOW,
    }
    assert actual == dict.fromkeys(CLASHING_NAMES, "mine") | url_fields
    assert apply_url_rules(make_pages(spark, []), jobs.URL_RULES).collect() == []


def test_url_verdicts_job_matches_sql_spec(spark, small):
    assert_same_table(
        jobs.url_verdicts(spark, small), run_sql(small, jobs.URL_VERDICTS_SQL)
    )
