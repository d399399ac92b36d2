"""Tests for URL filtering by site rules and term matching. The URLs are fictitious."""

from __future__ import annotations

import re

import pyarrow as pa
from hypothesis import given
from hypothesis import strategies as st

from tastemesh.llm import queries
from tastemesh.llm.url_filter import SiteRule, TermMatcher, classify_urls
from tastemesh.sources.tables import literal_table
from tests.llm.support import read_stored_rows, with_conflicting_columns

PAGES_SCHEMA = "page_id bigint, url string"
LONG_PATH = "/x" * 100_000 + "/xxx"
CASES = {
    "http://A.Example.NET/en/Casino?q#f": (
        "a.example.net",
        "/en/Casino",
        "example.net/en/",
        "allow",
    ),
    "http://example.net/EN/": ("example.net", "/EN/", "net/", "block"),
    "http://notexample.net/en/": ("notexample.net", "/en/", "net/", "block"),
    "http://example.net?/en/": ("example.net", "", None, "allow"),
    "http://example.net:80/": ("example.net:80", "/", None, "allow"),
    "x://example.com/de/?u=http://org/fr/": (
        "example.com",
        "/de/",
        "example.com/de/",
        "block",
    ),
    "://org/fr/\n": ("org", "/fr/\n", "org/fr/", "allow"),
    "http://ÉA.example/essex-specialist": (
        "Éa.example",
        "/essex-specialist",
        None,
        "allow",
    ),
    "http://casino888.example/": ("casino888.example", "/", None, "block"),
    "http://a.example/?q=%43asino": ("a.example", "/", None, "block"),
    "http://cheap-pills.example/": ("cheap-pills.example", "/", None, "block"),
    "http://poker.example/poker": ("poker.example", "/poker", None, "allow"),
    "http://free.example/click": ("free.example", "/click", None, "allow"),
    f"http://a.example{LONG_PATH}": ("a.example", LONG_PATH, None, "block"),
    "example.net/porn": ("", "", None, "block"),
    "": ("", "", None, "allow"),
    None: ("", "", None, "allow"),
}


@given(st.text("ab-1é", max_size=20))
def test_terms_match_only_at_non_letter_boundaries(url):
    weights = {"a": 0.25, "ab": 0.5, "b-a": 0.5, "bab": 1.0}
    _, (soft_terms,), (total_weight,), (rejected,) = TermMatcher([], weights).weigh(
        pa.array([url])
    )
    assert soft_terms == [
        term for term in weights if re.search(f"(?<![abé]){term}(?![abé])", url)
    ]
    assert total_weight == sum(weights[term] for term in soft_terms)
    assert rejected == (len(soft_terms) > 1 and total_weight >= 1)


def test_site_rules_take_precedence_over_terms(spark):
    rows = [*enumerate(CASES), (None, None), (0, next(iter(CASES)))]
    classified_df = classify_urls(
        with_conflicting_columns(literal_table(spark, rows, PAGES_SCHEMA)),
        queries.SITE_RULES,
    )
    assert [row[:5] for row in classified_df.collect()] == [
        (page_id, *CASES[url]) for page_id, url in rows
    ]


def test_block_rule_wins_ties_and_empty_inputs_are_accepted(spark):
    pages = literal_table(spark, [(1, "http://a.example/porn")], PAGES_SCHEMA)
    conflicting_rules = [SiteRule("allow", "example"), SiteRule("block", "example")]
    assert classify_urls(pages, conflicting_rules).first().verdict == "block"
    assert (
        classify_urls(pages, vocabulary=TermMatcher([], {})).first().verdict == "allow"
    )
    assert classify_urls(pages.limit(0)).isEmpty()


def test_classifies_every_sample_page(spark, sample_dir):
    urls = {
        page["page_id"]: page["url"] for page in read_stored_rows(sample_dir, "pages")
    }
    rows = queries.url_verdicts(spark, sample_dir).collect()
    assert sorted(row.page_id for row in rows) == sorted(urls)
    assert all(f"://{row.host}{row.path}" in urls[row.page_id] for row in rows)
