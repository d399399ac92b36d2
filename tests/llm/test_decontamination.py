"""Tests for detecting and removing benchmark n-gram overlaps."""

from __future__ import annotations

import random

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tastemesh.llm import decontamination, queries, queries_sql
from tastemesh.sources.tables import literal_table
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    benchmark_hits,
    docs_table,
    generate_text,
    with_conflicting_columns,
)
from tests.support import assert_matches_sql, collect_by_key

BENCHMARK_SCHEMA = "item_id bigint, text string"
QUESTION = "Which of the twelve moons is the farthest from its ringed planet today"

short_texts = st.lists(st.sampled_from(["a ", "a ", "B,", "é-"]), max_size=30).map(
    "".join
)


@settings(deadline=None, max_examples=200)
@given(st.lists(short_texts, max_size=4), st.lists(short_texts, min_size=1, max_size=4))
def test_benchmark_matcher_matches_brute_force(item_texts, texts):
    items = [(str(i), text) for i, text in enumerate(item_texts)]
    texts = [*texts, "".join(texts[:1] + item_texts)]
    columns = [pa.array([item[i] for item in items], pa.string()) for i in range(2)]
    matcher = decontamination.BenchmarkMatcher(
        pa.table(columns, ["item_id", "text"]), 10
    )
    n_words, _, item_ids, spans, _ = matcher.match(pa.array(texts))
    n_hit = [sum(end - start for start, end in doc_spans) for doc_spans in spans]
    actual = list(zip(n_words, n_hit, map(sorted, item_ids), strict=True))
    assert actual == [benchmark_hits(text, items) for text in texts]


@pytest.mark.parametrize("automaton_bytes", [decontamination.MAX_AUTOMATON_BYTES, 300])
def test_overlaps_match_brute_force(spark, monkeypatch, automaton_bytes):
    monkeypatch.setattr(decontamination, "MAX_AUTOMATON_BYTES", automaton_bytes)
    rng = random.Random(5)
    passage = generate_text(rng, 40).split()
    items = [
        (2, QUESTION),
        (10, QUESTION + " or not"),
        (2, "été naïve"),
        (3, None),
        (4, "?!"),
    ]
    items += [(None, "word"), (2, QUESTION)]
    items += [(20 + i, " ".join(passage[i : i + 20])) for i in (0, 8, 20)]
    texts = [*EDGE_CASE_TEXTS, QUESTION.upper(), " ".join(QUESTION.split()[:9])]
    texts += [
        "😀 été, naïve",
        " ".join(passage),
        f"{generate_text(rng, 50_000)} {QUESTION}",
    ]
    docs = with_conflicting_columns(
        docs_table(spark, [*enumerate(texts), (8, texts[8])])
    )
    benchmark = with_conflicting_columns(literal_table(spark, items, BENCHMARK_SCHEMA))
    rows = decontamination.find_overlaps(docs, benchmark).collect()
    assert len(rows) == len(texts) + 1
    for row in rows:
        assert (row.n_words, row.n_hit, row.item_ids) == benchmark_hits(
            texts[row.doc_id], items
        )
    matches = {
        row.doc_id: [texts[row.doc_id][start:end] for start, end in row.spans]
        for row in rows
    }
    assert (matches[10], matches[11], matches[12]) == (
        ["été, naïve"],
        [texts[11]],
        [QUESTION],
    )
    assert {row.longest_match for row in rows if row.doc_id in (8, 12)} == {13}


def test_decontaminate_removes_spans_and_drops_heavily_contaminated_documents(spark):
    filler = "\ufeff😀 " + generate_text(random.Random(6), 30)
    texts = [
        filler,
        f"{filler} {QUESTION}? {filler} {QUESTION}",
        f"{QUESTION} then",
        None,
        "",
    ]
    docs = with_conflicting_columns(docs_table(spark, enumerate(texts)))
    cleaned = decontamination.decontaminate(
        docs, literal_table(spark, [(1, QUESTION)], BENCHMARK_SCHEMA)
    )
    expected = [(0, filler), (1, f"{filler} …? {filler} …"), (3, None), (4, "")]
    assert cleaned.dtypes == docs.dtypes
    assert (
        cleaned.collect()
        == with_conflicting_columns(docs_table(spark, expected)).collect()
    )


def test_empty_tables(spark):
    docs = docs_table(spark, [(1, "a b")])
    benchmark = literal_table(spark, [(1, "a")], BENCHMARK_SCHEMA)
    assert decontamination.find_overlaps(docs.limit(0), benchmark).isEmpty()
    assert collect_by_key(
        decontamination.find_overlaps(docs, benchmark.limit(0)), 1
    ) == {1: (2, 0, [], [], 0)}


def test_overlaps_match_sql_on_sample_corpus(spark, larger_sample_dir):
    result = queries.benchmark_overlap(spark, larger_sample_dir)
    assert_matches_sql(result, queries_sql.BENCHMARK_OVERLAP, larger_sample_dir)
