"""Tests for suffix automata, cross-parsing and language identification."""

from __future__ import annotations

import random
import re
import zlib

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tastemesh.llm import language_id, queries
from tastemesh.llm.cross_parsing import (
    BLOCK_SYMBOLS,
    Alphabet,
    EncodedBlocks,
    PhraseParser,
)
from tastemesh.llm.suffix_automaton import SuffixAutomaton
from tests.llm.support import (
    SYLLABLES,
    docs_table,
    generate_text,
    read_stored_rows,
    with_conflicting_columns,
)
from tests.support import collect_by_key

ALPHABET = Alphabet(["abcé"])


@given(st.lists(st.text("abc", max_size=12), max_size=4), st.text("abcd", max_size=25))
def test_automaton_finds_longest_match_at_each_position(samples, text):
    automaton = SuffixAutomaton(sample.encode() for sample in samples)
    expected = [
        max(
            (end - i for i in range(end) if any(text[i:end] in s for s in samples)),
            default=0,
        )
        for end in range(1, len(text) + 1)
    ]
    assert [
        length for _, length in automaton.longest_matches(text.encode())
    ] == expected


def count_phrases(text, samples):
    def normalize(text):
        return re.sub("[^abcéz]+", " ", f" {text.lower()} ")

    text, samples, n_phrases, phrase = (
        normalize(text),
        [normalize(s) for s in samples],
        0,
        "",
    )
    for position, char in enumerate(text):
        phrase += char
        if position % BLOCK_SYMBOLS == 0 or not any(
            phrase in sample for sample in samples
        ):
            n_phrases, phrase = n_phrases + 1, char
    return n_phrases


@settings(deadline=None, max_examples=60)
@given(
    st.lists(st.text("abcÉ .", max_size=60), min_size=1, max_size=3),
    st.lists(
        st.tuples(st.text("aBcéz 1", max_size=30), st.integers(1, 40)),
        min_size=1,
        max_size=4,
    ),
)
def test_phrase_counts_match_naive_greedy_parse(samples, text_repeats):
    texts = [text * n_repeats for text, n_repeats in text_repeats]
    counts = PhraseParser(samples, ALPHABET).count_phrases(
        EncodedBlocks(*ALPHABET.encode(texts))
    )
    assert counts.tolist() == [count_phrases(text, samples) for text in texts]


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(1)
    rows = [
        (i, generate_text(rng, 40, lang), lang)
        for i, lang in enumerate([*SYLLABLES, "aa", "aa"] * 30)
    ]
    rows += [
        (900, None, "dd"),
        (901, "123", "ee"),
        (902, generate_text(rng, 9), None),
        (None, "ka", "aa"),
    ]
    return language_id.fit(
        with_conflicting_columns(docs_table(spark, rows * 2)), max_passages=100
    )


def test_fit_ignores_documents_without_labels_or_letters(model):
    assert model.languages == sorted(SYLLABLES)


def test_identifies_language_of_unseen_and_edge_case_texts(spark, model):
    rng = random.Random(2)
    cases = [
        (generate_text(rng, 12, lang), lang) for lang in SYLLABLES for _ in range(20)
    ]
    cases += [
        (generate_text(rng, 300, "aa") + " " + generate_text(rng, 60_000, "bb"), "bb")
    ]
    cases += [
        (generate_text(rng, 12, "cc").upper(), "cc"),
        (None, "und"),
        ("", "und"),
        ("12 ½ 😀", "und"),
    ]
    rows = [(i, text, "misleading") for i, (text, _) in enumerate(cases)]
    predictions = language_id.identify_languages(
        with_conflicting_columns(docs_table(spark, rows * 2)), model
    ).collect()
    assert len(predictions) == 2 * len(set(predictions)) == 2 * len(cases)
    for row in predictions:
        assert row.lang_pred == cases[row.doc_id][1]
        assert row.score == 0 if row.lang_pred == "und" else 0.9 < row.score <= 1


def test_filter_drops_documents_in_unknown_languages(spark, model):
    texts = [
        generate_text(random.Random(3), 20),
        None,
        "404",
        "完全不同的文字",
        generate_text(random.Random(3), 20, "bb"),
    ]
    docs = with_conflicting_columns(docs_table(spark, enumerate(texts)))
    rows = docs.collect()
    assert language_id.filter_by_language(docs, model).collect() == [rows[0], rows[4]]
    assert language_id.filter_by_language(docs, model, languages=["bb"]).collect() == [
        rows[4]
    ]
    assert language_id.filter_by_language(docs, model).columns == docs.columns


def test_language_ties_are_broken_alphabetically():
    tied_model = language_id.LanguageModel({"b": ["same words"], "a": ["same words"]})
    languages, scores, _ = tied_model.predict(pa.array(["some words"]))
    assert (languages.to_pylist(), scores.tolist()) == (["a"], [0.5])


def test_predicts_undetermined_without_training_labels(spark):
    empty_model = language_id.fit(docs_table(spark, []))
    assert language_id.identify_languages(docs_table(spark, []), empty_model).isEmpty()
    predictions = language_id.identify_languages(
        docs_table(spark, [(1, "text")]), empty_model
    )
    assert collect_by_key(predictions, 1) == {1: ("und", 0.0, None)}


def test_held_out_accuracy(spark, larger_sample_dir):
    expected = {
        doc["doc_id"]: doc["lang"]
        for doc in read_stored_rows(larger_sample_dir, "documents")
    }
    rows = queries.predicted_languages(spark, larger_sample_dir).collect()
    assert {r.doc_id: r.held_out for r in rows} == {
        i: zlib.crc32(b"%d" % i) % 4 == 2 for i in expected
    }
    correct = [row.lang_pred == expected[row.doc_id] for row in rows if row.held_out]
    assert sum(correct) >= 0.96 * len(correct)
