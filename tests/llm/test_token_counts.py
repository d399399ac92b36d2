"""Tests for cached tokenization and the token count rollup."""

from __future__ import annotations

import os
from collections import Counter
from functools import cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
import tokenizers
from hypothesis import given, settings
from hypothesis import strategies as st

from tastemesh.llm import tokenization
from tastemesh.llm.batches import cache_on_workers, with_derived_columns
from tastemesh.llm.token_counts import TokenRollup
from tastemesh.llm.tokenization import Encoder
from tests.llm.support import EDGE_CASE_TEXTS, docs_table, with_conflicting_columns
from tests.support import collect_by_key, stopping_before

VOCABULARIES = ("word_bpe_49k.json", "byte_bpe_50k.json")
FRAGMENTS = [
    *"aB1.,!?'é×Σİ́😀 \n\t\r\v\x1c\x85\u00a0\u3000",
    "'s",
    "word",
    " the",
    "<|endoftext|>",
]


@cache
def loaded(name):
    tokenizer = tokenizers.Tokenizer.from_file(
        str(Path(os.environ["TOKENIZER_DIR"], name))
    )
    return Encoder.load(name), tokenizer


def assert_matches_reference_encoder(encoder, tokenizer, texts):
    ids, offsets = encoder.encode(pa.array(texts, pa.string()))
    expected = [
        tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
    ]
    assert [
        doc_tokens.tolist() for doc_tokens in np.split(ids, offsets[1:])[:-1]
    ] == expected


@pytest.mark.parametrize("name", VOCABULARIES)
@settings(deadline=None, max_examples=150)
@given(
    st.lists(st.none() | st.lists(st.sampled_from(FRAGMENTS), max_size=40).map("".join))
)
def test_cached_word_encoding_matches_full_text_encoding(name, texts):
    assert_matches_reference_encoder(*loaded(name), texts)


def test_encoding_is_correct_after_cache_reset(monkeypatch):
    monkeypatch.setattr(tokenization, "MAX_CACHE_BYTES", 0)
    for _ in range(2):
        assert_matches_reference_encoder(*loaded(VOCABULARIES[0]), EDGE_CASE_TEXTS)


def test_cache_eviction_retains_frequent_words(monkeypatch):
    monkeypatch.setattr(tokenization, "MAX_CACHE_BYTES", 2000)
    encoder = Encoder.load(VOCABULARIES[0])
    tokenizer = loaded(VOCABULARIES[0])[1]
    cache_misses = Counter()
    encode_words = encoder._encode_words

    def count_and_encode(words):
        cache_misses.update(words)
        return encode_words(words)

    monkeypatch.setattr(encoder, "_encode_words", count_and_encode)
    for batch in [*range(10), *range(10)]:
        rare_words = " ".join(f"rare{batch}x{i}" for i in range(30))
        assert_matches_reference_encoder(encoder, tokenizer, [f"{rare_words} frequent"])
    assert (cache_misses[b" frequent"], cache_misses[b" rare0x29"]) == (1, 2)


def test_worker_reuses_cached_function_across_tasks(spark):
    batch_sizes = []

    def count_calls(values):
        batch_sizes.append(len(values))
        return [[len(batch_sizes)] * len(values)]

    n_tasks = 8 * spark.sparkContext.defaultParallelism
    df = spark.range(n_tasks, numPartitions=n_tasks)
    call_counts_df = with_derived_columns(
        df, "id", "n_calls int", cache_on_workers(spark, count_calls)
    )
    assert max(row.n_calls for row in call_counts_df.collect()) > 1


def test_falls_back_to_full_text_encoding_when_word_splitting_is_unsafe():
    tokenizer = tokenizers.Tokenizer.from_str(loaded(VOCABULARIES[1])[1].to_str())
    tokenizer.pre_tokenizer = tokenizers.pre_tokenizers.ByteLevel(add_prefix_space=True)
    assert_matches_reference_encoder(
        Encoder("spaced", tokenizer.to_str()), tokenizer, ["one\ntwo, three.", "four"]
    )


def compute_expected_totals(docs_by_vocabulary):
    """Recompute rollup totals from scratch for `{vocabulary: [(doc_id, text, lang, source)]}`."""
    totals = Counter()
    for name, docs in docs_by_vocabulary.items():
        encoder, tokenizer = loaded(name)
        for _, text, lang, source in docs:
            n_tokens = len(tokenizer.encode(text or "", add_special_tokens=False))
            totals[source, lang, encoder.version] += np.array(
                [1, n_tokens, len((text or "").encode())]
            )
    return {group: tuple(sums.tolist()) for group, sums in totals.items()}


def test_totals_are_correct_after_inserts_updates_deletes_and_replays(spark, location):
    langs = ["aa", None]
    sources = ["web", "books", None]
    docs_v1 = [
        (i, text, langs[i % 2], sources[i % 3])
        for i, text in enumerate(EDGE_CASE_TEXTS)
    ]
    docs_v1 += [(20, "long words " * 40_000, "aa", "web"), (None, "no id", "aa", "web")]
    encoders = [Encoder.load(name) for name in VOCABULARIES]
    rollup = TokenRollup(spark, location)
    assert rollup.totals().isEmpty()

    duplicates = [docs_v1[3], (3, "w", "zz", "web"), (5, docs_v1[5][1], None, None)]
    assert rollup.commit(
        "a/1",
        encoders,
        with_conflicting_columns(docs_table(spark, docs_v1 + duplicates)),
    )
    assert collect_by_key(rollup.totals(), 3) == compute_expected_totals(
        dict.fromkeys(VOCABULARIES, docs_v1)
    )

    upserts = [
        (3, "moved and longer", "bb", "news"),
        (30, "new", "aa", "web"),
        (4, "back", "aa", "web"),
    ]
    deletes_df = docs_table(spark, [(doc_id, None) for doc_id in (20, 20, 4, 99, None)])
    with stopping_before("000000001-b"):
        rollup.commit("b", encoders, docs_table(spark, upserts), deletes_df)
    assert rollup.commit("b", encoders, docs_table(spark, upserts), deletes_df)
    assert not TokenRollup(spark, location).commit(
        "a/1", encoders, docs_table(spark, docs_v1)
    )
    docs_v2 = [doc for doc in docs_v1 if doc[0] not in (3, 4, 20)] + upserts
    assert collect_by_key(rollup.totals(), 3) == compute_expected_totals(
        dict.fromkeys(VOCABULARIES, docs_v2)
    )

    updated_doc = (30, "counted again under one version", "aa", "web")
    assert rollup.commit("c", encoders[:1], docs_table(spark, [updated_doc]))
    docs_v3 = [updated_doc if doc[0] == 30 else doc for doc in docs_v2]
    assert collect_by_key(rollup.totals(), 3) == compute_expected_totals(
        dict(zip(VOCABULARIES, [docs_v3, docs_v2], strict=True))
    )
    assert spark.read.parquet(f"{location}/000000002-c/deltas").count() == 1


def test_empty_batch_is_recorded(spark, location):
    rollup = TokenRollup(spark, location)
    assert rollup.commit(
        "empty", [Encoder.load(VOCABULARIES[0])], docs_table(spark, [])
    )
    assert not rollup.commit("empty")
    assert rollup.totals().isEmpty()
