"""Tests for MinHash signatures, connected components and near-duplicate removal."""

from __future__ import annotations

import random
from dataclasses import replace

import pyarrow as pa
import pytest

from tastemesh.llm import near_duplicates, queries, queries_sql
from tastemesh.llm.components import star_components
from tastemesh.llm.minhash import MinHasher
from tastemesh.sources.tables import literal_table
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    docs_table,
    find_connected_components,
    near_duplicate_components,
    generate_text,
    with_conflicting_columns,
)
from tests.support import assert_matches_sql, collect_by_key

HASHERS = {80: near_duplicates.DEFAULT_HASHER, 85: queries.NEAR_DUPLICATE_HASHER}


def make_numbered_words(prefix, start, end):
    return " ".join(f"{prefix}{i}" for i in range(start, end))


def test_signature_agreement_estimates_jaccard_similarity():
    hasher = MinHasher()
    texts = [
        make_numbered_words(f"w{pair}x", 0, n_words)
        for pair in range(300)
        for n_words in (104, 89)
    ]
    signatures = hasher.signatures(*hasher.shingle_sets(pa.array(texts)))
    agreement = (signatures[::2] == signatures[1::2]).mean(axis=1)
    assert agreement.mean() == pytest.approx(0.85, abs=0.005)
    assert agreement.std() == pytest.approx(
        (0.85 * 0.15 / hasher.n_hashes) ** 0.5, rel=0.15
    )


def test_false_negative_rate_at_threshold_matches_miss_rate():
    hasher = MinHasher(n_bands=5)
    texts = [
        make_numbered_words(f"w{pair}x", 0, n_words)
        for pair in range(2000)
        for n_words in (104, 84)
    ]
    buckets = (
        hasher.sketch(pa.array(texts))[3].flatten().to_numpy().reshape(len(texts), -1)
    )
    missed = (buckets[::2] != buckets[1::2]).all(axis=1)
    assert missed.mean() == pytest.approx(hasher.miss_rate, abs=0.03)
    assert HASHERS[80].miss_rate < 1e-5
    assert HASHERS[85].miss_rate < 1e-6


def test_star_components_match_union_find_on_chains_and_hubs(spark):
    chain = random.Random(7).sample(range(-20, 100), 40)
    edges = [
        *zip(chain, chain[1:], strict=False),
        *((500, leaf) for leaf in range(400, 450)),
    ]
    edges += [(700, 700), (801, 800), (800, 801)]
    roots = find_connected_components({node for edge in edges for node in edge}, edges)
    components = star_components(literal_table(spark, edges, "a bigint, b bigint"))
    assert collect_by_key(components, 1) == {
        node: root for node, root in roots.items() if node != root
    }


@pytest.mark.parametrize("percent", HASHERS)
def test_components_for_edge_case_texts_threshold_boundaries_and_chains(spark, percent):
    long_text = generate_text(random.Random(8), 60_000)
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "WORD\n",
        "one two",
        "two one",
        "Été",
        "été",
    ]
    texts += [
        make_numbered_words("at", 0, 104),
        make_numbered_words("at", 0, percent + 4),
    ]
    texts += [
        make_numbered_words("by", 0, 104),
        make_numbered_words("by", 0, percent + 3),
    ]
    texts += [
        make_numbered_words("slide", 6 * step, 104 + 6 * step) for step in (3, 0, 2, 1)
    ]
    by_id = dict(enumerate([*texts, long_text, f"{long_text} and more"], -3))
    docs = with_conflicting_columns(docs_table(spark, by_id.items()))
    components = near_duplicates.find_components(docs, HASHERS[percent])
    assert collect_by_key(components, 1) == near_duplicate_components(by_id, percent)


def test_preserves_edges_across_tiles_of_hot_bucket(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "TILE_SHINGLES", 600)
    rng, texts = random.Random(9), []

    def mutate_words(words, n_edits):
        positions = rng.sample(range(len(words)), n_edits)
        return [
            f"x{rng.random()}" if i in positions else word
            for i, word in enumerate(words)
        ]

    for _ in range(60):
        variant = mutate_words(
            make_numbered_words("w", 0, 150).split(), rng.choice([1, 1, 3, 4])
        )
        texts += [" ".join(mutate_words(variant, 1)) for _ in range(rng.choice([1, 2]))]
    rng.shuffle(texts)
    # With a single hash, colliding documents form one hot bucket and cannot match in any other.
    hasher = replace(HASHERS[85], n_bands=1, band_size=1)
    buckets = hasher.sketch(pa.array(texts))[3].to_pylist()
    hot_bucket_texts = {
        i: text
        for i, text in enumerate(texts)
        if buckets[i] == max(buckets, key=buckets.count)
    }
    components = near_duplicates.find_components(
        docs_table(spark, hot_bucket_texts.items()), hasher
    )
    assert collect_by_key(components, 1) == near_duplicate_components(
        hot_bucket_texts, 85
    )


def test_deduplicate_keeps_one_row_per_component(spark):
    text = make_numbered_words("w", 0, 100)
    retained_rows = [
        (1, text),
        (4, None),
        (5, None),
        (6, "the longer"),
        (None, text),
        (None, text),
    ]
    duplicate_rows = [(1, text), (2, text), (3, f"{text} more"), (6, "short")]
    docs = with_conflicting_columns(docs_table(spark, duplicate_rows + retained_rows))
    result = near_duplicates.deduplicate(docs)
    assert result.dtypes == docs.dtypes
    expected = with_conflicting_columns(docs_table(spark, retained_rows)).collect()
    assert sorted(result.collect(), key=str) == sorted(expected, key=str)


def test_empty_table(spark):
    assert near_duplicates.find_components(docs_table(spark, [])).isEmpty()


def test_components_match_sql_on_sample_corpus(spark, larger_sample_dir):
    result = queries.near_duplicate_components(spark, larger_sample_dir)
    assert_matches_sql(result, queries_sql.NEAR_DUPLICATE_COMPONENTS, larger_sample_dir)
