"""Tests for shuffle volume and disk usage in packing and near-duplicate search (synthetic text)."""

from __future__ import annotations

import random
from pathlib import Path

import pytest

from tastemesh.llm import near_duplicates, packing
from tastemesh.llm.components import star_components
from tastemesh.sources import scratch
from tastemesh.sources.tables import literal_table
from tests.llm.support import docs_table, near_duplicate_components, generate_text
from tests.support import bytes_shuffled, collect_by_key, session_settings


@pytest.fixture(autouse=True)
def without_broadcasts(spark):
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        yield


def make_near_duplicate_pairs(n_pairs, n_words):
    texts = [generate_text(random.Random(seed), n_words) for seed in range(n_pairs)]
    return dict(enumerate([*texts, *(f"{text} more" for text in texts)]))


def test_sequence_assignment_does_not_shuffle_token_ids(spark):
    rng, assigned_rows = random.Random(1), []
    rows = [
        (length, 0, length, rng.randbytes(4 * length)) for length in range(1000, 1040)
    ]
    pieces = literal_table(
        spark, rows, "doc_id bigint, start bigint, length bigint, ids binary"
    )
    n_bytes = bytes_shuffled(
        spark,
        lambda: assigned_rows.extend(packing.assign_to_sequences(pieces).collect()),
    )
    assert sorted(piece[:4] for piece in assigned_rows) == rows
    assert n_bytes < sum(len(row[3]) for row in rows) / 10


def test_shingle_sets_are_shuffled_only_once(spark):
    texts = make_near_duplicate_pairs(10, 5000)
    results = []
    docs = docs_table(spark, texts.items())
    n_bytes = bytes_shuffled(
        spark, lambda: results.append(near_duplicates.find_components(docs))
    )
    assert collect_by_key(results[0], 1) == near_duplicate_components(texts, 80)
    assert n_bytes < 1.5 * len(texts) * 5000 * 8


def test_bucket_matching_is_batched_and_cleans_up_intermediate_tables(
    spark, monkeypatch
):
    texts = make_near_duplicate_pairs(20, 12)
    table_names = []

    def star_components_spy(edges):
        scratch_dir = Path(scratch.new_scratch_location(spark, "unused").path).parent
        table_names.extend(
            marker.parent.name.partition("-")[0]
            for marker in scratch_dir.rglob("_SUCCESS")
        )
        return star_components(edges)

    monkeypatch.setattr(scratch, "MAX_ROWS_PER_BATCH", 1500)
    monkeypatch.setattr(near_duplicates, "star_components", star_components_spy)
    components_df = near_duplicates.find_components(docs_table(spark, texts.items()))
    assert collect_by_key(components_df, 1) == near_duplicate_components(texts, 80)
    assert not {"sketches", "originals"} & set(table_names)
    assert table_names.count("batch") == 3
