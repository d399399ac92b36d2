"""Tests for stored tables: merges, idempotency and recovery from interrupted writes."""

from __future__ import annotations

import math
from pathlib import Path

import pytest

from tastemesh.operators.item_based import ItemSimilarityIndex
from tastemesh.sources.tables import literal_table
from tastemesh.stores import table as table_module
from tastemesh.stores.predictions import PredictionStore
from tastemesh.stores.ratings import HISTORY, MeanStore, RatingStore
from tastemesh.stores.similar_items import SimilarItemStore
from tastemesh.stores.table import VersionedTable
from tests import brute_force
from tests.support import (
    collect_by_key,
    log_table,
    pairs_table,
    rows_read,
    similarity_table,
    stopping_before,
)


@pytest.fixture
def rows(spark):
    return lambda values: literal_table(
        spark, values.items(), "key bigint, value string"
    )


@pytest.fixture
def table(location):
    return VersionedTable(location, ["key"])


def test_new_snapshot_preserves_upserts_and_deletes(table, rows, monkeypatch):
    monkeypatch.setattr(table_module, "MAX_CHANGE_FOLDERS", 3)
    expected = {1: "a", 2: "b", 3: "c"}
    table.replace(rows(expected), {"owner": "tests"})
    first_version = table.read()
    merges = [
        ({2: "B"}, [1]),
        ({4: None}, [2]),
        ({1: "A"}, []),
        ({2: "b2"}, [3]),
        ({}, [4, 9]),
    ]
    for upserts, deletes in merges:
        table.merge(rows(upserts), rows(dict.fromkeys(deletes)))
        expected = {
            k: v for k, v in {**expected, **upserts}.items() if k not in deletes
        }
        assert collect_by_key(table.read(), 1) == expected
    assert collect_by_key(first_version, 1) == {1: "a", 2: "b", 3: "c"}
    assert table.properties() == {"owner": "tests"}
    assert len(table.superseded_folders()) == 4


def test_small_changes_are_compacted_without_rewriting_snapshot(
    table, rows, location, monkeypatch
):
    monkeypatch.setattr(table_module, "MAX_CHANGE_FOLDERS", 2)
    expected = {key: str(key) for key in range(20_000)}
    table.replace(rows(expected))
    table.insert_new(rows({-1: "new"}))
    for upserts, deletes in [
        ({2: "B"}, [1]),
        ({1: "A"}, [2, 3]),
        ({3: None}, []),
        ({}, [4]),
    ]:
        table.merge(rows(upserts), rows(dict.fromkeys(deletes)))
        expected = {
            k: v for k, v in {**expected, **upserts}.items() if k not in deletes
        }
    assert collect_by_key(table.read(), 1) == {**expected, -1: "new"}
    assert collect_by_key(table.lookup(rows({1: None, 2: None, 5: None})), 1) == {
        1: "A",
        5: "5",
    }
    assert [name for name in location.children() if "snapshot" in name] == [
        "000000001-snapshot"
    ]
    assert len(table.superseded_folders()) == 4


def test_merging_one_rating_avoids_full_scan(spark, location):
    log = spark.range(200_000).selectExpr(
        "id AS seq_no",
        "id div 4 AS user_id",
        "id div 40 * 4 + id % 4 AS item_id",
        "3D AS rating",
    )
    mean_store = MeanStore(location / "means")
    similarity_store = SimilarItemStore(location / "similar")
    mean_store.merge(log, HISTORY)
    similarity_store.initialize(log)
    batch = log_table(spark, [(1, 25_000, 10_004, 5.0)])
    assert 0 < rows_read(spark, lambda: mean_store.merge(batch)) < 20_000
    assert 0 < rows_read(spark, lambda: similarity_store.merge(batch)) < 30_000
    assert collect_by_key(mean_store.read().filter("id = 25000")) == {
        ("user", 25_000): (5, 3.4)
    }
    assert collect_by_key(similarity_store.read().filter("item_b = 10005")) == {
        (10_004, 10_005): 10 / 11
    }


def test_insert_new_skips_existing_keys(table, rows):
    table.replace(rows({1: "a", 2: "b"}))
    table.merge(rows({}), deletes=rows({2: None}))
    table.insert_new(rows({1: "x", 2: "y", 3: "z"}))
    assert collect_by_key(table.read(), 1) == {1: "a", 2: "y", 3: "z"}
    table.merge(rows({3: "c"}))
    assert collect_by_key(table.read(), 1) == {1: "a", 2: "y", 3: "c"}


def test_merge_is_applied_once_per_label(table, rows):
    for value, label in [
        ("a", "day-1"),
        ("b", "day-11"),
        ("c", "day-1"),
        ("d", "day-11"),
    ]:
        table.merge(rows({1: value}), label=label)
    assert collect_by_key(table.read(), 1) == {1: "b"}


def test_read_ignores_incomplete_snapshot(table, rows, location):
    table.replace(rows({1: "a"}))
    incomplete_dir = Path(location.path, "000000002-snapshot")
    incomplete_dir.mkdir()
    (incomplete_dir / "part-0.parquet").write_bytes(b"PAR1")
    assert collect_by_key(table.read(), 1) == {1: "a"}
    table.merge(rows({2: "b"}))
    assert collect_by_key(table.read(), 1) == {1: "a", 2: "b"}


@pytest.mark.parametrize("order", [(0, 1), (1, 0)])
def test_rating_merge_is_order_independent_and_idempotent(spark, location, order):
    batches = [
        [(1, 1, 1, 2.0), (2, 2, 2, 1.0), (3, None, 1, 3.0), (3, None, 1, 3.0)],
        [(4, 2, 2, 4.5), (5, 1, 1, math.nan)],
    ]
    store = RatingStore(location)
    assert (
        store.merge(log_table(spark, [(900, 1, 1, 5.0), (901, 3, 3, 3.0)]), HISTORY)
        == 0
    )
    for i in (*order, order[0]):
        assert store.merge(log_table(spark, batches[i])) == 1
    assert collect_by_key(store.read()) == {(1, 1): 2.0, (2, 2): 4.5, (3, 3): 3.0}
    assert sorted(row.seq_no for row in store.set_aside().collect()) == [3, 5]


def test_mean_store_recovers_from_interruption_between_table_writes(spark, location):
    store = MeanStore(location)
    store.merge(
        log_table(spark, [(1, 1, 1, 1e18), (2, 2, 1, 2.0), (3, 3, 3, 1.0)]), HISTORY
    )
    batch = log_table(spark, [(1, 1, 1, 4.0), (2, 1, 2, 5.0)])
    with stopping_before("means"):
        store.merge(batch)
    store.merge(batch)
    assert collect_by_key(store.read()) == {
        ("user", 1): (2, 4.5),
        ("user", 2): (1, 2.0),
        ("user", 3): (1, 1.0),
        ("item", 1): (2, 3.0),
        ("item", 2): (1, 5.0),
        ("item", 3): (1, 1.0),
    }


def test_similar_items_are_added_removed_and_rescored_once(spark, location):
    history = [(1, 1), (1, 2), (2, 3), (3, 3), (2, 4), (3, 4), (4, 5), (8, 8), (8, 9)]
    batch = [(5, 1), (6, 1), (7, 4), (4, 6), (None, 8)]
    store = SimilarItemStore(location)
    store.initialize(pairs_table(spark, history))
    with stopping_before("pairs"):
        store.merge(pairs_table(spark, batch))
    assert collect_by_key(store.merge(pairs_table(spark, batch))) == {
        (1, 2): (1.0, None, "removed"),
        (3, 4): (1.0, 2 / 3, "rescored"),
        (5, 6): (None, 1.0, "added"),
    }
    assert store.merge(pairs_table(spark, batch)).isEmpty()
    assert collect_by_key(store.read()) == brute_force.similar_items(
        history + batch[:-1]
    )


def test_predictions_update_when_ratings_or_item_means_change(spark, location):
    pairs = pairs_table(spark, [(1, 2), (5, 3), (6, 4)])
    store = PredictionStore(
        location, pairs, ItemSimilarityIndex(similarity_table(spark, {(1, 2): 0.8}))
    )
    store.merge(
        log_table(spark, [(1, 1, 1, 2.0), (2, 2, 3, 1.0), (3, 3, 4, 4.5)]), HISTORY
    )
    assert collect_by_key(store.read()) == {(1, 2): 2.0, (5, 3): 1.0, (6, 4): 4.5}
    for _ in range(2):
        store.merge(log_table(spark, [(1, 1, 1, 4.0), (2, 7, 3, 2.0), (3, 5, 3, 5.0)]))
        assert collect_by_key(store.read()) == {(1, 2): 4.0, (5, 3): 1.5, (6, 4): 4.5}
