"""Tests that operators using shared rating histories match join-based results with less shuffle."""

from __future__ import annotations

import random

import pytest

from tastemesh.operators import histories, jaccard, tiling
from tastemesh.operators.item_based import ItemBasedPredictor, ItemSimilarityIndex
from tastemesh.operators.ratings import with_mean
from tastemesh.operators.user_based import UserBasedPredictor
from tastemesh.plans import accuracy, accuracy_sql, neighborhood, neighborhood_sql
from tastemesh.plans.dataset import Dataset
from tastemesh.sources.scratch import materialize
from tests.datasets import to_log_rows, write_tables
from tests.support import (
    assert_matches_sql,
    pairs_table,
    ratings_table,
    rows_read,
    rows_shuffled,
    session_settings,
    similarity_table,
)

# 40 users and 60 items; each user requests predictions for a third of the items and rated the rest.
REQUESTED_PAIRS = [(u, i) for u in range(40) for i in range(60) if (u + i) % 3 == 0]
TRAIN_RATINGS = {
    (u, i): 1 + i % 4 + u * i % 2 for u in range(40) for i in range(60) if (u + i) % 3
}


@pytest.fixture(autouse=True)
def packed_at_any_size(monkeypatch):
    monkeypatch.setattr(histories, "MIN_PACKED_RATINGS", 0)


@pytest.fixture
def no_broadcasts(spark):
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        yield


@pytest.fixture
def mixed_dir(tmp_path, monkeypatch) -> str:
    """Write tables with a hot item, tiled and untiled items, an unrated item and an unknown user."""
    monkeypatch.setattr(tiling, "TILE_ROWS", 16)
    rng = random.Random(5)
    pairs = {(u, u // 24 * 4 + rng.randrange(4)) for u in range(700) for _ in range(5)}
    pairs |= {(u, -1) for u in range(700)}
    ratings = {pair: rng.randint(1, 10) / 2 for pair in sorted(pairs)}
    test_pairs = [
        *list(ratings)[::7],
        *((u, 2**40) for u in range(0, 700, 9)),
        (9999, 3),
    ]
    item_pairs = [(i, j) for i in range(120) for j in (i + 1, i + 2, 2**40)]
    item_pairs += [(-1, i) for i in (*range(0, 120, 2), 2**40)]
    similarities = [
        (n, *pair, rng.randint(-2, 9) / 10) for n, pair in enumerate(item_pairs)
    ]
    tables = {
        "ratings": to_log_rows(ratings),
        "test_pairs": test_pairs,
        "stored_similarities": similarities,
    }
    return write_tables(tmp_path, tables)


def test_blended_predictions_with_shared_histories_match_sql(spark, mixed_dir):
    blended = neighborhood.blended_predictions(spark, mixed_dir)
    assert_matches_sql(blended, neighborhood_sql.BLENDED_PREDICTIONS, mixed_dir)


def test_similarities_are_not_shuffled_per_request(spark, no_broadcasts):
    train = ratings_table(spark, TRAIN_RATINGS)
    pairs = pairs_table(spark, REQUESTED_PAIRS)
    index = ItemSimilarityIndex(
        similarity_table(spark, {(a, b): 0.5 for b in range(60) for a in range(b)})
    )
    predictor = ItemBasedPredictor(
        train, index, histories=histories.RatingHistories(train)
    )
    assert (
        rows_shuffled(spark, lambda: predictor.neighbors(pairs).collect()) < 2 * 60 * 59
    )


@pytest.mark.parametrize("kind", ["user", "item"])
def test_precomputed_means_avoid_rescanning_ratings(spark, kind):
    train = materialize(ratings_table(spark, TRAIN_RATINGS), "train")
    pairs = pairs_table(spark, REQUESTED_PAIRS)
    actual = with_mean(pairs, train, kind, histories.RatingHistories(train).means)
    assert rows_read(spark, actual.collect) < len(TRAIN_RATINGS)
    assert sorted(actual.collect()) == sorted(with_mean(pairs, train, kind).collect())


def test_neighbors_are_aggregated_per_request_before_shuffle(spark, no_broadcasts):
    predictor = UserBasedPredictor(ratings_table(spark, TRAIN_RATINGS))
    pairs = pairs_table(spark, REQUESTED_PAIRS)
    predictions = predictor.predict(pairs)
    assert rows_shuffled(spark, predictions.collect) < 5 * len(REQUESTED_PAIRS)
    assert {row.n_neighbors for row in predictions.collect()} == {10}


def test_item_pearson_does_not_shuffle_a_row_per_co_rating(spark, tmp_path):
    data_dir = write_tables(tmp_path, {"ratings": to_log_rows(TRAIN_RATINGS)})
    correlate = neighborhood.item_pearson_similarities
    assert rows_shuffled(spark, lambda: correlate(spark, data_dir).collect()) < 2 * len(
        TRAIN_RATINGS
    )


def test_blockwise_jaccard_matches_prefix_filtering(spark, mixed_dir):
    dataset = Dataset(spark, mixed_dir)
    blockwise_pairs, prefix_pairs = (
        sorted(
            jaccard.find_similar_pairs(
                dataset.split.train, 0.02, min_common=2, histories=h
            ).collect()
        )
        for h in (dataset.histories, None)
    )
    assert blockwise_pairs == prefix_pairs
    assert {row.item_a == -1 for row in blockwise_pairs} == {True, False}


def test_blockwise_similarity_source_comparison_matches_sql(spark, mixed_dir):
    comparison = accuracy.similarity_source_comparison(spark, mixed_dir)
    assert_matches_sql(comparison, accuracy_sql.SIMILARITY_SOURCE_COMPARISON, mixed_dir)
