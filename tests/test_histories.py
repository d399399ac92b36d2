"""Test that correlating users on overlapping rating histories matches the all-pairs results."""

from __future__ import annotations

import random

import pytest

from tastemesh.functions import packing
from tastemesh.operators import histories, tiling
from tastemesh.operators.user_based import UserBasedPredictor
from tastemesh.plans import neighborhood, neighborhood_sql
from tests.datasets import to_log_rows, write_tables
from tests.support import (
    assert_matches_sql,
    bytes_shuffled,
    pairs_table,
    ratings_table,
    rows_shuffled,
    session_settings,
)


def test_predict_does_not_shuffle_a_row_per_rater_pair(spark):
    rng = random.Random(1)
    ratings = {
        (u, u // 100 * 10 + i): rng.randint(1, 5) for u in range(400) for i in range(10)
    }
    del ratings[0, 0]
    predictor, pairs = UserBasedPredictor(ratings_table(spark, ratings)), [(0, 0)]
    pairs += [(u, (u // 100 * 10 + 10) % 40) for u in range(400)]
    n_rows = rows_shuffled(
        spark, lambda: predictor.predict(pairs_table(spark, pairs)).collect()
    )
    assert n_rows < 10 * len(ratings)


@pytest.mark.parametrize(
    ("plan", "sql", "max_carried"),
    [
        (neighborhood.rater_pool, neighborhood_sql.RATER_POOL, 100),
        (neighborhood.top_user_neighbors, neighborhood_sql.TOP_USER_NEIGHBORS, 100),
        (neighborhood.top_user_neighbors, neighborhood_sql.TOP_USER_NEIGHBORS, 3),
    ],
    ids=["pool", "neighbors", "histories_too_long"],
)
def test_a_blockbuster_and_tiled_items_lose_no_rater(
    spark, tmp_path, monkeypatch, plan, sql, max_carried
):
    monkeypatch.setattr(tiling, "TILE_ROWS", 8)
    monkeypatch.setattr(histories, "MAX_CARRIED_RATINGS", max_carried)
    rng = random.Random(2)
    pairs = {
        (u, i)
        for u in range(700)
        for i in (-1, *(u // 6 + rng.randrange(7) for _ in "abcd"))
    }
    ratings = {pair: rng.randint(1, 10) / 2 for pair in sorted(pairs)}
    data_dir = write_tables(
        tmp_path, {"ratings": to_log_rows(ratings), "test_pairs": list(ratings)[::7]}
    )
    assert_matches_sql(plan(spark, data_dir), sql, data_dir)


def test_history_is_not_reshuffled_per_request(spark, monkeypatch):
    monkeypatch.setattr(histories, "MIN_PACKED_RATINGS", 0)
    rng = random.Random(3)
    ratings = {
        (u, i): rng.uniform(1, 5)
        for u in range(10)
        for i in rng.sample(range(6000), 4500)
    }
    pairs = [(u, i) for u in range(10) for i in range(800) if (u, i) not in ratings]
    predictor = UserBasedPredictor(ratings_table(spark, ratings))
    pairs_df = pairs_table(spark, pairs)
    n_bytes = bytes_shuffled(spark, lambda: predictor.rater_pool(pairs_df).collect())
    assert n_bytes < len(pairs) * 4500 * 8 / 4


def test_extra_neighborhood_sizes_do_not_increase_shuffled_rows(spark):
    rng = random.Random(4)
    ratings = {
        (u, i): rng.randint(1, 5) for u in range(60) for i in range(6) if i != u % 6
    }
    predictor = UserBasedPredictor(ratings_table(spark, ratings))
    pairs_df = pairs_table(spark, [(u, u % 6) for u in range(60)])
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        n_rows_single_size, n_rows_multi_size = (
            rows_shuffled(
                spark,
                lambda s=sizes: predictor.predict_for_sizes(pairs_df, s).collect(),
            )
            for sizes in ([9], range(10))
        )
    assert n_rows_multi_size <= n_rows_single_size


def test_histories_are_not_replicated_to_unrated_items(spark):
    train_df = ratings_table(spark, {(u, u): 3 for u in range(50)})
    packed_df, _ = histories.RatingHistories(train_df)._carry(
        pairs_table(spark, [(u, -1) for u in range(50)])
    )
    assert (
        sum(len(packing.unpack(row.packed)["user_id"]) for row in packed_df.collect())
        == 50
    )


def test_packed_histories_retain_all_raters(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(histories, "MIN_PACKED_RATINGS", 0)
    plan = neighborhood.top_user_neighbors
    sql = neighborhood_sql.TOP_USER_NEIGHBORS
    test_a_blockbuster_and_tiled_items_lose_no_rater(
        spark, tmp_path, monkeypatch, plan, sql, 100
    )
