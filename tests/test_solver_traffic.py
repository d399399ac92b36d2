"""Tests for shuffle volume per iteration of the block ALS solver."""

from __future__ import annotations

from tastemesh.factorization import solver, training
from tastemesh.factorization.model import AlsParams
from tastemesh.sources.scratch import materialize
from tests.support import (
    bytes_shuffled,
    ratings_table,
    rows_shuffled,
    rows_written,
    session_settings,
)


def test_iteration_shuffles_community_vectors_about_once(spark, monkeypatch):
    monkeypatch.setattr(solver, "MAX_RATINGS_PER_BLOCK", 2500)
    pairs = [(u, u // 20 * 20 + i) for u in range(1000) for i in range(20)]
    ratings_by_pair = {(u, i): 1 + u * i * 7919 % 401 / 100 for u, i in pairs}
    ratings = ratings_table(spark, ratings_by_pair)
    one_iter_bytes, two_iter_bytes = (
        bytes_shuffled(
            spark, lambda n=n: training.fit(ratings, AlsParams(iterations=n))
        )
        for n in (1, 2)
    )
    total_vector_bytes = 2000 * 10 * 8
    assert two_iter_bytes - one_iter_bytes < 2 * total_vector_bytes


def test_block_local_vectors_are_not_shuffled(spark, monkeypatch):
    monkeypatch.setattr(solver, "MAX_RATINGS_PER_BLOCK", 4000)
    pairs = [(u, u // 20 * 20 + i) for u in range(1000) for i in range(20)]
    ratings = ratings_table(
        spark, {(u, i): 1 + u * i * 7919 % 401 / 100 for u, i in pairs}
    )
    with solver.AlternatingSolver(ratings) as als_solver:
        initial_factors = training.init_user_factors(als_solver.users, AlsParams())
        one_iter_bytes, two_iter_bytes = (
            bytes_shuffled(
                spark, lambda n=n: als_solver.iterate(initial_factors, AlsParams(), n)
            )
            for n in (1, 2)
        )
    total_vector_bytes = 2000 * 10 * 8
    assert two_iter_bytes - one_iter_bytes < total_vector_bytes / 10


def test_half_step_does_not_shuffle_vector_per_rating(spark):
    n_ratings, params = 40_000, AlsParams()
    ratings = spark.range(n_ratings).selectExpr(
        "id % 2000 AS user_id", "id DIV 2000 AS item_id", "1D + id % 7 / 2 AS rating"
    )
    user_factors = materialize(
        training.init_user_factors(spark.range(2000).toDF("user_id"), params), "users"
    )
    n_bytes = bytes_shuffled(
        spark, lambda: solver.solve(ratings, "item", user_factors, params)
    )
    assert n_bytes < n_ratings * 10 * 8 / 4


def test_seeded_initialization_does_not_shuffle_row_per_user(spark):
    ratings = spark.range(3000).selectExpr(
        "id AS user_id", "id % 9 AS item_id", "3D AS rating"
    )
    no_broadcast = session_settings(
        spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}
    )
    with no_broadcast, solver.AlternatingSolver(ratings) as als_solver:
        initial_factors = training.init_user_factors(als_solver.users, AlsParams())
        assert (
            rows_shuffled(
                spark, lambda: als_solver.iterate(initial_factors, AlsParams(), 1)
            )
            < 3000
        )


def test_user_vectors_are_not_shuffled_to_popular_items(spark, monkeypatch):
    monkeypatch.setattr(solver, "MAX_RATINGS_PER_BLOCK", 3000)
    ratings_by_pair = {
        (u, i): 1 + u * i * 7919 % 4001 / 1000 for u in range(3000) for i in range(1, 5)
    }
    with solver.AlternatingSolver(ratings_table(spark, ratings_by_pair)) as als_solver:
        initial_factors = training.init_user_factors(als_solver.users, AlsParams())
        one_iter_bytes, two_iter_bytes = (
            bytes_shuffled(
                spark, lambda n=n: als_solver.iterate(initial_factors, AlsParams(), n)
            )
            for n in (1, 2)
        )
    user_vector_bytes = 3000 * 10 * 8
    assert two_iter_bytes - one_iter_bytes < user_vector_bytes / 4


def test_checkpointed_iteration_is_written_once(spark, location):
    ratings = spark.range(3000).selectExpr(
        "id AS user_id", "id % 9 AS item_id", "3D AS rating"
    )
    params, n_ids = AlsParams(iterations=2), 3009
    n_rows = rows_written(
        spark, lambda: training.fit_reproducibly(ratings, location, params, 1)
    )
    # Three rows per ID: one count, plus one factor vector in each of the two saved models.
    assert n_rows == 3 * n_ids
