"""Tests for ALS model training, checked against a NumPy reference implementation."""

from __future__ import annotations

from dataclasses import replace

import numpy as np
import pytest

from tastemesh.factorization import solver, training
from tastemesh.factorization.model import AlsParams
from tastemesh.factorization.solver import AlternatingSolver
from tastemesh.sources.tables import literal_table
from tests import brute_force
from tests.datasets import EXAMPLE_PAIRS, EXAMPLE_TRAIN, random_ratings
from tests.support import (
    assert_approx_equal,
    collect_by_key,
    pairs_table,
    ratings_table,
    session_settings,
)

SMALL_ALS_PARAMS = AlsParams(rank=3, iterations=2)

# Use positive and negative IDs well outside the 32-bit range.
RATINGS = {
    ((u - 5) * 2**33, -i * 2**35): r for (u, i), r in random_ratings(seed=11).items()
}


def collect_vectors(df):
    return {row[0]: np.array(row.factors) for row in df.collect()}


def assert_vectors_close(df, expected):
    actual = {key: vector.tolist() for key, vector in collect_vectors(df).items()}
    assert_approx_equal(
        actual, {key: vector.tolist() for key, vector in expected.items()}
    )


def vector_table(spark, key_col, matrix):
    return literal_table(
        spark, enumerate(matrix.tolist()), f"{key_col} bigint, vector array<double>"
    )


@pytest.fixture(scope="module")
def model(spark):
    return training.fit(ratings_table(spark, RATINGS), SMALL_ALS_PARAMS)


@pytest.mark.parametrize(
    "setting", [{"rank": 0}, {"iterations": 0}, {"regularization": 0}]
)
def test_als_params_must_be_positive(setting):
    with pytest.raises(ValueError, match="positive"):
        AlsParams(**setting)


def test_fit_returns_optimal_user_factors_with_original_ids(model):
    expected = brute_force.solve_user_vectors(RATINGS, collect_vectors(model.items))
    actual = collect_vectors(model.users)
    assert actual.keys() == expected.keys()
    assert all(
        np.allclose(actual[user], expected[user], atol=1e-4) for user in expected
    )
    counts = {
        user: len(row) for user, row in brute_force.group_by_user(RATINGS).items()
    }
    assert collect_by_key(model.users.drop("factors"), 1) == counts


def test_cold_start_pairs_are_dropped_or_fall_back_to_means(spark):
    train = ratings_table(spark, EXAMPLE_TRAIN)
    pairs = pairs_table(spark, EXAMPLE_PAIRS)
    fitted = training.fit(train, SMALL_ALS_PARAMS)
    users = collect_vectors(fitted.users)
    items = collect_vectors(fitted.items)
    dot_products = {
        (u, i): users[u] @ items[i] for u, i in EXAMPLE_PAIRS if u != 8 and i != 99
    }
    assert_approx_equal(collect_by_key(fitted.predict(pairs)), dot_products)
    assert_approx_equal(
        collect_by_key(fitted.predict_with_fallback(pairs, train)),
        {
            **{
                pair: (min(max(value, 0), 5), "model")
                for pair, value in dot_products.items()
            },
            (1, 99): (4.0, "user_mean"),
            (8, 10): (3.75, "item_mean"),
            (8, 99): (3.5, "default"),
        },
    )


def test_fit_depends_on_seed_but_not_on_block_size_or_skew_handling(
    spark, model, monkeypatch
):
    monkeypatch.setattr(solver, "MAX_GATHERED_RATINGS", 6)
    monkeypatch.setattr(solver, "MAX_RATINGS_PER_BLOCK", 60)
    ratings = ratings_table(spark, RATINGS)
    initial_factors = collect_vectors(
        training.init_user_factors(model.users, SMALL_ALS_PARAMS)
    )
    users, items = brute_force.alternate(RATINGS, initial_factors, 2)
    for fitted in (model, training.fit(ratings, SMALL_ALS_PARAMS)):
        assert_vectors_close(fitted.users, users)
        assert_vectors_close(fitted.items, items)
    assert_vectors_close(
        solver.solve(ratings, "user", model.items, SMALL_ALS_PARAMS), users
    )
    reseeded = collect_vectors(
        training.fit(ratings, replace(SMALL_ALS_PARAMS, seed=1)).users
    )
    assert not any(np.allclose(reseeded[user], users[user]) for user in users)


def test_solve_handles_ids_spanning_multiple_arrow_batches(spark, model):
    with session_settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "4"}):
        actual = solver.solve(
            ratings_table(spark, RATINGS), "user", model.items, SMALL_ALS_PARAMS
        )
    assert_vectors_close(
        actual, brute_force.solve_user_vectors(RATINGS, collect_vectors(model.items))
    )


def test_reproducible_training_resumes_from_checkpoint(spark, location, monkeypatch):
    params = AlsParams(rank=3, iterations=5)
    ratings = ratings_table(spark, RATINGS)
    original_iterate = AlternatingSolver.iterate
    iteration_counts = []

    def fail_on_second_call(self, users, params, iterations):
        iteration_counts.append(iterations)
        if len(iteration_counts) == 2:
            raise InterruptedError
        return original_iterate(self, users, params, iterations)

    monkeypatch.setattr(AlternatingSolver, "iterate", fail_on_second_call)
    with pytest.raises(InterruptedError):
        training.fit_reproducibly(ratings, location, params)
    resumed = training.fit_reproducibly(ratings.repartition(3), location, params)

    assert iteration_counts == [4, 1, 1]
    users, items = brute_force.alternate(
        RATINGS, brute_force.initial_user_vectors(RATINGS, 3), 5
    )
    assert_vectors_close(resumed.users, users)
    assert_vectors_close(resumed.items, items)
    with pytest.raises(FileExistsError, match="other inputs"):
        training.fit_reproducibly(ratings.limit(10), location, params)


def test_warm_start_reuses_factors_and_initializes_new_users_to_mean(spark, model):
    extended_ratings = {**RATINGS, (1, 0): 4.0, (1, 1): 2.0}
    initial_factors = collect_vectors(model.users)
    initial_factors[1] = np.mean(list(initial_factors.values()), axis=0)
    refitted = training.fit_warm_start(
        model, ratings_table(spark, extended_ratings), iterations=2
    )
    users, items = brute_force.alternate(extended_ratings, initial_factors, 2)
    assert_vectors_close(refitted.users, users)
    assert_vectors_close(refitted.items, items)
