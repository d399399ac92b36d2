"""Tests for user-based prediction on skewed data, where nearly all users rate a few hot items."""

from __future__ import annotations

import random

import numpy as np
import pytest

from tastemesh.operators import cohorts
from tastemesh.operators.overlaps import USERS, AnchoredSets
from tastemesh.plans import accuracy, accuracy_sql, neighborhood, neighborhood_sql
from tastemesh.sources.tables import literal_table
from tests.datasets import to_log_rows, write_tables
from tests.support import (
    assert_matches_sql,
    assert_approx_equal,
    collect_by_key,
    ratings_table,
    started_together,
)

SQL_BY_PLAN = {
    neighborhood.top_user_neighbors: neighborhood_sql.TOP_USER_NEIGHBORS,
    neighborhood.rater_pool: neighborhood_sql.RATER_POOL,
    neighborhood.user_based_recommendations: neighborhood_sql.USER_BASED_RECOMMENDATIONS,
    accuracy.neighborhood_size_sweep: accuracy_sql.NEIGHBORHOOD_SIZE_SWEEP,
}


def make_ratings_with_hot_items(n_users, n_hot_items):
    rng, pairs = random.Random(n_hot_items), set()
    for user in range(n_users):
        pairs.update(
            (user, -1 - item) for item in range(n_hot_items) if rng.random() < 0.9
        )
        pairs.update(
            (user, user // 3 + rng.randrange(6)) for _ in range(rng.randint(0, 3))
        )
    return {pair: rng.randint(2, 10) / 2 for pair in sorted(pairs)}


def make_anchored_sets(spark, ratings, target_users=None):
    return AnchoredSets(
        USERS.members(ratings_table(spark, ratings), "rating"), target_users
    )


@pytest.fixture(scope="module")
def comparisons(request, spark, tmp_path_factory):
    data_dirs = {}
    for n in (2, 3):
        ratings = make_ratings_with_hot_items(700, n)
        tables = {"ratings": to_log_rows(ratings), "test_pairs": list(ratings)[::11]}
        data_dirs[n] = write_tables(tmp_path_factory.mktemp("blockbusters"), tables)

    def compare(plan, n_blockbusters):
        data_dir = data_dirs[n_blockbusters]
        assert_matches_sql(plan(spark, data_dir), SQL_BY_PLAN[plan], data_dir)

    with started_together(request, compare) as futures:
        yield futures


@pytest.mark.parametrize(
    ("plan", "n_blockbusters"),
    [*((plan, 3) for plan in SQL_BY_PLAN), (accuracy.neighborhood_size_sweep, 2)],
)
def test_results_match_all_pairs_reference(request, comparisons, plan, n_blockbusters):
    comparisons[request.node.name].result()


def test_pair_count_scales_at_most_linearly_with_users(spark):
    def count_pairs(n_users):
        sets = make_anchored_sets(spark, make_ratings_with_hot_items(n_users, 3))
        assert sets.max_joined_degree > cohorts.compute_popular_item_threshold(sets)
        correlations = cohorts.CohortCorrelations(sets)
        return correlations.acquaintances.count() + correlations.weights.count()

    assert count_pairs(7000) < 10 * count_pairs(700)


def test_single_user_request_joins_only_their_items(spark):
    ratings = make_ratings_with_hot_items(300, 0)
    sets = make_anchored_sets(
        spark, ratings, literal_table(spark, [(1,)], "user_id bigint")
    )
    joined_items = {row.element for row in sets.members.collect()}
    assert joined_items == {item for user, item in ratings if user == 1}


def test_approximate_predictions_match_brute_force_on_dense_matrix(spark, tmp_path):
    matrix = np.random.default_rng(0).integers(1, 11, (5600, 6)) / 2
    pairs = [(user, user % 6) for user in range(0, 5600, 233)]
    ratings = {pair: float(rating) for pair, rating in np.ndenumerate(matrix)}
    data_dir = write_tables(
        tmp_path, {"ratings": to_log_rows(ratings), "test_pairs": pairs}
    )
    matrix[tuple(np.transpose(pairs))] = np.nan

    expected = {}
    for user, item in pairs:
        user_ratings, other_ratings = (
            matrix[user] + 0 * matrix,
            matrix + 0 * matrix[user],
        )
        x, y = (
            values - np.nanmean(values, axis=1, keepdims=True)
            for values in (user_ratings, other_ratings)
        )
        norm_product = np.sqrt(np.nansum(x * x, axis=1) * np.nansum(y * y, axis=1))
        weights = (np.nansum(x * y, axis=1) / np.maximum(norm_product, 1e-9)).round(9)
        neighbors = np.argsort(
            np.where(np.isnan(matrix[:, item]), 0, weights), kind="stable"
        )[-10:]
        deviations = matrix[neighbors, item] - np.nanmean(
            np.delete(matrix[neighbors], item, 1), axis=1
        )
        offset = max(np.average(deviations, weights=weights[neighbors]), 0)
        expected[user, item] = (min(np.nanmean(matrix[user]) + offset, 5), 10)
    assert_approx_equal(
        collect_by_key(neighborhood.user_based_approximate(spark, data_dir)), expected
    )
