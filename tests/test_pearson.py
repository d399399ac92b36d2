"""Tests for user-user and item-item Pearson correlation."""

from __future__ import annotations

import pytest

from tastemesh.operators import pearson, tiling
from tastemesh.operators.overlaps import ITEMS, USERS, AnchoredSets
from tastemesh.sources.tables import SCHEMAS, literal_table
from tests import brute_force
from tests.datasets import EXAMPLE_TRAIN, random_ratings
from tests.support import (
    assert_approx_equal,
    collect_by_key,
    pairs_table,
    ratings_table,
)

WORKED_CORRELATIONS = {
    (1, 2): (3, 1.0),
    (1, 3): (3, -1.0),
    (1, 4): (2, 0.0),
    (1, 5): (2, 1.0),
    (2, 3): (4, -0.831521841),
    (2, 4): (3, 0.755928946),
    (2, 5): (4, 0.286972022),
    (5, 7): (1, 0.0),
    (1, 404): (0, 0.0),
}


def test_listed_pair_correlations_match_hand_computed_values(spark):
    user_pairs = literal_table(spark, WORKED_CORRELATIONS, SCHEMAS["user_pairs"])
    actual = pearson.correlate_listed_users(
        ratings_table(spark, EXAMPLE_TRAIN), user_pairs
    )
    assert collect_by_key(actual) == WORKED_CORRELATIONS


@pytest.mark.parametrize("tile_rows", [3, tiling.TILE_ROWS])
@pytest.mark.parametrize("axis", [USERS, ITEMS], ids=lambda axis: axis.kind)
def test_all_pairs_match_brute_force(spark, monkeypatch, axis, tile_rows):
    monkeypatch.setattr(tiling, "TILE_ROWS", tile_rows)
    ratings = random_ratings(seed=7)
    reference_ratings = ratings if axis is USERS else brute_force.transpose(ratings)
    actual = pearson.compute_correlations(ratings_table(spark, ratings), axis)
    assert_approx_equal(
        collect_by_key(actual), brute_force.user_correlations(reference_ratings)
    )


def test_correlation_is_invariant_to_per_user_rating_offsets(spark):
    ratings = random_ratings(seed=8)
    shifted = {
        (user, item): r + 1e9 * (user % 3) for (user, item), r in ratings.items()
    }
    actual = pearson.compute_correlations(ratings_table(spark, shifted), USERS)
    assert_approx_equal(collect_by_key(actual), brute_force.user_correlations(ratings))


def test_hot_item_is_excluded_from_user_pair_generation(spark):
    interactions = [(user, item) for user in range(400) for item in (0, 1 + user // 2)]
    sets = AnchoredSets(USERS.members(pairs_table(spark, interactions)))
    assert sets.shared_elements().count() == 200
