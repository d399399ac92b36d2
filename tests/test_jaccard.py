"""Tests for exact Jaccard similarity search and grouping by connected components."""

from __future__ import annotations

import random
from collections import defaultdict

import pytest

from tastemesh.operators import jaccard, tiling
from tastemesh.operators.grouping import connected_components, group_similar_items
from tastemesh.operators.overlaps import USERS
from tastemesh.sources.tables import literal_table
from tests import brute_force
from tests.datasets import EXAMPLE_RATINGS, random_ratings
from tests.support import assert_approx_equal, collect_by_key, pairs_table


def test_similarity_threshold_is_inclusive(spark):
    actual = jaccard.find_similar_pairs(pairs_table(spark, EXAMPLE_RATINGS)).drop(
        "n_common"
    )
    assert collect_by_key(actual) == {
        (10, 20): 5 / 7,
        (10, 30): 4 / 7,
        (10, 40): 6 / 7,
        (20, 30): 1 / 2,
        (20, 40): 5 / 6,
        (30, 40): 2 / 3,
        (30, 50): 3 / 4,
        (40, 50): 1 / 2,
    }


@pytest.mark.parametrize("threshold", [0.1, 1 / 3, 0.6, 1.0])
def test_candidate_filters_retain_all_similar_pairs(spark, threshold):
    ratings = random_ratings(seed=1, n_users=60, n_items=150, per_user=14)
    expected = brute_force.item_jaccard(ratings, threshold)
    assert expected
    assert (
        collect_by_key(
            jaccard.find_similar_pairs(pairs_table(spark, ratings), threshold)
        )
        == expected
    )


def test_similar_pairs_match_brute_force_with_large_sets_and_tiling(spark, monkeypatch):
    monkeypatch.setattr(jaccard, "MAX_SORTED_SET", 4)
    monkeypatch.setattr(tiling, "TILE_ROWS", 3)
    ratings = random_ratings(seed=2, n_users=80)
    actual = jaccard.find_similar_pairs(
        pairs_table(spark, ratings), 0.4, axis=USERS, min_common=2
    )
    assert collect_by_key(actual) == brute_force.item_jaccard(
        brute_force.transpose(ratings), 0.4, 2
    )


def test_search_can_be_restricted_to_target_items(spark):
    ratings = random_ratings(seed=3)
    target_ids = {3, 4, 17, 999}
    target_items = literal_table(
        spark, [(item,) for item in target_ids], "item_id bigint"
    )
    actual = jaccard.find_similar_pairs(
        pairs_table(spark, ratings), 0.25, involving=target_items
    )
    all_pairs = brute_force.item_jaccard(ratings, 0.25)
    assert collect_by_key(actual) == {
        pair: score for pair, score in all_pairs.items() if target_ids & set(pair)
    }


@pytest.mark.parametrize("threshold", [0, 1.5])
def test_rejects_out_of_range_threshold(spark, threshold):
    with pytest.raises(ValueError, match="threshold"):
        jaccard.find_similar_pairs(pairs_table(spark, []), threshold)


def test_nearest_items_include_pairs_sharing_only_a_hot_user(spark):
    ratings = random_ratings(seed=4, n_users=25, n_items=70, per_user=3)
    scores = brute_force.similar_items(ratings, threshold=0)
    scores.update({(b, a): score for (a, b), score in scores.items()})
    actual = jaccard.find_nearest_items(pairs_table(spark, ratings), k=4)
    assert_approx_equal(collect_by_key(actual), brute_force.ranked(scores, 4))


def test_long_chain_forms_one_connected_component(spark):
    chain = random.Random(5).sample(range(1000), 60)
    edges = [
        *zip(chain, chain[1:], strict=False),
        (2000, 2001),
        (3000, 3001),
        (3000, 3002),
    ]
    labels = collect_by_key(
        connected_components(literal_table(spark, edges, "a bigint, b bigint")), 1
    )
    components = defaultdict(list)
    for node, label in sorted(labels.items()):
        components[label].append(node)
    assert sorted(components.values()) == [
        sorted(chain),
        [2000, 2001],
        [3000, 3001, 3002],
    ]


def test_groups_items_with_identical_or_transitively_similar_rater_sets(spark):
    overlapping = [(user, 20 - i) for i in range(5) for user in range(i, i + 3)]
    identical = [(50, item) for item in (7, 8, 9)]
    groups = group_similar_items(
        pairs_table(spark, [*overlapping, *identical, (60, 1)])
    )
    assert collect_by_key(groups, 1) == {
        1: (1, 1),
        **dict.fromkeys([7, 8, 9], (7, 3)),
        **dict.fromkeys(range(16, 21), (16, 5)),
    }
