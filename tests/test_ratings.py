"""Tests for rating log validation, deduplication, holdout splits and means."""

from __future__ import annotations

import math

from tastemesh.operators import ratings
from tests.support import collect_by_key, log_table, pairs_table, ratings_table

RATING_LOG = [
    (5, 1, 10, 2.0),
    (1, 1, 10, 4.0),
    (9, 1, 10, math.nan),
    (2, 1, 20, 7.0),
    (3, 2, 10, None),
    (4, None, 10, 3.0),
    (6, 3, 30, math.inf),
]


def test_deduplication_keeps_latest_valid_rating(spark):
    assert collect_by_key(ratings.get_latest_ratings(log_table(spark, RATING_LOG))) == {
        (1, 10): 2.0,
        (1, 20): 7.0,
    }


def test_every_row_is_either_valid_or_invalid(spark):
    log = log_table(spark, RATING_LOG)
    assert collect_by_key(ratings.filter_valid_rows(log), 1).keys() == {1, 2, 5}
    assert collect_by_key(ratings.filter_invalid_rows(log), 1).keys() == {3, 4, 6, 9}


def test_interactions_include_invalid_rating_values(spark):
    interactions = ratings.interactions(log_table(spark, RATING_LOG))
    assert collect_by_key(interactions).keys() == {(1, 10), (1, 20), (2, 10), (3, 30)}


def test_holdout_excludes_all_ratings_of_test_pair_from_train(spark):
    holdout_pairs = pairs_table(spark, [(1, 10), (1, 10), (2, 10), (1, None)])
    split = ratings.split_holdout(log_table(spark, RATING_LOG), holdout_pairs)
    assert collect_by_key(split.train) == {(1, 20): 7.0}
    assert collect_by_key(split.truth) == {(1, 10): 2.0}
    assert collect_by_key(split.pairs).keys() == {(1, 10), (2, 10)}


def test_leave_one_out_means_are_numerically_stable_with_outlier(spark):
    ratings_df = ratings_table(
        spark, {(1, 1): 1e30, (1, 2): 3.0, (1, 3): 4.0, (2, 1): 5.0}
    )
    assert collect_by_key(ratings.leave_one_out_means(ratings_df).drop("rating")) == {
        (1, 1): (2, 3.5),
        (1, 2): (2, 5e29),
        (1, 3): (2, 5e29),
        (2, 1): (0, None),
    }
