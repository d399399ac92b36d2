"""Tests for the neighborhood predictors and baselines, using hand-computable examples."""

from __future__ import annotations

import random
from dataclasses import astuple

import pytest

from tastemesh.functions.numeric import RatingScale
from tastemesh.operators import alternating, item_based, recommending
from tastemesh.operators.baselines import BlendWeights, predict_with_biases
from tastemesh.operators.evaluation import error_report, prediction_errors
from tastemesh.operators.item_based import ItemBasedPredictor, ItemSimilarityIndex
from tastemesh.operators.ratings import split_holdout
from tastemesh.operators.user_based import UserBasedPredictor
from tastemesh.plans import neighborhood, neighborhood_sql
from tastemesh.sources.tables import literal_table
from tests import brute_force
from tests.datasets import (
    EXAMPLE_PAIRS,
    EXAMPLE_RATINGS,
    to_log_rows,
    random_ratings,
    write_tables,
)
from tests.support import (
    assert_matches_sql,
    assert_approx_equal,
    collect_by_key,
    log_table,
    pairs_table,
    ratings_table,
    similarity_table,
)


@pytest.fixture(scope="module")
def worked(spark):
    return split_holdout(
        log_table(spark, to_log_rows(EXAMPLE_RATINGS)),
        pairs_table(spark, EXAMPLE_PAIRS),
    )


def order_by_worked_pairs(predictions):
    by_pair = collect_by_key(predictions.select("user_id", "item_id", "prediction"))
    assert by_pair.keys() == set(EXAMPLE_PAIRS)
    return [by_pair[pair] for pair in EXAMPLE_PAIRS]


@pytest.mark.parametrize(
    ("k", "signed", "expected"),
    [
        (10, False, [4.75, 4.0, 4.0, 4.0, 4.0, 5.0, 3.5, 3.5]),
        (None, False, [4.75, 4.0, 4.0, 4.0, 4.0, 5.0, 3.5, 3.5]),
        (1, False, [4.0, 4.0, 4.0, 4.0, 4.0, 5.0, 3.5, 3.5]),
        (10, True, [4.75, 2.25, 4.0, 4.0, 4.0, 5.0, 3.5, 3.5]),
    ],
)
def test_user_based_predictions(worked, k, signed, expected):
    predictions = UserBasedPredictor(worked.train, signed_offsets=signed).predict(
        worked.pairs, k
    )
    assert order_by_worked_pairs(predictions) == pytest.approx(expected)


@pytest.mark.parametrize("max_walked", [1, item_based.MAX_WALKED_SIMILARITIES])
def test_item_based_predictions_and_error_report(
    spark, worked, monkeypatch, max_walked
):
    monkeypatch.setattr(item_based, "MAX_WALKED_SIMILARITIES", max_walked)
    similarity_index = ItemSimilarityIndex(
        similarity_table(spark, brute_force.similar_items(EXAMPLE_RATINGS))
    )
    predictions = ItemBasedPredictor(worked.train, similarity_index).predict(
        worked.pairs
    )
    expected = [4.010101, 4.0, 2.0, 4.0, 3.5, 4.753521, 3.75, 3.5]
    assert order_by_worked_pairs(predictions) == pytest.approx(expected)

    report = error_report(prediction_errors(predictions, worked.truth)).collect()
    assert [row.n for row in report] == [3, 1, 1, 2, 1]
    assert (report[0].n_scored, report[0].rmse) == pytest.approx((8, 2.295238))


def test_estimates_are_clamped_to_rating_scale_but_means_are_not(spark):
    train = ratings_table(spark, {(1, 1): 4, (2, 3): 15, (3, 1): 12})
    similarity_index = ItemSimilarityIndex(
        similarity_table(spark, {(1, 2): -0.5, (1, 3): 0, (1, 4): 0.1})
    )
    pairs = pairs_table(spark, [(1, 2), (1, 3), (3, 4), (1, 5)])
    predictor = ItemBasedPredictor(
        train, similarity_index, RatingScale(1, 10, default=6)
    )
    assert_approx_equal(
        collect_by_key(predictor.predict(pairs)),
        {(1, 2): (1, 1), (1, 3): (15, 1), (3, 4): (10, 1), (1, 5): (6, 0)},
    )


@pytest.mark.parametrize(
    ("plan", "sql"),
    [
        (
            neighborhood.item_based_recommendations,
            neighborhood_sql.ITEM_BASED_RECOMMENDATIONS,
        ),
        (
            neighborhood.user_based_recommendations,
            neighborhood_sql.USER_BASED_RECOMMENDATIONS,
        ),
    ],
    ids=["item_based", "user_based"],
)
def test_pruning_long_lists_preserves_recommendations(
    spark, tmp_path, monkeypatch, plan, sql
):
    monkeypatch.setattr(recommending, "SHORT_LIST", 5)
    rng = random.Random(10)
    similar_pairs = [(0, item) for item in range(1, 900)] + [
        (item, item + 2) for item in range(1, 898)
    ]
    tables = {
        "ratings": to_log_rows(random_ratings(seed=10, n_users=300, n_items=900)),
        "stored_similarities": [
            (i, *pair, rng.choice([-0.3, 0.2, 0.7]))
            for i, pair in enumerate(similar_pairs)
        ],
    }
    data_dir = write_tables(tmp_path, tables)
    assert_matches_sql(plan(spark, data_dir), sql, data_dir)


def test_bias_predictions_match_with_and_without_broadcast(spark, worked, monkeypatch):
    with_broadcast = collect_by_key(
        predict_with_biases(worked.train, worked.pairs, sweeps=4)
    )
    monkeypatch.setattr(alternating, "MAX_BROADCAST_BYTES", 0)
    assert_approx_equal(
        collect_by_key(predict_with_biases(worked.train, worked.pairs, sweeps=4)),
        with_broadcast,
    )


@pytest.mark.parametrize(
    ("points", "expected"),
    [
        ([(1, 2), (2, 1), (4, 4), (3, 5)], BlendWeights(1.0, 0.25, 0.75)),
        ([(1, 2), (2, 4), (4, 8)], BlendWeights()),
        ([(3.3, 2), (3.3, 1), (3.3, 4)], BlendWeights()),
        ([], BlendWeights()),
    ],
    ids=["unique", "collinear", "constant", "empty"],
)
def test_blend_uses_equal_weights_unless_solution_is_unique(spark, points, expected):
    rows = [(float(u), float(i), 1 + 0.25 * u + 0.75 * i) for u, i in points]
    scored = literal_table(
        spark, rows, "user_based double, item_based double, rating double"
    )
    assert astuple(BlendWeights.fit(scored)) == pytest.approx(astuple(expected))
