"""Tests for shuffle volume when fitting biases that exceed the broadcast threshold."""

from __future__ import annotations

from tastemesh.operators import alternating
from tastemesh.operators.baselines import predict_with_biases
from tests.support import pairs_table, ratings_table, rows_shuffled


def test_extra_iterations_do_not_shuffle_per_rating_or_per_id_rows(spark, monkeypatch):
    monkeypatch.setattr(alternating, "MAX_BROADCAST_BYTES", 0)
    ratings = {
        (u, (u + 7 * i) % 500): 1 + (u + i) % 5 for u in range(500) for i in range(8)
    }
    train = ratings_table(spark, ratings)
    pairs = pairs_table(spark, [(0, 1)])
    shuffled_one_iter, shuffled_three_iters = (
        rows_shuffled(spark, lambda n=n: predict_with_biases(train, pairs, sweeps=n))
        for n in (1, 3)
    )
    assert shuffled_three_iters - shuffled_one_iter < 100
