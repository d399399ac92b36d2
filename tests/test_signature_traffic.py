"""Tests for shuffle volume when estimating Jaccard similarity from MinHash signatures."""

from __future__ import annotations

from tastemesh.operators import minhash
from tests.support import bytes_shuffled, collect_by_key


def make_scattered_ratings_and_pairs(spark):
    """Return a log with each item's ten raters spread one per partition, and item pairs to compare."""
    columns = ["id % 400 AS item_id", "id div 400 + id % 400 AS user_id"]
    pairs = spark.range(50).selectExpr("id AS item_a", "id + 1 AS item_b")
    return spark.range(0, 4000, 1, 10).selectExpr(*columns), pairs


def test_does_not_shuffle_partial_signature_per_rating(spark):
    n_bytes = bytes_shuffled(
        spark,
        lambda: minhash.estimate_jaccard(
            *make_scattered_ratings_and_pairs(spark)
        ).collect(),
    )
    assert n_bytes < 4000 * 200


def test_estimates_are_unchanged_for_items_above_rater_limit(spark, monkeypatch):
    expected = collect_by_key(
        minhash.estimate_jaccard(*make_scattered_ratings_and_pairs(spark))
    )
    monkeypatch.setattr(minhash, "MAX_GATHERED_RATERS", 5)
    assert (
        collect_by_key(
            minhash.estimate_jaccard(*make_scattered_ratings_and_pairs(spark))
        )
        == expected
    )
