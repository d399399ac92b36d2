"""Accuracy tests for MinHash estimates and LSH banding."""

from __future__ import annotations
from statistics import fmean

import pytest
from tastemesh.plans import common_sql, similarity, similarity_sql
from tests.datasets import random_ratings
from tests.support import collect_by_key, run_sql


@pytest.fixture(scope="module")
def true_jaccard(larger_sample_dir):
    """Return the exact Jaccard similarity of every item pair with a common rater."""
    sql = common_sql.build_query(
        common_sql.RATED,
        common_sql.overlaps("sharing", "rated", at_least=0),
        "FROM sharing",
    )
    rows = run_sql(sql, larger_sample_dir).to_pylist()
    return {(row["item_a"], row["item_b"]): row["similarity"] for row in rows}


def filter_pairs_by_score(scores, predicate):
    return {pair for pair, score in scores.items() if predicate(score)}


def test_lsh_candidates_favor_similar_pairs(spark, larger_sample_dir, true_jaccard):
    candidates = collect_by_key(
        similarity.lsh_candidates(spark, larger_sample_dir)
    ).keys()
    similar = filter_pairs_by_score(true_jaccard, lambda score: score >= 0.5)
    dissimilar = filter_pairs_by_score(true_jaccard, lambda score: score < 0.1)
    assert (
        filter_pairs_by_score(true_jaccard, lambda score: score == 1)
        <= candidates
        <= true_jaccard.keys()
    )
    assert len(candidates & similar) >= 0.65 * len(similar)
    assert len(candidates & dissimilar) <= 0.05 * len(dissimilar)


def test_high_recall_search_finds_nearly_all_similar_pairs(
    spark, larger_sample_dir, true_jaccard
):
    actual = collect_by_key(
        similarity.similar_items_high_recall(spark, larger_sample_dir)
    )
    similar = filter_pairs_by_score(true_jaccard, lambda score: score >= 0.5)
    assert actual == {pair: true_jaccard[pair] for pair in actual.keys() & similar}
    assert len(actual) >= 0.99 * len(similar)


def test_measured_recall_follows_lsh_banding_curve(
    spark, larger_sample_dir, true_jaccard
):
    scores = [score for score in true_jaccard.values() if score >= 0.5]
    rows = similarity.lsh_banding_sweep(spark, larger_sample_dir).collect()
    assert sorted(row[:2] for row in rows) == [(8, 4), (10, 10), (40, 20)]
    for row in rows:
        collision_probs = (
            1 - (1 - s ** (row.n_hashes // row.n_bands)) ** row.n_bands for s in scores
        )
        assert row.n_true == len(scores)
        assert row.expected_recall == pytest.approx(fmean(collision_probs))
        assert (
            row.recall
            == row.n_found / row.n_true
            == pytest.approx(row.expected_recall, abs=0.1)
        )
        assert row.n_found <= row.n_candidates


def test_minhash_estimates_are_close_to_exact_jaccard(spark, larger_sample_dir):
    estimates = collect_by_key(
        similarity.minhash_jaccard_estimates(spark, larger_sample_dir)
    )
    rated_pairs_sql = f"""
        WITH rated AS (SELECT item_id FROM ratings WHERE user_id IS NOT NULL)
        FROM ({similarity_sql.LISTED_PAIR_OVERLAPS})
        WHERE item_a IN (FROM rated) AND item_b IN (FROM rated)"""
    rows = run_sql(rated_pairs_sql, larger_sample_dir).to_pylist()
    exact = {(row["item_a"], row["item_b"]): row["similarity"] for row in rows}
    assert estimates.keys() == exact.keys()
    errors = [abs(estimates[pair] - exact[pair]) for pair in exact]
    assert fmean(errors) <= 0.04
    assert fmean(error <= 0.1 for error in errors) >= 0.99
    assert all(
        estimates[pair] == 1
        for pair in filter_pairs_by_score(exact, lambda score: score == 1)
    )
