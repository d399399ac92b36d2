"""Brute-force reference implementations used to verify the distributed operators."""

from __future__ import annotations

import statistics
from collections import defaultdict
from collections.abc import Iterable, Mapping
from itertools import combinations

import numpy as np

from tests.datasets import Ratings

Vectors = dict[int, np.ndarray]


def transpose(ratings: Ratings) -> Ratings:
    return {(item, user): rating for (user, item), rating in ratings.items()}


def group_by_user(ratings: Ratings) -> dict[int, dict[int, float]]:
    by_user = defaultdict(dict)
    for (user, item), rating in sorted(ratings.items()):
        by_user[user][item] = rating
    return dict(by_user)


def item_jaccard(
    rated_pairs: Iterable[tuple], threshold: float, min_common: int = 1
) -> dict:
    """Return `(n_common, similarity)` for each item pair meeting `threshold` and `min_common`."""
    raters = group_by_user(transpose(dict.fromkeys(rated_pairs, 0.0)))
    result = {}
    for a, b in combinations(raters, 2):
        n_common = len(raters[a].keys() & raters[b].keys())
        similarity = n_common / len(raters[a].keys() | raters[b].keys())
        if n_common >= min_common and similarity >= threshold:
            result[a, b] = (n_common, similarity)
    return result


def similar_items(rated_pairs: Iterable[tuple], threshold: float = 0.5) -> dict:
    return {
        pair: score for pair, (_, score) in item_jaccard(rated_pairs, threshold).items()
    }


def user_correlations(ratings: Ratings) -> dict:
    """Return `(n_common, Pearson correlation)` for user pairs with at least two co-rated items."""
    by_user, result = group_by_user(ratings), {}
    for a, b in combinations(by_user, 2):
        common = sorted(by_user[a].keys() & by_user[b].keys())
        x, y = ([by_user[user][item] for item in common] for user in (a, b))
        if len(common) >= 2:
            both_vary = len(set(x)) > 1 and len(set(y)) > 1
            result[a, b] = (
                len(common),
                round(statistics.correlation(x, y), 9) if both_vary else 0,
            )
    return result


def ranked(scores: Mapping[tuple[int, int], float], k: int) -> dict:
    """Map `(key, rank)` to `(id, score)` for the top `k` per key, breaking ties by higher id."""
    return {
        (key, rank): entry
        for key, row in group_by_user(dict(scores)).items()
        for rank, entry in enumerate(
            sorted(row.items(), key=lambda e: (-e[1], -e[0]))[:k], 1
        )
    }


def solve_user_vectors(
    ratings: Ratings, item_vectors: Vectors, regularization: float = 0.1
) -> Vectors:
    """Fit each user's vector by ridge regression, ignoring rated items that have no vector."""
    user_vectors = {}
    for user, row in group_by_user(
        {p: r for p, r in ratings.items() if p[1] in item_vectors}
    ).items():
        features = np.array([item_vectors[item] for item in row])
        rank = features.shape[1]
        penalty = np.sqrt(regularization * len(row)) * np.eye(rank)
        targets = np.r_[list(row.values()), np.zeros(rank)]
        user_vectors[user] = np.linalg.lstsq(np.vstack([features, penalty]), targets)[0]
    return user_vectors


def alternate(
    ratings: Ratings, user_vectors: Vectors, iterations: int
) -> tuple[Vectors, Vectors]:
    """Run ALS, solving items then users in each iteration, and return user and item vectors."""
    item_vectors = {}
    for _ in range(iterations):
        item_vectors = solve_user_vectors(transpose(ratings), user_vectors)
        user_vectors = solve_user_vectors(ratings, item_vectors)
    return user_vectors, item_vectors


def initial_user_vectors(ratings: Ratings, rank: int) -> Vectors:
    return {
        user: np.array(
            [(1 + (user % 97 * f * f + f) % 97) / 97 for f in range(1, rank + 1)]
        )
        for user, _ in ratings
    }
