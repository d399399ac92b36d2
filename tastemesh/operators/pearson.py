"""Pearson correlation between users or between items, computed over co-ratings only."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from tastemesh.functions.correlation import moment_sums, pearson, pearson_from_sums
from tastemesh.operators import overlaps
from tastemesh.operators.histories import RatingHistories
from tastemesh.operators.joins import intersect_lists
from tastemesh.operators.overlaps import ITEMS, Axis

USER_PAIR = ("user_a", "user_b")


def compute_correlations(
    ratings: DataFrame,
    axis: Axis,
    *,
    involving: DataFrame | None = None,
    histories: RatingHistories | None = None,
) -> DataFrame:
    """Compute `n_common` and `similarity` for every pair with at least two co-ratings.

    The correlation is centred on the co-ratings, rounded to nine decimals, and 0 if either side has
    zero variance. `involving`, a table of distinct ids, limits the result to pairs containing one.

    If `histories` is given, items are paired locally within blocks of user histories, and only the
    co-ratings between two hot items are shuffled as individual rows.
    """
    use_histories = histories and axis == ITEMS and involving is None
    blocks = histories.gathering_for_items() if use_histories else None
    if blocks is None:
        sets = overlaps.AnchoredSets(axis.members(ratings, "rating"), involving)
        return correlate_sets(sets, axis)
    similarity = pearson_from_sums("n_common").alias("similarity")
    correlations = blocks.co_rating_sums().select(
        "item_a", "item_b", "n_common", similarity
    )
    if len(blocks.venues.crowded) < 2:
        return correlations
    return correlations.union(compute_correlations(blocks.crowded(ratings), ITEMS))


def correlate_sets(sets: overlaps.AnchoredSets, axis: Axis) -> DataFrame:
    """Compute the same result as `compute_correlations` from already anchored ratings."""
    co_ratings = sets.shared_elements().selectExpr(
        *overlaps.PAIR_COLUMNS,
        "if(l.owner < r.owner, l.rating, r.rating) AS x",
        "if(l.owner < r.owner, r.rating, l.rating) AS y",
    )
    # Ratings are relative to the anchor's rating, so a shared anchor adds one point at the origin.
    scored = (
        overlaps.group_by_pair(co_ratings, sets.n_tasks)
        .agg(expr("count(*) + int(same_anchor) AS n_common"), *moment_sums("x", "y"))
        .filter("n_common >= 2")
        .select(
            "owner_a",
            "owner_b",
            "n_common",
            pearson_from_sums("n_common").alias("similarity"),
        )
    )
    return axis.name_pair(scored)


def get_co_ratings(ratings: DataFrame, user_pairs: DataFrame) -> DataFrame:
    """Return the co-rated items of distinct `user_a, user_b` pairs, with `rating_a` and `rating_b`."""
    ratings_a, ratings_b = (
        ratings.selectExpr(
            f"user_id AS user_{side}", "item_id", f"rating AS rating_{side}"
        )
        for side in "ab"
    )
    co_ratings = intersect_lists(user_pairs, ratings_a, ratings_b, USER_PAIR, "item_id")
    return co_ratings.select(*USER_PAIR, "item_id", "rating_a", "rating_b")


def correlate_listed_users(ratings: DataFrame, user_pairs: DataFrame) -> DataFrame:
    """Compute `n_common` and `similarity` for distinct `user_a, user_b` pairs, defaulting to 0."""
    scored = (
        get_co_ratings(ratings, user_pairs)
        .groupBy(*USER_PAIR)
        .agg(
            expr("count(*) AS n_common"),
            pearson("rating_a", "rating_b").alias("similarity"),
        )
    )
    return user_pairs.join(scored, list(USER_PAIR), "left").fillna(0)
