"""Exact user neighbours when several popular items would make a self-join nearly quadratic.

Users with the same rating profile on the popular items form a *cohort*. Two users who share only
popular items have the same correlation as their cohorts, so these *cohort neighbours* are weighted
per cohort and never joined pairwise. Only *direct neighbours*, who also share a non-popular item,
are correlated individually, and they are subtracted from their cohort's totals. The number of
cohorts depends on the popular items and the rating scale, not on the number of users.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_xor, col, desc, expr, lit, when, xxhash64

from tastemesh.functions.correlation import MOMENTS, moment_sums, pearson_from_sums
from tastemesh.operators.joins import intersect_lists, skew_join
from tastemesh.operators.ordering import with_position_in_group
from tastemesh.operators.overlaps import AnchoredSets
from tastemesh.operators.ratings import PAIR
from tastemesh.operators.tiling import tiled_join
from tastemesh.sources.scratch import materialize

# An item is popular if its number of rater pairs exceeds this multiple of the total rating count.
MAX_PAIRS_PER_RATING = 64

_COHORT_PAIR_KEYS = ["cohort", "neighbor_cohort"]
_ITEM_COHORT_KEYS = ["item_id", "neighbor_cohort"]


def popular_item_threshold(n_ratings: int) -> int:
    """Return the number of raters above which an item is considered popular."""
    return math.isqrt(MAX_PAIRS_PER_RATING * n_ratings)


def compute_popular_item_threshold(sets: AnchoredSets) -> int:
    """Return the `popular_item_threshold` for the ratings in `sets`."""
    return popular_item_threshold(sets.n_members)


class CohortCorrelations:
    """Correlations of the `wanted` users in `sets` with each cohort and direct neighbour."""

    def __init__(self, sets: AnchoredSets) -> None:
        is_popular = col("degree") > compute_popular_item_threshold(sets)
        # Ratings are relative to the anchor rating, so a constant offset gives the same cohort.
        profile_hash = bit_xor(
            when(is_popular, xxhash64("element", "rating")).otherwise(0)
        )
        users = sets.members.groupBy("owner").agg(profile_hash.alias("cohort"))
        self._users = materialize(users, "cohorts")
        members = skew_join(sets.members, self._users, "owner")
        profiles = members.filter(is_popular).groupBy("cohort", "element", "rating")
        cohort_sums = _compute_pairwise_sums(
            profiles.agg(F.max("wanted").alias("wanted")), ["cohort"]
        )
        self.weights = materialize(
            cohort_sums.withColumn("cohort_similarity", _pearson_if_enough_overlap()),
            "cohort_weights",
        )

        user_sums = _compute_pairwise_sums(
            members.filter(~is_popular), ["owner", "cohort"]
        )
        sum_cols = ["n_common", *MOMENTS]
        popular_sums = self.weights.withColumnsRenamed(
            {name: f"more_{name}" for name in sum_cols}
        )
        joined = skew_join(
            user_sums.filter("owner != neighbor_owner"),
            popular_sums,
            _COHORT_PAIR_KEYS,
            "left",
        )
        totals = {name: expr(f"{name} + coalesce(more_{name}, 0)") for name in sum_cols}
        self.acquaintances = materialize(
            joined.withColumns(totals).select(
                col("owner").alias("user_id"),
                col("neighbor_owner").alias("neighbor_id"),
                _pearson_if_enough_overlap().alias("similarity"),
            ),
            "acquaintances",
        )

    def split_raters(
        self, pairs: DataFrame, raters: DataFrame
    ) -> tuple[DataFrame, CohortNeighborTotals]:
        """Split each pair's `raters` into direct neighbours with a similarity and cohort totals."""
        neighbor_cohorts = self._users.toDF("neighbor_id", "neighbor_cohort")
        raters = materialize(
            skew_join(raters, neighbor_cohorts, "neighbor_id"), "raters"
        )
        # Self-pairs exclude users from their own cohort totals; null similarity gives no weight.
        self_pairs = self._users.selectExpr("owner", "owner", "double(NULL)")
        keys = ("user_id", "item_id")
        direct_raters = intersect_lists(
            pairs, self.acquaintances.union(self_pairs), raters, keys, "neighbor_id"
        )
        direct_raters = materialize(direct_raters, "known_raters")

        requests = skew_join(pairs, self._users.toDF("user_id", "cohort"), "user_id")
        weights = self.weights.selectExpr(
            *_COHORT_PAIR_KEYS, "cohort_similarity AS similarity"
        ).dropna()
        cohort_totals = materialize(
            _aggregate_raters(raters, _ITEM_COHORT_KEYS, "all"), "item_cohorts"
        )
        matched = intersect_lists(
            requests, weights, cohort_totals, ("cohort", "item_id"), "neighbor_cohort"
        )
        join_keys = [*PAIR, "neighbor_cohort"]
        remaining = matched.join(
            _aggregate_raters(direct_raters, join_keys, "known"), join_keys, "left"
        ).selectExpr(
            *join_keys,
            "similarity",
            "n_all",
            "n_all - coalesce(n_known, 0) AS n",
            "deviation_all - coalesce(deviation_known, 0) AS deviation",
        )
        comparable = direct_raters.filter("similarity IS NOT NULL").drop(
            "neighbor_cohort"
        )
        return comparable, CohortNeighborTotals(
            materialize(remaining.filter("n > 0"), "strangers"), direct_raters, raters
        )


class CohortNeighborTotals:
    """Count `n`, `similarity` and summed `deviation` of cohort neighbours, per pair and cohort."""

    def __init__(self, totals: DataFrame, known: DataFrame, raters: DataFrame) -> None:
        self.totals = totals
        self._known = known
        self._raters = raters

    def contenders(self, k: int) -> DataFrame:
        """Return the positively correlated cohort neighbours that could be in a pair's top `k`.

        Candidates are the highest ids in each cohort outranked by fewer than `k` cohort neighbours.
        """
        by_similarity = Window.partitionBy(PAIR).orderBy(desc("similarity"))
        tie_window = by_similarity.rangeBetween(Window.currentRow, Window.currentRow)
        n_ahead = F.sum("n").over(by_similarity) - F.sum("n").over(tie_window)
        ranked_cohorts = self.totals.filter("similarity > 0").withColumn(
            "n_ahead", n_ahead
        )
        candidate_positions = ranked_cohorts.filter(f"n_ahead < {k}").selectExpr(
            *PAIR,
            "neighbor_cohort",
            "similarity",
            f"explode(sequence(0L, n_all - n + least(n, {k}) - 1)) AS position",
        )
        keyed_raters = self._raters.selectExpr(
            "*",
            "xxhash64(item_id, neighbor_cohort) AS list",
            "~neighbor_id AS highest_first",
        )
        ranked_raters = with_position_in_group(keyed_raters, "list", ["highest_first"])
        candidates = skew_join(
            candidate_positions, ranked_raters, [*_ITEM_COHORT_KEYS, "position"]
        )
        return candidates.join(self._known, [*PAIR, "neighbor_id"], "left_anti")


def _compute_pairwise_sums(members: DataFrame, keys: list[str]) -> DataFrame:
    """Compute `n_common` and moment sums for each `wanted` key and each key it overlaps with."""
    members = materialize(
        members.select(*keys, "element", "rating", "wanted"), "members"
    )
    joined = tiled_join(
        members.filter("wanted"), members, "element", keys[0], lit(True)
    )
    key_exprs = [
        *(f"l.{key}" for key in keys),
        *(f"r.{key} AS neighbor_{key}" for key in keys),
    ]
    co_ratings = joined.selectExpr(*key_exprs, "l.rating AS x", "r.rating AS y")
    return co_ratings.groupBy(co_ratings.columns[:-2]).agg(
        expr("count(*) AS n_common"), *moment_sums("x", "y")
    )


def _pearson_if_enough_overlap() -> Column:
    return when(col("n_common") >= 2, pearson_from_sums("n_common"))


def _aggregate_raters(raters: DataFrame, keys: list[str], name: str) -> DataFrame:
    return raters.groupBy(keys).agg(
        expr(f"count(*) AS n_{name}"), expr(f"sum(deviation) AS deviation_{name}")
    )
