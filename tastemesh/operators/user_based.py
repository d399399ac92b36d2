"""User-based collaborative filtering: a user's mean, adjusted by similar users' ratings of the item."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, expr, greatest, lit, when

from tastemesh.functions.numeric import FIVE_STAR_SCALE, RatingScale
from tastemesh.operators.cohorts import (
    CohortCorrelations,
    CohortNeighborTotals,
    compute_popular_item_threshold,
)
from tastemesh.operators.gathering import HistoryBlocks
from tastemesh.operators.histories import RatingHistories
from tastemesh.operators.joins import intersect_lists, skew_join
from tastemesh.operators.ordering import top_k
from tastemesh.operators.overlaps import NEIGHBOR_SORT_COLUMNS, USERS, AnchoredSets
from tastemesh.operators.pearson import correlate_sets
from tastemesh.operators.ratings import PAIR, leave_one_out_means, with_mean
from tastemesh.operators.recommending import recommend_top_unrated
from tastemesh.session import run_concurrently
from tastemesh.sources.scratch import materialize

DEFAULT_NEIGHBORS = 10


@dataclass(frozen=True)
class _CandidatePool:
    """Candidate neighbours per pair: raters of the item who share at least two items with the user."""

    listed: DataFrame
    strangers: CohortNeighborTotals | None = None
    gathering: HistoryBlocks | None = None

    def totals(self) -> DataFrame:
        """Return rows that each represent `n` raters of equal `similarity`, with summed `deviation`."""
        df = self.listed.selectExpr(*PAIR, "similarity", "1L AS n", "deviation")
        return (
            df.union(self.strangers.totals.select(df.columns)) if self.strangers else df
        )

    def best(self, k: int) -> DataFrame:
        """Return each pair's `k` most positively correlated raters, with their `rank`."""
        candidates = self.listed.filter("similarity > 0")
        if self.strangers:
            candidates = candidates.union(
                self.strangers.contenders(k).select(candidates.columns)
            )
        return top_k(candidates, PAIR, NEIGHBOR_SORT_COLUMNS, k)

    def contributions(self, k: int | None) -> DataFrame:
        """Return `totals` for the top `k` positively correlated raters, or all if `k` is None."""
        if k is None:
            return self.totals().filter("similarity > 0")
        if self.gathering:
            merged = self.gathering.merge_best(self.listed.filter("similarity > 0"), k)
            return top_k(merged, PAIR, NEIGHBOR_SORT_COLUMNS, k)
        return self.ranked(k)

    def ranked(self, k: int) -> DataFrame:
        """Return `totals` for the top `k` raters, with one row and `rank` per rater."""
        return self.best(k).withColumn("n", expr("1L"))


@dataclass(frozen=True)
class UserBasedPredictor:
    """Predicts the user's mean plus the weighted mean of their neighbours' deviations.

    Neighbours are raters of the item who correlate positively with the user, and a deviation is a
    neighbour's rating minus their mean over other items. Unless `signed_offsets` is set, neighbours
    can only raise a prediction. An unrated item gets the user's mean, unclamped, and an unknown
    user gets the scale's default. The `histories` of `train` may be shared with other predictors.
    """

    train: DataFrame
    signed_offsets: bool = False
    scale: RatingScale = FIVE_STAR_SCALE
    histories: RatingHistories | None = None

    def neighbors(self, pairs: DataFrame, k: int = DEFAULT_NEIGHBORS) -> DataFrame:
        """Return each pair's top `k` `neighbor_id`s, with their `rank`, `similarity` and `rating`."""
        return self._pool(pairs).best(k)

    def predict(self, pairs: DataFrame, k: int | None = DEFAULT_NEIGHBORS) -> DataFrame:
        """Return `prediction` and `n_neighbors` for every pair, including unknown users and items."""
        offsets = _aggregate_offsets(self._pool(pairs).contributions(k), PAIR)
        targets = self._with_means(pairs).join(offsets, PAIR, "left")
        return self._answer(targets).select(*PAIR, "prediction", "n_neighbors")

    def predict_for_sizes(self, pairs: DataFrame, sizes: Sequence[int]) -> DataFrame:
        """Predict every pair for each neighbourhood size `k`, from a single neighbour search.

        A size of 0 means no limit. `is_cut` indicates whether the limit excluded any neighbours.
        """
        candidates = self._pool(pairs)
        pool = _CandidatePool(
            materialize(candidates.listed.drop("rating"), "neighbors"),
            candidates.strangers,
        )
        exploded_sizes = explode(lit(list(sizes)))
        top_neighbors = pool.ranked(max(*sizes, 1)).withColumn("k", exploded_sizes)
        keys = [*PAIR, "k"]
        stats_expr = "struct(offset, n_neighbors)"
        # Keep one row per pair through all joins, then explode to one row per size.
        by_size = expr(
            f"map_from_entries(collect_list(struct(k, {stats_expr}))) AS by_size"
        )
        limited = (
            _aggregate_offsets(top_neighbors.filter("rank <= k"), keys)
            .groupBy(PAIR)
            .agg(by_size)
        )
        unlimited = _aggregate_offsets(pool.contributions(None), PAIR).selectExpr(
            *PAIR, f"{stats_expr} whole"
        )
        joined = (
            self._with_means(pairs)
            .join(limited, PAIR, "left")
            .join(unlimited, PAIR, "left")
        )
        targets = joined.withColumn("k", exploded_sizes).selectExpr(
            "*", "if(k = 0, whole, try_element_at(by_size, k)) AS chosen"
        )
        return self._answer(targets.select("*", "chosen.*")).selectExpr(
            *keys,
            "prediction",
            "coalesce(whole.n_neighbors, 0) > n_neighbors AS is_cut",
        )

    def rater_pool(self, pairs: DataFrame) -> DataFrame:
        """Count each pair's item raters: total, comparable, and positively or negatively correlated."""
        comparable = (
            self._pool(pairs, needed="true")
            .totals()
            .groupBy(PAIR)
            .agg(
                expr("sum(n) AS n_comparable"),
                expr("sum(if(similarity > 0, n, 0)) AS n_positive"),
                expr("sum(if(similarity < 0, n, 0)) AS n_negative"),
            )
        )
        counts = self._histories.items.selectExpr("item_id", "degree AS n_raters")
        pairs_with_counts = skew_join(pairs, counts, "item_id", "left")
        return pairs_with_counts.join(comparable, PAIR, "left").fillna(0)

    def recommend(self, n: int = 10, k: int = DEFAULT_NEIGHBORS) -> DataFrame:
        """Return each user's top `n` unrated items among those their `k` nearest neighbours rated."""
        sources = with_mean(self._peers(k), self.train, "user").selectExpr(
            "user_id", "neighbor_id AS source", "similarity", "user_mean"
        )
        offset = expr("sum(similarity * deviation) / sum(similarity)")
        return recommend_top_unrated(
            sources=materialize(sources, "peers"),
            offers=self._raters().selectExpr(
                "neighbor_id AS source", "item_id", "deviation"
            ),
            rated=self.train,
            score=self._shifted(F.max("user_mean"), offset),
            tie_class="deviation",
            n=n,
        )

    @cached_property
    def _histories(self) -> RatingHistories:
        return self.histories or RatingHistories(self.train)

    def _raters(self) -> DataFrame:
        """Materialize each training rating with its deviation from the rater's leave-one-out mean."""
        raters = leave_one_out_means(self.train).selectExpr(
            "item_id",
            "user_id AS neighbor_id",
            "rating",
            "rating - loo_mean AS deviation",
        )
        return materialize(raters, "raters")

    def _weights(
        self, users: DataFrame | None, needed: str
    ) -> DataFrame | CohortCorrelations:
        """Correlate `users` pairwise, filtered by `needed`, or by cohort if anchoring leaves a hot item."""
        sets = AnchoredSets(USERS.members(self.train, "rating"), users)
        if sets.max_joined_degree > compute_popular_item_threshold(sets):
            return CohortCorrelations(sets)
        correlations = correlate_sets(sets, USERS).filter(needed).drop("n_common")
        return USERS.both_ways(materialize(correlations, "weights"))

    def _pool(self, pairs: DataFrame, needed: str = "similarity > 0") -> _CandidatePool:
        if self._histories.can_be_carried():
            candidates = self._histories.comparable_raters(pairs).filter(needed)
            return _CandidatePool(
                candidates, gathering=self._histories.gathering(pairs)
            )
        users = pairs.select("user_id").distinct()
        weights, raters = run_concurrently(
            pairs.sparkSession, [lambda: self._weights(users, needed), self._raters]
        )
        if isinstance(weights, CohortCorrelations):
            return _CandidatePool(*weights.split_raters(pairs.select(PAIR), raters))
        return _CandidatePool(
            intersect_lists(
                pairs, weights, raters, ("user_id", "item_id"), "neighbor_id"
            )
        )

    def _peers(self, k: int) -> DataFrame:
        weights = self._weights(None, "similarity > 0")
        if not isinstance(weights, CohortCorrelations):
            return top_k(weights, ["user_id"], NEIGHBOR_SORT_COLUMNS, k)
        # Find each user's overall nearest neighbours using a dummy item that every user rated.
        dummy_pairs = (
            self.train.select("user_id").distinct().withColumn("item_id", expr("0L"))
        )
        raters = dummy_pairs.selectExpr(
            "item_id", "user_id AS neighbor_id", "0D AS deviation"
        )
        return _CandidatePool(*weights.split_raters(dummy_pairs, raters)).best(k)

    def _shifted(self, mean: Column, offset: Column) -> Column:
        effective_offset = offset if self.signed_offsets else greatest(offset, lit(0.0))
        return self.scale.clamp(mean + effective_offset)

    def _with_means(self, pairs: DataFrame) -> DataFrame:
        means = self._histories.users.selectExpr("user_id", "mean_rating AS user_mean")
        counts = self._histories.items.selectExpr("item_id", "degree AS item_count")
        return skew_join(
            skew_join(pairs, means, "user_id", "left"), counts, "item_id", "left"
        )

    def _answer(self, targets: DataFrame) -> DataFrame:
        mean = col("user_mean")
        prediction = (
            when(mean.isNull(), self.scale.default)
            .when(expr("item_count IS NULL"), mean)
            .otherwise(self._shifted(mean, col("offset")))
        )
        return targets.fillna(0, ["offset", "n_neighbors"]).withColumn(
            "prediction", prediction
        )


def _aggregate_offsets(neighbors: DataFrame, keys: list[str]) -> DataFrame:
    return neighbors.groupBy(keys).agg(
        expr("sum(similarity * deviation) / sum(similarity * n) AS offset"),
        expr("sum(n) AS n_neighbors"),
    )
