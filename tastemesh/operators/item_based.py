"""Item-based prediction: a user's ratings of similar items, weighted by their similarity."""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count, expr, lit, unix_date

from tastemesh.functions.dates import utc_month
from tastemesh.functions.numeric import FIVE_STAR_SCALE, RatingScale
from tastemesh.operators.gathering import HistoryBlocks
from tastemesh.operators.histories import RatingHistories
from tastemesh.operators.joins import count_by, intersect_lists, skew_join, walk_list
from tastemesh.operators.ordering import top_k
from tastemesh.operators.overlaps import ITEMS, NEIGHBOR_SORT_COLUMNS
from tastemesh.operators.ratings import PAIR, with_mean
from tastemesh.operators.recommending import recommend_top_unrated
from tastemesh.sources.scratch import materialize

# If no item has more neighbors than this, each pair is joined to all of its item's neighbors.
MAX_WALKED_SIMILARITIES = 64


class ItemSimilarityIndex:
    """Item similarities materialized in both directions, as `item_id, neighbor_id, similarity`."""

    def __init__(self, similarities: DataFrame) -> None:
        self.rows = materialize(ITEMS.both_ways(similarities), "item_links")

    def rated_neighbors(
        self,
        pairs: DataFrame,
        ratings: DataFrame,
        gathering: HistoryBlocks | None = None,
    ) -> DataFrame:
        """Return the user's `ratings` of the item's neighbors for each user-item pair.

        If `gathering` supplies history blocks for these pairs and ratings, only hot neighbors need
        a join. The others are matched within the blocks.
        """
        if gathering is None:
            return _join_rated_neighbors(pairs, self.rows, ratings, self._longest)
        block_matches = gathering.rated_neighbors(self.rows)
        hot_similarities = gathering.crowded(self.rows, "neighbor_id")
        if max_neighbors := _max_neighbor_count(hot_similarities):
            hot_matches = _join_rated_neighbors(
                pairs.select(PAIR),
                hot_similarities,
                gathering.crowded(ratings),
                max_neighbors,
            )
            return block_matches.union(hot_matches.select(block_matches.columns))
        return block_matches

    @cached_property
    def _longest(self) -> int:
        return _max_neighbor_count(self.rows)


def _max_neighbor_count(similarities: DataFrame) -> int:
    return count_by(similarities, "item_id", "n").agg(F.max("n")).first()[0] or 0


def _join_rated_neighbors(
    pairs: DataFrame, similarities: DataFrame, ratings: DataFrame, max_neighbors: int
) -> DataFrame:
    neighbor_ratings = ratings.withColumnRenamed("item_id", "neighbor_id")
    join_fn = walk_list if max_neighbors <= MAX_WALKED_SIMILARITIES else intersect_lists
    return join_fn(
        pairs, similarities, neighbor_ratings, ("item_id", "user_id"), "neighbor_id"
    )


@dataclass(frozen=True)
class ItemBasedPredictor:
    """Predicts `sum(s * rating) / sum(|s|)` over the user's rated items with a similarity `s`.

    Negative similarities are included. If there is no non-zero similarity, the prediction falls
    back to the unclamped item mean, or to the scale's default if the item has no ratings.

    Predictors that score the same pairs can share the `histories` of `train`. Similarities are then
    routed to the history blocks, which avoids shuffling the ratings again.
    """

    train: DataFrame
    links: ItemSimilarityIndex
    scale: RatingScale = FIVE_STAR_SCALE
    histories: RatingHistories | None = None

    def neighbors(self, pairs: DataFrame, k: int | None = None) -> DataFrame:
        """Return the rated neighbors of each pair, as `neighbor_id`, `rating` and `similarity`.

        If `k` is given, keep only the top `k` by signed similarity.
        """
        history_blocks = self.histories.gathering(pairs) if self.histories else None
        matches = self.links.rated_neighbors(pairs, self.train, history_blocks)
        return (
            matches
            if k is None
            else top_k(matches, PAIR, NEIGHBOR_SORT_COLUMNS, k).drop("rank")
        )

    def predict(self, pairs: DataFrame, k: int | None = None) -> DataFrame:
        """Return `prediction` and `n_neighbors` for every pair, even for unknown users or items."""
        cached_means = self.histories.means if self.histories else None
        targets = with_mean(pairs, self.train, "item", cached_means)
        return self._answer(targets, self.neighbors(pairs, k)).select(
            *PAIR, "prediction", "n_neighbors"
        )

    def recommend(self, n: int = 10) -> DataFrame:
        """Return each user's top `n` unrated items by prediction, as `rank, item_id, score`."""
        similarities = self.links.rows.filter("similarity != 0")
        return recommend_top_unrated(
            sources=self.train.selectExpr("user_id", "item_id AS source", "rating"),
            offers=similarities.selectExpr(
                "item_id AS source", "neighbor_id AS item_id", "similarity"
            ),
            rated=self.train,
            score=self._estimate(),
            tie_class="sign(similarity)",
            n=n,
        )

    def backtest(self) -> DataFrame:
        """Predict each dated training rating using only ratings from earlier UTC months.

        Requires a `rated_at` column. Returns `month`, `rating`, `prediction` and `is_fallback`.
        All months share one neighbor search, and item means are computed cumulatively by month.
        """
        dated = self.train.filter("rated_at IS NOT NULL").select(
            *PAIR, "rating", unix_date(utc_month("rated_at")).alias("first_day")
        )
        dated = materialize(dated, "dated_ratings")
        history = dated.toDF("user_id", "neighbor_id", "rating", "neighbor_first_day")
        neighbors = intersect_lists(
            dated.drop("rating"),
            self.links.rows,
            history,
            ("item_id", "user_id"),
            "neighbor_id",
        )

        item_window = Window.partitionBy("item_id").orderBy("first_day")
        prior_months = item_window.rowsBetween(Window.unboundedPreceding, -1)
        running_mean = F.sum(F.sum("rating")).over(prior_months) / F.sum(
            count("*")
        ).over(prior_months)
        means = dated.groupBy("item_id", "first_day").agg(
            running_mean.alias("item_mean")
        )
        targets = skew_join(dated, means, ["item_id", "first_day"])
        return self._answer(
            targets, neighbors.filter("neighbor_first_day < first_day")
        ).selectExpr(
            *PAIR,
            "date_from_unix_date(first_day) AS month",
            "rating",
            "prediction",
            "estimate IS NULL AS is_fallback",
        )

    def _estimate(self) -> Column:
        """Aggregate neighbor ratings into a clamped weighted mean; null if all weights are zero."""
        weighted_mean = expr(
            "try_divide(sum(similarity * rating), sum(abs(similarity)))"
        )
        return self.scale.clamp(weighted_mean)

    def _answer(self, targets: DataFrame, neighbors: DataFrame) -> DataFrame:
        """Predict each target from its neighbors, falling back to `item_mean`, then the default."""
        estimates = neighbors.groupBy(PAIR).agg(
            self._estimate().alias("estimate"), expr("count(*) AS n_neighbors")
        )
        return targets.join(estimates, PAIR, "left").withColumns(
            {
                "prediction": coalesce(
                    "estimate", "item_mean", lit(self.scale.default)
                ),
                "n_neighbors": expr("coalesce(n_neighbors, 0)"),
            }
        )
