"""Top-n ranking of unrated items, shared by the item-based and user-based recommenders.

In both, a user has *sources* (rated items or neighbours), each source has a list of candidates in
`offers` (similar items or the neighbour's ratings), and an item's score aggregates its candidate rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr

from tastemesh.functions.numeric import round_score
from tastemesh.operators.joins import count_by, skew_join
from tastemesh.operators.ordering import top_k, with_position
from tastemesh.operators.ratings import PAIR
from tastemesh.operators.tiling import repartition_for_fanout
from tastemesh.sources.scratch import (
    run_in_batches,
    materialize,
    materialize_with_metrics,
)

# Candidate lists up to this length are joined to every user of their source without pruning.
SHORT_LIST = 1000


def recommend_top_unrated(
    sources: DataFrame,
    offers: DataFrame,
    rated: DataFrame,
    score: Column,
    tie_class: str,
    n: int,
) -> DataFrame:
    """Return each user's top `n` items not in `rated`, with `rank`, `item_id` and rounded `score`.

    `sources` has `user_id, source` and `offers` has `source, item_id`; `score` is an aggregate over
    their other columns. Ties go to the higher item id. `tie_class` is an expression over `offers`:
    for any user, candidates from the same single source with equal values must have equal scores.
    """
    list_sizes, (max_list_size,) = materialize_with_metrics(
        count_by(offers, "source", "n_offers"), "list_sizes", "max(n_offers)"
    )
    source_stats = count_by(sources, "source", "n_users").join(list_sizes, "source")
    n_candidates = (
        source_stats.selectExpr(
            f"sum(n_users * least(n_offers, {SHORT_LIST}))"
        ).first()[0]
        or 0
    )

    def rank_batch(in_batch: Column) -> DataFrame:
        batch_sources = sources.filter(in_batch)
        batch_ratings = rated.filter(in_batch)
        if max_list_size <= SHORT_LIST:
            candidates = _join_all_candidates(batch_sources, offers)
        else:
            candidates = _join_pruned_candidates(
                batch_sources, offers, batch_ratings, list_sizes, tie_class, n
            )
        # A user-item pair's rows come from different tasks, so map-side aggregation would gain little.
        scored = (
            candidates.repartition(*PAIR)
            .join(batch_ratings.select(PAIR), PAIR, "left_anti")
            .groupBy(PAIR)
            .agg(round_score(score).alias("score"))
        )
        ranked = top_k(scored, ["user_id"], ["score", "item_id"], n)
        return ranked.select("user_id", "rank", "item_id", "score")

    return run_in_batches(sources.sparkSession, "user_id", n_candidates, rank_batch)


def _join_all_candidates(sources: DataFrame, offers: DataFrame) -> DataFrame:
    return skew_join(
        repartition_for_fanout(sources, "user_id", "source"), offers, "source"
    )


def _join_pruned_candidates(
    sources: DataFrame,
    offers: DataFrame,
    rated: DataFrame,
    list_sizes: DataFrame,
    tie_class: str,
    n: int,
) -> DataFrame:
    """Join sources to candidates, pruning only those that provably cannot reach a user's top `n`.

    A source shared by most users that lists most items would approach a user-item cross join. When
    one list dominates a user's candidates, most of its items come from that source alone, and
    within a tie class those rank by id. The user's `budget` is `n` plus their rated items and other
    candidates, so the first `budget` items of a class include `n` that outrank the rest.
    """
    user_stats = (
        skew_join(sources, list_sizes, "source")
        .groupBy("user_id")
        .agg(
            expr("max(struct(n_offers, source)) AS top"), expr("sum(n_offers) AS total")
        )
        .join(count_by(rated, "user_id", "n_rated"), "user_id")
        .withColumn("budget", expr(f"{n} + n_rated + total - top.n_offers"))
    )
    dominant_sources = materialize(
        user_stats.filter(f"top.n_offers > greatest({SHORT_LIST}, budget)").select(
            "user_id", "top.source", "budget"
        ),
        "dominated_users",
    )
    join_keys = ["user_id", "source"]
    unpruned = _join_all_candidates(
        sources.join(dominant_sources, join_keys, "left_anti"), offers
    )

    long_lists = skew_join(
        offers, dominant_sources.select("source").distinct(), "source", "left_semi"
    )
    candidate_keys = (
        _top_items_per_tie_class(dominant_sources, long_lists, tie_class)
        .union(
            skew_join(unpruned.select(PAIR), dominant_sources, "user_id").select(
                *join_keys, "item_id"
            )
        )
        .distinct()
    )
    pruned = skew_join(
        skew_join(candidate_keys, long_lists, ["source", "item_id"]), sources, join_keys
    )
    return unpruned.unionByName(pruned)


def _top_items_per_tie_class(
    dominant_sources: DataFrame, long_lists: DataFrame, tie_class: str
) -> DataFrame:
    """Return each user's `budget` highest item ids in each tie class of their dominant source."""
    classified = long_lists.selectExpr("source", f"{tie_class} AS tie_class", "item_id")
    numbered = with_position(classified, classified.columns)
    class_bounds = numbered.groupBy("source", "tie_class").agg(
        expr("min(position) AS lowest"), expr("max(position) AS highest")
    )
    positions = skew_join(dominant_sources, class_bounds, "source").selectExpr(
        "user_id",
        "explode(sequence(greatest(lowest, highest - budget + 1), highest)) AS position",
    )
    return skew_join(positions, numbered, "position").select(
        "user_id", "source", "item_id"
    )
