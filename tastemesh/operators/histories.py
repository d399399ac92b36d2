"""Correlate a user with the raters of an item without shuffling one row per user pair.

Every item is assigned to a block. A user's full history is packed and replicated once to each block
containing an item they rated or requested, and each request is compared with the item's raters
within that block. Items in a community share a block, so most histories need few replicas.

A popular item is never used as the join key, since that would pair up all of its raters. A request
for it is joined on each of the user's other items instead, and each rater of the popular item is
counted once, at the first item the two users share.
"""

from __future__ import annotations

from functools import partial
from threading import RLock

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, ceil, col, explode, expr, first, lit, pmod

from tastemesh.factorization import communities, solver
from tastemesh.factorization.graph import pack_ratings
from tastemesh.functions import packing
from tastemesh.functions.correlation import MOMENTS, moment_sums, pearson_from_sums
from tastemesh.operators import meetings, tiling
from tastemesh.operators.cohorts import popular_item_threshold
from tastemesh.operators.gathering import HistoryBlocks
from tastemesh.operators.joins import count_by, skew_join
from tastemesh.operators.ordering import with_position
from tastemesh.operators.ratings import (
    LOO_MEAN,
    LOO_TOTALS,
    PAIR,
    OUTLIER_RATING_THRESHOLD,
    has_both_ids,
    mean_ratings,
)
from tastemesh.sources.scratch import materialize_with_metrics

# Maximum length of a history that can be replicated in full.
MAX_CARRIED_RATINGS = 5_000

# Below this there are too few blocks for communities, so histories are shuffled as plain rows.
MIN_PACKED_RATINGS = 200_000

# Items are not paired within blocks if the rating-weighted mean history length exceeds this.
_MAX_PAIRED_HISTORY = 128

# A single bigint sort key that orders users by rating count and then by hash.
_ACTIVITY_RANK_EXPR = "(n << 16) | pmod(hash(user_id), 1 << 16)"

# Sentinel rating that marks a request for an item with no ratings.
_UNRATED_SENTINEL = "double('inf')"

_JOINED_ROWS_PER_TASK = 5_000_000
_REPLICATED_RATINGS_PER_TASK = 8_000_000

_MOMENT_SUMS_SCHEMA = ", ".join(
    ["n_common bigint", *(f"{name} double" for name in MOMENTS)]
)
_CO_RATER_SCHEMA = f"""user_id bigint, item_id bigint, neighbor_id bigint, rating double,
           n_others bigint, ordinary_total double, wild_total double, {_MOMENT_SUMS_SCHEMA}"""


class RatingHistories:
    """The training ratings, with the `means` of the `users` and `items` and each item's `degree`.

    Predictors that share an instance reuse the same `HistoryBlocks` for the same pairs.
    """

    def __init__(self, train: DataFrame) -> None:
        self._train = train
        self._gathered: tuple[DataFrame, HistoryBlocks | None] | None = None
        self._lock = RLock()
        self.users, (self._n_ratings, self._longest, self._n_carried) = (
            materialize_with_metrics(
                mean_ratings(train, "user_id"),
                "users",
                "sum(n)",
                "max(n)",
                "sum(pow(n, 2))",
            )
        )
        self._max_degree = popular_item_threshold(self._n_ratings)
        self._is_blockbuster = f"degree > {self._max_degree}"
        self.items, (self._n_rater_pairs,) = materialize_with_metrics(
            mean_ratings(train, "item_id").withColumnRenamed("n", "degree"),
            "items",
            f"sum(if({self._is_blockbuster}, 0, pow(degree, 2)))",
        )
        self.means = {
            "user": self.users,
            "item": self.items.withColumnRenamed("degree", "n"),
        }

    @classmethod
    def of_interactions(cls, interactions: DataFrame) -> RatingHistories:
        """Build histories from interactions, for searches that ignore rating values."""
        return cls(interactions.withColumn("rating", lit(0.0)))

    def can_be_carried(self) -> bool:
        """Return whether every history fits the length limit and has at most one popular item."""
        if self._longest > MAX_CARRIED_RATINGS:
            return False
        popular_items = self.items.filter(self._is_blockbuster)
        if len(popular_items.take(2)) < 2:
            return True
        popular_ratings = self._train.join(
            broadcast(popular_items), "item_id", "left_semi"
        )
        return count_by(popular_ratings, "user_id", "n").filter("n > 1").isEmpty()

    def gathering(self, pairs: DataFrame) -> HistoryBlocks | None:
        """Return history blocks with the requests in `pairs`, or None if packing does not apply."""
        with self._lock:
            if self._gathered is None or self._gathered[0] is not pairs:
                should_pack = (
                    self._n_ratings >= MIN_PACKED_RATINGS and self.can_be_carried()
                )
                self._gathered = pairs, (
                    HistoryBlocks(*self._carry(pairs)) if should_pack else None
                )
            return self._gathered[1]

    def gathering_for_items(self) -> HistoryBlocks | None:
        """Return history blocks for pairing items, or None if joins are the better strategy.

        Cached blocks are reused regardless of which requests they contain.
        """
        if self._n_carried > _MAX_PAIRED_HISTORY * self._n_ratings:
            return None
        with self._lock:
            return (
                self._gathered[1]
                if self._gathered
                else self.gathering(self._train.limit(0))
            )

    def comparable_raters(self, pairs: DataFrame) -> DataFrame:
        """Return the raters of each pair's item who share at least two items with its user.

        Rows have `neighbor_id`, `similarity`, `rating` and `deviation`. Requires `can_be_carried`.
        """
        history_blocks = self.gathering(pairs)
        if history_blocks is None:
            return self._compare_rows(pairs)
        compare_raters = partial(
            meetings.meet,
            venues=history_blocks.venues,
            wild_rating=OUTLIER_RATING_THRESHOLD,
        )
        return history_blocks.apply(compare_raters, _CO_RATER_SCHEMA).select(
            *PAIR,
            "neighbor_id",
            pearson_from_sums("n_common").alias("similarity"),
            "rating",
            expr(f"rating - {LOO_MEAN} AS deviation"),
        )

    def _carry(self, pairs: DataFrame) -> tuple[DataFrame, meetings.ItemPlacement]:
        """Return the packed histories and requests keyed by block, and the item placement."""
        pairs = pairs.filter(has_both_ids()).select(PAIR)
        spark = pairs.sparkSession
        n_requests = pairs.count()
        hot_threshold = min(tiling.TILE_ROWS, self._max_degree)
        hot_items = self.items.filter(f"degree > {hot_threshold}").selectExpr(
            "item_id",
            f"if({self._is_blockbuster}, 0, ceil(degree / {tiling.TILE_ROWS})) n_tiles",
        )
        entries = self._train.filter(has_both_ids()).select(*PAIR, "rating")
        requests = skew_join(pairs, self.items, "item_id", "left").selectExpr(
            *PAIR, f"if(degree IS NULL, {_UNRATED_SENTINEL}, double('NaN'))"
        )
        entries = entries.union(requests)
        flagged = entries.join(broadcast(hot_items), "item_id", "left").selectExpr(
            "*",
            "false AS heavy_user",
            f"n_tiles IS NOT NULL OR rating = {_UNRATED_SENTINEL} AS heavy_item",
        )
        n_partitions = solver.choose_block_count(spark, self._n_ratings + n_requests)
        is_large = n_partitions >= solver.MIN_BLOCKS_FOR_COMMUNITIES
        passes = communities.PROPAGATION_PASSES if is_large else 1
        labelled = communities.with_communities(
            pack_ratings(flagged), n_partitions, hot_threshold, passes
        )

        requests_per_rating = n_requests / max(self._n_ratings, 1)
        n_tasks = max(
            self._n_rater_pairs * requests_per_rating / _JOINED_ROWS_PER_TASK,
            self._n_carried * (1 + requests_per_rating) / _REPLICATED_RATINGS_PER_TASK,
        )
        n_blocks = tiling.choose_task_count(spark, n_tasks)
        max_community_size = (self._n_ratings + n_requests) // n_blocks // 4
        oversized = (
            communities.find_oversized_communities(labelled, max_community_size)
            if is_large
            else []
        )
        item_tile_counts = np.array(
            sorted(hot_items.dropna().collect()), np.int64
        ).reshape(-1, 2)
        placement = meetings.ItemPlacement(n_blocks, oversized, *item_tile_counts.T)
        packed_histories = labelled.mapInArrow(
            partial(meetings.carry, venues=placement), packing.SCHEMA
        )
        return packed_histories, placement

    def _compare_rows(self, pairs: DataFrame) -> DataFrame:
        """Compute `comparable_raters` with built-in Spark operators, using one row per history."""
        placement = self._venues()
        histories, (mean_fanout,) = materialize_with_metrics(
            self._collect(placement), "histories", "avg(reach)"
        )
        requests, (n_comparisons,) = materialize_with_metrics(
            skew_join(pairs.select(PAIR), placement, "item_id"),
            "requests",
            f"sum(if(n_tiles > 0, degree, {mean_fanout}D))",
        )
        n_tasks = (
            n_comparisons / _JOINED_ROWS_PER_TASK
            + self._n_carried / _REPLICATED_RATINGS_PER_TASK
        )
        n_blocks = tiling.choose_task_count(pairs.sparkSession, n_tasks)
        requests = skew_join(requests, histories.drop(*LOO_TOTALS), "user_id")
        return _compute_similarities(
            _join_co_rater_histories(requests, histories, n_blocks)
        )

    def _venues(self) -> DataFrame:
        """Assign each item a compact `code`, a partition key `home` and `n_tiles` (0 if popular)."""
        items = (
            skew_join(self._train, self.users, "user_id")
            .groupBy("item_id")
            .agg(
                expr("count(*) AS degree"),
                expr(f"hash(max({_ACTIVITY_RANK_EXPR})) AS home"),
            )
        )
        # Salt any `home` key whose items would overload one task.
        load = F.sum(F.pow("degree", 2)).over(Window.partitionBy("home"))
        salt = pmod(F.hash("item_id"), ceil(load / _JOINED_ROWS_PER_TASK))
        items = items.withColumn("home", F.hash("home", salt))
        return with_position(items, ["home", "item_id"]).selectExpr(
            "item_id",
            "degree",
            "int(position) AS code",
            f"pmod(home, {tiling.MAX_TASKS}) AS home",
            f"if({self._is_blockbuster}, 0, int(ceil(degree / {tiling.TILE_ROWS}))) AS n_tiles",
        )

    def _collect(self, venues: DataFrame) -> DataFrame:
        """Aggregate each user's history into one row, with any popular item sorted last."""
        entry_expr = "struct(n_tiles = 0 AS is_last, code, rating, home, n_tiles)"
        ratings = skew_join(self._train, venues, "item_id").repartition("user_id")
        histories = ratings.groupBy("user_id").agg(
            expr(f"sort_array(collect_list({entry_expr})) AS rated"),
            expr("sum(if(n_tiles > 0, degree, 0)) AS reach"),
            *(expr(f"{total} AS {name}") for name, total in LOO_TOTALS.items()),
        )
        array_fields = {
            "codes": "code",
            "ratings": "rating",
            "homes": "home",
            "tilings": "n_tiles",
        }
        columns = {name: col(f"rated.{field}") for name, field in array_fields.items()}
        return histories.withColumns(columns).drop("rated")


def _join_co_rater_histories(
    requests: DataFrame, histories: DataFrame, n_blocks: int
) -> DataFrame:
    """Join each request `l` to the history `r` of every other user who rated its item and `venue`.

    The `venue` column holds the code of the item used as the join key.
    """
    # The tiles of a hot item occupy consecutive blocks, and a request is replicated to all of them.
    join_items = "posexplode(if(n_tiles > 0, array(code), codes)) AS (stop, venue)"
    n_tiles = f"least(if(n_tiles > 0, n_tiles, tilings[stop]), {n_blocks})"
    replicated_requests = (
        requests.selectExpr("*", join_items)
        .withColumn("home", expr("if(n_tiles > 0, home, homes[stop])"))
        .withColumn("n_tiles", expr(n_tiles))
        .filter("n_tiles > 0")
        .withColumn("tile", expr("explode(sequence(0, n_tiles - 1))"))
        .withColumn("block", expr(f"(home + tile) % {n_blocks}"))
        .repartitionById(n_blocks, "block")
    )
    block = f"if(n > 0, (home + pmod(hash(user_id), least(n, {n_blocks}))) % {n_blocks}, NULL)"
    blocks = f"array_distinct(zip_with(homes, tilings, (home, n) -> {block}))"
    replicated_histories = (
        histories.selectExpr("*", f"explode({blocks}) AS block")
        .filter("block IS NOT NULL")
        .repartitionById(n_blocks, "block")
        .withColumn("venue", explode("codes"))
    )
    join_condition = expr(
        """l.block = r.block AND l.venue = r.venue AND l.tile = pmod(hash(r.user_id), l.n_tiles)
           AND l.user_id != r.user_id AND (l.venue = l.code OR array_contains(r.codes, l.code))"""
    )
    return (
        replicated_requests.alias("l")
        .hint("shuffle_hash")
        .join(replicated_histories.alias("r"), join_condition)
    )


def _compute_similarities(history_pairs: DataFrame) -> DataFrame:
    def rating_expr(side: str, code: str) -> str:
        return f"{side}.ratings[int(array_position({side}.codes, {code})) - 1]"

    # Wrap the intersection in a generator so that Spark does not recompute it for each reference.
    with_common = history_pairs.selectExpr(
        "*", "explode(array(array_intersect(l.codes, r.codes))) common"
    )
    comparable = with_common.filter(
        "size(common) >= 2 AND l.venue IN (l.code, get(common, 0))"
    )
    co_ratings = comparable.selectExpr(
        "*",
        f"{rating_expr('r', 'l.code')} AS rating",
        f"{rating_expr('l', 'common[0]')} AS first_x",
        f"{rating_expr('r', 'common[0]')} AS first_y",
    ).selectExpr("*", "explode(common) AS shared")
    co_ratings = co_ratings.selectExpr(
        "l.block",
        "l.user_id",
        "l.item_id",
        "r.user_id AS neighbor_id",
        "rating",
        f"rating - {LOO_MEAN} AS deviation",
        f"{rating_expr('l', 'shared')} - first_x AS x",
        f"{rating_expr('r', 'shared')} - first_y AS y",
    )
    # Include `block` in the grouping keys to avoid another shuffle.
    sums = co_ratings.groupBy("block", *PAIR, "neighbor_id").agg(
        *(first(name).alias(name) for name in ("rating", "deviation")),
        expr("count(*) AS n_common"),
        *moment_sums("x", "y"),
    )
    similarity = pearson_from_sums("n_common").alias("similarity")
    return sums.select(*PAIR, "neighbor_id", similarity, "rating", "deviation")
