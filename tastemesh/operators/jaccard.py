"""Exact Jaccard similarity between items (by their raters) or users (by their items).

The threshold search follows the prefix filter of Bayardo, Ma and Srikant (2007) with the positional
bound of Xiao, Wang, Lin and Yu (2008). With elements ordered rarest first, two sets that overlap
enough must share an element in their prefixes, so frequent elements rarely produce a candidate.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import col, desc, expr, row_number, when

from tastemesh.functions.bitmaps import Bitmap
from tastemesh.operators import overlaps, tiling
from tastemesh.operators.histories import RatingHistories
from tastemesh.operators.joins import count_by, intersect_lists, skew_join, walk_list
from tastemesh.operators.ordering import top_k, with_position_in_group
from tastemesh.operators.overlaps import ITEMS, Axis
from tastemesh.operators.tiling import JoinLoad, tiled_join
from tastemesh.sources.scratch import materialize, materialize_with_metrics

DEFAULT_THRESHOLD = 0.5

# Maximum size of a set that is sorted within a single task.
MAX_SORTED_SET = 50_000

# Larger sets are partitioned by their own id instead of their anchor, to avoid task skew.
_MAX_GROUPED_SET = 256

_ELEMENT_BITS = Bitmap("bits")

# Pruning uses a slightly lower threshold, so that rounding cannot drop a pair on the boundary.
_FLOAT_TOLERANCE_FACTOR = 1 - 1e-9


def find_similar_pairs(
    interactions: DataFrame,
    threshold: float = DEFAULT_THRESHOLD,
    *,
    axis: Axis = ITEMS,
    min_common: int = 1,
    involving: DataFrame | None = None,
    histories: RatingHistories | None = None,
) -> DataFrame:
    """Find all pairs with Jaccard at or above `threshold` and `min_common` or more shared elements.

    Returns the axis's two id columns, lower id first, with `n_common` and `similarity`. Passing
    `involving`, a table of distinct ids, limits the search to pairs with at least one of those ids.

    If the `histories` of the interactions are given, common raters are counted within the history
    blocks, and the prefix filter handles only pairs of two hot items.
    """
    if not 0 < threshold <= 1:
        raise ValueError(f"threshold must be above 0 and at most 1, got {threshold}")
    can_use_histories = histories and axis == ITEMS and involving is None
    if can_use_histories and (history_blocks := histories.gathering_for_items()):
        overlapping = history_blocks.overlaps(threshold).filter(
            f"n_common >= {min_common}"
        )
        block_pairs = _with_jaccard(overlapping, histories.items).filter(
            col("similarity") >= threshold
        )
        if len(history_blocks.venues.crowded) < 2:
            return block_pairs
        hot_interactions = history_blocks.crowded(interactions)
        return block_pairs.union(
            find_similar_pairs(hot_interactions, threshold, min_common=min_common)
        )

    members = axis.members(interactions)
    sets = overlaps.flag_wanted(summarize_sets(members), involving)
    shared = count_by(members, "element", "degree").filter("degree > 1")
    if involving is not None:
        target_members = skew_join(
            members, involving.toDF("owner"), "owner", "left_semi"
        )
        shared = shared.join(
            target_members.select("element").distinct(), "element", "left_semi"
        )

    # Minimum overlap that a set needs as the larger and as the smaller of a pair, ties included.
    relaxed_threshold = threshold * _FLOAT_TOLERANCE_FACTOR
    min_overlap_as_larger = f"greatest({min_common}, ceil({relaxed_threshold}D * size))"
    min_overlap_as_smaller = f"greatest({min_common}, ceil({2 * relaxed_threshold / (1 + relaxed_threshold)}D * size))"
    enriched_members = skew_join(skew_join(members, shared, "element"), sets, "owner")
    prefixes, load = _apply_prefix_filter(enriched_members, min_overlap_as_larger)

    matches = tiled_join(
        prefixes.filter(f"remaining >= {min_overlap_as_smaller}"),
        prefixes,
        "element",
        "owner",
        may_reach_threshold(threshold) & expr("l.wanted OR r.wanted"),
        load,
    )
    # Positional filter: any other common elements must come after the last prefix match.
    candidates = (
        select_candidate_columns(
            matches, "least(l.remaining, r.remaining) - 1 AS n_later"
        )
        .groupBy("smaller", "larger", "total_size")
        .agg(expr("count(*) + min(n_later) AS most_common"))
        .filter(
            f"most_common >= {relaxed_threshold / (1 + relaxed_threshold)}D * total_size"
        )
        .drop("most_common")
    )
    verified = verify_candidates(candidates, members, threshold).filter(
        f"n_common >= {min_common}"
    )
    return axis.name_pair(verified)


def summarize_sets(members: DataFrame, extra: Sequence[Column] = ()) -> DataFrame:
    """Aggregate the set size and bitmap per `owner` for `may_reach_threshold`, plus `extra`."""
    size = expr("count(*) AS size")
    return members.groupBy("owner").agg(
        size, *_ELEMENT_BITS.aggregate("element"), *extra
    )


def may_reach_threshold(threshold: float) -> Column:
    """Build a join condition on set summaries: `l` is the smaller and may reach `threshold` with `r`."""
    relaxed_threshold = threshold * _FLOAT_TOLERANCE_FACTOR
    is_smaller = expr("l.size < r.size OR (l.size = r.size AND l.owner < r.owner)")
    size_filter = expr(f"l.size >= {relaxed_threshold}D * r.size")
    min_difference = _ELEMENT_BITS.of("l").min_difference(_ELEMENT_BITS.of("r"))
    allowed_difference = expr(
        f"{(1 - relaxed_threshold) / (1 + relaxed_threshold)}D * (l.size + r.size)"
    )
    return is_smaller & size_filter & (min_difference <= allowed_difference)


def select_candidate_columns(matches: DataFrame, *extra: str) -> DataFrame:
    """Select the columns that `verify_candidates` needs from a join on `may_reach_threshold`."""
    return matches.selectExpr(
        "l.owner AS smaller",
        "r.owner AS larger",
        "l.size + r.size AS total_size",
        *extra,
    )


def verify_candidates(
    candidates: DataFrame, members: DataFrame, threshold: float
) -> DataFrame:
    """Score distinct candidates exactly, and keep those at or above `threshold`, lower id first."""
    keys = ("smaller", "larger")
    sets = (members.withColumnRenamed("owner", key) for key in keys)
    return (
        walk_list(materialize(candidates, "candidates"), *sets, keys, "element")
        .groupBy(*keys, "total_size")
        .agg(expr("count(*) AS n_common"))
        .selectExpr(
            "least(smaller, larger) AS owner_a",
            "greatest(smaller, larger) AS owner_b",
            "n_common",
            "n_common / (total_size - n_common) AS similarity",
        )
        .filter(col("similarity") >= threshold)
    )


def score_listed_pairs(interactions: DataFrame, item_pairs: DataFrame) -> DataFrame:
    """Compute `n_common`, `n_union` and Jaccard `similarity` for distinct `item_a, item_b` pairs.

    The similarity is null if neither item has ratings.
    """
    keys = ("item_a", "item_b")
    raters = [
        ITEMS.members(interactions).withColumnRenamed("owner", key) for key in keys
    ]
    overlap_counts = (
        intersect_lists(item_pairs, *raters, keys, "element")
        .groupBy(*keys)
        .agg(expr("count(*) AS n_common"))
    )
    scored = item_pairs.join(overlap_counts, list(keys), "left")
    for key, item_raters in zip(keys, raters, strict=True):
        scored = skew_join(
            scored, count_by(item_raters, key, f"size_{key}"), key, "left"
        )
    return (
        scored.fillna(0)
        .selectExpr(
            *keys, "n_common", "size_item_a + size_item_b - n_common AS n_union"
        )
        .withColumn("similarity", expr("try_divide(n_common, n_union)"))
    )


def find_nearest_items(interactions: DataFrame, k: int = 10) -> DataFrame:
    """Find each item's top `k` neighbors among those sharing a rater, breaking ties by higher id.

    Items that share only their anchor, the most active rater of both, are never cross joined. With
    one common rater a smaller set is always more similar, so only the `k + 1` smallest items of
    each anchor can rank in the top `k`, and only they are used as candidates.

    Each item is ranked in its anchor's block. A rater's posting list is sent to a block once for
    all items there. Only oversized items have their pairs shuffled individually.
    """
    anchored = overlaps.AnchoredSets(ITEMS.members(interactions))
    sets = anchored.members.filter("element = anchor")
    hot_anchors = sets.filter(f"degree > {tiling.TILE_ROWS}").selectExpr(
        "anchor", "true AS is_crowded"
    )
    hot_anchors = materialize(hot_anchors.distinct(), "crowded_anchors")
    partition_key = f"if(is_crowded OR size > {_MAX_GROUPED_SET}, owner, anchor)"
    block = expr(
        f"if(size > {MAX_SORTED_SET}, NULL, pmod(hash({partition_key}), {anchored.n_tasks}))"
    )

    def join_posting_lists(left: DataFrame, right: DataFrame) -> DataFrame:
        flagged = skew_join(left.repartition("element"), hot_anchors, "anchor", "left")
        by_block = _build_posting_lists(
            flagged.withColumn("block", block), "l", "block"
        )
        return by_block.join(
            _build_posting_lists(right.repartition("element"), "r"), "element"
        )

    members = anchored.joined_members
    overlapping = join_posting_lists(members, members).filter(
        "NOT (l_anchored AND r_anchored)"
    )
    candidates = overlapping.union(
        join_posting_lists(sets, top_k(sets, ["element"], ["-size", "owner"], k + 1))
    )
    # Anchors are only compared for equality, so encode them as left-list positions to save space.
    positions_sql = "transform({}, anchor -> int(array_position(l_anchors, anchor)))"
    candidates = candidates.withColumns(
        {name: expr(positions_sql.format(name)) for name in ("l_anchors", "r_anchors")}
    )
    is_oversized = expr(f"l_sizes[0] > {MAX_SORTED_SET}")
    partitioned = candidates.filter(~is_oversized).repartitionById(
        anchored.n_tasks, "block"
    )
    scored = _score_posting_lists(partitioned, "block").union(
        _score_posting_lists(candidates.filter(is_oversized))
    )
    ranked = top_k(scored, ["item_id"], overlaps.NEIGHBOR_SORT_COLUMNS, k)
    return ranked.select("item_id", "rank", "neighbor_id", "similarity")


def _with_jaccard(pairs: DataFrame, degrees: DataFrame) -> DataFrame:
    """Add Jaccard `similarity` to item pairs, from their `n_common` and each item's `degree`."""
    for side in "ab":
        sizes = degrees.selectExpr(f"item_id AS item_{side}", f"degree AS size_{side}")
        pairs = skew_join(pairs, sizes, f"item_{side}")
    similarity = "n_common / (size_a + size_b - n_common) AS similarity"
    return pairs.selectExpr("item_a", "item_b", "n_common", similarity)


def _build_posting_lists(members: DataFrame, side: str, *keys: str) -> DataFrame:
    """Collect each element's owners into bounded lists, separating the owners it is the anchor of."""
    tiled = members.selectExpr(
        "*",
        f"element = anchor AS {side}_anchored",
        f"pmod(xxhash64(owner), ceil(degree / {tiling.TILE_ROWS})) AS tile",
    )
    group_keys = ["element", f"{side}_anchored", *keys]
    sorted_sets = expr("sort_array(collect_list((size, owner, anchor))) AS sets")
    arrays = (f"sets.{name} AS {side}_{name}s" for name in ("owner", "size", "anchor"))
    return (
        tiled.groupBy(*group_keys, "tile")
        .agg(sorted_sets)
        .selectExpr(*group_keys, *arrays)
    )


def _score_posting_lists(offers: DataFrame, *keys: str) -> DataFrame:
    """Explode joined posting lists into pairs of distinct owners and compute their Jaccard."""
    pairs = (
        offers.selectExpr("*", "posexplode(l_owners) AS (l, item_id)")
        .selectExpr("*", "posexplode(r_owners) AS (r, neighbor_id)")
        .filter("item_id != neighbor_id")
    )
    # Count a shared anchor from the anchor columns, whether or not the pair was joined on it.
    n_common = "count_if(NOT (l_anchored AND r_anchored)) + max(int(l_anchors[l] = r_anchors[r]))"
    overlap_counts = pairs.groupBy(*keys, "item_id", "neighbor_id").agg(
        expr(f"{n_common} AS n_common"),
        expr("max(l_sizes[l] + r_sizes[r]) AS total_size"),
    )
    similarity = "n_common / (total_size - n_common) AS similarity"
    return overlap_counts.selectExpr("item_id", "neighbor_id", similarity)


def _apply_prefix_filter(members: DataFrame, needed: str) -> tuple[DataFrame, JoinLoad]:
    """Return each set's rarest-first prefix, where `remaining >= needed`, and the join load."""
    sort_keys = ["degree", "element"]
    in_prefix = f"remaining >= {needed}"
    is_oversized = col("size") > MAX_SORTED_SET
    # Oversized sets get one window partition per element here, and are ranked by ranges below.
    set_window = Window.partitionBy("owner", when(is_oversized, col("element")))
    reverse_rank = row_number().over(set_window.orderBy(*map(desc, sort_keys)))
    ranked = members.withColumn("remaining", reverse_rank).filter(
        is_oversized | expr(in_prefix)
    )
    prefixes, (max_set_size, *load) = materialize_with_metrics(
        ranked, "prefixes", "max(size)", *JoinLoad.aggregates("degree")
    )
    if max_set_size > MAX_SORTED_SET:
        indexed = with_position_in_group(
            prefixes.filter(is_oversized), "owner", sort_keys
        )
        oversized = indexed.withColumn(
            "remaining", expr("group_size - position")
        ).filter(in_prefix)
        prefixes = prefixes.filter(~is_oversized).union(
            oversized.select(prefixes.columns)
        )
    return prefixes, JoinLoad(*load)
