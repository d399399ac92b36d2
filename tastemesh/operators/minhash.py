"""MinHash signatures for estimating the Jaccard similarity between items' sets of raters."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr, xxhash64

from tastemesh.functions.hashing import HashFamily, SeededHashes
from tastemesh.operators.joins import count_by, skew_join
from tastemesh.operators.ordering import dense_index
from tastemesh.operators.tiling import repartition_for_fanout
from tastemesh.sources.scratch import materialize, materialize_with_metrics

# Items with more rows than this are hashed in their existing partitions, not repartitioned by item.
MAX_GATHERED_RATERS = 10_000

_HASHES_PER_SLICE = 16


def min_hashes(family: HashFamily, n_hashes: int, user: str) -> Column:
    """Aggregate a group's users into a `signature` array of each hash function's minimum."""
    min_exprs = ", ".join(
        f"min({family.expression(user, k)})" for k in range(1, n_hashes + 1)
    )
    return expr(f"array({min_exprs}) AS signature")


def signatures(rated: DataFrame, family: HashFamily, n_hashes: int) -> DataFrame:
    """Compute each item's `signature`. Rows need both ids; duplicates do not affect the result."""
    user_col = "user_id"
    if family.by_position:
        rated = skew_join(rated, dense_index(rated, user_col), user_col)
        user_col = "idx"
    return rated.groupBy("item_id").agg(min_hashes(family, n_hashes, user_col))


def with_signatures(item_pairs: DataFrame, signed: DataFrame) -> DataFrame:
    """Add `signature_a` and `signature_b`, dropping pairs where either item has no signature."""
    for side in "ab":
        side_signatures = signed.selectExpr(
            f"item_id AS item_{side}", f"signature AS signature_{side}"
        )
        item_pairs = skew_join(item_pairs, side_signatures, f"item_{side}")
    return item_pairs


def estimate_jaccard(
    rated: DataFrame, item_pairs: DataFrame, n_slices: int = 10
) -> DataFrame:
    """Return the fraction of matching MinHash values for each pair of rated items, as `estimate`.

    Each slice has 16 hashes, so the standard error is at most `0.125 / sqrt(n_slices)`.
    """
    rated = rated.select("item_id", "user_id")
    counts, (n_rows,) = materialize_with_metrics(
        count_by(rated, "item_id", "n"), "counts", "sum(n)"
    )
    hot_items = materialize(
        counts.filter(f"n > {MAX_GATHERED_RATERS}"), "crowded_items"
    )
    # Repartition by item first to avoid shuffling a partial signature for nearly every row.
    regular_ratings = skew_join(rated, hot_items, "item_id", "left_anti")
    regular_signatures = _compute_rater_signatures(
        repartition_for_fanout(regular_ratings, "item_id", n_output=n_rows * n_slices),
        n_slices,
    )
    hot_signatures = _compute_rater_signatures(
        skew_join(rated, hot_items, "item_id", "left_semi"), n_slices
    )
    item_signatures = materialize(
        regular_signatures.union(hot_signatures), "signatures"
    )
    n_equal = "size(filter(signature_a, (hash, i) -> hash = signature_b[i]))"
    return with_signatures(item_pairs, item_signatures).selectExpr(
        "item_a", "item_b", f"{n_equal} / size(signature_a) AS estimate"
    )


def _compute_rater_signatures(rated: DataFrame, n_slices: int) -> DataFrame:
    """Compute each item's `signature`, storing the id of the rater with each minimum hash.

    Rater ids match exactly when their hashes do, but they repeat and so compress far better. Slices
    are aggregated as separate groups, because Spark cannot compile one very wide aggregate.
    """
    hash_indices = range(1, _HASHES_PER_SLICE + 1)
    hashes = (
        f"{SeededHashes().expression('salted_user', k)} AS hash_{k}"
        for k in hash_indices
    )
    argmin_exprs = ", ".join(f"min_by(user_id, hash_{k})" for k in hash_indices)
    slices = (
        rated.withColumn("slice", expr(f"explode(sequence(1, {n_slices}))"))
        .withColumn("salted_user", xxhash64("slice", "user_id"))
        .selectExpr("*", *hashes)
        .groupBy("item_id", "slice")
        .agg(expr(f"array({argmin_exprs}) AS signature"))
    )
    signature_expr = (
        "flatten(sort_array(collect_list((slice, signature))).signature) AS signature"
    )
    return slices.groupBy("item_id").agg(expr(signature_expr))
