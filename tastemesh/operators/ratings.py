"""Derive current ratings, interactions, holdout splits and means from a raw rating log."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql.functions import avg, col, expr

from tastemesh.functions.numeric import is_finite
from tastemesh.operators.joins import skew_join
from tastemesh.sources.scratch import materialize

PAIR = ["user_id", "item_id"]
KINDS = ("user", "item")
OTHER_ID = {"user": "item_id", "item": "user_id"}

OUTLIER_RATING_THRESHOLD = 10_000
_OUTLIER_RATING_EXPR = f"if(abs(rating) > {OUTLIER_RATING_THRESHOLD}, rating, 0D)"

# Per-user aggregates, and the leave-one-out mean derived from them for each `rating`.
LOO_TOTALS = {
    "n_others": "count(*) - 1",
    "ordinary_total": f"sum(rating - {_OUTLIER_RATING_EXPR})",
    "wild_total": f"sum({_OUTLIER_RATING_EXPR})",
}
LOO_MEAN = f"try_divide((ordinary_total - (rating - {_OUTLIER_RATING_EXPR})) + (wild_total - {_OUTLIER_RATING_EXPR}), n_others)"


def has_both_ids() -> Column:
    """Return a predicate that is true when both `user_id` and `item_id` are non-null."""
    return expr("user_id IS NOT NULL AND item_id IS NOT NULL")


def filter_valid_rows(log: DataFrame) -> DataFrame:
    """Return the log rows that have both ids and a finite rating."""
    return log.filter(has_both_ids() & is_finite("rating"))


def filter_invalid_rows(log: DataFrame) -> DataFrame:
    """Return the log rows rejected by `filter_valid_rows`."""
    return log.filter(~(has_both_ids() & is_finite("rating")).eqNullSafe(True))


def get_latest_ratings(log: DataFrame, *extra_cols: str) -> DataFrame:
    """Return the latest valid rating for each user-item pair, with that row's `extra_cols`."""
    latest = (
        expr(f"max_by({name}, seq_no) AS {name}") for name in ("rating", *extra_cols)
    )
    return filter_valid_rows(log).groupBy(PAIR).agg(*latest)


def upsert_ratings(existing: DataFrame, updates: DataFrame) -> DataFrame:
    """Upsert `updates` into the `existing` ratings, keyed by user and item."""
    return existing.join(updates, PAIR, "left_anti").unionByName(updates)


def distinct_pairs(rows: DataFrame) -> DataFrame:
    """Return the distinct non-null user-item pairs of a log or request list, ignoring other columns."""
    return rows.filter(has_both_ids()).select(PAIR).distinct()


def pair_counts(rows: DataFrame, name: str) -> DataFrame:
    """Count the rows for each non-null user-item pair, in a column called `name`."""
    return rows.filter(has_both_ids()).groupBy(PAIR).agg(expr(f"count(*) AS {name}"))


def interactions(log: DataFrame) -> DataFrame:
    """Materialize the distinct user-item pairs, including those with a missing or invalid rating."""
    pairs = (
        _group_by_salted_pair(log.filter(has_both_ids()).select(PAIR))
        .count()
        .select(PAIR)
    )
    return materialize(pairs.sortWithinPartitions(PAIR), "interactions")


def normalize_pairs(rows: DataFrame, col_a: str, col_b: str) -> DataFrame:
    """Return the distinct pairs of two different, non-null ids, with the lower id in `col_a`."""
    non_self_pairs = rows.filter(f"{col_a} != {col_b}")
    return non_self_pairs.selectExpr(
        f"least({col_a}, {col_b}) AS {col_a}", f"greatest({col_a}, {col_b}) AS {col_b}"
    ).distinct()


def union_by_kind(users: DataFrame, items: DataFrame) -> DataFrame:
    """Union matching tables keyed by `user_id` and `item_id` into one keyed by `kind` and `id`."""
    value_cols = [name for name in users.columns if name != "user_id"]
    return users.selectExpr("'user' AS kind", "user_id AS id", *value_cols).union(
        items.selectExpr("'item'", "item_id", *value_cols)
    )


def filter_by_kind(df: DataFrame, kind: str) -> DataFrame:
    """Extract the user or item table from the output of `union_by_kind`."""
    return (
        df.filter(col("kind") == kind)
        .drop("kind")
        .withColumnRenamed("id", f"{kind}_id")
    )


@dataclass(frozen=True)
class Holdout:
    """Training ratings, test pairs, and ground-truth ratings for the test pairs that have one."""

    train: DataFrame
    pairs: DataFrame
    truth: DataFrame


def split_holdout(log: DataFrame, test_pairs: DataFrame) -> Holdout:
    """Split a log's current ratings into train and test sets using `test_pairs`.

    Selecting the latest rating, deduplicating test pairs and matching the two all group by user
    and item, so they share one shuffle.
    """
    valid_ratings = filter_valid_rows(log).select(*PAIR, "rating", "seq_no")
    valid_pairs = test_pairs.filter(has_both_ids()).select(PAIR)
    flagged = materialize(
        _group_by_salted_pair(
            valid_ratings.unionByName(valid_pairs, allowMissingColumns=True)
        )
        .agg(
            expr("max_by(rating, seq_no) AS rating"),
            expr("max(rating IS NULL) AS is_test"),
        )
        .sortWithinPartitions(PAIR),
        "holdout",
    )
    return Holdout(
        train=flagged.filter("NOT is_test").drop("is_test"),
        pairs=flagged.filter("is_test").select(PAIR),
        truth=flagged.filter("is_test AND rating IS NOT NULL").drop("is_test"),
    )


def _group_by_salted_pair(rows: DataFrame) -> GroupedData:
    """Range-partition and group by pair, co-locating a user's rows while splitting skewed users.

    Downstream aggregations then shuffle one partial total per user instead of one per partition.
    """
    return rows.repartitionByRange(*PAIR).groupBy(PAIR)


def mean_ratings(ratings: DataFrame, key: str) -> DataFrame:
    """Return the count `n` and the `mean_rating` of each user or item, grouped by `key`."""
    return ratings.groupBy(key).agg(
        expr("count(*) AS n"), expr("avg(rating) AS mean_rating")
    )


def with_mean(
    rows: DataFrame,
    ratings: DataFrame,
    kind: str,
    precomputed: Mapping[str, DataFrame] | None = None,
) -> DataFrame:
    """Add `<kind>_mean` and `<kind>_count` for each row's user or item; null if it has no ratings.

    Pass each kind's `mean_ratings` in `precomputed` to avoid aggregating the ratings again.
    """
    key = f"{kind}_id"
    means = precomputed[kind] if precomputed else mean_ratings(ratings, key)
    return skew_join(
        rows, means.toDF(key, f"{kind}_count", f"{kind}_mean"), key, "left"
    )


def overall_mean(ratings: DataFrame, default: float) -> float:
    """Return the mean of all ratings, or `default` if there are none."""
    mean = ratings.agg(avg("rating")).first()[0]
    return default if mean is None else mean


def leave_one_out_means(ratings: DataFrame) -> DataFrame:
    """Add `n_others` and `loo_mean`: the count and mean of the same user's other ratings.

    Outliers are summed separately to avoid catastrophic cancellation when one is subtracted.
    """
    totals = ratings.groupBy("user_id").agg(
        *(expr(f"{agg_expr} AS {name}") for name, agg_expr in LOO_TOTALS.items())
    )
    return skew_join(ratings, totals, "user_id").selectExpr(
        *ratings.columns, "n_others", f"{LOO_MEAN} AS loo_mean"
    )
