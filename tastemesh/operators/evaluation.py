"""Evaluation metrics for predictions, recommendation lists and similarity searches."""

from __future__ import annotations

import math
from collections.abc import Sequence
from itertools import accumulate, product

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, lit, percentile_approx, posexplode

from tastemesh.functions.numeric import round_score
from tastemesh.operators.ratings import PAIR, Holdout, with_mean
from tastemesh.operators.reshaping import fill_missing_groups
from tastemesh.operators.similarities import ITEM_PAIR

# Labels for the absolute error buckets in a report, in whole rating points.
ERROR_LABELS = (">=0 and <1", ">=1 and <2", ">=2 and <3", ">=3 and <4", ">=4")

# Lower bounds of the bands used to group rating counts.
SUPPORT_BANDS = (0, 1, 5, 20, 100)

# The relative rank error of an approximate quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 10_000

_RMSE_EXPR = "sqrt(avg(pow(prediction - rating, 2))) AS rmse"


def prediction_errors(predictions: DataFrame, truth: DataFrame) -> DataFrame:
    """Add the true `rating` and the rounded `abs_error`, dropping pairs without ground truth."""
    return with_abs_error(predictions.join(truth, PAIR))


def with_abs_error(df: DataFrame) -> DataFrame:
    """Drop rows with a null `rating` and add the rounded `abs_error` of `prediction`."""
    abs_error = round_score(expr("abs(prediction - rating)"))
    return df.filter("rating IS NOT NULL").withColumn("abs_error", abs_error)


def accuracy_metrics(
    errors: DataFrame, by: Sequence[str] = (), **conditions: str
) -> DataFrame:
    """Compute `n_scored`, `rmse` and `mae` per group, plus a count for each named condition."""
    return errors.groupBy(*by).agg(
        expr("count(*) AS n_scored"),
        *(
            expr(f"count_if({condition}) AS {name}")
            for name, condition in conditions.items()
        ),
        expr(_RMSE_EXPR),
        expr("avg(abs(prediction - rating)) AS mae"),
    )


def error_report(errors: DataFrame) -> DataFrame:
    """Return an error histogram of `bucket, label, n` with the overall `n_scored, rmse`.

    All five buckets are included, even if empty.
    """
    bucket = f"least(floor(abs_error), {len(ERROR_LABELS) - 1})"
    buckets = ", ".join(
        f"struct({i} AS bucket, '{label}' AS label, count_if({bucket} = {i}) AS n)"
        for i, label in enumerate(ERROR_LABELS)
    )
    totals = errors.selectExpr(
        f"array({buckets}) AS buckets", "count(*) AS n_scored", _RMSE_EXPR
    )
    return totals.selectExpr("inline(buckets)", "n_scored", "rmse")


def error_quantiles(
    errors: DataFrame, percents: Sequence[int] = (50, 75, 90, 95, 99)
) -> DataFrame:
    """Estimate the `abs_error` at each `percent` from a single mergeable quantile sketch."""
    probabilities = [percent / 100 for percent in percents]
    summary = errors.select(
        expr("count(*) AS n_scored"),
        percentile_approx("abs_error", probabilities, QUANTILE_ACCURACY).alias(
            "quantiles"
        ),
    )
    exploded_percents = posexplode(lit(list(percents))).alias("i", "percent")
    per_percent = summary.select("*", exploded_percents)
    return per_percent.selectExpr("percent", "n_scored", "quantiles[i] AS abs_error")


def support_band(count_col: str) -> Column:
    """Return the largest bound in `SUPPORT_BANDS` that does not exceed the rating count."""
    cases = " ".join(
        f"WHEN {count_col} >= {low} THEN {low}" for low in reversed(SUPPORT_BANDS)
    )
    return expr(f"CASE {cases} END")


def cold_start_coverage(split: Holdout) -> DataFrame:
    """Count the test pairs by whether their user and their item occur in training."""
    pairs = split.pairs.join(split.truth, PAIR, "left")
    counts = (
        with_mean(with_mean(pairs, split.train, "user"), split.train, "item")
        .groupBy(
            expr("user_count IS NOT NULL AS user_known"),
            expr("item_count IS NOT NULL AS item_known"),
        )
        .agg(
            expr("count(*) AS n_pairs"),
            expr("count(rating) AS n_scorable"),
            expr("count(DISTINCT user_id) AS n_users"),
            expr("count(DISTINCT item_id) AS n_items"),
        )
    )
    combinations = list(product((True, False), repeat=2))
    return fill_missing_groups(
        counts, combinations, "user_known boolean, item_known boolean"
    )


def precision_recall(predicted: DataFrame, truth: DataFrame) -> DataFrame:
    """Return one row of `tp, fp, fn, precision, recall` for the predicted item pairs."""
    flagged = predicted.selectExpr(*ITEM_PAIR, "true AS found").union(
        truth.selectExpr(*ITEM_PAIR, "false")
    )
    return (
        flagged.groupBy(ITEM_PAIR)
        .agg(expr("max(found) AS is_found"), expr("NOT min(found) AS is_true"))
        .selectExpr(
            "count_if(is_found AND is_true) AS tp",
            "count_if(NOT is_true) AS fp",
            "count_if(NOT is_found) AS fn",
        )
        .withColumn("precision", expr("try_divide(tp, tp + fp)"))
        .withColumn("recall", expr("try_divide(tp, tp + fn)"))
    )


def ranking_metrics(
    recommendations: DataFrame,
    truth: DataFrame,
    n: int = 10,
    relevance_threshold: float = 3.5,
) -> DataFrame:
    """Compute mean precision, recall and NDCG at `n` over users with a relevant held-out item."""
    ideal_gains = list(accumulate(1 / math.log2(rank + 1) for rank in range(1, n + 1)))
    per_user = (
        truth.filter(col("rating") >= relevance_threshold)
        .join(recommendations.filter(f"rank <= {n}"), PAIR, "left")
        .groupBy("user_id")
        .agg(
            expr("count(*) AS relevant"),
            expr("count(rank) AS hits"),
            expr("coalesce(sum(1 / log2(rank + 1)), 0) AS gain"),
        )
        .withColumn("ideal_gains", lit(ideal_gains))
    )
    return per_user.selectExpr(
        "count(*) AS n_users",
        "coalesce(sum(hits), 0) AS n_hits",
        f"avg(hits / {n}) AS precision_at_{n}",
        f"avg(hits / relevant) AS recall_at_{n}",
        f"avg(gain / ideal_gains[least(relevant, {n}) - 1]) AS ndcg_at_{n}",
    )


def catalog_coverage(recommendations: DataFrame, ratings: DataFrame) -> DataFrame:
    """Count items, recommended items and total recommendations per popularity `item_band`.

    Band 0 holds the items that are recommended but have no ratings.
    """
    occurrences = ratings.selectExpr("item_id", "true AS rated").union(
        recommendations.selectExpr("item_id", "false")
    )
    return (
        occurrences.groupBy("item_id")
        .agg(
            expr("count_if(rated) AS n_ratings"), expr("count_if(NOT rated) AS n_lists")
        )
        .groupBy(support_band("n_ratings").alias("item_band"))
        .agg(
            expr("count(*) AS n_items"),
            expr("count_if(n_lists > 0) AS n_recommended"),
            expr("sum(n_lists) AS n_slots"),
        )
    )
