"""Clean and deduplicate external item similarities, supplied as a log with `seq_no`."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, greatest, least

from tastemesh.functions.numeric import is_finite
from tastemesh.operators.jaccard import DEFAULT_THRESHOLD

ITEM_PAIR = ["item_a", "item_b"]


def get_latest_scores(log: DataFrame) -> DataFrame:
    """Return the latest finite score for each ordered pair; (a, b) and (b, a) are distinct."""
    latest = expr("max_by(similarity, seq_no) AS similarity")
    return log.filter(is_finite("similarity")).groupBy(ITEM_PAIR).agg(latest)


def get_current_similarities(log: DataFrame) -> DataFrame:
    """Return the latest scores for prediction, using only rows where `item_a < item_b`."""
    return get_latest_scores(log.filter("item_a < item_b"))


def filter_pairs_by_threshold(
    log: DataFrame, threshold: float = DEFAULT_THRESHOLD
) -> DataFrame:
    """Normalize pairs to lower id first, and keep those whose latest score is at least `threshold`."""
    normalized = log.filter("item_a != item_b").withColumns(
        {"item_a": least(*ITEM_PAIR), "item_b": greatest(*ITEM_PAIR)}
    )
    return get_latest_scores(normalized).filter(col("similarity") >= threshold)
