"""Community detection that co-locates users with the items they rate to reduce shuffle volume."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from tastemesh.factorization import labels
from tastemesh.factorization.blocks import UpdateRule
from tastemesh.factorization.graph import RatingGraph
from tastemesh.sources.scratch import materialize

PROPAGATION_PASSES = 4


def with_communities(
    packed: DataFrame, n_blocks: int, max_degree: int, passes: int = PROPAGATION_PASSES
) -> DataFrame:
    """Add `user_community` and `item_community` to packed ratings using label propagation.

    Each item takes the most frequent label among its users, and vice versa. Ids with more than
    `max_degree` ratings are excluded from propagation and get label 0.
    """
    rule = UpdateRule(1, labels.vote, partial(labels.adopt, max_degree=max_degree))
    with RatingGraph(packed, n_blocks) as graph:
        labels_rdd = graph.layout.mapPartitions(
            labels.start, preservesPartitioning=True
        )
        for kind in (["item", "user"] * passes)[:-1]:
            labels_rdd = graph.half_step(labels_rdd, kind, rule)
        messages = graph.deliver(labels_rdd, "item", rule)
        try:
            labeled_ratings = graph.table(
                messages, partial(labels.label_ratings, rule=rule)
            )
            return materialize(labeled_ratings, "communities")
        finally:
            messages.cleanShuffleDependencies(blocking=True)
            labels_rdd.unpersist()


def find_oversized_communities(
    labeled_ratings: DataFrame, max_ratings: int
) -> list[int]:
    """Collect the few labels that exceed `max_ratings` on either side and would skew a block."""
    counts = labeled_ratings.mapInArrow(
        labels.count_ratings, "is_user boolean, label int, n bigint"
    )
    sizes = counts.groupBy("is_user", "label").agg(expr("sum(n) AS n"))
    return [row.label for row in sizes.filter(f"n > {max_ratings}").collect()]
