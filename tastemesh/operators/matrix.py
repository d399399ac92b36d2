"""The user-item matrix as sparse rows and columns, for export.

No other operator needs these arrays: they all work on one row per rating. A user's row is bounded
by the catalog size. An item's column can contain every user, so it is split into blocks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from tastemesh.operators.joins import skew_join
from tastemesh.operators.ordering import dense_index, with_position_in_group


def user_item_sets(interactions: DataFrame) -> DataFrame:
    """Return `n_items` and the sorted `item_ids` for each user."""
    return interactions.groupBy("user_id").agg(
        expr("count(*) AS n_items"),
        expr("sort_array(collect_list(item_id)) AS item_ids"),
    )


def item_rater_blocks(interactions: DataFrame, block_size: int = 1000) -> DataFrame:
    """Split each item's sorted raters into consecutive blocks of up to `block_size` `user_ids`."""
    return (
        with_position_in_group(
            interactions.select("item_id", "user_id"), "item_id", ["user_id"]
        )
        .selectExpr(
            "*", f"position div {block_size} AS block_no", "group_size AS n_raters"
        )
        .groupBy("item_id", "block_no", "n_raters")
        .agg(expr("sort_array(collect_list(user_id)) AS user_ids"))
    )


def characteristic_matrix(interactions: DataFrame) -> DataFrame:
    """Build one sparse binary vector per user, with its `size` and the `indices` of rated items."""
    item_index = dense_index(interactions, "item_id")
    return (
        skew_join(interactions, item_index, "item_id")
        .groupBy("user_id")
        .agg(expr("sort_array(collect_list(idx)) AS indices"))
        .selectExpr("user_id", f"{item_index.count()}L AS size", "indices")
    )


def rating_vectors(ratings: DataFrame) -> DataFrame:
    """Build one sparse vector per user, with sorted `item_ids` and the matching `rating_values`."""
    return (
        ratings.groupBy("user_id")
        .agg(expr("sort_array(collect_list(struct(item_id, rating))) AS entries"))
        .selectExpr(
            "user_id", "entries.item_id AS item_ids", "entries.rating AS rating_values"
        )
    )
