"""Entry point for creating a test split from a rating log."""

from __future__ import annotations

from pyspark.sql import SparkSession

from tastemesh.operators.joins import skew_join
from tastemesh.operators.ordering import with_position_in_group
from tastemesh.operators.ratings import PAIR, get_latest_ratings, filter_invalid_rows
from tastemesh.sources.location import Location
from tastemesh.sources.scratch import materialize_with_metrics, scratch_scope
from tastemesh.sources.tables import SCHEMAS

HELD_OUT = "held_out"


def make_test_split(
    spark: SparkSession, log: str, output: str, *, one_in: int = 5
) -> dict[str, int]:
    """Hold out the latest `1 / one_in` of each user's ratings, rounded down, as a test set.

    Ratings are ordered by timestamp (nulls first), then by `seq_no`. Writes the `test_pairs` CSV
    files, the `held_out` and `set_aside` Parquet tables, and the returned counts to `output`.
    """
    if one_in < 2:
        raise ValueError(
            f"every user has to keep a rating, so one_in must exceed 1, got {one_in}"
        )
    out_dir = Location(spark, output)
    out_dir.claim({"log": Location(spark, log).fingerprint(), "one_in": one_in})
    report = out_dir / "test_pairs.json"
    if report.exists():
        return report.read_json()

    ratings = spark.read.schema(SCHEMAS["ratings"]).parquet(log)
    with scratch_scope(spark):
        order_by = ["rated_at", "seq_no"]
        ranked = with_position_in_group(
            get_latest_ratings(ratings, *order_by), "user_id", order_by
        )
        holdout_expr = f"position >= group_size - group_size div {one_in} AS is_late"
        split, (n_train, n_held_out) = materialize_with_metrics(
            ranked.selectExpr(*PAIR, "rating", holdout_expr),
            "split",
            "count_if(NOT is_late)",
            "count_if(is_late)",
        )
        train_items = (
            split.filter("NOT is_late")
            .selectExpr("item_id", "true AS item_known")
            .distinct()
        )
        flagged = skew_join(
            split.filter("is_late"), train_items, "item_id", "left"
        ).fillna(False)
        held_out = (out_dir / HELD_OUT).publish_table(
            flagged.select(*PAIR, "rating", "item_known")
        )
        pairs = held_out.select(PAIR).orderBy(PAIR)
        (out_dir / "test_pairs").publish_once(
            lambda dest: pairs.write.csv(dest.path, header=True)
        )
        report.write_json(
            {
                "training ratings": n_train,
                "held-out pairs": n_held_out,
                "pairs with an unknown item": held_out.filter("NOT item_known").count(),
                "set aside": (out_dir / "set_aside")
                .publish_table(filter_invalid_rows(ratings))
                .count(),
            }
        )
    return report.read_json()
