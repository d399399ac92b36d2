"""Plans that build a table from `ratings` and incrementally update it with `new_ratings`.

Each plan returns the values before and after the update. The tables are written to scratch storage;
to persist one, use its class in `tastemesh.stores` with your own directory.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from tastemesh.operators.ratings import PAIR, distinct_pairs
from tastemesh.plans.dataset import Dataset
from tastemesh.sources.scratch import materialize, new_scratch_location
from tastemesh.stores.predictions import PredictionStore
from tastemesh.stores.ratings import HISTORY, MeanStore, RatingStore
from tastemesh.stores.similar_items import SimilarItemStore


def upsert_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert earlier deliveries, then the latest one, and report each pair's change status."""
    dataset = Dataset(spark, data_dir)
    store = RatingStore(new_scratch_location(spark, "ratings"))
    store.merge(dataset.log, HISTORY)
    previous_ratings = store.read().withColumnRenamed("rating", "previous_rating")
    new_ratings = dataset.table("new_ratings")
    is_latest_delivery = (
        col("delivery_no") == new_ratings.agg(F.max("delivery_no")).first()[0]
    )
    store.merge(new_ratings.filter(~is_latest_delivery))
    store.merge(new_ratings.filter(is_latest_delivery))
    status_expr = """CASE WHEN previous_rating IS NULL THEN 'inserted'
                     WHEN previous_rating != rating THEN 'updated'
                     ELSE 'unchanged' END"""
    return (
        store.read()
        .join(previous_ratings, PAIR, "left")
        .withColumn("status", expr(status_expr))
    )


def refresh_rating_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return rating counts and means per user and item, before and after merging `new_ratings`."""
    dataset = Dataset(spark, data_dir)
    store = MeanStore(new_scratch_location(spark, "means"))
    store.merge(dataset.log, HISTORY)
    previous_means = store.read().withColumnsRenamed(
        {"n": "n_before", "mean_rating": "mean_before"}
    )
    store.merge(dataset.table("new_ratings"))
    return (
        store.read().join(previous_means, ["kind", "id"], "left").fillna(0, "n_before")
    )


def refresh_similar_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the similar item pairs added, removed or rescored by merging `new_ratings`."""
    dataset = Dataset(spark, data_dir)
    store = SimilarItemStore(new_scratch_location(spark, "similar_items"))
    store.initialize(dataset.log)
    return store.merge(dataset.table("new_ratings"))


def refresh_item_based_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each test pair's item-based prediction before and after merging `new_ratings`."""
    dataset = Dataset(spark, data_dir)
    pairs = materialize(distinct_pairs(dataset.table("test_pairs")), "pairs")
    store = PredictionStore(
        new_scratch_location(spark, "predictions"), pairs, dataset.links
    )
    store.merge(dataset.log, HISTORY)
    previous_predictions = store.read().withColumnRenamed(
        "prediction", "old_prediction"
    )
    store.merge(dataset.table("new_ratings"))
    return store.read().join(previous_predictions, PAIR)
