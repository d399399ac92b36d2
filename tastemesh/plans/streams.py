"""Streaming plans that process all available input and return the resulting table.

Rerunning a plan with the same `output` processes only the files added since the previous run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tastemesh.plans.dataset import Dataset, resolve_output_location
from tastemesh.sources.tables import BYTES_PER_BATCH, read_table, stream_table
from tastemesh.streaming.prediction import DailyError, OnlineFactors, PredictionRequests
from tastemesh.streaming.ratings import ItemMeans, LatestRatings
from tastemesh.streaming.similarity import ItemSignatures, SimilarItems


def stream_latest_ratings(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Keep the latest rating per user-item pair in the `new_ratings` stream, including late data."""
    job = LatestRatings(resolve_output_location(spark, output))
    return job.catch_up(stream_table(spark, data_dir, "new_ratings"))


def stream_item_means(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Compute each item's mean over the `ratings` stream, accounting for updated ratings."""
    job = ItemMeans(resolve_output_location(spark, output))
    return job.catch_up(stream_table(spark, data_dir, "ratings"))


def stream_minhash_signatures(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Compute each item's MinHash signature from the user IDs in the `ratings` stream."""
    job = ItemSignatures(resolve_output_location(spark, output))
    return job.catch_up(stream_table(spark, data_dir, "ratings"))


def stream_similar_items(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Find similar items in `ratings` and update them from the `new_ratings` stream."""
    job = SimilarItems(
        resolve_output_location(spark, output), read_table(spark, data_dir, "ratings")
    )
    return job.catch_up(stream_table(spark, data_dir, "new_ratings"))


def stream_prediction_requests(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Score the `test_pairs` stream with an item-based predictor built from all ratings."""
    predictor = Dataset(spark, data_dir).item_based(all_ratings=True)
    job = PredictionRequests(resolve_output_location(spark, output), predictor)
    return job.catch_up(stream_table(spark, data_dir, "test_pairs"))


def stream_daily_error(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Compute the item-based predictor's daily RMSE over the `new_ratings` stream."""
    predictor = Dataset(spark, data_dir).item_based(all_ratings=True)
    job = DailyError(resolve_output_location(spark, output), predictor)
    return job.catch_up(stream_table(spark, data_dir, "new_ratings"))


def stream_online_factors(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    bytes_per_batch: int = BYTES_PER_BATCH,
) -> DataFrame:
    """Train a model on `ratings` and update its latent factors from the `new_ratings` stream.

    Each micro-batch is one optimization step, so a smaller `bytes_per_batch` means more steps.
    """
    job = OnlineFactors(
        resolve_output_location(spark, output), read_table(spark, data_dir, "ratings")
    )
    return job.catch_up(stream_table(spark, data_dir, "new_ratings", bytes_per_batch))
