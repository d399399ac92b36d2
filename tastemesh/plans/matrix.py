"""Plans for the user-item matrix: entries, shape, rows, columns and mean ratings."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tastemesh.jobs import splitting
from tastemesh.operators import matrix, profiling, ratings
from tastemesh.operators.ordering import dense_index
from tastemesh.operators.ratings import PAIR
from tastemesh.operators.reshaping import union_with_label
from tastemesh.plans.dataset import Dataset, resolve_output_location
from tastemesh.session import run_concurrently


def distinct_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct user-item pairs with their row counts in the rating log."""
    return ratings.pair_counts(Dataset(spark, data_dir).log, "n_rows")


def dense_id_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign contiguous zero-based indices to users and items separately, ordered by ID."""
    interactions = Dataset(spark, data_dir).log.filter(ratings.has_both_ids())
    return ratings.union_by_kind(
        *run_concurrently(
            spark, (partial(dense_index, interactions, id_col) for id_col in PAIR)
        )
    )


def matrix_shape(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact size, density and skew of the matrix."""
    return profiling.matrix_shape(ratings.distinct_pairs(Dataset(spark, data_dir).log))


def approx_matrix_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the cumulative number of users, items and rated pairs at the end of each month."""
    return profiling.matrix_growth(Dataset(spark, data_dir).log)


def holdout_split(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the `train` and `test` rating tables and return their union, labeled by `split`."""
    dataset = Dataset(spark, data_dir)
    output_dir = dataset.output(output, "holdout_split")
    splits = {"train": dataset.split.train, "test": dataset.split.truth}
    published_splits = {
        name: (output_dir / name).publish_table(df) for name, df in splits.items()
    }
    return union_with_label(published_splits, "split").select(*PAIR, "rating", "split")


def latest_ratings_held_out(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the most recent 20% of each user's ratings to a test file and return them."""
    output_dir = resolve_output_location(spark, output)
    splitting.make_test_split(spark, f"{data_dir}/ratings.parquet", output_dir.path)
    return spark.read.parquet(f"{output_dir}/{splitting.HELD_OUT}")


def user_item_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the items each user rated in the training set."""
    return matrix.user_item_sets(Dataset(spark, data_dir).unwritten_train())


def item_rater_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the users who rated each item in the training set, in blocks of 1,000."""
    return matrix.item_rater_blocks(Dataset(spark, data_dir).unwritten_train())


def characteristic_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build one sparse binary vector per user over all rated items."""
    return matrix.characteristic_matrix(Dataset(spark, data_dir).interactions)


def user_rating_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a sparse vector of the latest ratings for each user."""
    return matrix.rating_vectors(
        ratings.get_latest_ratings(Dataset(spark, data_dir).log)
    )


def user_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each user's mean training rating, the baseline for user-based prediction."""
    return ratings.mean_ratings(Dataset(spark, data_dir).unwritten_train(), "user_id")


def item_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each item's mean training rating, the fallback for item-based prediction."""
    return ratings.mean_ratings(Dataset(spark, data_dir).unwritten_train(), "item_id")


def leave_one_out_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each training rating, compute the user's mean rating over their other items."""
    return ratings.leave_one_out_means(Dataset(spark, data_dir).split.train).drop(
        "rating"
    )
