"""Plans for neighborhood collaborative filtering: correlations, predictions and recommendations."""

from __future__ import annotations

from dataclasses import asdict, replace

from pyspark.sql import DataFrame, SparkSession

from tastemesh.operators import baselines, jaccard, pearson
from tastemesh.operators.histories import RatingHistories
from tastemesh.operators.item_based import ItemBasedPredictor, ItemSimilarityIndex
from tastemesh.operators.overlaps import ITEMS, USERS
from tastemesh.operators.ratings import PAIR, Holdout, normalize_pairs
from tastemesh.operators.user_based import UserBasedPredictor
from tastemesh.plans.dataset import Dataset
from tastemesh.session import map_concurrently, run_concurrently
from tastemesh.sources.scratch import materialize


def co_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the training ratings of co-rated items for each listed user pair."""
    dataset = Dataset(spark, data_dir)
    return pearson.get_co_ratings(dataset.split.train, _load_user_pairs(dataset))


def user_pearson_listed_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the Pearson correlation of each listed user pair."""
    dataset = Dataset(spark, data_dir)
    return pearson.correlate_listed_users(
        dataset.split.train, _load_user_pairs(dataset)
    )


def user_pearson_all_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute Pearson correlations for user pairs with at least two training items in common."""
    return pearson.compute_correlations(Dataset(spark, data_dir).split.train, USERS)


def item_pearson_similarities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute Pearson correlations for item pairs with at least two training raters in common."""
    dataset = Dataset(spark, data_dir)
    return pearson.compute_correlations(
        dataset.split.train, ITEMS, histories=dataset.histories
    )


def rater_pool(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the user's candidate neighbors among the item's raters for each test pair."""
    split = Dataset(spark, data_dir).split
    return UserBasedPredictor(split.train).rater_pool(split.pairs)


def top_user_neighbors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 neighbors for each user-based prediction, with similarities and ratings."""
    split = Dataset(spark, data_dir).split
    neighbors = UserBasedPredictor(split.train).neighbors(split.pairs)
    return neighbors.select(*PAIR, "rank", "neighbor_id", "similarity", "rating")


def user_based_signed_offsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute user-based predictions, allowing negative offsets from the user's mean."""
    split = Dataset(spark, data_dir).split
    predictor = UserBasedPredictor(split.train, signed_offsets=True)
    return predictor.predict(split.pairs).drop("n_neighbors")


def user_based_approximate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute user-based predictions and neighbor counts for data too dense to pair all users.

    Users with matching ratings on the most popular items are grouped during the neighbor search.
    Despite the plan's name, this does not miss any neighbors.
    """
    split = Dataset(spark, data_dir).split
    return UserBasedPredictor(split.train).predict(split.pairs)


def item_neighbors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the neighbors of each item-based prediction, for 'because you rated' explanations."""
    dataset = Dataset(spark, data_dir)
    neighbors = dataset.item_based().neighbors(dataset.split.pairs)
    return neighbors.select(*PAIR, "neighbor_id", "rating", "similarity")


def item_based_top_neighbors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute item-based predictions from only the 10 most similar items the user rated."""
    dataset = Dataset(spark, data_dir)
    return dataset.item_based().predict(dataset.split.pairs, k=10)


def item_based_without_lsh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute item-based predictions from exact Jaccard pairs, avoiding LSH false negatives."""
    dataset = Dataset(spark, data_dir)
    split, exact_similarities = run_concurrently(
        spark,
        [
            lambda: dataset.split,
            lambda: jaccard.find_similar_pairs(dataset.interactions),
        ],
    )
    return predict_from_similarities(split, exact_similarities)


def item_based_pearson(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute item-based predictions weighted by positive correlation instead of Jaccard."""
    dataset = Dataset(spark, data_dir)
    split = dataset.split
    histories = dataset.gathered_histories()
    return predict_from_similarities(
        split, positive_item_correlations(split, histories), histories
    )


def bias_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict ratings from the global mean and fitted user and item biases."""
    split = Dataset(spark, data_dir).split
    return baselines.predict_with_biases(split.train, split.pairs)


def blended_predictions(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Fit a blend of both predictors on the held-out ratings, save its weights and apply it."""
    dataset = Dataset(spark, data_dir)
    user_based, item_based = (
        df.selectExpr(*PAIR, f"prediction AS {name}")
        for name, df in predict_user_and_item_based(dataset).items()
    )
    # The predictions are already partitioned by the join key, so the label join won't reshuffle them.
    joined = user_based.join(item_based, PAIR).join(dataset.split.truth, PAIR, "left")
    predictions = materialize(joined, "predictions")
    weights = baselines.BlendWeights.fit(predictions.filter("rating IS NOT NULL"))
    (dataset.output(output, "blended_predictions") / "weights.json").write_json_once(
        asdict(weights)
    )
    return weights.apply(predictions.drop("rating"))


def item_based_recommendations(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write each user's top 10 unrated items, ranked by item-based prediction."""
    dataset = Dataset(spark, data_dir)
    target = dataset.output(output, "item_based_recommendations") / "recommendations"
    return target.publish_table(dataset.item_based(all_ratings=True).recommend())


def user_based_recommendations(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write each user's top 10 unrated items among those rated by their 10 nearest neighbors."""
    dataset = Dataset(spark, data_dir)
    target = dataset.output(output, "user_based_recommendations") / "recommendations"
    return target.publish_table(UserBasedPredictor(dataset.ratings).recommend())


def predict_from_similarities(
    split: Holdout, similarities: DataFrame, histories: RatingHistories | None = None
) -> DataFrame:
    """Compute item-based predictions for a split's test pairs from the given similarities."""
    predictor = ItemBasedPredictor(
        split.train, ItemSimilarityIndex(similarities), histories=histories
    )
    return predictor.predict(split.pairs)


def positive_item_correlations(
    split: Holdout, histories: RatingHistories | None = None
) -> DataFrame:
    """Return the positive item correlations, for use as similarities."""
    return pearson.compute_correlations(split.train, ITEMS, histories=histories).filter(
        "similarity > 0"
    )


def predict_user_and_item_based(dataset: Dataset) -> dict[str, DataFrame]:
    """Return 'user_based' and 'item_based' predictions for the test pairs, with default settings."""
    item_based = replace(dataset.item_based(), histories=dataset.histories)
    user_based = UserBasedPredictor(dataset.split.train, histories=dataset.histories)
    predictors = {"user_based": user_based, "item_based": item_based}
    return map_concurrently(
        dataset.spark,
        predictors,
        lambda name: predictors[name].predict(dataset.split.pairs),
    )


def _load_user_pairs(dataset: Dataset) -> DataFrame:
    return normalize_pairs(dataset.table("user_pairs"), *pearson.USER_PAIR)
