"""Accuracy evaluation, error analysis and parameter sweeps for the neighborhood predictors."""

from __future__ import annotations

from itertools import product

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from tastemesh.functions.dates import month_label
from tastemesh.operators import evaluation, jaccard, lsh
from tastemesh.operators.baselines import predict_with_means
from tastemesh.operators.evaluation import accuracy_metrics
from tastemesh.operators.histories import RatingHistories
from tastemesh.operators.item_based import ItemBasedPredictor
from tastemesh.operators.lsh import FOUR_BANDS
from tastemesh.operators.ratings import (
    KINDS,
    PAIR,
    Holdout,
    get_latest_ratings,
    with_mean,
)
from tastemesh.operators.reshaping import union_with_label, fill_missing_groups
from tastemesh.operators.user_based import UserBasedPredictor
from tastemesh.plans.dataset import Dataset
from tastemesh.plans.neighborhood import (
    positive_item_correlations,
    predict_user_and_item_based,
    predict_from_similarities,
)
from tastemesh.session import map_concurrently, run_concurrently
from tastemesh.sources.scratch import materialize

# A size of 0 means an unlimited number of neighbors.
SWEPT_SIZES = (1, 5, 10, 20, 50, 0)
SWEPT_THRESHOLDS = (0.2, 0.3, 0.5, 0.7)


def prediction_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each item-based prediction with its actual rating and error."""
    dataset = Dataset(spark, data_dir)
    predictions = dataset.item_based().predict(dataset.split.pairs).drop("n_neighbors")
    return evaluation.prediction_errors(predictions, dataset.split.truth)


def item_based_cf_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the error histogram and RMSE of item-based predictions."""
    return evaluation.error_report(prediction_errors(spark, data_dir))


def approx_error_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and tail quantiles of the item-based prediction errors."""
    return evaluation.error_quantiles(prediction_errors(spark, data_dir))


def user_based_cf_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the error histogram and RMSE of user-based predictions."""
    split = Dataset(spark, data_dir).split
    predictions = UserBasedPredictor(split.train).predict(split.pairs)
    return evaluation.error_report(
        evaluation.prediction_errors(predictions, split.truth)
    )


def cold_start_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count test pairs by whether their user and item appear in the training set."""
    return evaluation.cold_start_coverage(Dataset(spark, data_dir).split)


def predictor_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare both predictors with three mean baselines on 'all' and 'warm' scored pairs.

    A pair is warm if its user and item both occur in training, so a factor model can score it too.
    """
    dataset = Dataset(spark, data_dir)
    cf_predictions = predict_user_and_item_based(dataset)
    wide_df = predict_with_means(
        dataset.split.train, dataset.split.truth, known=dataset.histories.means
    )
    for name, predictions in cf_predictions.items():
        wide_df = wide_df.join(
            predictions.selectExpr(*PAIR, f"prediction AS {name}"), PAIR
        )
    predictors = ["global_mean", "user_mean", "item_mean", *cf_predictions]
    scopes_expr = (
        "if(user_count > 0 AND item_count > 0, array('all', 'warm'), array('all'))"
    )
    long_df = wide_df.withColumn("scope", expr(f"explode({scopes_expr})")).unpivot(
        ["scope", "rating"], predictors, "predictor", "prediction"
    )
    return fill_missing_groups(
        accuracy_metrics(long_df, ["predictor", "scope"]),
        list(product(predictors, ("all", "warm"))),
        "predictor string, scope string",
    )


def similarity_source_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare item-based accuracy using LSH, exact Jaccard and Pearson similarities.

    'exact_training' excludes held-out pairs from the Jaccard computation to measure data leakage.
    """
    dataset = Dataset(spark, data_dir)

    def materialize_exact_pairs() -> DataFrame:
        interaction_histories = RatingHistories.of_interactions(dataset.interactions)
        similar_pairs = jaccard.find_similar_pairs(
            dataset.interactions, histories=interaction_histories
        )
        return materialize(similar_pairs, "exact_pairs")

    histories, exact_pairs = run_concurrently(
        spark, [dataset.gathered_histories, materialize_exact_pairs]
    )
    split = dataset.split
    sources = {
        "lsh": lambda: lsh.sharing_a_bucket(
            exact_pairs, lsh.sign(dataset.interactions, FOUR_BANDS), FOUR_BANDS
        ),
        "exact": lambda: exact_pairs,
        "exact_training": lambda: jaccard.find_similar_pairs(
            split.train, histories=histories
        ),
        "pearson": lambda: positive_item_correlations(split, histories),
    }
    metrics = map_concurrently(
        spark, sources, lambda name: _score(split, sources[name](), histories)
    )
    return union_with_label(metrics, "source")


def similarity_threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate item-based accuracy and neighbor coverage at several Jaccard thresholds.

    Similarities are computed from the training ratings only.
    """
    split = Dataset(spark, data_dir).split
    candidate_pairs = materialize(
        jaccard.find_similar_pairs(split.train, min(SWEPT_THRESHOLDS)), "pairs"
    )

    def evaluate_threshold(threshold: float) -> DataFrame:
        return _score(split, candidate_pairs.filter(col("similarity") >= threshold))

    return union_with_label(
        map_concurrently(spark, SWEPT_THRESHOLDS, evaluate_threshold), "threshold"
    )


def neighborhood_size_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report user-based accuracy and the number of truncated neighborhoods for each size `k`."""
    split = Dataset(spark, data_dir).split
    predictions = UserBasedPredictor(split.train).predict_for_sizes(
        split.pairs, SWEPT_SIZES
    )
    errors = evaluation.prediction_errors(predictions, split.truth)
    metrics = accuracy_metrics(errors, ["k"], n_cut="is_cut").drop("mae")
    return fill_missing_groups(metrics, [(k,) for k in SWEPT_SIZES], "k int")


def error_by_support(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each predictor's RMSE, binned by user and item training rating counts."""
    dataset = Dataset(spark, data_dir)
    predictions = union_with_label(predict_user_and_item_based(dataset), "predictor")
    truth = dataset.split.truth
    for kind in KINDS:
        band = evaluation.support_band(f"coalesce({kind}_count, 0)")
        truth_with_counts = with_mean(
            truth, dataset.split.train, kind, dataset.histories.means
        )
        truth = truth_with_counts.withColumn(f"{kind}_band", band)
    errors = evaluation.prediction_errors(predictions, truth)
    return accuracy_metrics(errors, ["predictor", "user_band", "item_band"]).drop("mae")


def backtest_by_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest item-based accuracy by month, using only ratings from earlier months."""
    dataset = Dataset(spark, data_dir)
    predictor = ItemBasedPredictor(
        get_latest_ratings(dataset.log, "rated_at"), dataset.links
    )
    metrics = accuracy_metrics(
        predictor.backtest(), ["month"], n_fallback="is_fallback"
    )
    return metrics.withColumn("month", month_label("month")).drop("mae")


def ranking_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate top-10 item-based recommendations against the held-out items that users liked."""
    dataset = Dataset(spark, data_dir)
    return evaluation.ranking_metrics(
        dataset.item_based().recommend(), dataset.split.truth
    )


def recommendation_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report catalog coverage and slot counts of item-based recommendations by item popularity."""
    dataset = Dataset(spark, data_dir)
    return evaluation.catalog_coverage(
        dataset.item_based(all_ratings=True).recommend(), dataset.ratings
    )


def _score(
    split: Holdout, similarities: DataFrame, histories: RatingHistories | None = None
) -> DataFrame:
    """Return one row with item-based accuracy and neighbor coverage for the given similarities."""
    errors = evaluation.prediction_errors(
        predict_from_similarities(split, similarities, histories), split.truth
    )
    return accuracy_metrics(errors, n_with_neighbors="n_neighbors > 0").drop("mae")
