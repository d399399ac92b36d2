"""Tests that every plan with an exact result matches its reference SQL query in DuckDB."""

from __future__ import annotations

import pytest

from tastemesh.plans import (
    accuracy,
    accuracy_sql,
    inputs,
    inputs_sql,
    matrix,
    matrix_sql,
    neighborhood,
    neighborhood_sql,
    similarity,
    similarity_sql,
    streams,
    streams_sql,
    upkeep,
    upkeep_sql,
)
from tests.support import assert_matches_sql, started_together

SQL_BY_TRANSFORM = {
    inputs.validate_input_files: inputs_sql.FILE_VALIDATION,
    inputs.ratings_quality_profile: inputs_sql.QUALITY_PROFILE,
    inputs.publish_similarity_file: inputs_sql.PUBLISHED_SIMILARITIES,
    upkeep.upsert_ratings: upkeep_sql.UPSERTED_RATINGS,
    upkeep.refresh_rating_means: upkeep_sql.REFRESHED_MEANS,
    upkeep.refresh_similar_items: upkeep_sql.SIMILAR_ITEM_CHANGES,
    upkeep.refresh_item_based_predictions: upkeep_sql.REFRESHED_PREDICTIONS,
    matrix.distinct_interactions: matrix_sql.INTERACTION_COUNTS,
    matrix.dense_id_index: matrix_sql.DENSE_IDS,
    matrix.matrix_shape: matrix_sql.MATRIX_SHAPE,
    matrix.holdout_split: matrix_sql.HOLDOUT_SPLIT,
    matrix.latest_ratings_held_out: matrix_sql.LATEST_RATINGS_HELD_OUT,
    matrix.user_item_sets: matrix_sql.USER_ITEM_SETS,
    matrix.item_rater_sets: matrix_sql.ITEM_RATER_BLOCKS,
    matrix.characteristic_matrix: matrix_sql.CHARACTERISTIC_MATRIX,
    matrix.user_rating_vectors: matrix_sql.RATING_VECTORS,
    matrix.user_means: matrix_sql.USER_MEANS,
    matrix.item_means: matrix_sql.ITEM_MEANS,
    matrix.leave_one_out_means: matrix_sql.LEAVE_ONE_OUT_MEANS,
    similarity.similar_items: similarity_sql.FOUR_BAND_SIMILAR_ITEMS,
    similarity.minhash_signatures: similarity_sql.POSITIONAL_SIGNATURES,
    similarity.lsh_bands: similarity_sql.BAND_INDEX,
    similarity.lsh_bucket_load: similarity_sql.BUCKET_LOAD,
    similarity.lsh_precision_recall: similarity_sql.SEARCH_PRECISION_RECALL,
    similarity.exact_similar_items: similarity_sql.EXACT_SIMILAR_ITEMS,
    similarity.jaccard_of_listed_pairs: similarity_sql.LISTED_PAIR_OVERLAPS,
    similarity.top_similar_items: similarity_sql.NEAREST_ITEMS,
    similarity.similar_users_jaccard: similarity_sql.SIMILAR_USERS,
    similarity.similar_item_groups: similarity_sql.ITEM_GROUPS,
    neighborhood.co_ratings: neighborhood_sql.CO_RATINGS,
    neighborhood.user_pearson_listed_pairs: neighborhood_sql.LISTED_USER_CORRELATIONS,
    neighborhood.user_pearson_all_pairs: neighborhood_sql.USER_CORRELATIONS,
    neighborhood.item_pearson_similarities: neighborhood_sql.ITEM_CORRELATIONS,
    neighborhood.rater_pool: neighborhood_sql.RATER_POOL,
    neighborhood.top_user_neighbors: neighborhood_sql.TOP_USER_NEIGHBORS,
    neighborhood.user_based_signed_offsets: neighborhood_sql.SIGNED_USER_BASED_PREDICTIONS,
    neighborhood.user_based_recommendations: neighborhood_sql.USER_BASED_RECOMMENDATIONS,
    neighborhood.item_neighbors: neighborhood_sql.ITEM_NEIGHBORS,
    neighborhood.item_based_top_neighbors: neighborhood_sql.TOP_NEIGHBOR_ITEM_BASED_PREDICTIONS,
    neighborhood.item_based_without_lsh: neighborhood_sql.EXACT_ITEM_BASED_PREDICTIONS,
    neighborhood.item_based_pearson: neighborhood_sql.PEARSON_ITEM_BASED_PREDICTIONS,
    neighborhood.item_based_recommendations: neighborhood_sql.ITEM_BASED_RECOMMENDATIONS,
    neighborhood.bias_baseline: neighborhood_sql.BIAS_PREDICTIONS,
    neighborhood.blended_predictions: neighborhood_sql.BLENDED_PREDICTIONS,
    accuracy.prediction_errors: accuracy_sql.ITEM_BASED_ERRORS,
    accuracy.item_based_cf_report: accuracy_sql.ITEM_BASED_REPORT,
    accuracy.user_based_cf_report: accuracy_sql.USER_BASED_REPORT,
    accuracy.cold_start_coverage: accuracy_sql.COLD_START_COVERAGE,
    accuracy.predictor_comparison: accuracy_sql.PREDICTOR_COMPARISON,
    accuracy.similarity_source_comparison: accuracy_sql.SIMILARITY_SOURCE_COMPARISON,
    accuracy.similarity_threshold_sweep: accuracy_sql.SIMILARITY_THRESHOLD_SWEEP,
    accuracy.recommendation_coverage: accuracy_sql.RECOMMENDATION_COVERAGE,
    accuracy.neighborhood_size_sweep: accuracy_sql.NEIGHBORHOOD_SIZE_SWEEP,
    accuracy.error_by_support: accuracy_sql.ERROR_BY_SUPPORT,
    accuracy.backtest_by_time: accuracy_sql.MONTHLY_BACKTEST,
    accuracy.ranking_quality: accuracy_sql.RANKING_QUALITY,
    streams.stream_latest_ratings: streams_sql.LATEST_RATINGS,
    streams.stream_item_means: streams_sql.CURRENT_ITEM_MEANS,
    streams.stream_minhash_signatures: streams_sql.CHAINED_SIGNATURES,
    streams.stream_similar_items: streams_sql.FINAL_SIMILAR_ITEMS,
    streams.stream_prediction_requests: streams_sql.ANSWERED_REQUESTS,
    streams.stream_daily_error: streams_sql.DAILY_ERROR,
}


@pytest.fixture(scope="module")
def comparisons(request, spark, sample_dir, awkward_dir, empty_dir):
    data_dirs = {"sample": sample_dir, "awkward": awkward_dir, "empty": empty_dir}

    def compare_with_sql(plan, data):
        assert_matches_sql(
            plan(spark, data_dirs[data]), SQL_BY_TRANSFORM[plan], data_dirs[data]
        )

    with started_together(request, compare_with_sql) as futures:
        yield futures


@pytest.mark.parametrize("data", ["sample", "awkward", "empty"])
@pytest.mark.parametrize("plan", SQL_BY_TRANSFORM, ids=lambda plan: plan.__name__)
def test_plan_matches_reference_sql(request, comparisons, plan, data):
    comparisons[request.node.name].result()
