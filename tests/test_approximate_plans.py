"""Tests that approximate plans match exact results within their stated error bounds."""

from __future__ import annotations

from statistics import fmean

import pytest

from tastemesh.plans import accuracy, accuracy_sql, common_sql, matrix, neighborhood
from tastemesh.plans.common_sql import UTC_TIME
from tests.support import assert_matches_sql, collect_by_key, run_sql

EXACT_GROWTH_SQL = f"""
    WITH dated AS (
        SELECT user_id, item_id, strftime({UTC_TIME}, '%Y-%m') AS month FROM ratings
        WHERE user_id IS NOT NULL AND item_id IS NOT NULL AND rated_at IS NOT NULL)
    SELECT months.month, [count(*), count(DISTINCT user_id), count(DISTINCT item_id),
                          count(DISTINCT (user_id, item_id))] AS counts
    FROM (SELECT DISTINCT month FROM dated) months JOIN dated ON dated.month <= months.month
    GROUP BY months.month"""


@pytest.mark.parametrize("data", ["larger_sample_dir", "awkward_dir", "empty_dir"])
def test_growth_estimates_are_within_five_percent(request, spark, data):
    data_dir = request.getfixturevalue(data)
    exact = {
        row["month"]: row["counts"]
        for row in run_sql(EXACT_GROWTH_SQL, data_dir).to_pylist()
    }
    estimated = collect_by_key(matrix.approx_matrix_growth(spark, data_dir), 1)
    assert estimated.keys() == exact.keys()
    for month, (n_rows, *distinct_counts) in estimated.items():
        assert n_rows == exact[month][0]
        assert distinct_counts == pytest.approx(exact[month][1:], rel=0.05)


def test_quantile_rank_error_is_within_half_a_percent(spark, larger_sample_dir):
    errors = run_sql(accuracy_sql.ITEM_BASED_ERRORS, larger_sample_dir)[
        "abs_error"
    ].to_pylist()
    rows = sorted(accuracy.approx_error_quantiles(spark, larger_sample_dir).collect())
    assert [row.percent for row in rows] == [50, 75, 90, 95, 99]
    for percent, n_scored, quantile in rows:
        assert n_scored == len(errors) and quantile in errors
        assert 100 * fmean(error <= quantile for error in errors) >= percent - 0.5
        assert 100 * fmean(error < quantile for error in errors) <= percent + 0.5


def test_error_quantiles_are_null_for_empty_input(spark, empty_dir):
    rows = accuracy.approx_error_quantiles(spark, empty_dir).collect()
    assert [row[1:] for row in rows] == [(0, None)] * 5


def test_approximate_neighbor_search_matches_exact_predictions(
    spark, larger_sample_dir
):
    ctes = (
        common_sql.SPLIT,
        common_sql.USER_NEIGHBORS,
        common_sql.user_based("predicted"),
    )
    predictions = neighborhood.user_based_approximate(spark, larger_sample_dir).drop(
        "n_neighbors"
    )
    assert_matches_sql(
        predictions, common_sql.build_query(*ctes, "FROM predicted"), larger_sample_dir
    )
