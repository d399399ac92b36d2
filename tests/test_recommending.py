"""Tests for generating recommendations in batches of users."""

from __future__ import annotations

from tastemesh.plans import neighborhood, neighborhood_sql
from tastemesh.sources import scratch
from tests.datasets import to_log_rows, write_tables
from tests.support import assert_matches_sql


def test_batching_users_preserves_recommendations(spark, tmp_path, monkeypatch):
    batches = []
    original_materialize = scratch.materialize_alone

    def materialize_spy(*args):
        batches.append(original_materialize(*args))
        return batches[-1]

    monkeypatch.setattr(scratch, "MAX_ROWS_PER_BATCH", 1000)
    monkeypatch.setattr(scratch, "materialize_alone", materialize_spy)
    ratings_by_pair = {
        (u, i): 1 + (i + u % 2) % 5
        for u in range(40)
        for i in range(u // 3, u // 3 + 6)
    }
    data_dir = write_tables(tmp_path, {"ratings": to_log_rows(ratings_by_pair)})
    recommendations = neighborhood.user_based_recommendations(spark, data_dir)
    assert_matches_sql(
        recommendations, neighborhood_sql.USER_BASED_RECOMMENDATIONS, data_dir
    )
    assert len(batches) > 1
