"""Tests for ranking nearest items within the partition that receives their raters' item lists."""

from __future__ import annotations

from tastemesh.operators import jaccard, tiling
from tastemesh.plans import similarity, similarity_sql
from tests.datasets import to_log_rows, random_ratings, write_tables
from tests.support import assert_matches_sql, pairs_table, rows_shuffled


def test_nearest_items_do_not_shuffle_a_row_per_co_rating(spark):
    interactions = [(u, u // 10 * 100 + i) for u in range(40) for i in range(100)]
    df = pairs_table(spark, interactions)
    assert rows_shuffled(
        spark, lambda: jaccard.find_nearest_items(df).collect()
    ) < 15 * len(interactions)


def test_nearest_items_match_sql_with_large_sets_and_tiling(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(jaccard, "MAX_SORTED_SET", 4)
    monkeypatch.setattr(tiling, "TILE_ROWS", 3)
    data_dir = write_tables(tmp_path, {"ratings": to_log_rows(random_ratings(seed=3))})
    actual = similarity.top_similar_items(spark, data_dir)
    assert_matches_sql(actual, similarity_sql.NEAREST_ITEMS, data_dir)
