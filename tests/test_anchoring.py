"""Tests for joining to a bucketed table without shuffling it."""

from __future__ import annotations

import time
from pathlib import Path

from tastemesh.operators import anchoring
from tastemesh.sources import scratch
from tests.support import session_settings
from tests.test_scratch import SHUFFLE_CLEANUP_KEY, list_shuffle_files


def test_join_returns_one_row_per_match(spark, monkeypatch):
    monkeypatch.setattr(anchoring, "RUN_ROWS", 8)
    table = anchoring.BucketedTable(spark.range(0, 100, 1, 3), "numbers")
    annotations_df = table.rows.filter("id >= 20").selectExpr(
        "row_no",
        "explode(array_repeat(-id, int(id % 3))) AS negated",
        "string(NULL) AS blank",
    )
    joined_df = table.join(annotations_df)
    assert joined_df.columns == ["id", "negated", "blank"]
    assert sorted(joined_df.collect()) == [
        (i, -i, None) for i in range(20, 100) for _ in range(i % 3)
    ]


def test_only_bucket_files_remain_until_scratch_scope_exits(spark):
    initial_shuffle_files = list_shuffle_files(spark)
    initial_tables = spark.catalog.listTables()
    numbers = spark.range(1000).repartition(3)
    with scratch.scratch_scope(spark), session_settings(
        spark, {SHUFFLE_CLEANUP_KEY: "false"}
    ):
        scratch_dir = Path(scratch.new_scratch_location(spark, "unused").path).parent
        table = anchoring.BucketedTable(numbers, "numbers")
        deadline = time.monotonic() + 10
        while (
            list_shuffle_files(spark) - initial_shuffle_files
            and time.monotonic() < deadline
        ):
            time.sleep(0.1)
        assert not list_shuffle_files(spark) - initial_shuffle_files
        assert spark.catalog.listTables() == initial_tables
        assert len(list(scratch_dir.rglob("*.parquet"))) == 3
        assert table.rows.count() == 1000
    assert not scratch_dir.exists()
