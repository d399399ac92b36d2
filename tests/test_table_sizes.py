"""Tests for the on-disk size of intermediate tables and their downstream shuffle volume."""

from __future__ import annotations

from pathlib import Path
from urllib.parse import urlparse

from tastemesh.operators.ratings import split_holdout, mean_ratings
from tastemesh.sources.scratch import materialize
from tests.support import pairs_table, rows_shuffled, session_settings


def test_line_numbers_compress_well_in_scratch_table(spark):
    n_lines = 200_000
    files = materialize(spark.range(n_lines), "lines").inputFiles()
    assert sum(Path(urlparse(file).path).stat().st_size for file in files) < 2 * n_lines


def test_holdout_split_partitions_ratings_by_user(spark):
    log = spark.range(20_000).selectExpr(
        "id AS seq_no", "id % 500 AS user_id", "id DIV 500 AS item_id", "3D AS rating"
    )
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        train = split_holdout(log, pairs_table(spark, [(0, 0)])).train
    assert len(train.inputFiles()) > 1
    assert rows_shuffled(spark, mean_ratings(train, "user_id").collect) < 510
