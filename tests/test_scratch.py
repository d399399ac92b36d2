"""Tests that intermediate data is deleted from disk when its step completes."""

from __future__ import annotations

import time
from pathlib import Path

from tastemesh.factorization import training
from tastemesh.factorization.model import AlsParams
from tastemesh.sources import scratch
from tests.datasets import EXAMPLE_TRAIN
from tests.support import ratings_table, session_settings

SHUFFLE_CLEANUP_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def list_shuffle_files(spark):
    manager = (
        spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager()
    )
    return {
        file
        for root in manager.localDirsString()
        for file in Path(root).glob("*/shuffle_*")
    }


def test_materialize_removes_shuffle_files_and_restores_config(spark):
    files_before = list_shuffle_files(spark)
    with session_settings(spark, {SHUFFLE_CLEANUP_KEY: "false"}):
        table = scratch.materialize(spark.range(1000).repartition(3), "numbers")
        assert spark.conf.get(SHUFFLE_CLEANUP_KEY) == "false"
    deadline = time.monotonic() + 10
    while list_shuffle_files(spark) - files_before and time.monotonic() < deadline:
        time.sleep(0.1)
    assert not list_shuffle_files(spark) - files_before
    assert table.count() == 1000


def test_batches_cover_every_key_once(spark, monkeypatch):
    monkeypatch.setattr(scratch, "MAX_ROWS_PER_BATCH", 40)
    batch_sizes = []

    def build_batch(batch_filter):
        batch_df = spark.range(100).filter(batch_filter)
        batch_sizes.append(batch_df.count())
        return batch_df

    result = scratch.run_in_batches(spark, "id", 100, build_batch)
    assert sorted(row.id for row in result.collect()) == list(range(100))
    assert len(batch_sizes) == 3 and max(batch_sizes) < 50


def test_publish_table_removes_shuffle_files(spark, location):
    files_before = list_shuffle_files(spark)
    with session_settings(spark, {SHUFFLE_CLEANUP_KEY: "false"}):
        table = location.publish_table(spark.range(1000).repartition(3))
    deadline = time.monotonic() + 10
    while list_shuffle_files(spark) - files_before and time.monotonic() < deadline:
        time.sleep(0.1)
    assert not list_shuffle_files(spark) - files_before
    assert table.count() == 1000


def test_fit_and_warm_start_leave_only_factor_tables(spark):
    ratings = ratings_table(spark, EXAMPLE_TRAIN)
    with scratch.scratch_scope(spark):
        scratch_dir = Path(scratch.new_scratch_location(spark, "unused").path).parent
        model = training.fit(ratings, AlsParams(rank=2, iterations=5))
        retrained_model = training.fit_warm_start(model, ratings, iterations=1)
        table_names = sorted(
            path.name.partition("-")[0] for path in scratch_dir.iterdir()
        )
        assert table_names == [
            "item_factors",
            "item_factors",
            "user_factors",
            "user_factors",
        ]
        assert retrained_model.predict(ratings).count() == len(EXAMPLE_TRAIN)
