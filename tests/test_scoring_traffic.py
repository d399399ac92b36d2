"""Tests for shuffle volume per test pair when computing predictions or reports."""

from __future__ import annotations

import pytest

from tastemesh.operators.baselines import BlendWeights
from tastemesh.plans import neighborhood
from tests.datasets import to_log_rows, write_tables
from tests.support import rows_shuffled, session_settings

RATINGS = {
    (u, i): 1 + (u * 31 + i * 17) * 7919 % 9 / 2 for u in range(100) for i in range(100)
}
PAIRS = [(u, i) for u, i in RATINGS if (u + i) % 25]


@pytest.fixture
def shuffles_per_pair(spark, tmp_path):
    """Return a function measuring a plan's shuffled rows per test pair, excluding the holdout split."""
    data_dir = write_tables(
        tmp_path, {"ratings": to_log_rows(RATINGS), "test_pairs": PAIRS}
    )

    def measure(plan) -> float:
        with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
            n_rows = rows_shuffled(spark, lambda: plan(spark, data_dir).collect())
        return (n_rows - len(RATINGS) - len(PAIRS)) / len(PAIRS)

    return measure


def test_blend_fit_does_not_shuffle_predictions(spark, tmp_path, monkeypatch):
    original_fit, tuning_sets = BlendWeights.fit, []
    monkeypatch.setattr(
        BlendWeights, "fit", lambda scored: tuning_sets.append(scored) or BlendWeights()
    )
    data_dir = write_tables(
        tmp_path, {"ratings": to_log_rows(RATINGS), "test_pairs": PAIRS}
    )
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        neighborhood.blended_predictions(spark, data_dir)
        assert (
            rows_shuffled(spark, lambda: original_fit(*tuning_sets)) < len(PAIRS) / 10
        )
