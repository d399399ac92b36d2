"""Tests for the skew-safe join and ordering primitives used by the other operators."""

from __future__ import annotations

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit

from tastemesh.operators import joins, ordering, tiling
from tastemesh.operators.matrix import item_rater_blocks
from tastemesh.sources.tables import literal_table
from tests.support import collect_by_key, pairs_table, session_settings

# Disable broadcast joins and use tiny partitions so Spark plans small tables like large ones.
LARGE_DATA_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.shuffle.partitions": "16",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "8k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "8k",
}


def test_skew_join_splits_hot_key_when_joined_to_own_aggregate(spark):
    df = spark.range(0, 60_000, 1, 8).selectExpr(
        "if(id % 2 = 0, 0, id % 5000) AS key", "xxhash64(id) AS payload"
    )
    with session_settings(spark, LARGE_DATA_SETTINGS):
        joined = joins.skew_join(df, joins.count_by(df, "key", "n"), "key")
        aggregated = joined.groupBy("key").agg(F.max("n"), count("*"), F.max("payload"))
        stats_by_key = collect_by_key(aggregated, 1)
    assert stats_by_key[0][:2] == (30_000, 30_000)
    assert "skew=true" in aggregated._jdf.queryExecution().executedPlan().toString()


def test_tiled_join_bounds_tile_size_and_emits_each_pair_once(spark, monkeypatch):
    monkeypatch.setattr(tiling, "TILE_ROWS", 10)
    left = [(1, m) for m in range(90)] + [(2, 1), (2, 2)] + [(3, m) for m in range(30)]
    right = (
        [(1, m) for m in range(70)]
        + [(2, m) for m in range(25)]
        + [(4, m) for m in range(30)]
    )
    join_inputs = (
        literal_table(spark, rows, "key bigint, member bigint")
        for rows in (left, right)
    )
    joined = tiling.tiled_join(*join_inputs, "key", "member", lit(True))
    actual = joined.select(
        "l.key", "l.member", "r.member", "l.left_tile", "l.right_tile"
    ).collect()
    expected = [
        (key, a, b) for key, a in left for right_key, b in right if key == right_key
    ]
    assert sorted(row[:3] for row in actual) == sorted(expected)
    assert max(Counter((row[0], *row[3:]) for row in actual).values()) < 90 * 70 / 15


@pytest.mark.parametrize("max_broadcast", [0, joins.MAX_BROADCAST_LOOKUPS])
def test_intersect_lists_handles_shorter_list_on_either_side(
    spark, monkeypatch, max_broadcast
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_LOOKUPS", max_broadcast)
    left = [(1, e, -e) for e in range(50)] + [(2, 3, -3), (2, 77, -77)]
    right = [(8, e, e) for e in range(0, 100, 3)] + [(9, 4, 4), (9, 77, 77)]
    actual = joins.intersect_lists(
        literal_table(spark, [(1, 9), (2, 8), (2, 9), (5, 8)], "a bigint, b bigint"),
        literal_table(spark, left, "a bigint, element bigint, x bigint"),
        literal_table(spark, right, "b bigint, element bigint, y bigint"),
        ("a", "b"),
        "element",
    )
    assert collect_by_key(actual.select("a", "b", "element", "x", "y")) == {
        (1, 9): (4, -4, 4),
        (2, 8): (3, -3, 3),
        (2, 9): (77, -77, 77),
    }


def test_dense_index_is_contiguous_across_partitions(spark):
    ids = sorted(
        {-(2**63), 2**63 - 1, *random.Random(1).sample(range(-(10**12), 10**12), 500)}
    )
    df = literal_table(spark, [(i,) for i in ids[::-1] * 2], "id bigint")
    with session_settings(spark, LARGE_DATA_SETTINGS):
        index = collect_by_key(ordering.dense_index(df, "id"), 1)
    assert index == {value: position for position, value in enumerate(ids)}


def test_preceding_max_propagates_across_partitions(spark):
    rng = random.Random(2)
    values = [
        None if i < 40 or 150 < i < 200 else i + rng.randint(-90, 0) for i in range(300)
    ]
    df = literal_table(spark, list(enumerate(values)), "seq bigint, value bigint")
    with session_settings(spark, LARGE_DATA_SETTINGS):
        actual = ordering.with_preceding_max(df, "seq", "value", "highest").drop(
            "value"
        )
    assert collect_by_key(actual, 1) == {
        i: max((v for v in values[:i] if v is not None), default=None)
        for i in range(300)
    }


def test_top_k_requires_positive_k(spark):
    with pytest.raises(ValueError, match="at least 1"):
        ordering.top_k(spark.range(1), ["id"], ["id"], 0)


def test_item_rater_blocks_are_filled_across_partitions(spark):
    interactions = [(user, 5) for user in range(0, 500, 2)] + [(1, 4), (9, 6), (3, 6)]
    with session_settings(spark, LARGE_DATA_SETTINGS):
        blocks = collect_by_key(
            item_rater_blocks(pairs_table(spark, interactions), block_size=100)
        )
    assert blocks == {
        (4, 0): (1, [1]),
        (5, 0): (250, list(range(0, 200, 2))),
        (5, 1): (250, list(range(200, 400, 2))),
        (5, 2): (250, list(range(400, 500, 2))),
        (6, 0): (2, [3, 9]),
    }
