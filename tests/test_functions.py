"""Tests for column expressions."""

from __future__ import annotations

import math
from datetime import UTC, date, datetime
from decimal import ROUND_HALF_UP, Decimal

import pytest
from pyspark.sql.functions import col, count, expr

from tastemesh.functions.correlation import moment_sums, pearson, pearson_from_sums
from tastemesh.functions.dates import utc_day, utc_month
from tastemesh.functions.hashing import ChainedHashes, PositionalHashes
from tastemesh.functions.numeric import (
    FIVE_STAR_SCALE,
    RatingScale,
    is_finite,
    round_score,
)
from tastemesh.functions.vectors import dot
from tastemesh.sources.tables import literal_table


def evaluate(spark, column, values, sql_type="double"):
    df = literal_table(spark, [(value,) for value in values], f"x {sql_type}")
    return [row[0] for row in df.select(column).collect()]


def test_is_finite_rejects_nan_and_infinity(spark):
    values = [0.0, -1e308, math.nan, math.inf, -math.inf, None]
    assert evaluate(spark, is_finite("x"), values) == [
        True,
        True,
        False,
        False,
        False,
        None,
    ]


def test_clamp_preserves_null_for_fallback(spark):
    clamped = evaluate(spark, FIVE_STAR_SCALE.clamp(col("x")), [-2.0, 2.5, 7.25, None])
    assert clamped == [0.0, 2.5, 5.0, None]


def test_rating_scale_rejects_inverted_bounds():
    with pytest.raises(ValueError, match="backwards"):
        RatingScale(low=5, high=1)


def test_scores_round_half_away_from_zero(spark):
    values = [1 / 1024, -1 / 1024, 3 / 1024, 1 - 1e-16, 2 / 3, 4.9999999996]
    expected = [
        float(Decimal(v).quantize(Decimal("1e-9"), ROUND_HALF_UP)) for v in values
    ]
    assert evaluate(spark, round_score(col("x")), values) == expected


def test_round_score_normalizes_negative_zero(spark):
    (rounded,) = evaluate(spark, round_score(col("x")), [-1e-12])
    assert math.copysign(1, rounded) == 1


def test_day_and_month_truncation_uses_utc(spark):
    timestamps = [
        datetime(2023, 3, 31, 23, 59, tzinfo=UTC),
        datetime(1969, 12, 31, 12, tzinfo=UTC),
    ]
    days = evaluate(spark, utc_day("x"), timestamps, "timestamp")
    months = evaluate(spark, utc_month("x"), timestamps, "timestamp")
    assert days == [date(2023, 3, 31), date(1969, 12, 31)]
    assert months == [date(2023, 3, 1), date(1969, 12, 1)]


def test_chained_hashes_match_linear_congruential_generator(spark):
    family = ChainedHashes()
    ids = [0, 1, -1, 2**63 - 1, -(2**63)]
    states = [user % family.modulus for user in ids]
    for k in range(1, 9):
        states = [(family.multiplier * state + 1) % family.modulus for state in states]
        assert evaluate(spark, expr(family.expression("x", k)), ids, "bigint") == states


def test_positional_hashes_wrap_around(spark):
    second_hash = expr(PositionalHashes().expression("x", 2))
    assert evaluate(spark, second_hash, [0, 1, 95, 671], "bigint") == [6, 13, 0, 6]


@pytest.mark.parametrize("length", [1, 10, 300])
def test_dot_product_supports_any_vector_length(spark, length):
    vector = [float(i + 2) for i in range(length)]
    squared_norm = sum(value**2 for value in vector)
    assert evaluate(spark, dot("x", "x", length), [vector], "array<double>") == [
        squared_norm
    ]


@pytest.mark.parametrize(
    ("points", "expected"),
    [
        ([(4.0, 1.0), (2.0, 5.0), (3.0, 3.0), (5.0, 2.0)], -0.831521841),
        ([(1.0, 2.0), (2.0, 4.5)], 1.0),
        ([(3.3, float(y)) for y in range(7)], 0.0),
        ([(1.0, 2.0)], 0.0),
    ],
)
def test_pearson_matches_pearson_from_sums(spark, points, expected):
    aggregated = literal_table(spark, points, "x double, y double").agg(
        pearson("x", "y").alias("direct"), count("*").alias("n"), *moment_sums("x", "y")
    )
    assert aggregated.select("direct", pearson_from_sums("n")).first() == (
        expected,
        expected,
    )
