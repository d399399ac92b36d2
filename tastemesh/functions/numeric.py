"""Finiteness checks, rounding and the rating scale."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import expr, rint, when

SCORE_DECIMALS = 9


@dataclass(frozen=True)
class RatingScale:
    """The range that predictions are clamped to, and the default when no data is available."""

    low: float = 0.0
    high: float = 5.0
    default: float = 3.5

    def __post_init__(self) -> None:
        if self.low > self.high:
            raise ValueError(f"the scale runs backwards: {self.low} to {self.high}")

    def clamp(self, value: Column) -> Column:
        """Clamp `value` to the scale. Nulls are preserved so that callers can apply a fallback."""
        low, high = float(self.low), float(self.high)
        return when(value < low, low).when(value > high, high).otherwise(value)


FIVE_STAR_SCALE = RatingScale()


def is_finite(expression: str) -> Column:
    """Return true for finite numbers, false for NaN and infinities, and null for null."""
    return expr(f"abs({expression}) < double('Infinity')")


def round_score(value: Column) -> Column:
    """Round to nine decimals, half away from zero, so that summation order cannot break a tie.

    The built-in `round` converts every value to BigDecimal, which dominates the cost of scoring
    millions of pairs. `rint` does not; the factor just above 1 rounds exact halves away from zero.
    """
    scale = 10.0**SCORE_DECIMALS
    return rint(value * scale * (1 + 2.0**-52)) / scale + 0.0
