"""Pearson correlation that returns 0 when undefined, instead of an error or NaN."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import expr

from tastemesh.functions.numeric import round_score

# A variance this small relative to the sum of squares is rounding error on a constant series.
_VARIANCE_TOLERANCE = 1e-13

MOMENTS = ("sum_x", "sum_y", "sum_xx", "sum_yy", "sum_xy")


def pearson(x: str, y: str) -> Column:
    """Return an aggregate for the rounded correlation of two columns, 0 if either is constant."""
    return round_score(expr(f"""if(min({x}) < max({x}) AND min({y}) < max({y}),
                   coalesce(try_divide(covar_pop({x}, {y}), stddev_pop({x}) * stddev_pop({y})), 0D),
                   0D)"""))


def moment_sums(x: str, y: str) -> list[Column]:
    """Return the five aggregates required by `pearson_from_sums`."""
    terms = (x, y, f"{x} * {x}", f"{y} * {y}", f"{x} * {y}")
    return [
        expr(f"sum({term}) AS {name}")
        for name, term in zip(MOMENTS, terms, strict=True)
    ]


def pearson_from_sums(n: str) -> Column:
    """Compute the rounded correlation of `n` points from their `moment_sums`.

    A point at the origin adds nothing to the sums, so it can be counted in `n` without having
    been aggregated.
    """
    scaled_var_x = f"({n} * sum_xx - sum_x * sum_x)"
    scaled_var_y = f"({n} * sum_yy - sum_y * sum_y)"
    return round_score(
        expr(
            f"""if({scaled_var_x} > {_VARIANCE_TOLERANCE} * {n} * sum_xx AND {scaled_var_y} > {_VARIANCE_TOLERANCE} * {n} * sum_yy,
                   greatest(-1D, least(1D,
                       ({n} * sum_xy - sum_x * sum_y) / (sqrt({scaled_var_x}) * sqrt({scaled_var_y})))),
                   0D)"""
        )
    )
