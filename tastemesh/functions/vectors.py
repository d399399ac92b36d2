"""Vector arithmetic on short, fixed-length array columns."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import expr

# Longer sums would exceed the JVM's method size limit for JIT compilation.
_MAX_UNROLLED_TERMS = 32


def dot(left: str, right: str, length: int) -> Column:
    """Compute the dot product of two array columns.

    The sum is unrolled for short arrays, because `aggregate` is interpreted and would disable
    whole-stage code generation.
    """
    if length <= _MAX_UNROLLED_TERMS:
        return expr(" + ".join(f"{left}[{i}] * {right}[{i}]" for i in range(length)))
    return expr(
        f"aggregate(zip_with({left}, {right}, (a, b) -> a * b), 0D, (s, x) -> s + x)"
    )
