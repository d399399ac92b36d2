"""Ranks, row numbers and running aggregates that avoid sorting a whole table or group in one task."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    greatest,
    monotonically_increasing_id,
    row_number,
    spark_partition_id,
)

from tastemesh.operators.joins import skew_join
from tastemesh.sources.scratch import materialize


def top_k(
    rows: DataFrame, group_cols: Sequence[str], order_by: Sequence[str], k: int
) -> DataFrame:
    """Return the top `k` rows per group by descending `order_by` expressions, with a 1-based `rank`.

    Spark also applies the limit on the map side (for `k` up to 1000 by default), so the final task
    for a large group receives at most `k` rows from each input partition.
    """
    if k < 1:
        raise ValueError(f"k must be at least 1, got {k}")
    window = Window.partitionBy(*group_cols).orderBy(
        *(F.expr(expr).desc() for expr in order_by)
    )
    return rows.withColumn("rank", row_number().over(window)).filter(f"rank <= {k}")


def with_position(
    rows: DataFrame, order_by: Sequence[str], name: str = "position"
) -> DataFrame:
    """Add a 0-based row number ordered by `order_by`, which must not have ties."""
    partitioned = materialize(
        _partition_by_range(rows, order_by).withColumn(
            "_row", monotonically_increasing_id()
        ),
        "ranges",
    )
    stats = sorted(
        partitioned.groupBy("_range").agg(F.min("_row"), count("*")).collect()
    )
    starts = accumulate((size for _, _, size in stats), initial=0)
    offsets = {
        key: start - min_id
        for (key, min_id, _), start in zip(stats, starts, strict=False)
    }
    return partitioned.withColumn(name, col("_row") + _lookup_by_range(offsets)).drop(
        "_range", "_row"
    )


def with_position_in_group(
    rows: DataFrame, group_col: str, order_by: Sequence[str]
) -> DataFrame:
    """Add each row's 0-based `position` in its group and the `group_size`, for groups of any size."""
    numbered = with_position(rows, [group_col, *order_by])
    group_stats = numbered.groupBy(group_col).agg(
        F.expr("min(position) AS group_start"), F.expr("count(*) AS group_size")
    )
    return skew_join(numbered, group_stats, group_col).selectExpr(
        *rows.columns, "position - group_start AS position", "group_size"
    )


def with_preceding_max(
    rows: DataFrame, order_by: str, value_col: str, name: str
) -> DataFrame:
    """Add the maximum of bigint `value_col` over all preceding rows in `order_by`, ignoring nulls."""
    partitioned = materialize(_partition_by_range(rows, [order_by]), "ranges")
    max_before_range, running_max = {}, None
    for key, range_max in sorted(
        partitioned.groupBy("_range").agg(F.max(value_col)).collect()
    ):
        max_before_range[key] = running_max
        running_max = max(
            (v for v in (running_max, range_max) if v is not None), default=None
        )
    window = (
        Window.partitionBy("_range")
        .orderBy(order_by)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    preceding_max = greatest(
        F.max(value_col).over(window), _lookup_by_range(max_before_range)
    )
    return partitioned.withColumn(name, preceding_max).drop("_range")


def dense_index(rows: DataFrame, id_column: str, name: str = "idx") -> DataFrame:
    """Return each distinct id with its 0-based index in ascending order."""
    return with_position(rows.select(id_column).distinct(), [id_column], name)


def _partition_by_range(rows: DataFrame, order_by: Sequence[str]) -> DataFrame:
    """Range-partition and sort rows. Boundaries are sampled, so callers must materialize the result."""
    partitioned = rows.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    return partitioned.withColumn("_range", spark_partition_id())


def _lookup_by_range(values: dict[int, int | None]) -> Column:
    """Look up a bigint by `_range`. There is at most one value for each shuffle partition."""
    ordered_values = (values.get(key) for key in range(max(values, default=0) + 1))
    literals = ", ".join(
        "NULL" if value is None else f"{value}L" for value in ordered_values
    )
    return F.expr(f"cast(array({literals}) AS array<bigint>)[_range]")
