"""Many-to-many joins with high fan-out, split into tasks of bounded size."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import expr

from tastemesh.operators.joins import skew_join
from tastemesh.session import get_shuffle_partitions
from tastemesh.sources.scratch import materialize_with_metrics

TILE_ROWS = 2048
MAX_TASKS = 100_000

_OUTPUT_ROWS_PER_TASK = 10_000_000


class JoinLoad(NamedTuple):
    """Upper bounds on a many-to-many join: rows per key on one side, and total output pairs."""

    largest_group: int
    n_pairs: float

    @staticmethod
    def aggregates(group_size_expr: str) -> tuple[str, str]:
        """Return SQL aggregates for both bounds, given an expression for each row's group size."""
        return f"max({group_size_expr})", f"sum(double({group_size_expr}))"


def materialize_with_load(
    df: DataFrame, name: str, group_size_expr: str
) -> tuple[DataFrame, JoinLoad]:
    """Materialize `df` and estimate its join load from each row's group size."""
    table, metrics = materialize_with_metrics(
        df, name, *JoinLoad.aggregates(group_size_expr)
    )
    return table, JoinLoad(*metrics)


def choose_task_count(spark: SparkSession, needed: float) -> int:
    """Return `needed` as a task count, capped at `MAX_TASKS` but with at least one task per core."""
    return max(min(int(needed), MAX_TASKS), spark.sparkContext.defaultParallelism)


def repartition_for_fanout(
    df: DataFrame, *keys: str, n_output: float | None = None
) -> DataFrame:
    """Repartition before a fan-out, where adaptive execution would coalesce to too few partitions.

    The partition count is sized for `n_output` rows if given, else it is the session's default.
    """
    spark = df.sparkSession
    if n_output is None:
        return df.repartition(get_shuffle_partitions(spark), *keys)
    return df.repartition(
        choose_task_count(spark, n_output / _OUTPUT_ROWS_PER_TASK), *keys
    )


class Tiling:
    """Salts the hot keys of a many-to-many join into tiles of about `TILE_ROWS` rows per side.

    Each combination of a key's left and right tiles has its own `tile_keys` values, so each pair of
    rows is joined exactly once and no task processes a whole large group. Hot key detection is
    skipped if the given `load` shows that there are none. Set `tile_rows` to request larger
    tiles.
    """

    def __init__(
        self,
        left: DataFrame,
        right: DataFrame,
        key: str,
        load: JoinLoad | None = None,
        tile_rows: int = 0,
    ) -> None:
        tile_rows = max(tile_rows, TILE_ROWS)
        self.key = key
        self.tile_keys = [key]
        self._crowded = None
        self._n_pairs = load.n_pairs if load else None
        if load and load.largest_group <= tile_rows:
            return
        keys_by_side = left.selectExpr(key, "true AS is_left").union(
            right.selectExpr(key, "false")
        )
        tile_counts = keys_by_side.groupBy(key).agg(
            expr(f"int(ceil(count_if(is_left) / {tile_rows})) AS left_tiles"),
            expr(f"int(ceil(count_if(NOT is_left) / {tile_rows})) AS right_tiles"),
        )
        hot_keys, (n_hot_keys,) = materialize_with_metrics(
            tile_counts.filter("left_tiles > 1 OR right_tiles > 1"),
            "crowded_keys",
            "count(*)",
        )
        if n_hot_keys:
            self._crowded = hot_keys
            self.tile_keys += ["left_tile", "right_tile"]

    def deal(
        self, df: DataFrame, *, left_by: str | None = None, right_by: str | None = None
    ) -> DataFrame:
        """Assign rows to each side's tiles: hash its column if given, else replicate to all of them."""
        if self._crowded is None:
            return df
        tiled = skew_join(df, self._crowded, self.key, "left")
        for side, column in (("left", left_by), ("right", right_by)):
            n_tiles = f"coalesce({side}_tiles, 1)"
            replicate_expr = f"explode(sequence(0, {n_tiles} - 1))"
            tile_expr = (
                f"pmod(hash({column}), greatest({n_tiles}, 1))"
                if column
                else replicate_expr
            )
            tiled = tiled.filter(f"{n_tiles} > 0").withColumn(
                f"{side}_tile", expr(tile_expr)
            )
        return tiled.drop("left_tiles", "right_tiles")

    def gather(self, tiled: DataFrame) -> DataFrame:
        """Repartition by `tile_keys` to co-locate the rows of each tile."""
        return repartition_for_fanout(tiled, *self.tile_keys, n_output=self._n_pairs)


def tiled_join(
    left: DataFrame,
    right: DataFrame,
    key: str,
    salt_col: str,
    condition: Column,
    load: JoinLoad | None = None,
) -> DataFrame:
    """Perform a many-to-many join, aliased `l` and `r`, tiling hot keys by a hash of `salt_col`."""
    tiling = Tiling(left, right, key, load)
    left_tiles = tiling.gather(tiling.deal(left, left_by=salt_col)).alias("l")
    right_tiles = tiling.gather(tiling.deal(right, right_by=salt_col)).alias("r")
    same_tile = expr(" AND ".join(f"l.{name} = r.{name}" for name in tiling.tile_keys))
    return left_tiles.join(right_tiles.hint("merge"), same_tile & condition)
