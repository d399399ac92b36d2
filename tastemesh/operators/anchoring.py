"""Bucketed joins that attach small rows to large stored rows without shuffling the large ones."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    collect_list,
    expr,
    inline,
    map_from_entries,
    monotonically_increasing_id,
    struct,
)

from tastemesh.operators.tiling import repartition_for_fanout
from tastemesh.sources.scratch import materialize_bucketed

# Maximum length of a run of consecutive rows from one task. Longer runs produce fewer files, and
# shorter ones speed up the per-row map lookup in `join`.
RUN_ROWS = 4096


class BucketedTable:
    """A scratch table that is joined without being shuffled, however large the other side is.

    Its `rows` have a unique `row_no`. They are bucketed by run rather than by row, so each task
    writes only a few files even without a shuffle. The column names `run` and `notes` are reserved.
    """

    def __init__(self, df: DataFrame, name: str) -> None:
        numbered = df.withColumn("row_no", monotonically_increasing_id())
        self._stored = materialize_bucketed(_with_run_id(numbered), name, "run")
        self.rows = self._stored.drop("run")

    def join(self, other: DataFrame) -> DataFrame:
        """Inner-join with `other` on `row_no` and drop the join key.

        All matches for a run are collected into one map, so `other` should have few rows per key.
        """
        payload = struct(*other.drop("row_no").columns)
        by_row = repartition_for_fanout(_with_run_id(other), "run").groupBy(
            "run", "row_no"
        )
        by_run = by_row.agg(collect_list(payload).alias("notes")).groupBy("run")
        lookup = map_from_entries(collect_list(struct("row_no", "notes"))).alias(
            "notes"
        )
        joined = self._stored.join(by_run.agg(lookup).hint("shuffle_hash"), "run")
        return joined.select(
            *self.rows.drop("row_no").columns, inline(expr("notes[row_no]"))
        )


def _with_run_id(df: DataFrame) -> DataFrame:
    return df.withColumn("run", expr(f"row_no div {RUN_ROWS}"))
