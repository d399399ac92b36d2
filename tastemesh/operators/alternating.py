"""Cached ratings layout for alternating user and item updates."""

from __future__ import annotations

from typing import Self

from pyspark.sql import DataFrame
from pyspark.sql.functions import approx_count_distinct, broadcast

from tastemesh.operators.ratings import KINDS, OTHER_ID
from tastemesh.session import run_concurrently, get_shuffle_partitions

# One side is rebroadcast at every step, so it has to be small.
MAX_BROADCAST_BYTES = 4 * 1024**2

_MIN_RATINGS_PER_TASK = 50_000


def can_broadcast(ratings: DataFrame, bytes_per_id: int) -> bool:
    """Return whether per-user and per-item tables are each small enough to broadcast."""
    n_ids = ratings.agg(
        *(approx_count_distinct(f"{kind}_id") for kind in KINDS)
    ).first()
    return max(n_ids) * bytes_per_id <= MAX_BROADCAST_BYTES


class AlternatingLayout:
    """Context manager for repeatedly joining ratings to a per-user or per-item table.

    The ratings must satisfy `can_broadcast`. They are cached twice, partitioned and sorted by user
    and by item, so that no step needs a shuffle. Groups stay small because each has at most one row
    per id on the other side.
    """

    def __init__(self, ratings: DataFrame) -> None:
        self.ratings = ratings
        self._sorted_by: dict[str, DataFrame] = {}

    def __enter__(self) -> Self:
        spark = self.ratings.sparkSession
        n_partitions = min(
            self.ratings.count() // _MIN_RATINGS_PER_TASK + 1,
            get_shuffle_partitions(spark),
        )
        for kind in KINDS:
            partitioned = self.ratings.repartition(n_partitions, f"{kind}_id")
            self._sorted_by[kind] = partitioned.sortWithinPartitions(
                f"{kind}_id"
            ).persist()
        run_concurrently(spark, (df.count for df in self._sorted_by.values()))
        return self

    def __exit__(self, *_: object) -> None:
        while self._sorted_by:
            self._sorted_by.popitem()[1].unpersist()

    def joined(self, kind: str, other_side: DataFrame) -> DataFrame:
        """Broadcast-join `other_side` to the ratings, keeping them partitioned by `kind`."""
        return self._sorted_by[kind].join(broadcast(other_side), OTHER_ID[kind])
