"""User histories and requests partitioned by item block, with one shuffle for all consumers."""

from __future__ import annotations

from collections.abc import Callable
from functools import partial
from threading import Lock

from pyspark import RDD
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from tastemesh.functions import packing
from tastemesh.functions.correlation import MOMENTS
from tastemesh.operators import item_meetings, meetings
from tastemesh.operators.joins import skew_join
from tastemesh.sources.scratch import materialize
from tastemesh.sources.tables import literal_table

_OVERLAP_SCHEMA = "item_a bigint, item_b bigint, n_common bigint"
_MATCHED_SCHEMA = "user_id bigint, item_id bigint, neighbor_id bigint, similarity double, rating double"
_MERGED_SCHEMA = """user_id bigint, item_id bigint, neighbor_id bigint, similarity double,
             deviation double, n bigint"""


class HistoryBlocks:
    """Packed rating histories partitioned into blocks.

    All raters of an item are co-located in one block, except for the hot items in `venues.crowded`.
    """

    def __init__(
        self, packed_histories: DataFrame, venues: meetings.ItemPlacement
    ) -> None:
        self.venues = venues
        self._spark = packed_histories.sparkSession
        self._blocks = self._deal(packed_histories)
        self._homes: DataFrame | None = None
        self._lock = Lock()

    def apply(
        self, func: Callable, schema: str, side_input: DataFrame | None = None
    ) -> DataFrame:
        """Apply `func` to each block's packed histories and any packed `side_input` rows for it."""
        blocks = (
            self._blocks
            if side_input is None
            else self._blocks.union(self._deal(side_input))
        )
        return self._spark.createDataFrame(blocks, packing.SCHEMA).mapInArrow(
            func, schema
        )

    def crowded(self, df: DataFrame, item_col: str = "item_id") -> DataFrame:
        """Return the rows whose `item_col` is a hot item."""
        hot_ids = literal_table(
            self._spark, self.venues.crowded[:, None].tolist(), f"{item_col} bigint"
        )
        return df.join(broadcast(hot_ids), item_col, "left_semi")

    def rated_neighbors(self, links: DataFrame) -> DataFrame:
        """Join each request to its user's `rating` of each linked `neighbor_id`, except hot items.

        Each link is routed to its neighbour's block, which holds the requests of all its raters.
        """
        with self._lock:
            if self._homes is None:
                list_item_blocks = partial(item_meetings.list_homes, venues=self.venues)
                self._homes = materialize(
                    self.apply(list_item_blocks, "item_id bigint, block int"), "homes"
                )
        routed_links = skew_join(
            links, self._homes.toDF("neighbor_id", "block"), "neighbor_id"
        )
        packed_links = routed_links.selectExpr(
            "bigint(item_id)", "bigint(neighbor_id)", "double(similarity)", "block"
        ).mapInArrow(item_meetings.address_links, packing.SCHEMA)
        return self.apply(item_meetings.match_links, _MATCHED_SCHEMA, packed_links)

    def merge_best(self, raters: DataFrame, k: int) -> DataFrame:
        """Run `meetings.merge_best` on positively correlated raters still partitioned by block."""
        neighbors = raters.select(
            "user_id", "item_id", "neighbor_id", "similarity", "deviation"
        )
        return neighbors.mapInArrow(
            partial(meetings.merge_best, venues=self.venues, k=k), _MERGED_SCHEMA
        )

    def co_rating_sums(self) -> DataFrame:
        """Compute `n_common` and the `MOMENTS` for item pairs with at least two common raters.

        Pairs of two hot items are excluded.
        """
        schema = ", ".join([_OVERLAP_SCHEMA, *(f"{name} double" for name in MOMENTS)])
        return self.apply(
            partial(item_meetings.sum_co_ratings, venues=self.venues), schema
        )

    def overlaps(self, threshold: float) -> DataFrame:
        """Compute `n_common` for item pairs whose Jaccard similarity may reach `threshold`.

        Pairs of two hot items are excluded.
        """
        count_overlaps = partial(
            item_meetings.count_overlaps, venues=self.venues, threshold=threshold
        )
        return self.apply(count_overlaps, _OVERLAP_SCHEMA)

    def _deal(self, packed: DataFrame) -> RDD:
        return packed.rdd.partitionBy(self.venues.n_blocks, int)
