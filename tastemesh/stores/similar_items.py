"""Exact item similarities, updated incrementally as ratings arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from tastemesh.operators.jaccard import DEFAULT_THRESHOLD, find_similar_pairs
from tastemesh.operators.joins import skew_join
from tastemesh.operators.ratings import PAIR, distinct_pairs
from tastemesh.operators.similarities import ITEM_PAIR
from tastemesh.sources.location import Location
from tastemesh.sources.scratch import materialize
from tastemesh.stores.table import VersionedTable


class SimilarItemStore:
    """User-item interactions and all pairs `item_a < item_b` with Jaccard >= `threshold`."""

    def __init__(
        self, location: Location, threshold: float = DEFAULT_THRESHOLD
    ) -> None:
        self.location = location
        self.threshold = threshold
        self._interactions = VersionedTable(
            location / "interactions", PAIR, sought_by=PAIR
        )
        self._pairs = VersionedTable(location / "pairs", ITEM_PAIR, sought_by=ITEM_PAIR)

    def exists(self) -> bool:
        return self._pairs.exists()

    def read(self) -> DataFrame:
        """Return the current pairs with their `similarity`."""
        return self._pairs.read()

    def initialize(self, log: DataFrame) -> None:
        """Build the table from a full rating log if it does not already exist."""
        if not self.exists():
            self._interactions.replace(distinct_pairs(log))
            self._pairs.replace(self._search(self._interactions.read(), involving=None))

    def merge(self, log: DataFrame) -> DataFrame:
        """Merge new rows and return the pairs that were 'added', 'removed' or 'rescored'.

        A pair's similarity changes only if one of its items gains a rater, so only pairs with an
        item in `log` are recomputed.
        """
        incoming = materialize(distinct_pairs(log), "incoming")
        self._interactions.insert_new(incoming)
        affected_items = materialize(
            incoming.select("item_id").distinct(), "touched_items"
        )
        return self._rescore(affected_items, self._around(affected_items))

    def erase(self, users: DataFrame) -> None:
        """Delete the given users and recompute the pairs of the items they rated.

        Pairs are updated first, so a retry can still find the affected items from the interactions.
        """
        to_delete = self._interactions.naming_any({"user_id": users})
        affected_items = materialize(
            to_delete.select("item_id").distinct(), "touched_items"
        )
        if not affected_items.isEmpty():
            remaining = skew_join(
                self._around(affected_items), users, "user_id", "left_anti"
            )
            self._rescore(affected_items, materialize(remaining, "staying"))
            self._interactions.expunge("user_id", users)

    def superseded_folders(self) -> list[str]:
        """Return the obsolete paths that new readers no longer need."""
        return (
            self._interactions.superseded_folders() + self._pairs.superseded_folders()
        )

    def _rescore(self, affected_items: DataFrame, interactions: DataFrame) -> DataFrame:
        old = self._pairs.naming_any(dict.fromkeys(ITEM_PAIR, affected_items))
        new = self._search(interactions, affected_items)
        changes = materialize(_diff_similarities(old, new), "pair_changes")
        self._pairs.merge(
            upserts=changes.filter("status != 'removed'").selectExpr(
                *ITEM_PAIR, "new_similarity AS similarity"
            ),
            deletes=changes.filter("status = 'removed'"),
        )
        return changes

    def _around(self, items: DataFrame) -> DataFrame:
        """Return all interactions of the items that share a rater with `items`, or a superset."""
        rows = items
        for column in ("item_id", "user_id", "item_id"):
            rows = self._interactions.seek(column, rows.select(column))
            if rows is None:
                return self._interactions.read()
        return materialize(rows, "nearby")

    def _search(
        self, interactions: DataFrame, involving: DataFrame | None
    ) -> DataFrame:
        return find_similar_pairs(
            interactions, self.threshold, involving=involving
        ).drop("n_common")


def _diff_similarities(old: DataFrame, new: DataFrame) -> DataFrame:
    """Return the changed pairs. Exact comparison is safe: equal fractions give the same double."""
    status = """CASE WHEN old_similarity IS NULL THEN 'added'
                     WHEN new_similarity IS NULL THEN 'removed'
                     ELSE 'rescored' END"""
    return (
        old.withColumnRenamed("similarity", "old_similarity")
        .join(new.withColumnRenamed("similarity", "new_similarity"), ITEM_PAIR, "full")
        .filter("old_similarity IS DISTINCT FROM new_similarity")
        .withColumn("status", expr(status))
    )
