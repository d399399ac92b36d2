"""Stores for the current ratings and the user and item means derived from them."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from tastemesh.operators.joins import skew_join
from tastemesh.operators.ratings import (
    KINDS,
    PAIR,
    get_latest_ratings,
    mean_ratings,
    filter_invalid_rows,
)
from tastemesh.operators.reshaping import union_with_label
from tastemesh.session import run_concurrently
from tastemesh.sources.location import Location
from tastemesh.sources.scratch import materialize
from tastemesh.stores.table import VersionedTable

# Each log has its own sequence numbers, so a later log takes precedence regardless of seq_no.
HISTORY, DELIVERIES = 0, 1


class RatingStore:
    """The latest rating per user and item: the one with the highest `(log_no, seq_no)` so far.

    The result does not depend on batch boundaries or arrival order.
    """

    def __init__(self, location: Location) -> None:
        self._current = VersionedTable(location / "current", PAIR, sought_by=PAIR)
        self._set_aside = VersionedTable(location / "set_aside", ["log_no", "seq_no"])

    def read(self) -> DataFrame:
        """Return the current ratings."""
        return self._current.read().select(*PAIR, "rating")

    def naming_any(self, rows: DataFrame, keys: Sequence[str] = PAIR) -> DataFrame:
        """Return the current ratings that match `rows` on at least one of the `keys` columns."""
        ids = {key: rows.select(key).distinct() for key in keys}
        return self._current.naming_any(ids).select(*PAIR, "rating")

    def set_aside(self) -> DataFrame:
        """Return the deduplicated rows quarantined for lacking an id or a finite rating."""
        return self._set_aside.read()

    def merge(self, log: DataFrame, log_no: int = DELIVERIES) -> int:
        """Upsert rating log rows and return the number of distinct rows quarantined."""
        source_cols = {"log_no": lit(log_no)}
        upserts = get_latest_ratings(log, "seq_no").withColumns(source_cols)
        if self._current.exists():
            stored = self._current.lookup(upserts).selectExpr(
                *PAIR, "(log_no, seq_no) AS stored"
            )
            is_newer = "stored IS NULL OR (log_no, seq_no) > stored"
            upserts = upserts.join(stored, PAIR, "left").filter(is_newer).drop("stored")
        invalid = filter_invalid_rows(log).select("seq_no", *PAIR, "rating").distinct()
        *_, n_quarantined = run_concurrently(
            log.sparkSession,
            [
                lambda: self._current.merge(upserts),
                lambda: self._set_aside.merge(invalid.withColumns(source_cols)),
                invalid.count,
            ],
        )
        return n_quarantined

    def erase(self, users: DataFrame) -> None:
        """Delete all rows for the given users, including quarantined rows."""
        self._current.expunge("user_id", users)
        self._set_aside.expunge("user_id", users)

    def superseded_folders(self) -> list[str]:
        """Return the obsolete paths that new readers no longer need."""
        return self._current.superseded_folders() + self._set_aside.superseded_folders()


class MeanStore:
    """Incrementally updated user and item means, stored as `kind, id, n, mean_rating`.

    A merge recomputes the means of only the affected ids. Running sums would be no cheaper, since
    an updated rating's old value has to be looked up, and would accumulate rounding error.
    """

    def __init__(self, location: Location, kinds: Sequence[str] = KINDS) -> None:
        self.location = location
        self.kinds = kinds
        self.ratings = RatingStore(location / "ratings")
        self._means = VersionedTable(
            location / "means", ["kind", "id"], sought_by=["id"]
        )

    def exists(self) -> bool:
        return self._means.exists()

    def read(self) -> DataFrame:
        """Return the current means."""
        return self._means.read()

    def merge(self, log: DataFrame, log_no: int = DELIVERIES) -> int:
        """Merge rows as `RatingStore.merge` does, and recompute the affected means."""
        n_quarantined = self.ratings.merge(log, log_no)
        new_means = {}
        for kind in self.kinds:
            key = f"{kind}_id"
            affected_ratings = self.ratings.naming_any(log, [key])
            new_means[kind] = mean_ratings(affected_ratings, key).withColumnRenamed(
                key, "id"
            )
        self._means.merge(union_with_label(new_means, "kind"))
        return n_quarantined

    def erase(self, users: DataFrame) -> None:
        """Delete the given users and recompute the means of the items they rated.

        Means are updated first, so a retry can still find the affected items from the ratings.
        """
        to_delete = materialize(self.ratings.naming_any(users, ["user_id"]), "leaving")
        if not to_delete.isEmpty():
            stale_ids, new_means = {}, {}
            for kind in self.kinds:
                key = f"{kind}_id"
                affected_ratings = self.ratings.naming_any(to_delete, [key])
                remaining = skew_join(affected_ratings, users, "user_id", "left_anti")
                stale_ids[kind] = to_delete.select(col(key).alias("id")).distinct()
                new_means[kind] = mean_ratings(remaining, key).withColumnRenamed(
                    key, "id"
                )
            unchanged = self.read().join(
                union_with_label(stale_ids, "kind"), ["kind", "id"], "left_anti"
            )
            self._means.replace(
                unchanged.unionByName(union_with_label(new_means, "kind"))
            )
        self.ratings.erase(users)

    def superseded_folders(self) -> list[str]:
        """Return the obsolete paths that new readers no longer need."""
        return self.ratings.superseded_folders() + self._means.superseded_folders()
