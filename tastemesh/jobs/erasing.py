"""Entry points for erasing user accounts and their derived data from stored tables."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from tastemesh.session import map_concurrently
from tastemesh.sources.location import Location
from tastemesh.sources.scratch import materialize, scratch_scope
from tastemesh.stores.ratings import MeanStore
from tastemesh.stores.similar_items import SimilarItemStore


@dataclass(frozen=True)
class ErasureResult:
    """Superseded table versions that must be deleted to remove the accounts from disk.

    New readers do not use them, but stores never delete directories; cleanup is left to the owner.
    """

    folders_to_delete: list[str]

    def __str__(self) -> str:
        if not self.folders_to_delete:
            return "The accounts are erased, and no earlier version is left."
        heading = "The current tables are free of the accounts. Delete these earlier versions:"
        return "\n".join([heading, *self.folders_to_delete])


def erase_users(
    users: DataFrame, stores: Sequence[MeanStore | SimilarItemStore]
) -> ErasureResult:
    """Update every table in `stores` as if no `user_id` in `users` had ever rated anything.

    Null, duplicate and unknown ids are ignored. The operation is idempotent: if it is interrupted,
    all tables remain readable and a rerun completes the erasure.
    """
    spark = users.sparkSession
    for store in stores:
        if not store.exists():
            raise FileNotFoundError(f"no complete store in {store.location}")
    with scratch_scope(spark):
        ids = users.selectExpr("bigint(user_id) AS user_id").dropna().distinct()
        users_to_erase = materialize(ids, "erased_users")
        map_concurrently(spark, stores, lambda store: store.erase(users_to_erase))
    return ErasureResult(
        [path for store in stores for path in store.superseded_folders()]
    )


def erase_listed_users(
    spark: SparkSession,
    users: str,
    *,
    rating_store: str | None = None,
    similar_item_store: str | None = None,
) -> ErasureResult:
    """Erase accounts from the stored ratings, means and similar items."""
    store_paths = {MeanStore: rating_store, SimilarItemStore: similar_item_store}
    stores = [
        store_cls(Location(spark, path))
        for store_cls, path in store_paths.items()
        if path
    ]
    if not stores:
        raise FileNotFoundError("name at least one store to erase the accounts from")
    return erase_users(spark.read.parquet(users), stores)
