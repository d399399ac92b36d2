"""Streaming jobs that maintain item MinHash signatures and similar item pairs."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tastemesh.functions.hashing import ChainedHashes, HashFamily
from tastemesh.operators.jaccard import DEFAULT_THRESHOLD
from tastemesh.operators.minhash import signatures
from tastemesh.operators.ratings import PAIR, has_both_ids
from tastemesh.sources.location import Location
from tastemesh.stores.similar_items import SimilarItemStore
from tastemesh.stores.table import VersionedTable
from tastemesh.streaming.job import StreamJob


class ItemSignatures(StreamJob):
    """Maintains each item's MinHash `signature`. Streaming state holds one signature per item."""

    output_mode = "update"

    def __init__(
        self, location: Location, n_hashes: int = 8, family: HashFamily | None = None
    ) -> None:
        super().__init__(location)
        self.n_hashes = n_hashes
        self.family = family or ChainedHashes()
        if self.family.by_position:
            raise ValueError(
                "users' positions shift as new users arrive; hash their ids instead"
            )
        self._signatures = VersionedTable(location / "signatures", ["item_id"])

    def transform(self, stream: DataFrame) -> DataFrame:
        return signatures(stream.filter(has_both_ids()), self.family, self.n_hashes)

    def apply(self, batch: DataFrame, label: str) -> None:
        self._signatures.merge(batch, label=label)

    def result(self) -> DataFrame:
        return self._signatures.read()


class SimilarItems(StreamJob):
    """Maintains exact similar item pairs, bootstrapped from the `history` log on the first run."""

    def __init__(
        self,
        location: Location,
        history: DataFrame,
        threshold: float = DEFAULT_THRESHOLD,
    ) -> None:
        super().__init__(location)
        self._store = SimilarItemStore(location, threshold)
        self._store.initialize(history)

    def transform(self, stream: DataFrame) -> DataFrame:
        return stream.select(PAIR)

    def apply(self, batch: DataFrame, label: str) -> None:
        self._store.merge(batch)

    def result(self) -> DataFrame:
        return self._store.read()
