"""Item-based predictions for a fixed list of pairs, updated incrementally as ratings arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tastemesh.operators.item_based import ItemBasedPredictor, ItemSimilarityIndex
from tastemesh.operators.joins import filter_by_any_id
from tastemesh.operators.ratings import PAIR
from tastemesh.sources.location import Location
from tastemesh.sources.scratch import materialize
from tastemesh.stores.ratings import DELIVERIES, RatingStore
from tastemesh.stores.table import VersionedTable


class PredictionStore:
    """A `prediction` for each of the distinct `pairs`, whose ratings are held out from training."""

    def __init__(
        self, location: Location, pairs: DataFrame, index: ItemSimilarityIndex
    ) -> None:
        self.pairs = pairs
        self.links = index
        self.ratings = RatingStore(location / "ratings")
        self._predictions = VersionedTable(location / "predictions", PAIR)

    def read(self) -> DataFrame:
        """Return the current predictions."""
        return self._predictions.read()

    def merge(self, log: DataFrame, log_no: int = DELIVERIES) -> None:
        """Merge rating log rows and recompute the predictions they can affect.

        A prediction depends on its user's ratings and its item's mean, so only pairs whose user or
        item appears in `log` are affected.
        """
        self.ratings.merge(log, log_no)
        stale_pairs = self.pairs
        ratings = self.ratings.read()
        if self._predictions.exists():
            affected_ids = {key: log.select(key).distinct() for key in PAIR}
            stale_pairs = materialize(
                filter_by_any_id(stale_pairs, affected_ids), "stale_pairs"
            )
            ratings = self.ratings.naming_any(stale_pairs)
        train = ratings.join(self.pairs, PAIR, "left_anti")
        predictor = ItemBasedPredictor(materialize(train, "train"), self.links)
        self._predictions.merge(predictor.predict(stale_pairs).drop("n_neighbors"))
