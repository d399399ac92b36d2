"""Streaming jobs that serve predictions, monitor prediction error and update a factor model."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from tastemesh.factorization import training
from tastemesh.factorization.model import DEFAULT_PARAMS, AlsParams
from tastemesh.factorization.storage import ModelStore
from tastemesh.functions.dates import utc_day
from tastemesh.operators.item_based import ItemBasedPredictor
from tastemesh.operators.joins import skew_join
from tastemesh.operators.ratings import (
    PAIR,
    distinct_pairs,
    has_both_ids,
    filter_valid_rows,
)
from tastemesh.sources.location import Location
from tastemesh.stores.ratings import HISTORY, RatingStore
from tastemesh.stores.table import VersionedTable
from tastemesh.streaming.job import StreamJob


class PredictionRequests(StreamJob):
    """Appends a prediction per request to `answers/`; requests missing an id go to `set_aside/`."""

    def __init__(self, location: Location, predictor: ItemBasedPredictor) -> None:
        super().__init__(location)
        self.predictor = predictor

    def apply(self, batch: DataFrame, label: str) -> None:
        self.append("set_aside", batch.filter(~has_both_ids()), label)
        self.append(
            "answers", _with_predictions(batch.select(PAIR), self.predictor), label
        )

    def result(self) -> DataFrame:
        """Return the `prediction` and `n_requests` for each requested pair."""
        return (
            self.appended("answers")
            .groupBy(PAIR)
            .agg(expr("max(prediction) AS prediction"), expr("count(*) AS n_requests"))
        )


class DailyError(StreamJob):
    """Tracks a predictor's RMSE per UTC day of `rated_at`, deduplicating ratings by `seq_no`."""

    def __init__(self, location: Location, predictor: ItemBasedPredictor) -> None:
        super().__init__(location)
        self.predictor = predictor
        self._days = VersionedTable(location / "days", ["day"])

    def transform(self, stream: DataFrame) -> DataFrame:
        deduped = (
            filter_valid_rows(stream)
            .filter("rated_at IS NOT NULL")
            .dropDuplicates(["seq_no"])
        )
        return deduped.select(*PAIR, "rating", utc_day("rated_at").alias("day"))

    def apply(self, batch: DataFrame, label: str) -> None:
        errors = _with_predictions(batch, self.predictor).selectExpr(
            "day", "1L AS n_scored", "pow(prediction - rating, 2) AS squared_error"
        )
        if self._days.exists():
            errors = errors.unionByName(
                self._days.lookup(batch.select("day").distinct())
            )
        totals = errors.groupBy("day").agg(
            expr("sum(n_scored) AS n_scored"),
            expr("sum(squared_error) AS squared_error"),
        )
        self._days.merge(totals, label=label)

    def result(self) -> DataFrame:
        rmse = "sqrt(squared_error / n_scored) AS rmse"
        return self._days.read().selectExpr("day", "n_scored", rmse)


class OnlineFactors(StreamJob):
    """Incrementally updates a factor model by refitting the users and items in each batch.

    The first run trains the model on the `history` log. Unlike the other streaming jobs, the result
    depends on batch boundaries, because each batch is one more optimization step.
    """

    def __init__(
        self, location: Location, history: DataFrame, params: AlsParams = DEFAULT_PARAMS
    ) -> None:
        super().__init__(location)
        self.ratings = RatingStore(location / "ratings")
        self.models = ModelStore(location / "model")
        if not self.models.exists():
            self.ratings.merge(history, HISTORY)
            self.models.save(training.fit(self.ratings.read(), params))

    def apply(self, batch: DataFrame, label: str) -> None:
        self.ratings.merge(batch)
        updated = training.refit_affected(
            self.models.load(), self.ratings.read(), filter_valid_rows(batch)
        )
        self.models.update(updated.users, updated.items, label)

    def result(self) -> DataFrame:
        return self.models.load().factors()


def _with_predictions(rows: DataFrame, predictor: ItemBasedPredictor) -> DataFrame:
    """Add a `prediction` to every row with both ids, scoring each distinct pair once."""
    return skew_join(
        rows, predictor.predict(distinct_pairs(rows)).drop("n_neighbors"), PAIR
    )
