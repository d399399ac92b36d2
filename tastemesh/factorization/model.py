"""Trained matrix factorization model and its prediction methods."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, expr, lit, when

from tastemesh.functions.numeric import FIVE_STAR_SCALE, RatingScale
from tastemesh.functions.vectors import dot
from tastemesh.operators.joins import skew_join
from tastemesh.operators.ratings import PAIR, union_by_kind, with_mean
from tastemesh.sources.scratch import materialize


@dataclass(frozen=True)
class AlsParams:
    """ALS hyperparameters. Each vector's regularization is scaled by its rating count."""

    rank: int = 10
    iterations: int = 12
    regularization: float = 0.1
    seed: int = 42

    def __post_init__(self) -> None:
        if self.rank < 1 or self.iterations < 1 or self.regularization <= 0:
            raise ValueError(
                f"rank, iterations and regularization must be positive: {self}"
            )


DEFAULT_PARAMS = AlsParams()


@dataclass(frozen=True)
class FactorModel:
    """Tables of `n_ratings` and `factors`, keyed by the original `user_id` or `item_id`."""

    users: DataFrame
    items: DataFrame
    params: AlsParams

    def factors(self) -> DataFrame:
        """Union the user and item tables into `kind, id, n_ratings, factors` rows."""
        return union_by_kind(self.users, self.items)

    def predict(self, pairs: DataFrame) -> DataFrame:
        """Add the unclamped dot product as `prediction`, dropping unknown users and items."""
        return self._scored(pairs, "inner").select(*pairs.columns, "prediction")

    def predict_with_fallback(
        self, pairs: DataFrame, train: DataFrame, scale: RatingScale = FIVE_STAR_SCALE
    ) -> DataFrame:
        """Predict every pair, falling back to the user mean, the item mean, then the default.

        The `source` column records where each prediction came from.
        """
        predictions = materialize(
            self._scored(pairs, "left").select(*PAIR, "prediction"), "predictions"
        )
        cold_start = with_mean(
            with_mean(predictions.filter("prediction IS NULL"), train, "user"),
            train,
            "item",
        )
        scored = cold_start.unionByName(
            predictions.filter("prediction IS NOT NULL"), allowMissingColumns=True
        )
        candidates = {
            "model": scale.clamp(col("prediction")),
            "user_mean": col("user_mean"),
            "item_mean": col("item_mean"),
            "default": lit(scale.default),
        }
        source = coalesce(
            *(when(value.isNotNull(), name) for name, value in candidates.items())
        )
        prediction = coalesce(*candidates.values())
        return scored.select(
            *PAIR, prediction.alias("prediction"), source.alias("source")
        )

    def losses(self, ratings: DataFrame) -> DataFrame:
        """Add `squared_error` and the training `loss` term for ratings of known users and items."""
        rank = self.params.rank
        squared_norms = dot("user_vector", "user_vector", rank) + dot(
            "item_vector", "item_vector", rank
        )
        squared_error = expr("pow(prediction - rating, 2)")
        return self._scored(ratings, "inner").select(
            *ratings.columns,
            squared_error.alias("squared_error"),
            (squared_error + squared_norms * self.params.regularization).alias("loss"),
        )

    def _scored(self, pairs: DataFrame, how: str) -> DataFrame:
        for kind, table in (("user", self.users), ("item", self.items)):
            vectors = table.selectExpr(f"{kind}_id", f"factors AS {kind}_vector")
            pairs = skew_join(pairs, vectors, f"{kind}_id", how)
        return pairs.withColumn(
            "prediction", dot("user_vector", "item_vector", self.params.rank)
        )
