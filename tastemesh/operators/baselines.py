"""Baseline predictors for fallback and benchmarking, and a linear blend of two predictors."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, expr, lit

from tastemesh.factorization import blocks, kernels
from tastemesh.factorization.solver import AlternatingSolver
from tastemesh.functions.numeric import FIVE_STAR_SCALE, RatingScale
from tastemesh.operators.alternating import AlternatingLayout, can_broadcast
from tastemesh.operators.joins import skew_join
from tastemesh.operators.ratings import PAIR, overall_mean, with_mean
from tastemesh.sources.scratch import materialize

_BIAS_ROW_BYTES = 32
_CHECKPOINT_INTERVAL = 3
# Two predictors are treated as collinear if their squared correlation is this close to 1.
_COLLINEARITY_TOLERANCE = 1e-12


def predict_with_means(
    train: DataFrame,
    pairs: DataFrame,
    scale: RatingScale = FIVE_STAR_SCALE,
    known: Mapping[str, DataFrame] | None = None,
) -> DataFrame:
    """Add `global_mean`, `user_mean` and `item_mean` as three predictions for every pair.

    Missing means fall back to the scale's default. `user_count` and `item_count` give the number of
    ratings in each mean. Precomputed means in `known` are passed to `with_mean`.
    """
    return (
        with_mean(with_mean(pairs, train, "user", known), train, "item", known)
        .fillna(scale.default, ["user_mean", "item_mean"])
        .fillna(0, ["user_count", "item_count"])
        .withColumn("global_mean", lit(overall_mean(train, scale.default)))
    )


def predict_with_biases(
    train: DataFrame,
    pairs: DataFrame,
    sweeps: int = 12,
    regularization: float = 0.1,
    scale: RatingScale = FIVE_STAR_SCALE,
) -> DataFrame:
    """Predict the global mean plus user and item biases, clamped to the rating scale.

    Biases start at 0. Each sweep updates the item biases and then the user biases, setting each to
    the mean residual after subtracting the other side's biases, divided by `1 + regularization`.
    """
    if sweeps < 1:
        raise ValueError(f"sweeps must be at least 1, got {sweeps}")
    mean = overall_mean(train, scale.default)
    residuals = train.select(*PAIR, (col("rating") - mean).alias("rating"))
    fit = (
        _fit_biases_by_broadcast
        if can_broadcast(train, _BIAS_ROW_BYTES)
        else _fit_biases_by_blocks
    )
    user_biases, item_biases = fit(residuals, sweeps, regularization)
    joined = skew_join(
        pairs, user_biases.toDF("user_id", "user_bias"), "user_id", "left"
    )
    joined = skew_join(
        joined, item_biases.toDF("item_id", "item_bias"), "item_id", "left"
    )
    prediction = expr("coalesce(user_bias, 0) + coalesce(item_bias, 0)") + mean
    return joined.select(*PAIR, scale.clamp(prediction).alias("prediction"))


def _fit_biases_by_blocks(
    residuals: DataFrame, sweeps: int, regularization: float
) -> list[DataFrame]:
    """Fit the user and item biases as factor vectors of length one."""
    solve = partial(kernels.damped_means, regularization=regularization)
    with AlternatingSolver(residuals) as solver:
        initial = solver.users.withColumn("factors", array(lit(0.0)))
        factors = solver.alternate(
            initial, blocks.UpdateRule(1, kernels.residual_sums, solve), sweeps
        )
    return [
        df.selectExpr(key, "factors[0] bias")
        for key, df in zip(PAIR, factors, strict=True)
    ]


def _fit_biases_by_broadcast(
    residuals: DataFrame, sweeps: int, regularization: float
) -> list[DataFrame]:
    def fit(kind: str, df: DataFrame) -> DataFrame:
        bias = expr(f"avg(rating - bias) / {1 + regularization}D AS bias")
        return df.groupBy(f"{kind}_id").agg(bias)

    with AlternatingLayout(residuals) as layout:
        item_biases = fit("item", residuals.withColumn("bias", lit(0.0)))
        for sweep in range(1, sweeps):
            if sweep % _CHECKPOINT_INTERVAL == 0:
                item_biases = materialize(item_biases, "item_biases")
            item_biases = fit(
                "item",
                layout.joined("item", fit("user", layout.joined("user", item_biases))),
            )
        item_biases = materialize(item_biases, "item_biases")
        return [
            materialize(fit("user", layout.joined("user", item_biases)), "user_biases"),
            item_biases,
        ]


@dataclass(frozen=True)
class BlendWeights:
    """The weights of `intercept + user_weight * user_based + item_weight * item_based`."""

    intercept: float = 0.0
    user_weight: float = 0.5
    item_weight: float = 0.5

    @classmethod
    def fit(cls, scored: DataFrame) -> BlendWeights:
        """Fit to `rating` by least squares, using equal weights if the solution is not unique."""
        stats = scored.selectExpr(
            "min(user_based) < max(user_based) AND min(item_based) < max(item_based) AS both_vary",
            "avg(user_based) AS mean_u",
            "avg(item_based) AS mean_i",
            "avg(rating) AS mean_r",
            "var_pop(user_based) AS uu",
            "var_pop(item_based) AS ii",
            "covar_pop(user_based, item_based) AS ui",
            "covar_pop(user_based, rating) AS ur",
            "covar_pop(item_based, rating) AS ir",
        ).first()
        if not stats.both_vary:
            return cls()
        determinant = stats.uu * stats.ii - stats.ui**2
        if determinant <= _COLLINEARITY_TOLERANCE * stats.uu * stats.ii:
            return cls()
        user_weight = (stats.ur * stats.ii - stats.ir * stats.ui) / determinant
        item_weight = (stats.ir * stats.uu - stats.ur * stats.ui) / determinant
        intercept = (
            stats.mean_r - user_weight * stats.mean_u - item_weight * stats.mean_i
        )
        return cls(intercept, user_weight, item_weight)

    def apply(self, df: DataFrame, scale: RatingScale = FIVE_STAR_SCALE) -> DataFrame:
        """Add the clamped blend as `prediction`."""
        blended = (
            col("user_based") * self.user_weight + col("item_based") * self.item_weight
        )
        return df.withColumn("prediction", scale.clamp(blended + self.intercept))
