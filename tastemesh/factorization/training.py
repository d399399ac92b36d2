"""Factor model training: from scratch, reproducibly, or incrementally from an existing model."""

from __future__ import annotations

from concurrent.futures import wait
from dataclasses import asdict
from functools import partial

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql.functions import coalesce, expr, lit

from tastemesh.factorization.model import DEFAULT_PARAMS, AlsParams, FactorModel
from tastemesh.factorization.solver import AlternatingSolver, solve
from tastemesh.factorization.storage import ModelStore
from tastemesh.operators.joins import skew_join
from tastemesh.operators.ratings import KINDS, Holdout
from tastemesh.session import ActionPool, run_concurrently
from tastemesh.sources.location import Location
from tastemesh.sources.scratch import materialize
from tastemesh.sources.tables import literal_table

# User factor f is initialized to (1 + (m * f * f + f) mod 97) / 97, where m is the id mod 97.
INIT_MODULUS = 97

_TRACE_SCHEMA = "iteration int, loss double, n_train bigint, train_rmse double, n_test bigint, test_rmse double"


def fit(ratings: DataFrame, params: AlsParams = DEFAULT_PARAMS) -> FactorModel:
    """Train a model without bias terms on explicit ratings, starting from `init_user_factors`."""
    with AlternatingSolver(ratings) as solver:
        return solver.iterate(
            init_user_factors(solver.users, params), params, params.iterations
        )


def init_user_factors(users: DataFrame, params: AlsParams) -> DataFrame:
    """Add initial `factors` in [0, 1) that depend only on `user_id` and the seed."""
    hashes = (f"xxhash64({params.seed}L, user_id, {f})" for f in range(params.rank))
    factors = (
        f"shiftrightunsigned({hash_expr}, 11) / {2.0**53}D" for hash_expr in hashes
    )
    return users.withColumn("factors", expr(f"array({', '.join(factors)})"))


def fit_reproducibly(
    ratings: DataFrame,
    path: object,
    params: AlsParams = DEFAULT_PARAMS,
    checkpoint_interval: int = 4,
) -> FactorModel:
    """Train from initial factors derived arithmetically from the ids, reproducible on any system.

    The model is saved to `path` every `checkpoint_interval` iterations and at the end. A rerun
    with the same ratings and parameters resumes from the latest checkpoint.
    """
    location = Location(ratings.sparkSession, path)
    fingerprint = ratings.selectExpr(
        "count(*)", "bit_xor(xxhash64(user_id, item_id, rating))"
    ).first()
    location.claim({"params": asdict(params), "ratings": list(fingerprint)})
    store = ModelStore(location)
    completed = store.notes()["iterations_done"] if store.exists() else 0
    if completed < params.iterations:
        with AlternatingSolver(ratings, writes_models=False) as solver:
            initial = solver.users.withColumn("factors", _initial_factors(params.rank))
            while completed < params.iterations:
                n_iter = min(checkpoint_interval, params.iterations - completed)
                model = solver.iterate(
                    store.load().users if completed else initial, params, n_iter
                )
                completed += n_iter
                store.save(model, iterations_done=completed)
    return store.load()


def trace_convergence(split: Holdout, params: AlsParams = DEFAULT_PARAMS) -> DataFrame:
    """Return the training `loss` and the train and test RMSE after each `iteration`."""
    train = split.train.selectExpr("*", "true AS trained")
    all_ratings = train.unionByName(split.truth.selectExpr("*", "false AS trained"))

    def evaluate(model: FactorModel) -> Row:
        metrics = model.losses(all_ratings).selectExpr(
            "coalesce(sum(loss) FILTER (WHERE trained), 0)",
            "count_if(trained)",
            "sqrt(avg(squared_error) FILTER (WHERE trained))",
            "count_if(NOT trained)",
            "sqrt(avg(squared_error) FILTER (WHERE NOT trained))",
        )
        # Materializing this single row frees the shuffle data from joining ratings to factors.
        return materialize(metrics, "losses").first()

    spark, futures = split.train.sparkSession, []
    # Evaluate each model while the next one trains, with at most one evaluation in flight.
    with AlternatingSolver(split.train) as solver, ActionPool(spark) as pool:
        users = solver.users.withColumn("factors", _initial_factors(params.rank))
        for _ in range(params.iterations):
            model = solver.iterate(users, params, 1)
            wait(futures)
            futures.append(pool.start(partial(evaluate, model)))
            users = model.users
    rows = [
        (iteration, *future.result()) for iteration, future in enumerate(futures, 1)
    ]
    return literal_table(spark, rows, _TRACE_SCHEMA)


def fit_warm_start(
    model: FactorModel, ratings: DataFrame, iterations: int = 3
) -> FactorModel:
    """Continue training `model` on updated ratings, which may include new users and items."""
    users = _warm_start_user_factors(model, ratings)
    with AlternatingSolver(ratings) as solver:
        return solver.iterate(users, model.params, iterations)


def fold_in_users(model: FactorModel, ratings: DataFrame) -> DataFrame:
    """Compute factors for users missing from the model, using their ratings of known items."""
    new_user_ratings = skew_join(ratings, model.users, "user_id", "left_anti")
    return solve(new_user_ratings, "user", model.items, model.params)


def refit_affected(
    model: FactorModel, ratings: DataFrame, affected: DataFrame
) -> FactorModel:
    """Run one iteration for the items and users in `affected` and return only their factors.

    `ratings` must hold all current ratings. Each new vector is the exact optimum given the others.
    """

    def get_ratings(kind: str) -> DataFrame:
        ids = affected.select(f"{kind}_id").distinct()
        return materialize(
            skew_join(ratings, ids, f"{kind}_id", "left_semi"), "touched_ratings"
        )

    by_user, by_item = run_concurrently(
        ratings.sparkSession, (partial(get_ratings, k) for k in KINDS)
    )
    items = solve(
        by_item, "item", _warm_start_user_factors(model, by_item), model.params
    )
    all_items = model.items.join(items, "item_id", "left_anti").unionByName(items)
    return FactorModel(
        solve(by_user, "user", all_items, model.params), items, model.params
    )


def _initial_factors(rank: int) -> Column:
    residue = f"pmod(user_id, {INIT_MODULUS})"
    factors = (
        f"(1 + ({residue} * {f * f} + {f}) % {INIT_MODULUS}) / {INIT_MODULUS}"
        for f in range(1, rank + 1)
    )
    return expr(f"array({', '.join(factors)})")


def _warm_start_user_factors(model: FactorModel, ratings: DataFrame) -> DataFrame:
    """Look up the factors of each user in `ratings`, defaulting to the mean for new users."""
    rank = model.params.rank
    means = model.users.selectExpr(*(f"avg(factors[{i}])" for i in range(rank))).first()
    default_factors = _initial_factors(rank) if means[0] is None else lit(list(means))
    users = ratings.select("user_id").distinct().join(model.users, "user_id", "left")
    return users.select(
        "user_id", coalesce("factors", default_factors).alias("factors")
    )
