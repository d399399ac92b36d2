"""Alternating least squares (ALS): solve user and item factors in turn, with the other side fixed.

The same algorithm is used at every scale. Unlike MLlib's, it supports 64-bit ids and warm starts,
can stop between iterations, and never gathers all ratings of a hot key in one task.
"""

from __future__ import annotations

import math
from functools import partial
from typing import Self

from pyspark import RDD
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast

from tastemesh.factorization import blocks, kernels
from tastemesh.factorization.communities import (
    find_oversized_communities,
    with_communities,
)
from tastemesh.factorization.graph import RatingGraph, pack_ratings
from tastemesh.factorization.model import AlsParams, FactorModel
from tastemesh.functions import packing
from tastemesh.operators.joins import count_by, skew_join
from tastemesh.operators.ratings import KINDS, OTHER_ID, PAIR
from tastemesh.session import map_concurrently
from tastemesh.sources.scratch import (
    materialize,
    materialize_with_metrics,
    scratch_in,
    new_scratch_location,
)

# Users and items with more ratings are heavy: their ratings are pre-aggregated, not gathered.
MAX_GATHERED_RATINGS = 10_000

# An id is also heavy if it is too large for a community and has enough ratings per block that the
# partial sums are smaller than the vectors they replace.
_MAX_COMMUNITY_RATINGS = 256
_VECTORS_PER_SUM = 10

# Use one block per core as long as the block size stays within these bounds.
MIN_RATINGS_PER_BLOCK = 50_000
MAX_RATINGS_PER_BLOCK = 5_000_000

# With fewer blocks, vector replication is too low to justify the cost of community detection.
MIN_BLOCKS_FOR_COMMUNITIES = 5

_FACTORS_SCHEMA = "id bigint, n_ratings bigint, factors array<double>"
# Iterations between checkpoints of the user factors, which bound recomputation after executor loss.
_CHECKPOINT_INTERVAL = 4


def choose_block_count(spark: SparkSession, n_ratings: int) -> int:
    """Return the number of blocks to partition `n_ratings` ratings into."""
    return max(
        min(
            spark.sparkContext.defaultParallelism,
            n_ratings // MIN_RATINGS_PER_BLOCK + 1,
        ),
        math.ceil(n_ratings / MAX_RATINGS_PER_BLOCK),
    )


def _heavy_degree_threshold(n_blocks: int) -> int:
    """Return the rating count above which a user or item is considered heavy."""
    if n_blocks == 1:
        return MAX_GATHERED_RATINGS
    return min(
        MAX_GATHERED_RATINGS, max(_MAX_COMMUNITY_RATINGS, _VECTORS_PER_SUM * n_blocks)
    )


class AlternatingSolver:
    """ALS solver that partitions ratings into user and item blocks once, for reuse across fits.

    Each half step is one shuffle, in which a vector is sent once to every block that needs it. For
    heavy ids, blocks send partial sums of the normal equations instead. Each community of users
    and items is co-located in one block to limit vector replication. Vectors are never broadcast,
    and the result does not depend on the partitioning.

    As a context manager, the solver caches the blocks so that only vectors are shuffled. On exit,
    it deletes its scratch tables, which invalidates `users`. Returned factors remain readable.

    Callers that save each model themselves can disable `writes_models`. Models are then read from
    the cached blocks and are only valid until the next fit starts.
    """

    def __init__(self, ratings: DataFrame, *, writes_models: bool = True) -> None:
        self.spark = ratings.sparkSession
        self._writes_models = writes_models
        self._held: dict[str, RDD] = {}
        self._scratch = new_scratch_location(self.spark, "solver")
        with scratch_in(self._scratch):
            self._graph = self._lay_out(ratings.select(*PAIR, "rating"))

    def __enter__(self) -> Self:
        self._graph.__enter__()
        return self

    def __exit__(self, *_: object) -> None:
        self._release()
        self._graph.__exit__()
        self._scratch.discard()

    @property
    def users(self) -> DataFrame:
        """Each `user_id` and its `user_block`. Keep both in the initial factors to avoid a join."""
        return self._places("user")

    def iterate(
        self, users: DataFrame, params: AlsParams, iterations: int
    ) -> FactorModel:
        """Run ALS from one initial vector per user. Each iteration solves items, then users."""
        return FactorModel(
            *self.alternate(users, _build_least_squares_rule(params), iterations),
            params,
        )

    def solve(
        self, kind: str, fixed_factors: DataFrame, params: AlsParams
    ) -> DataFrame:
        """Solve and materialize the `kind` factors, given a vector for every id of the other kind."""
        fixed_vectors = self._start(blocks.OTHER_KIND[kind], fixed_factors)
        vectors = self._graph.half_step(
            fixed_vectors, kind, _build_least_squares_rule(params)
        )
        try:
            return self._write(kind, vectors)
        finally:
            vectors.unpersist()

    def alternate(
        self, users: DataFrame, rule: blocks.UpdateRule, iterations: int
    ) -> list[DataFrame]:
        """Return the user and item factors after `iterations` iterations of the update `rule`."""
        graph = self._graph
        vectors = self._start("user", users)
        self._release()
        try:
            for iteration in range(1, iterations):
                for kind in ("item", "user"):
                    vectors = graph.half_step(vectors, kind, rule)
                if iteration % _CHECKPOINT_INTERVAL == 0:
                    with scratch_in(self._scratch):
                        checkpoint = materialize(
                            graph.report("user", vectors), "vectors"
                        )
                    vectors.unpersist()
                    vectors = graph.start("user", checkpoint)
            self._held["item"] = graph.half_step(vectors, "item", rule)
            self._held["user"] = graph.solve(self._held["item"], "user", rule)
            to_dataframe = self._write if self._writes_models else self._read
            return [to_dataframe(kind, self._held[kind]) for kind in KINDS]
        finally:
            vectors.unpersist()
            if self._writes_models:
                self._release()

    def _release(self) -> None:
        for kind in list(self._held):
            self._held.pop(kind).unpersist()

    def _lay_out(self, ratings: DataFrame) -> RatingGraph:
        def count_ratings(kind: str) -> tuple[DataFrame, list]:
            counts = count_by(ratings, f"{kind}_id", "n")
            return materialize_with_metrics(counts, f"{kind}_counts", "sum(n)")

        counts = map_concurrently(self.spark, KINDS, count_ratings)
        _, (n_ratings,) = counts["user"]
        n_blocks = choose_block_count(self.spark, n_ratings)
        heavy_threshold = _heavy_degree_threshold(n_blocks)
        for kind, (degrees, _) in counts.items():
            heavy_ids = degrees.filter(f"n > {heavy_threshold}")
            heavy_flags = heavy_ids.selectExpr(f"{kind}_id", f"true AS heavy_{kind}")
            ratings = ratings.join(broadcast(heavy_flags), f"{kind}_id", "left")
        packed, oversized = pack_ratings(ratings), []
        if n_blocks >= MIN_BLOCKS_FOR_COMMUNITIES:
            packed = with_communities(packed, n_blocks, heavy_threshold)
            oversized = find_oversized_communities(
                packed, max_ratings=n_ratings // n_blocks // 4
            )
        return RatingGraph(packed, n_blocks, oversized)

    def _places(self, kind: str) -> DataFrame:
        assignments = self._graph.report(kind).mapInArrow(
            blocks.list_owners, "block int, id bigint"
        )
        return assignments.toDF(f"{kind}_block", f"{kind}_id")

    def _start(self, kind: str, factors: DataFrame) -> RDD:
        if f"{kind}_block" not in factors.columns:
            factors = self._places(kind).join(factors, f"{kind}_id")
        block_factors = factors.selectExpr(
            f"{kind}_block AS block", f"{kind}_id AS id", "factors"
        )
        return self._graph.start(
            kind, block_factors.mapInArrow(blocks.pack, packing.SCHEMA)
        )

    def _read(self, kind: str, vectors: RDD) -> DataFrame:
        factors = self._graph.report(kind, vectors).mapInArrow(
            blocks.unpack, _FACTORS_SCHEMA
        )
        return factors.withColumnRenamed("id", f"{kind}_id")

    def _write(self, kind: str, vectors: RDD) -> DataFrame:
        return materialize(self._read(kind, vectors), f"{kind}_factors")


def solve(
    ratings: DataFrame, kind: str, fixed_factors: DataFrame, params: AlsParams
) -> DataFrame:
    """Solve and materialize the user or item (`kind`) factors, holding the other side fixed.

    This is one ALS half step. Ratings with no matching vector in `fixed_factors` are dropped and
    do not count towards `n_ratings`.
    """
    matched = skew_join(
        ratings.select(*PAIR, "rating"), fixed_factors, OTHER_ID[kind], "left_semi"
    )
    with AlternatingSolver(materialize(matched, "known_ratings")) as solver:
        return solver.solve(kind, fixed_factors, params)


def _build_least_squares_rule(params: AlsParams) -> blocks.UpdateRule:
    solve_fn = partial(
        kernels.least_squares, rank=params.rank, regularization=params.regularization
    )
    return blocks.UpdateRule(params.rank, kernels.moment_sums, solve_fn)
