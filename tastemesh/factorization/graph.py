"""Ratings partitioned into cached user and item blocks that exchange only vectors.

The blocks are pair RDDs that share a partitioner. Unlike DataFrames, they preserve partitioning
across Python transformations, so a vector that is only needed in its own block is never shuffled.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import partial
from typing import Self

from pyspark import RDD, StorageLevel
from pyspark.sql import DataFrame

from tastemesh.factorization import blocks
from tastemesh.functions import packing
from tastemesh.operators.ratings import PAIR


def pack_ratings(ratings: DataFrame) -> DataFrame:
    """Pack ratings with their `heavy_user` and `heavy_item` flags as input to `RatingGraph`."""
    typed_ratings = ratings.selectExpr(
        *(f"bigint({key}) AS {key}" for key in PAIR),
        "double(rating) AS rating",
        *(f"{flag} IS TRUE AS {flag}" for flag in ("heavy_user", "heavy_item")),
    )
    return typed_ratings.mapInArrow(packing.pack_rows, packing.SCHEMA)


class RatingGraph:
    """Block-partitioned ratings. Use as a context manager to keep the blocks cached."""

    def __init__(
        self, packed: DataFrame, n_blocks: int, oversized: Sequence[int] = ()
    ) -> None:
        self.spark = packed.sparkSession
        self.n_blocks = n_blocks
        route_ratings = partial(blocks.deal, n_blocks=n_blocks, oversized=oversized)
        partitioned = self._deal(packed.rdd.values().flatMap(route_ratings))
        self.layout = partitioned.mapPartitions(
            blocks.lay_out, preservesPartitioning=True
        )

    def __enter__(self) -> Self:
        _cache_and_release_shuffle(self.layout)
        return self

    def __exit__(self, *_: object) -> None:
        self.layout.unpersist()

    def start(self, kind: str, initial_factors: DataFrame) -> RDD:
        """Partition the packed initial `kind` vectors by block and cache them."""
        part = blocks.FACTORS
        partitioned = self._deal(
            initial_factors.rdd.map(lambda row: (row.block, (part, 0, row.packed)))
        )
        align_factors = partial(blocks.start, kind=kind)
        return _cache_and_release_shuffle(
            self.layout.union(partitioned).mapPartitions(align_factors, True)
        )

    def solve(self, fixed_factors: RDD, kind: str, rule: blocks.UpdateRule) -> RDD:
        """Solve and cache the `kind` vectors, holding the opposite side fixed."""
        solve_block = partial(blocks.half_step, kind=kind, rule=rule)
        messages = self.deliver(fixed_factors, blocks.OTHER_KIND[kind], rule)
        return _cache_and_release_shuffle(
            messages.mapPartitions(solve_block, preservesPartitioning=True)
        )

    def half_step(self, fixed_factors: RDD, kind: str, rule: blocks.UpdateRule) -> RDD:
        """Run `solve`, then unpersist `fixed_factors`."""
        try:
            return self.solve(fixed_factors, kind, rule)
        finally:
            fixed_factors.unpersist()

    def deliver(self, vectors: RDD, kind: str, rule: blocks.UpdateRule) -> RDD:
        """Union each block's layout and local `kind` vectors with messages from other blocks."""
        block_data = self.layout.union(vectors)
        if self.n_blocks == 1:
            return block_data
        send = partial(blocks.send, kind=kind, rule=rule)
        return block_data.union(self._deal(block_data.mapPartitions(send)))

    def report(self, kind: str, vectors: RDD | None = None) -> DataFrame:
        """Return the packed `kind` ids for each block, with their `vectors` if provided."""
        block_data = self.layout if vectors is None else self.layout.union(vectors)
        return self.table(block_data, partial(blocks.report, kind=kind))

    def table(self, block_data: RDD, partition_func: Callable) -> DataFrame:
        """Apply `partition_func` to each block and return the packed rows as a DataFrame."""
        return self.spark.createDataFrame(
            block_data.mapPartitions(partition_func), packing.SCHEMA
        )

    def _deal(self, messages: RDD) -> RDD:
        return messages.partitionBy(self.n_blocks, int)


def _cache_and_release_shuffle(rdd: RDD) -> RDD:
    """Eagerly cache `rdd` and clean up its upstream shuffle files."""
    rdd.persist(StorageLevel.MEMORY_AND_DISK).count()
    rdd.cleanShuffleDependencies(blocking=True)
    return rdd
