"""Access to a data directory's raw tables and the cleaned DataFrames that most plans use."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from tastemesh.operators import jaccard
from tastemesh.operators.histories import RatingHistories
from tastemesh.operators.item_based import ItemBasedPredictor, ItemSimilarityIndex
from tastemesh.operators.ratings import (
    PAIR,
    Holdout,
    get_latest_ratings,
    split_holdout,
    interactions,
)
from tastemesh.operators.similarities import get_current_similarities
from tastemesh.session import run_concurrently
from tastemesh.sources.location import Location
from tastemesh.sources.scratch import materialize, new_scratch_location
from tastemesh.sources.tables import read_table


class Dataset:
    """Per-plan view of a data directory. Cleaned tables are materialized once, on first use."""

    def __init__(self, spark: SparkSession, data_dir: str) -> None:
        self.spark = spark
        self.data_dir = data_dir

    def table(self, name: str) -> DataFrame:
        """Read a raw table from the data directory."""
        return read_table(self.spark, self.data_dir, name)

    @cached_property
    def log(self) -> DataFrame:
        """The raw rating log."""
        return self.table("ratings")

    @cached_property
    def interactions(self) -> DataFrame:
        """All user-item interactions, including held-out pairs."""
        return interactions(self.log)

    @cached_property
    def ratings(self) -> DataFrame:
        """The latest rating for each user-item pair, including held-out pairs."""
        return materialize(get_latest_ratings(self.log), "ratings")

    @cached_property
    def split(self) -> Holdout:
        """The train/test split of the latest ratings, defined by the test pairs."""
        return split_holdout(self.log, self.table("test_pairs"))

    @cached_property
    def histories(self) -> RatingHistories:
        """Per-user training rating histories, shared by the predictors within a plan."""
        return RatingHistories(self.split.train)

    @cached_property
    def links(self) -> ItemSimilarityIndex:
        """The index of stored item similarities used for prediction."""
        return ItemSimilarityIndex(
            get_current_similarities(self.table("stored_similarities"))
        )

    @cached_property
    def exact_similar_items(self) -> DataFrame:
        """All item pairs with Jaccard similarity >= 0.5, computed without a holdout."""
        return materialize(jaccard.find_similar_pairs(self.interactions), "exact_pairs")

    def gathered_histories(self) -> RatingHistories:
        """Return `histories` aggregated with the test pairs.

        This lets similarity search and prediction reuse the same aggregation.
        """
        self.histories.gathering(self.split.pairs)
        return self.histories

    def unwritten_train(self) -> DataFrame:
        """Return the training ratings without materializing them, for plans that read them once."""
        return get_latest_ratings(self.log).join(
            self.table("test_pairs"), PAIR, "left_anti"
        )

    def item_based(self, *, all_ratings: bool = False) -> ItemBasedPredictor:
        """Build an item-based predictor from stored similarities and training (or all) ratings."""
        train, similarity_index = run_concurrently(
            self.spark,
            [
                lambda: self.ratings if all_ratings else self.split.train,
                lambda: self.links,
            ],
        )
        return ItemBasedPredictor(train, similarity_index)

    def output(self, output: str | None, plan_name: str) -> Location:
        """Resolve a plan's output location.

        An explicit `output` directory must be new or belong to the same plan and input data.
        """
        location = resolve_output_location(self.spark, output)
        if output:
            input_tables = Location(self.spark, f"{self.data_dir}/*.parquet")
            location.claim({"plan": plan_name, "tables": input_tables.fingerprint()})
        return location


def resolve_output_location(spark: SparkSession, output: str | None) -> Location:
    """Return the location for `output` if given, otherwise a new scratch directory."""
    return Location(spark, output) if output else new_scratch_location(spark, "output")
