"""Set intersections between pairs of users or pairs of items.

The matrix is modelled as sets: an `owner` (an item or a user) contains `element`s (its raters or
its items). A self-join on elements would pair all raters of a very popular item. To avoid this,
each set's most popular element is its *anchor*, and two sets are never joined on an element that
anchors both. A shared anchor is detected by comparing the two rows instead. An item that anchors
all of its raters therefore generates no pairs, but is still counted for every pair that shares
another element.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, GroupedData
from pyspark.sql.functions import expr, lit

from tastemesh.operators.joins import count_by, skew_join
from tastemesh.operators.tiling import JoinLoad, choose_task_count, tiled_join
from tastemesh.sources.scratch import materialize_with_metrics

PAIR_COLUMNS = (
    "least(l.owner, r.owner) AS owner_a",
    "greatest(l.owner, r.owner) AS owner_b",
    "l.anchor = r.anchor AS same_anchor",
)

# Neighbours rank by similarity, and ties go to the higher id.
NEIGHBOR_SORT_COLUMNS = ("similarity", "neighbor_id")

# A task can aggregate about this many shared elements without spilling.
_OVERLAP_ROWS_PER_TASK = 1_500_000

# Orders elements by degree, then by hash. Packed into one bigint so aggregation needs no sort.
_POPULARITY_SORT_KEY = "(bigint(256 * log2(degree)) << 48) | (xxhash64(element) >>> 16)"


@dataclass(frozen=True)
class Axis:
    """The matrix axis being compared (`kind`) and the id column of the other axis."""

    kind: str
    element_id: str

    def members(self, df: DataFrame, *extra_cols: str) -> DataFrame:
        """Project user-item rows to `owner, element` and any `extra_cols`."""
        return df.selectExpr(
            f"{self.kind}_id AS owner", f"{self.element_id} AS element", *extra_cols
        )

    def name_pair(self, pairs: DataFrame) -> DataFrame:
        """Rename `owner_a, owner_b` to `item_a, item_b` or `user_a, user_b`."""
        return pairs.withColumnsRenamed(
            {"owner_a": f"{self.kind}_a", "owner_b": f"{self.kind}_b"}
        )

    def both_ways(self, similarities: DataFrame) -> DataFrame:
        """Expand each scored pair into one `<kind>_id, neighbor_id, similarity` row per direction."""
        a, b = f"{self.kind}_a", f"{self.kind}_b"
        directed = similarities.selectExpr(
            "*", "explode(array(true, false)) AS forward"
        )
        return directed.selectExpr(
            f"if(forward, {a}, {b}) AS {self.kind}_id",
            f"if(forward, {b}, {a}) AS neighbor_id",
            "similarity",
        )


ITEMS = Axis("item", element_id="user_id")
USERS = Axis("user", element_id="item_id")


def flag_wanted(sets: DataFrame, involving: DataFrame | None) -> DataFrame:
    """Add `wanted`: whether the owner is among the distinct ids in `involving`, or true if None."""
    if involving is None:
        return sets.withColumn("wanted", lit(True))
    flags = involving.toDF("owner").withColumn("wanted", lit(True))
    return sets.join(flags, "owner", "left").fillna(False, "wanted")


class AnchoredSets:
    """Members materialized with their element's `degree` and their set's `size`, `anchor`, `wanted`.

    A `rating` column is stored relative to the owner's rating of the anchor, which becomes 0.
    If `involving` is given, only elements belonging to at least one of those owners are included.
    """

    def __init__(self, members: DataFrame, involving: DataFrame | None = None) -> None:
        value_cols = [name for name in members.columns if name == "rating"]
        degrees = count_by(members, "element", "degree")
        if involving is not None:
            target_members = skew_join(
                members, involving.toDF("owner"), "owner", "left_semi"
            )
            degrees = degrees.join(
                target_members.select("element").distinct(), "element", "left_semi"
            )
        with_degree = skew_join(members, degrees, "element")
        sets = with_degree.groupBy("owner").agg(
            expr("count(*) AS size"),
            *(
                expr(f"max_by({c}, {_POPULARITY_SORT_KEY}) AS top_{c}")
                for c in ("element", *value_cols)
            ),
        )
        anchored = skew_join(
            with_degree, flag_wanted(sets, involving), "owner"
        ).selectExpr(
            "owner",
            "element",
            "degree",
            "size",
            "top_element AS anchor",
            "wanted",
            *(f"{name} - top_{name} AS {name}" for name in value_cols),
        )
        fanout_expr = "if(element = anchor, 0, degree)"
        self.members, (self.n_members, *load_metrics) = materialize_with_metrics(
            anchored, "anchored", "count(*)", *JoinLoad.aggregates(fanout_expr)
        )
        self._load = JoinLoad(*load_metrics)

    @property
    def max_joined_degree(self) -> int:
        """Maximum degree of a joined element. Elements above it anchor every set containing them."""
        return self._load.largest_group

    @property
    def n_tasks(self) -> int:
        """Number of tasks needed to aggregate the shared elements of all pairs."""
        return choose_task_count(
            self.members.sparkSession, self._load.n_pairs / _OVERLAP_ROWS_PER_TASK
        )

    @property
    def joined_members(self) -> DataFrame:
        """Members whose element can serve as a join key between two sets."""
        return self.members.filter(f"degree BETWEEN 2 AND {self.max_joined_degree}")

    def shared_elements(self) -> DataFrame:
        """Self-join the sets as `l` and `r` on each shared element, unless it anchors both.

        Each such element appears once per pair, with the two sets in no particular order.
        """
        joinable = self.joined_members
        dedup_predicate = "(r.element = r.anchor OR l.owner < r.owner)"
        condition = expr(f"{dedup_predicate} AND (l.wanted OR r.wanted)")
        non_anchors = joinable.filter("element != anchor")
        return tiled_join(
            non_anchors, joinable, "element", "owner", condition, self._load
        )


def group_by_pair(df: DataFrame, n_tasks: int) -> GroupedData:
    """Group rows containing the `PAIR_COLUMNS` by owner pair.

    A pair's rows come from different elements and therefore different tasks. Map-side aggregation
    would merge almost nothing and only widen the rows, so repartition first.
    """
    pair_cols = ["owner_a", "owner_b"]
    return df.repartition(n_tasks, *pair_cols).groupBy(*pair_cols, "same_anchor")
