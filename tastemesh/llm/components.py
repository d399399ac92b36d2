"""Connected components by alternating large-star and small-star (Kiveris et al., 2014)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce

from tastemesh.operators.joins import skew_join
from tastemesh.sources.scratch import materialize_with_metrics


def star_components(edge_list: DataFrame) -> DataFrame:
    """Map each `node` in a two-column edge list to the `root` (minimum id) of its component.

    Roots have no row of their own. The iteration count is logarithmic in practice, and the edge
    count never grows. A node's neighbours are never collected: their minimum is aggregated and
    joined back, which Spark can split across tasks.
    """
    oriented = edge_list.toDF("a", "b").selectExpr(
        "greatest(a, b) AS node", "least(a, b) AS root"
    )
    edges, (n_changed,) = materialize_with_metrics(
        oriented.filter("node != root"), "edges", "count(*)"
    )
    while n_changed:
        updated = _small_star(_large_star(edges))
        deduplicated = updated.groupBy("node", "root").agg(
            F.max("moved").alias("moved")
        )
        edges, (n_changed,) = materialize_with_metrics(
            deduplicated, "edges", "count_if(moved)"
        )
    return edges.select("node", "root")


def map_to_roots(df: DataFrame, column: str, roots: DataFrame) -> DataFrame:
    """Replace the ids in `column` with their component roots."""
    joined = skew_join(df, roots.withColumnRenamed("node", column), column, "left")
    return joined.withColumn(column, coalesce("root", column)).select(df.columns)


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    min_neighbors = _min_neighbors(edges).withColumnRenamed("node", "root")
    return skew_join(edges, min_neighbors, "root", "left").selectExpr(
        "node", "coalesce(lowest, root) AS root", "lowest IS NOT NULL AS moved"
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum among them."""
    return skew_join(edges, _min_neighbors(edges), "node").selectExpr(
        "if(root = lowest, node, root) AS node",
        "lowest AS root",
        "moved OR root != lowest AS moved",
    )


def _min_neighbors(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("root").alias("lowest"))
