"""Group items into connected components by the Jaccard similarity of their rater sets."""

from __future__ import annotations

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, expr

from tastemesh.operators import jaccard
from tastemesh.operators.joins import skew_join
from tastemesh.sources.scratch import materialize, materialize_with_metrics


def group_similar_items(
    interactions: DataFrame, threshold: float = jaccard.DEFAULT_THRESHOLD
) -> DataFrame:
    """Return each item's `group_id` (the lowest item id in its component) and `group_size`.

    Items with identical raters are deduplicated first to avoid comparing duplicates pairwise.
    """
    canonical_mapping = materialize(_find_canonical_items(interactions), "copies")
    canonical_items = canonical_mapping.filter("item_id = node").select("item_id")
    deduplicated = materialize(
        skew_join(interactions, canonical_items, "item_id", "left_semi"),
        "distinct_audiences",
    )
    edges = jaccard.find_similar_pairs(deduplicated, threshold).select(
        "item_a", "item_b"
    )
    labelled = materialize(
        _map_to_labels(canonical_mapping, "node", connected_components(edges)),
        "labelled",
    )
    groups = labelled.groupBy("node").agg(
        expr("min(item_id) AS group_id"), expr("count(*) AS group_size")
    )
    return skew_join(labelled, groups, "node").drop("node")


def connected_components(edges: DataFrame) -> DataFrame:
    """Assign a connected component `label` to each `node` of a two-column edge list.

    Uses randomised contraction (Bögeholz, Brand and Todor, 2020). Each iteration merges every node
    into the node with the lowest hash among itself and its neighbours. This shrinks any graph,
    including long chains, by a constant factor in expectation, and repeats until no edges remain.
    """
    edges = materialize(edges.toDF("node", "other"), "edges")
    mappings = []
    for seed in count():
        symmetric_edges = edges.union(edges.select("other", "node"))
        min_neighbor = f"min_by(other, xxhash64({seed}, other))"
        label = f"if(xxhash64({seed}, node) < xxhash64({seed}, {min_neighbor}), node, {min_neighbor})"
        mapping = materialize(
            symmetric_edges.groupBy("node").agg(expr(f"{label} AS label")), "merges"
        )
        mappings.append(mapping)
        contracted = _map_to_labels(
            _map_to_labels(edges, "node", mapping), "other", mapping
        ).filter("node != other")
        edges, (n_edges,) = materialize_with_metrics(
            contracted.select("node", "other").distinct(), "edges", "count(*)"
        )
        if not n_edges:
            break
    labels = mappings.pop()
    while mappings:
        labels = _map_to_labels(mappings.pop(), "label", labels)
    return labels.select("node", "label")


def _find_canonical_items(interactions: DataFrame) -> DataFrame:
    """Map each item to `node`, the lowest item id with the same 128-bit rater set fingerprint."""
    fingerprint_cols = ["high", "low"]
    items = interactions.groupBy("item_id").agg(
        *(
            expr(f"bit_xor(xxhash64('{half}', user_id)) AS {half}")
            for half in fingerprint_cols
        )
    )
    canonical_ids = items.groupBy(fingerprint_cols).agg(expr("min(item_id) AS node"))
    return skew_join(items, canonical_ids, fingerprint_cols).select("item_id", "node")


def _map_to_labels(df: DataFrame, column: str, labels: DataFrame) -> DataFrame:
    """Replace the nodes in `column` with their labels, leaving unlabelled nodes unchanged."""
    lookup = labels.selectExpr(f"node AS {column}", "label AS followed")
    joined = skew_join(df, lookup, column, "left")
    return joined.withColumn(column, coalesce("followed", column)).drop("followed")
