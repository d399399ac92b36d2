"""Near-duplicate detection with MinHash: LSH banding, verification and connected components.

1. Sketch every document. Documents with identical shingle sets are represented by their lowest id.
2. Use the lowest id in each bucket as its pivot, and merge buckets that share a pivot into one
   candidate group.
3. Split each group into tiles of bounded size, replicating the pivot to all of them. Within a tile,
   filter pairs by signature and verify them against the full shingle sets.
4. Most groups fit in one tile and need no further work. For the rest, compare the cross-tile pairs
   that could merge two components in a second pass.

Bucket sizes are not capped and no candidate pair is lost, yet pairs are never materialized: a tile
returns at most one edge per input row.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, expr, first

from tastemesh.llm.batches import with_derived_columns
from tastemesh.llm.components import map_to_roots, star_components
from tastemesh.llm.documents import broadcast_if_small, unwrap_document, wrap_document
from tastemesh.llm.minhash import MinHasher
from tastemesh.operators.anchoring import BucketedTable
from tastemesh.operators.joins import skew_join
from tastemesh.operators.ordering import top_k
from tastemesh.operators.tiling import repartition_for_fanout
from tastemesh.sources.scratch import (
    run_in_batches,
    materialize,
    materialize_alone,
    materialize_with_metrics,
    scratch_in,
    new_scratch_location,
)

# Approximate number of shingles per tile. Each document counts as at least 0.1% of a tile.
TILE_SHINGLES = 1_000_000

DEFAULT_HASHER = MinHasher()

_DIGEST_COLUMNS = ["high", "low"]
_SKETCH_SCHEMA = "n_shingles bigint, high bigint, low bigint, buckets array<bigint>"


def find_components(docs: DataFrame, hasher: MinHasher = DEFAULT_HASHER) -> DataFrame:
    """Return `n_shingles` and `component_id` (the lowest connected id) for each `doc_id, text` row.

    Text is split on ASCII whitespace and A-Z is lowercased. A document's shingle set holds the
    distinct shingles of its full text; a document with too few words forms a single shingle. The
    similarity threshold is inclusive.

    Null or blank text has an empty shingle set and matches nothing. A row with a null id also
    matches nothing and has a null component. Rows with a duplicate id are all returned and form one
    node with the union of their edges. Other columns are ignored, and empty input gives no rows.
    """
    texts = docs.selectExpr("bigint(doc_id) AS doc_id", "text")
    return materialize_alone(
        docs.sparkSession, "components", partial(_compute_components, texts, hasher)
    )


def deduplicate(docs: DataFrame, hasher: MinHasher = DEFAULT_HASHER) -> DataFrame:
    """Return the row with the lowest id, unchanged, for each component from `find_components`.

    If that id is duplicated, the row with the longest text is kept. All null-id rows are kept.
    """
    id_counts = find_components(docs, hasher).groupBy("doc_id", "component_id").count()
    excluded_ids = broadcast_if_small(
        id_counts.filter("doc_id != component_id OR count > 1").select("doc_id")
    )
    duplicate_root_ids = broadcast_if_small(
        id_counts.filter("doc_id = component_id AND count > 1").select("doc_id")
    )
    rows = wrap_document(docs).selectExpr(
        "document", "bigint(document.doc_id) AS doc_id"
    )
    unique_docs = unwrap_document(rows.join(excluded_ids, "doc_id", "left_anti"))
    if duplicate_root_ids.isEmpty():
        return unique_docs
    sort_keys = ["length(document.text)", "document.text", "string(document)"]
    return unique_docs.union(
        unwrap_document(
            top_k(rows.join(duplicate_root_ids, "doc_id"), ["doc_id"], sort_keys, 1)
        )
    )


def _compute_components(texts: DataFrame, hasher: MinHasher) -> DataFrame:
    shingle_counts, exact_duplicates, groups = _find_candidates(texts, hasher)
    candidate_ids = broadcast_if_small(groups.select("doc_id").distinct())
    shingled = with_derived_columns(
        texts.join(candidate_ids, "doc_id", "left_semi"),
        "text",
        "signature binary, shingles array<bigint>",
        hasher.describe,
    )
    shingle_sets = BucketedTable(shingled.drop("text"), "shingle_sets")
    tiled_groups, (max_tiles,) = materialize_with_metrics(
        skew_join(
            groups,
            groups.groupBy("pivot").agg(_count_tiles("true", "n_tiles")),
            "pivot",
        ),
        "tiled_groups",
        "max(n_tiles)",
    )

    pivot_tiles = skew_join(
        _build_pivot_tiles(tiled_groups),
        shingle_sets.rows.select("doc_id", "row_no"),
        "doc_id",
    )
    edges = _find_duplicate_edges(
        shingle_sets.join(pivot_tiles.drop("doc_id")), hasher
    ).union(exact_duplicates)
    roots = star_components(edges.distinct())
    components = shingle_counts.selectExpr(
        "doc_id", "n_shingles", "doc_id AS component_id"
    )
    components = map_to_roots(components, "component_id", roots)
    if max_tiles <= 1:
        return components
    large_groups = (
        tiled_groups.filter("n_tiles > 1")
        .drop("n_tiles")
        .withColumn("node", col("doc_id"))
    )
    large_groups = materialize(map_to_roots(large_groups, "node", roots), "crowded")
    # A member's tile count grows with its group size, so use a shuffle join to spread the fan-out.
    set_rows = shingle_sets.rows.drop("row_no")
    cross_tiles = skew_join(
        _build_cross_tiles(_filter_linkable_members(large_groups, set_rows, hasher)),
        set_rows,
        "doc_id",
    )
    return map_to_roots(
        components,
        "component_id",
        star_components(_find_duplicate_edges(cross_tiles, hasher).distinct()),
    )


def _find_candidates(
    texts: DataFrame, hasher: MinHasher
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Return per-row `n_shingles`, exact duplicates with their `root`, and candidate groups.

    Exact duplicates are excluded from the groups. The bucket tables are larger than all three
    outputs, so they are matched in batches and deleted afterwards.
    """
    spark = texts.sparkSession
    bucket_location = new_scratch_location(spark, "buckets")
    with scratch_in(bucket_location):
        sketched = with_derived_columns(
            texts, "text", _SKETCH_SCHEMA, hasher.sketch
        ).drop("text")
        sketches = materialize(sketched, "sketches")
        valid_sketches = sketches.filter("n_shingles > 0 AND doc_id IS NOT NULL")
        originals, (n_members,) = materialize_with_metrics(
            valid_sketches.groupBy(*_DIGEST_COLUMNS, "n_shingles").agg(
                F.min("doc_id").alias("doc_id"), first("buckets").alias("buckets")
            ),
            "originals",
            "sum(size(buckets))",
        )
    shingle_counts = materialize(sketches.select("doc_id", "n_shingles"), "sizes")
    digest_roots = originals.selectExpr(*_DIGEST_COLUMNS, "doc_id AS root")
    exact_duplicates = skew_join(
        valid_sketches.select(*_DIGEST_COLUMNS, "doc_id"), digest_roots, _DIGEST_COLUMNS
    )
    exact_duplicates = materialize(
        exact_duplicates.filter("doc_id != root").select("doc_id", "root"), "copies"
    )
    batch_groups = run_in_batches(
        spark, "bucket", 2 * n_members, partial(_build_candidate_groups, originals)
    )
    groups = materialize(batch_groups.distinct(), "groups")
    bucket_location.discard()
    return shingle_counts, exact_duplicates, groups


def _build_candidate_groups(originals: DataFrame, in_batch: Column) -> DataFrame:
    """Pair each document with the `pivot` of each of its shared buckets that match `in_batch`."""
    members = originals.select(
        "doc_id", "n_shingles", explode("buckets").alias("bucket")
    )
    members = members.filter(in_batch)
    buckets = members.groupBy("bucket").agg(
        F.min("doc_id").alias("pivot"), expr("count(*) AS n")
    )
    joined = skew_join(members, buckets.filter("n > 1"), "bucket")
    return joined.select("pivot", "doc_id", "n_shingles").distinct()


def _count_tiles(condition: str, name: str) -> Column:
    """Return an aggregate for the number of tiles needed by the rows matching `condition`."""
    weight = f"least(greatest(n_shingles / {TILE_SHINGLES}, 0.001D), 0.5D)"
    return expr(f"int(ceil(round(sum(if({condition}, {weight}, 0)), 6))) AS {name}")


def _build_pivot_tiles(groups: DataFrame) -> DataFrame:
    hashed_tile_expr = "array(int(pmod(xxhash64(pivot, doc_id), n_tiles)))"
    tiles_expr = f"if(doc_id = pivot, sequence(0, n_tiles - 1), {hashed_tile_expr})"
    return groups.selectExpr(
        "pivot",
        f"explode({tiles_expr}) AS tile",
        "doc_id",
        "doc_id AS node",
        "true AS seeking",
        "true AS sought",
    )


def _find_duplicate_edges(tiled_sets: DataFrame, hasher: MinHasher) -> DataFrame:
    by_tile = repartition_for_fanout(tiled_sets, "pivot", "tile").groupBy(
        "pivot", "tile"
    )
    return by_tile.applyInArrow(
        lambda tile: hasher.link_tile(tile), "node bigint, root bigint"
    )


def _filter_linkable_members(
    members: DataFrame, shingle_sets: DataFrame, hasher: MinHasher
) -> DataFrame:
    """Keep members that share enough shingles with other components to possibly match one.

    This keeps the cost linear for large groups of lightly edited copies: each copy is either
    similar enough to have been merged already, or different enough to be pruned here.
    """
    member_sets = shingle_sets.join(
        members.select("doc_id", "node").distinct(), "doc_id"
    )
    shingles = member_sets.select(
        "doc_id", "node", explode("shingles").alias("shingle")
    )
    shingle_flags = shingles.groupBy("shingle").agg(
        expr("min(node) != max(node) AS crosses")
    )
    shared_shingles = skew_join(
        shingles, shingle_flags.filter("crosses"), "shingle", "left_semi"
    )
    shared_counts = shared_shingles.groupBy("doc_id").agg(expr("count(*) AS n_shared"))
    min_percent = hasher.min_percent
    candidates = members.join(shared_counts, "doc_id").filter(
        f"100 * n_shared >= {min_percent} * n_shingles"
    )
    candidates = materialize(candidates, "hopeful")
    min_sizes = candidates.groupBy("pivot").agg(F.min("n_shingles").alias("smallest"))
    has_min_overlap = (
        f"{100 + min_percent} * n_shared >= {min_percent} * (n_shingles + smallest)"
    )
    return materialize(
        skew_join(candidates, min_sizes, "pivot").filter(has_min_overlap), "linkable"
    )


def _build_cross_tiles(members: DataFrame) -> DataFrame:
    """Build tiles pairing each member outside a group's largest component with all other members.

    Members outside the largest component fill the first blocks of a group, and that component fills
    the rest. A tile is a pair of blocks, the lower of which holds outside members.
    """
    component_sizes = members.groupBy("pivot", "node").count()
    largest = component_sizes.groupBy("pivot").agg(
        expr("max(struct(count, node)).node AS largest")
    )
    flagged = skew_join(members, largest, "pivot").withColumn(
        "outside", expr("node != largest")
    )
    flagged = materialize(flagged, "sided")
    block_counts = flagged.groupBy("pivot").agg(
        _count_tiles("outside", "n_out"), _count_tiles("NOT outside", "n_in")
    )
    hash_expr = "xxhash64(pivot, doc_id)"
    block_pairs = skew_join(
        flagged, block_counts.filter("n_out > 0"), "pivot"
    ).selectExpr(
        "*",
        f"if(outside, pmod({hash_expr}, n_out), n_out + pmod({hash_expr}, n_in)) AS block",
        "explode(sequence(0L, if(outside, n_out + n_in, n_out) - 1)) AS partner",
    )
    return block_pairs.selectExpr(
        "pivot",
        "greatest(block, partner) * n_out + least(block, partner) AS tile",
        "doc_id",
        "node",
        "block <= partner AS seeking",
        "block >= partner AS sought",
    )
