"""DuckDB reference queries for `tastemesh.plans.similarity`."""

from tastemesh.plans.common_sql import (
    EXACT,
    RATED,
    both_ways,
    hashed_pairs,
    overlaps,
    positional_buckets,
    positional_hashes,
    build_query,
)

FOUR_BAND_SIMILAR_ITEMS = build_query(
    EXACT, hashed_pairs("found", 8, 4), "SELECT * FROM found"
)

EXACT_SIMILAR_ITEMS = build_query(EXACT, "SELECT * FROM exact")

SIMILAR_USERS = build_query(
    RATED, overlaps("alike", "rated", "user"), "SELECT * FROM alike WHERE n_common >= 2"
)

NEAREST_ITEMS = build_query(
    RATED,
    overlaps("sharing", "rated", at_least=0),
    f"""SELECT item_id,
               (row_number() OVER (PARTITION BY item_id
                                   ORDER BY similarity DESC, neighbor_id DESC))::INTEGER AS rank,
               neighbor_id, similarity
        FROM {both_ways("sharing", "item")} QUALIFY rank <= 10""",
)

ITEM_GROUPS = build_query(
    EXACT,
    f"links AS {both_ways('exact', 'item')}",
    """reached(item_id, origin) AS (
        SELECT item_id, item_id FROM rated
        UNION
        SELECT neighbor_id, origin FROM reached JOIN links USING (item_id)
        WHERE origin < neighbor_id)""",
    """SELECT item_id, min(origin) AS group_id,
              count(*) OVER (PARTITION BY min(origin)) AS group_size
       FROM reached GROUP BY item_id""",
)

LISTED_PAIR_OVERLAPS = build_query(
    RATED,
    overlaps("sharing", "rated", at_least=0),
    "sizes AS (SELECT item_id, count(*) AS size FROM rated GROUP BY ALL)",
    """listed AS (
        SELECT DISTINCT least(s.item_a, s.item_b) AS item_a, greatest(s.item_a, s.item_b) AS item_b
        FROM stored_similarities s WHERE s.item_a != s.item_b)""",
    """counted AS (
        SELECT item_a, item_b, coalesce(n_common, 0) AS n_common,
               coalesce(a.size, 0) + coalesce(b.size, 0) AS total
        FROM listed LEFT JOIN sharing USING (item_a, item_b)
        LEFT JOIN sizes a ON a.item_id = item_a LEFT JOIN sizes b ON b.item_id = item_b)""",
    """SELECT item_a, item_b, n_common, total - n_common AS n_union,
              n_common / nullif(n_union, 0) AS similarity
       FROM counted""",
)

POSITIONAL_SIGNATURES = build_query(
    RATED,
    positional_hashes("hashes", 8),
    "SELECT item_id, list(hash ORDER BY k) AS signature FROM hashes GROUP BY item_id",
)

BAND_INDEX = build_query(
    RATED,
    positional_buckets("buckets", 8, 4),
    "SELECT *, count(*) OVER (PARTITION BY band, bucket) AS bucket_size FROM buckets",
)

BUCKET_LOAD = build_query(
    RATED,
    positional_buckets("buckets", 8, 4),
    """SELECT band, count(*) AS n_buckets, count(*) FILTER (size = 1) AS n_singletons,
              max(size) AS largest_bucket, sum(size * (size - 1) // 2)::BIGINT AS n_pairs
       FROM (SELECT band, count(*) AS size FROM buckets GROUP BY band, bucket) GROUP BY band""",
)

SEARCH_PRECISION_RECALL = build_query(
    EXACT,
    hashed_pairs("narrow", 8, 4),
    hashed_pairs("wide", 10, 10),
    """found AS (
        SELECT 'lsh_8_4' AS source, item_a, item_b FROM narrow
        UNION SELECT 'lsh_10_10', item_a, item_b FROM wide
        UNION SELECT 'stored', item_a, item_b FROM stored_similarities
              WHERE item_a < item_b AND isfinite(similarity) AND similarity >= 0.5)""",
    """counted AS (
        SELECT source, count(similarity) AS tp, count(found.item_a) - count(similarity) AS fp,
               (SELECT count(*) FROM exact) - count(similarity) AS fn
        FROM (VALUES ('lsh_8_4'), ('lsh_10_10'), ('stored')) sources(source)
        LEFT JOIN found USING (source) LEFT JOIN exact USING (item_a, item_b) GROUP BY source)""",
    """SELECT *, tp / nullif(tp + fp, 0) AS precision, tp / nullif(tp + fn, 0) AS recall
       FROM counted""",
)
