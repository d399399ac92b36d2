"""DuckDB reference queries for `tastemesh.plans.upkeep`, using full recomputation."""

from tastemesh.plans.common_sql import (
    COMBINED_LOGS,
    CURRENT,
    EXACT,
    MERGED,
    SIMILARITIES,
    SPLIT,
    item_based,
    overlaps,
    build_query,
    user_item_pairs,
)


def _means(source: str) -> str:
    return f"""(
        SELECT 'user' AS kind, user_id AS id, count(*) AS n, avg(rating) AS mean
        FROM {source} GROUP BY user_id
        UNION ALL SELECT 'item', item_id, count(*), avg(rating) FROM {source} GROUP BY item_id)"""


UPSERTED_RATINGS = build_query(
    CURRENT,
    MERGED,
    """SELECT user_id, item_id, m.rating, c.rating AS previous_rating,
              CASE WHEN c.rating IS NULL THEN 'inserted'
                   WHEN c.rating = m.rating THEN 'unchanged' ELSE 'updated' END AS status
       FROM merged m LEFT JOIN current c USING (user_id, item_id)""",
)

REFRESHED_MEANS = build_query(
    CURRENT,
    MERGED,
    f"""SELECT kind, id, m.n, m.mean AS mean_rating, coalesce(c.n, 0) AS n_before,
               c.mean AS mean_before
        FROM {_means("merged")} m LEFT JOIN {_means("current")} c USING (kind, id)""",
)

SIMILAR_ITEM_CHANGES = build_query(
    EXACT,
    COMBINED_LOGS,
    user_item_pairs("all_rated", "both_logs"),
    overlaps("fresh", "all_rated"),
    """SELECT item_a, item_b, e.similarity AS old_similarity, f.similarity AS new_similarity,
              CASE WHEN e.similarity IS NULL THEN 'added'
                   WHEN f.similarity IS NULL THEN 'removed' ELSE 'rescored' END AS status
       FROM exact e FULL JOIN fresh f USING (item_a, item_b)
       WHERE e.similarity IS DISTINCT FROM f.similarity""",
)

REFRESHED_PREDICTIONS = build_query(
    SPLIT,
    SIMILARITIES,
    MERGED,
    "merged_train AS (SELECT * FROM merged ANTI JOIN pairs USING (user_id, item_id))",
    item_based("stale"),
    item_based("fresh", train="merged_train"),
    """SELECT user_id, item_id, fresh.prediction, stale.prediction AS old_prediction
       FROM fresh JOIN stale USING (user_id, item_id)""",
)
