"""DuckDB reference queries for `tastemesh.plans.streams`, reading each table as a single batch."""

from tastemesh.plans.common_sql import (
    COMBINED_LOGS,
    CURRENT,
    PAIRS,
    RATED,
    RMSE,
    SIMILARITIES,
    UTC_TIME,
    item_based,
    overlaps,
    build_query,
    user_item_pairs,
)

_STREAMED_RATINGS_CTE = """arrived AS (
    SELECT DISTINCT seq_no, user_id, item_id, rating, rated_at FROM new_ratings
    WHERE user_id IS NOT NULL AND item_id IS NOT NULL AND isfinite(rating))"""

LATEST_RATINGS = build_query(
    _STREAMED_RATINGS_CTE,
    """SELECT user_id, item_id, rating, rated_at, seq_no,
              count(*) OVER (PARTITION BY user_id, item_id) AS n_versions
       FROM arrived
       QUALIFY row_number() OVER (PARTITION BY user_id, item_id
                                  ORDER BY rated_at DESC NULLS LAST, seq_no DESC) = 1""",
)

CURRENT_ITEM_MEANS = build_query(
    CURRENT,
    "SELECT item_id, count(*) AS n, avg(rating) AS mean_rating FROM current GROUP BY ALL",
)

CHAINED_SIGNATURES = build_query(
    RATED,
    """chain(item_id, k, hash) AS (
        SELECT item_id, 0, (user_id % 2147483647 + 2147483647) % 2147483647 FROM rated
        UNION ALL
        SELECT item_id, k + 1, (950706376 * hash + 1) % 2147483647 FROM chain WHERE k < 8)""",
    """SELECT item_id, list(hash ORDER BY k) AS signature
       FROM (SELECT item_id, k, min(hash) AS hash FROM chain WHERE k > 0 GROUP BY item_id, k)
       GROUP BY item_id""",
)

FINAL_SIMILAR_ITEMS = build_query(
    COMBINED_LOGS,
    user_item_pairs("all_rated", "both_logs"),
    overlaps("fresh", "all_rated"),
    "SELECT item_a, item_b, similarity FROM fresh",
)

ANSWERED_REQUESTS = build_query(
    CURRENT,
    PAIRS,
    SIMILARITIES,
    item_based("predicted", train="current"),
    """SELECT user_id, item_id, prediction, count(*) AS n_requests
       FROM test_pairs JOIN predicted USING (user_id, item_id) GROUP BY ALL""",
)

DAILY_ERROR = build_query(
    CURRENT,
    SIMILARITIES,
    _STREAMED_RATINGS_CTE,
    user_item_pairs("pairs", "arrived"),
    item_based("predicted", train="current"),
    f"""SELECT {UTC_TIME}::DATE AS day, count(*) AS n_scored, {RMSE} AS rmse
        FROM arrived JOIN predicted USING (user_id, item_id)
        WHERE rated_at IS NOT NULL GROUP BY ALL""",
)
