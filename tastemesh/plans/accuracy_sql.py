"""DuckDB SQL equivalents of the plans in `tastemesh.plans.accuracy`."""

from tastemesh.plans.common_sql import (
    CURRENT,
    EXACT,
    POSITIVE_ITEM_CORRELATIONS,
    RMSE,
    SIMILARITIES,
    SPLIT,
    USER_NEIGHBORS,
    UTC_TIME,
    WEIGHTED_RATING,
    both_ways,
    clamp_rating,
    hashed_pairs,
    item_based,
    item_based_recommendations_cte,
    overlaps,
    build_query,
    user_based,
)

_SIZES = (1, 5, 10, 20, 50, 0)
_THRESHOLD_TENTHS = (2, 3, 5, 7)
_SIMILARITY_SOURCES = {
    "lsh": "hashed",
    "exact": "exact",
    "exact_training": "trained",
    "pearson": "correlated",
}

_BANDS = "bands(low) AS (VALUES (0), (1), (5), (20), (100))"

_ERRORS = """errors AS (
    SELECT user_id, item_id, prediction, rating, round(abs(prediction - rating), 9) AS abs_error
    FROM predicted JOIN truth USING (user_id, item_id))"""

_REPORT = f"""
    SELECT bucket, label, count(abs_error) AS n, (SELECT count(*) FROM errors) AS n_scored,
           (SELECT {RMSE} FROM errors) AS rmse
    FROM (VALUES (0, '>=0 and <1'), (1, '>=1 and <2'), (2, '>=2 and <3'), (3, '>=3 and <4'),
                 (4, '>=4')) buckets(bucket, label)
    LEFT JOIN errors ON bucket = least(floor(abs_error), 4) GROUP BY bucket, label"""

_SUPPORT = """support AS (
    SELECT user_id, item_id, rating, user_mean, item_mean,
           coalesce(user_count, 0) AS user_count, coalesce(item_count, 0) AS item_count
    FROM pairs LEFT JOIN truth USING (user_id, item_id)
    LEFT JOIN (SELECT user_id, count(*) AS user_count, avg(rating) AS user_mean
               FROM train GROUP BY ALL) USING (user_id)
    LEFT JOIN (SELECT item_id, count(*) AS item_count, avg(rating) AS item_mean
               FROM train GROUP BY ALL) USING (item_id))"""

_BOTH_PREDICTORS = f"""{SPLIT}, {SIMILARITIES}, {USER_NEIGHBORS}, {_SUPPORT},
    {user_based("by_users")}, {item_based("by_items")},
    predicted AS (
        SELECT 'user_based' AS predictor, user_id, item_id, prediction FROM by_users
        UNION ALL SELECT 'item_based', user_id, item_id, prediction FROM by_items)"""

ITEM_BASED_ERRORS = build_query(
    SPLIT, SIMILARITIES, item_based("predicted"), _ERRORS, "SELECT * FROM errors"
)

ITEM_BASED_REPORT = build_query(
    SPLIT, SIMILARITIES, item_based("predicted"), _ERRORS, _REPORT
)

USER_BASED_REPORT = build_query(
    SPLIT, USER_NEIGHBORS, user_based("predicted"), _ERRORS, _REPORT
)

COLD_START_COVERAGE = build_query(
    SPLIT,
    _SUPPORT,
    """SELECT user_known, item_known, count(user_id) AS n_pairs, count(rating) AS n_scorable,
              count(DISTINCT user_id) AS n_users, count(DISTINCT item_id) AS n_items
       FROM (VALUES (true, true), (true, false), (false, true), (false, false))
            combinations(user_known, item_known)
       LEFT JOIN support ON user_known = (user_count > 0) AND item_known = (item_count > 0)
       GROUP BY ALL""",
)

PREDICTOR_COMPARISON = build_query(
    _BOTH_PREDICTORS,
    """errors AS (
        SELECT predictor, prediction, rating,
               unnest(CASE WHEN user_count > 0 AND item_count > 0 THEN ['all', 'warm']
                           ELSE ['all'] END) AS scope
        FROM (FROM predicted
              UNION ALL SELECT 'global_mean', user_id, item_id,
                               (SELECT coalesce(avg(rating), 3.5) FROM train) FROM support
              UNION ALL SELECT 'user_mean', user_id, item_id, coalesce(user_mean, 3.5) FROM support
              UNION ALL SELECT 'item_mean', user_id, item_id, coalesce(item_mean, 3.5) FROM support)
        JOIN support USING (user_id, item_id))""",
    """combinations AS (
        SELECT predictor, unnest(['all', 'warm']) AS scope
        FROM (SELECT unnest(['global_mean', 'user_mean', 'item_mean', 'user_based', 'item_based'])
                  AS predictor))""",
    f"""SELECT predictor, scope, count(rating) AS n_scored, {RMSE} AS rmse,
               avg(abs(prediction - rating)) AS mae
        FROM combinations LEFT JOIN errors USING (predictor, scope) GROUP BY ALL""",
)

SIMILARITY_SOURCE_COMPARISON = build_query(
    SPLIT,
    EXACT,
    hashed_pairs("hashed", 8, 4),
    overlaps("trained", "train"),
    POSITIVE_ITEM_CORRELATIONS,
    *(
        item_based(f"by_{source}", table)
        for source, table in _SIMILARITY_SOURCES.items()
    ),
    " UNION ALL ".join(
        f"""SELECT '{source}' AS source, count(*) AS n_scored,
                   count(*) FILTER (n_neighbors > 0) AS n_with_neighbors, {RMSE} AS rmse
            FROM by_{source} JOIN truth USING (user_id, item_id)"""
        for source in _SIMILARITY_SOURCES
    ),
)

SIMILARITY_THRESHOLD_SWEEP = build_query(
    SPLIT,
    *(
        overlaps(f"above_{tenths}", "train", at_least=tenths / 10)
        for tenths in _THRESHOLD_TENTHS
    ),
    *(item_based(f"by_{tenths}", f"above_{tenths}") for tenths in _THRESHOLD_TENTHS),
    " UNION ALL ".join(
        f"""SELECT {tenths} / 10 AS threshold, count(*) AS n_scored,
                   count(*) FILTER (n_neighbors > 0) AS n_with_neighbors, {RMSE} AS rmse
            FROM by_{tenths} JOIN truth USING (user_id, item_id)"""
        for tenths in _THRESHOLD_TENTHS
    ),
)

NEIGHBORHOOD_SIZE_SWEEP = build_query(
    SPLIT,
    USER_NEIGHBORS,
    """available AS (
        SELECT user_id, item_id, count(*) AS n FROM user_neighbors
        WHERE similarity > 0 GROUP BY ALL)""",
    *(user_based(f"best_{k}", k) for k in _SIZES),
    " UNION ALL ".join(
        f"""SELECT {k} AS k, count(*) AS n_scored, count(*) FILTER ({k} > 0 AND n > {k}) AS n_cut,
                   {RMSE} AS rmse
            FROM best_{k} JOIN truth USING (user_id, item_id)
            LEFT JOIN available USING (user_id, item_id)"""
        for k in _SIZES
    ),
)

ERROR_BY_SUPPORT = build_query(
    _BOTH_PREDICTORS,
    _BANDS,
    """banded AS (
        SELECT *, (SELECT max(low) FROM bands WHERE low <= user_count) AS user_band,
               (SELECT max(low) FROM bands WHERE low <= item_count) AS item_band
        FROM support WHERE rating IS NOT NULL)""",
    f"""SELECT predictor, user_band, item_band, count(*) AS n_scored, {RMSE} AS rmse
        FROM predicted JOIN banded USING (user_id, item_id) GROUP BY ALL""",
)

MONTHLY_BACKTEST = build_query(
    CURRENT,
    SIMILARITIES,
    f"""dated AS (
        SELECT user_id, item_id, rating, strftime({UTC_TIME}, '%Y-%m') AS month
        FROM current WHERE rated_at IS NOT NULL)""",
    f"""estimates AS (
        SELECT d.user_id, d.item_id, {WEIGHTED_RATING} AS estimate
        FROM (SELECT user_id, item_id, month FROM dated) d
        JOIN {both_ways("similarities", "item")} s ON s.item_id = d.item_id
        JOIN dated e ON e.user_id = d.user_id AND e.item_id = s.neighbor_id AND e.month < d.month
        GROUP BY ALL)""",
    """means AS (
        SELECT m.item_id, m.month, avg(rating) AS mean
        FROM (SELECT DISTINCT item_id, month FROM dated) m
        JOIN dated e ON e.item_id = m.item_id AND e.month < m.month GROUP BY ALL)""",
    f"""predicted AS (
        SELECT *, coalesce({clamp_rating("estimate")}, mean, 3.5) AS prediction FROM dated
        LEFT JOIN estimates USING (user_id, item_id) LEFT JOIN means USING (item_id, month))""",
    f"""SELECT month, count(*) AS n_scored, count(*) - count(estimate) AS n_fallback, {RMSE} AS rmse
        FROM predicted GROUP BY month""",
)

RANKING_QUALITY = build_query(
    SPLIT,
    SIMILARITIES,
    item_based_recommendations_cte("lists", "train"),
    """per_user AS (
        SELECT count(*) AS relevant, count(rank) AS hits,
               coalesce(sum(1 / log2(rank + 1)), 0) AS gain
        FROM truth LEFT JOIN lists USING (user_id, item_id)
        WHERE rating >= 3.5 GROUP BY user_id)""",
    """SELECT count(*) AS n_users, coalesce(sum(hits), 0)::BIGINT AS n_hits,
              avg(hits / 10) AS precision_at_10, avg(hits / relevant) AS recall_at_10,
              avg(gain / (SELECT sum(1 / log2(r + 1)) FROM generate_series(1, 10) ranks(r)
                          WHERE r <= relevant)) AS ndcg_at_10
       FROM per_user""",
)

RECOMMENDATION_COVERAGE = build_query(
    CURRENT,
    SIMILARITIES,
    item_based_recommendations_cte("lists", "current"),
    _BANDS,
    """items AS (
        SELECT (SELECT max(low) FROM bands WHERE low <= coalesce(n_ratings, 0)) AS item_band,
               n_lists
        FROM (SELECT item_id, count(*) AS n_ratings FROM current GROUP BY ALL)
        FULL JOIN (SELECT item_id, count(*) AS n_lists FROM lists GROUP BY ALL) USING (item_id))""",
    """SELECT item_band, count(*) AS n_items, count(n_lists) AS n_recommended,
              coalesce(sum(n_lists), 0)::BIGINT AS n_slots
       FROM items GROUP BY item_band""",
)
