"""DuckDB SQL equivalents of the plans in `tastemesh.plans.matrix`."""

from tastemesh.plans.common_sql import CURRENT, RATED, SPLIT, build_query

INTERACTION_COUNTS = """
    SELECT user_id, item_id, count(*) AS n_rows FROM ratings
    WHERE user_id IS NOT NULL AND item_id IS NOT NULL GROUP BY ALL"""

DENSE_IDS = build_query(
    RATED,
    """SELECT kind, id, row_number() OVER (PARTITION BY kind ORDER BY id) - 1 AS idx
       FROM (SELECT 'user' AS kind, user_id AS id FROM rated
             UNION SELECT 'item', item_id FROM rated)""",
)

MATRIX_SHAPE = build_query(
    RATED,
    """SELECT count(DISTINCT user_id) AS n_users, count(DISTINCT item_id) AS n_items,
              count(*) AS n_pairs, n_pairs / nullif(n_users * n_items, 0) AS density,
              coalesce(max(by_user), 0) AS max_user_items,
              coalesce(max(by_item), 0) AS max_item_users
       FROM (SELECT *, count(*) OVER (PARTITION BY user_id) AS by_user,
                    count(*) OVER (PARTITION BY item_id) AS by_item FROM rated)""",
)

HOLDOUT_SPLIT = build_query(
    SPLIT, "SELECT *, 'train' AS split FROM train UNION ALL SELECT *, 'test' FROM truth"
)

LATEST_RATINGS_HELD_OUT = """
    WITH winners AS (
        SELECT * FROM ratings WHERE user_id IS NOT NULL AND item_id IS NOT NULL AND isfinite(rating)
        QUALIFY row_number() OVER (PARTITION BY user_id, item_id ORDER BY seq_no DESC) = 1),
    marked AS (
        SELECT *, count(*) OVER (PARTITION BY user_id) // 5 >= row_number() OVER (
            PARTITION BY user_id ORDER BY rated_at DESC NULLS LAST, seq_no DESC) AS is_late
        FROM winners)
    SELECT user_id, item_id, rating,
           item_id IN (SELECT item_id FROM marked WHERE NOT is_late) AS item_known
    FROM marked WHERE is_late"""

USER_ITEM_SETS = build_query(
    SPLIT,
    """SELECT user_id, count(*) AS n_items, list(item_id ORDER BY item_id) AS item_ids
       FROM train GROUP BY user_id""",
)

ITEM_RATER_BLOCKS = build_query(
    SPLIT,
    """SELECT item_id, block_no, n_raters, list(user_id ORDER BY user_id) AS user_ids
       FROM (SELECT *, count(*) OVER (PARTITION BY item_id) AS n_raters,
                    (row_number() OVER (PARTITION BY item_id ORDER BY user_id) - 1) // 1000
                        AS block_no
             FROM train)
       GROUP BY ALL""",
)

CHARACTERISTIC_MATRIX = build_query(
    RATED,
    """SELECT user_id, (SELECT count(DISTINCT item_id) FROM rated) AS size,
              list(idx ORDER BY idx) AS indices
       FROM (SELECT user_id, dense_rank() OVER (ORDER BY item_id) - 1 AS idx FROM rated)
       GROUP BY user_id""",
)

RATING_VECTORS = build_query(
    CURRENT,
    """SELECT user_id, list(item_id ORDER BY item_id) AS item_ids,
              list(rating ORDER BY item_id) AS rating_values
       FROM current GROUP BY user_id""",
)

USER_MEANS = build_query(
    SPLIT,
    "SELECT user_id, count(*) AS n, avg(rating) AS mean_rating FROM train GROUP BY ALL",
)

ITEM_MEANS = build_query(
    SPLIT,
    "SELECT item_id, count(*) AS n, avg(rating) AS mean_rating FROM train GROUP BY ALL",
)

LEAVE_ONE_OUT_MEANS = build_query(
    SPLIT,
    """SELECT t.user_id, t.item_id, count(o.rating) AS n_others, avg(o.rating) AS loo_mean
       FROM train t LEFT JOIN train o ON o.user_id = t.user_id AND o.item_id != t.item_id
       GROUP BY ALL""",
)
