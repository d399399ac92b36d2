"""DuckDB reference queries for `tastemesh.plans.neighborhood`."""

from tastemesh.plans.common_sql import (
    CURRENT,
    EXACT,
    POSITIVE_ITEM_CORRELATIONS,
    SIMILARITIES,
    SPLIT,
    USER_NEIGHBORS,
    both_ways,
    clamp_rating,
    correlations,
    deviations,
    item_based,
    item_based_recommendations_cte,
    pearson,
    build_query,
    top_ten_unrated,
    user_based,
)


def _bias_iteration_ctes(sweep: int) -> str:
    return f"""item_bias_{sweep} AS MATERIALIZED (
        SELECT item_id, avg(residual - bias) / 1.1 AS bias
        FROM residuals JOIN user_bias_{sweep - 1} USING (user_id) GROUP BY item_id),
    user_bias_{sweep} AS MATERIALIZED (
        SELECT user_id, avg(residual - bias) / 1.1 AS bias
        FROM residuals JOIN item_bias_{sweep} USING (item_id) GROUP BY user_id)"""


_CO_RATINGS_CTES = """listed AS (
        SELECT DISTINCT least(p.user_a, p.user_b) AS user_a, greatest(p.user_a, p.user_b) AS user_b
        FROM user_pairs p WHERE p.user_a != p.user_b),
    lined_up AS (
        SELECT user_a, user_b, a.item_id, a.rating AS rating_a, b.rating AS rating_b
        FROM listed JOIN train a ON a.user_id = user_a
        JOIN train b ON b.user_id = user_b AND b.item_id = a.item_id)"""

CO_RATINGS = build_query(SPLIT, _CO_RATINGS_CTES, "SELECT * FROM lined_up")

LISTED_USER_CORRELATIONS = build_query(
    SPLIT,
    _CO_RATINGS_CTES,
    f"""SELECT user_a, user_b, count(item_id) AS n_common,
               {pearson("rating_a", "rating_b")} AS similarity
        FROM listed LEFT JOIN lined_up USING (user_a, user_b) GROUP BY user_a, user_b""",
)

USER_CORRELATIONS = build_query(
    SPLIT, correlations("c", "train", "user"), "SELECT * FROM c"
)

ITEM_CORRELATIONS = build_query(
    SPLIT, correlations("c", "train", "item"), "SELECT * FROM c"
)

RATER_POOL = build_query(
    SPLIT,
    USER_NEIGHBORS,
    """SELECT p.user_id, p.item_id,
              (SELECT count(*) FROM train t WHERE t.item_id = p.item_id) AS n_raters,
              count(similarity) AS n_comparable,
              count(*) FILTER (similarity > 0) AS n_positive,
              count(*) FILTER (similarity < 0) AS n_negative
       FROM pairs p LEFT JOIN user_neighbors USING (user_id, item_id)
       GROUP BY p.user_id, p.item_id""",
)

TOP_USER_NEIGHBORS = build_query(
    SPLIT,
    USER_NEIGHBORS,
    """SELECT user_id, item_id, rank::INTEGER AS rank, neighbor_id, similarity, rating
       FROM user_neighbors WHERE similarity > 0 AND rank <= 10""",
)

SIGNED_USER_BASED_PREDICTIONS = build_query(
    SPLIT,
    USER_NEIGHBORS,
    user_based("predicted", signed=True),
    "SELECT * FROM predicted",
)

ITEM_NEIGHBORS = build_query(
    SPLIT,
    SIMILARITIES,
    item_based("predicted"),
    "SELECT * EXCLUDE (rank) FROM predicted_neighbors",
)

TOP_NEIGHBOR_ITEM_BASED_PREDICTIONS = build_query(
    SPLIT, SIMILARITIES, item_based("predicted", k=10), "SELECT * FROM predicted"
)

EXACT_ITEM_BASED_PREDICTIONS = build_query(
    SPLIT, EXACT, item_based("predicted", "exact"), "SELECT * FROM predicted"
)

PEARSON_ITEM_BASED_PREDICTIONS = build_query(
    SPLIT,
    POSITIVE_ITEM_CORRELATIONS,
    item_based("predicted", "correlated"),
    "SELECT * FROM predicted",
)

BIAS_PREDICTIONS = build_query(
    SPLIT,
    "overall AS (SELECT coalesce(avg(rating), 3.5) AS mean FROM train)",
    "residuals AS MATERIALIZED (SELECT *, rating - (FROM overall) AS residual FROM train)",
    "user_bias_0 AS (SELECT DISTINCT user_id, 0 AS bias FROM train)",
    *map(_bias_iteration_ctes, range(1, 13)),
    f"""SELECT user_id, item_id,
               {clamp_rating("(FROM overall) + coalesce(u.bias, 0) + coalesce(i.bias, 0)")} AS prediction
        FROM pairs LEFT JOIN user_bias_12 u USING (user_id)
        LEFT JOIN item_bias_12 i USING (item_id)""",
)

BLENDED_PREDICTIONS = build_query(
    SPLIT,
    SIMILARITIES,
    USER_NEIGHBORS,
    user_based("by_users"),
    item_based("by_items"),
    """predicted AS (
        SELECT user_id, item_id, by_users.prediction AS u, by_items.prediction AS i
        FROM by_users JOIN by_items USING (user_id, item_id))""",
    """moments AS (
        SELECT avg(u) AS mean_u, avg(i) AS mean_i, avg(rating) AS mean_r, var_pop(u) AS uu,
               var_pop(i) AS ii, covar_pop(u, i) AS ui, covar_pop(u, rating) AS ur,
               covar_pop(i, rating) AS ir,
               CASE WHEN ui * ui < (1 - 1e-12) * uu * ii THEN uu * ii - ui * ui END AS determinant
        FROM predicted JOIN truth USING (user_id, item_id))""",
    """blend AS (
        SELECT (ur * ii - ir * ui) / determinant AS b, (ir * uu - ur * ui) / determinant AS c,
               mean_r - b * mean_u - c * mean_i AS a
        FROM moments)""",
    f"""SELECT user_id, item_id, u AS user_based, i AS item_based,
               (SELECT {clamp_rating("coalesce(a + b * u + c * i, (u + i) / 2)")} FROM blend)
                   AS prediction
        FROM predicted""",
)

ITEM_BASED_RECOMMENDATIONS = build_query(
    CURRENT,
    SIMILARITIES,
    item_based_recommendations_cte("lists", "current"),
    "SELECT * FROM lists",
)

USER_BASED_RECOMMENDATIONS = build_query(
    CURRENT,
    correlations("weights", "current", "user"),
    deviations("raters", "current"),
    f"""peers AS (
        SELECT * FROM {both_ways("weights", "user")} WHERE similarity > 0
        QUALIFY row_number() OVER (PARTITION BY user_id
                                   ORDER BY similarity DESC, neighbor_id DESC) <= 10)""",
    """shifts AS (
        SELECT p.user_id, item_id, sum(similarity * deviation) / sum(similarity) AS shift
        FROM peers p JOIN raters r ON r.user_id = p.neighbor_id GROUP BY ALL)""",
    f"""scored AS (
        SELECT user_id, item_id, round({clamp_rating("mean + greatest(shift, 0)")}, 9) AS score
        FROM shifts
        JOIN (SELECT user_id, avg(rating) AS mean FROM current GROUP BY ALL) USING (user_id))""",
    top_ten_unrated("lists", "scored", "current"),
    "SELECT * FROM lists",
)
