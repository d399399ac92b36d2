"""Shared CTEs and expressions for the plans' DuckDB SQL queries."""

from __future__ import annotations


def build_query(*parts: str) -> str:
    """Build a query from CTEs followed by a final SELECT."""
    *ctes, final_select = parts
    return "WITH RECURSIVE " + ",\n".join(ctes) + "\n" + final_select


def latest_ratings(name: str, source: str, order_by: str = "seq_no DESC") -> str:
    """Build a CTE that deduplicates `source` to the latest valid rating per user-item pair."""
    return f"""{name} AS (
        SELECT user_id, item_id, rating, rated_at FROM {source}
        WHERE user_id IS NOT NULL AND item_id IS NOT NULL AND isfinite(rating)
        QUALIFY row_number() OVER (PARTITION BY user_id, item_id ORDER BY {order_by}) = 1)"""


def user_item_pairs(name: str, source: str) -> str:
    """Build a CTE of the distinct user-item pairs in `source` where both IDs are non-null."""
    return f"""{name} AS (
        SELECT DISTINCT user_id, item_id FROM {source}
        WHERE user_id IS NOT NULL AND item_id IS NOT NULL)"""


def overlaps(name: str, source: str, kind: str = "item", at_least: float = 0.5) -> str:
    """Build CTEs for co-occurring item or user pairs with Jaccard similarity >= `at_least`."""
    id_col = f"{kind}_id"
    join_key = "user_id" if kind == "item" else "item_id"
    return f"""{name}_sized AS (SELECT *, count(*) OVER (PARTITION BY {id_col}) AS size FROM {source}),
    {name} AS (
        SELECT a.{id_col} AS {kind}_a, b.{id_col} AS {kind}_b, count(*) AS n_common,
               count(*) / (a.size + b.size - count(*)) AS similarity
        FROM {name}_sized a JOIN {name}_sized b ON a.{join_key} = b.{join_key} AND a.{id_col} < b.{id_col}
        GROUP BY a.{id_col}, b.{id_col}, a.size, b.size
        HAVING similarity >= {at_least})"""


def positional_hashes(name: str, n_hashes: int) -> str:
    """Build a CTE of each item's MinHash values over `rated`, using the positional hash family."""
    return f"""{name} AS (
        SELECT item_id, k, min((7 * x + 3 * k) % 671) AS hash
        FROM (SELECT item_id, dense_rank() OVER (ORDER BY user_id) - 1 AS x,
                     unnest(generate_series(1, {n_hashes})) AS k FROM rated)
        GROUP BY item_id, k)"""


def positional_buckets(name: str, n_hashes: int, n_bands: int) -> str:
    """Build CTEs that assign each item to one LSH bucket per band."""
    return f"""{positional_hashes(f"{name}_hashes", n_hashes)},
    {name} AS (
        SELECT item_id, (k % {n_bands})::INTEGER AS band, list(hash ORDER BY k) AS bucket
        FROM {name}_hashes GROUP BY ALL)"""


def hashed_pairs(name: str, n_hashes: int, n_bands: int) -> str:
    """Build CTEs that filter the `exact` pairs to those sharing an LSH bucket."""
    return f"""{positional_buckets(f"{name}_buckets", n_hashes, n_bands)},
    {name} AS (
        SELECT DISTINCT item_a, item_b, similarity FROM exact
        JOIN {name}_buckets a ON a.item_id = item_a
        JOIN {name}_buckets b ON b.item_id = item_b AND a.band = b.band AND a.bucket = b.bucket)"""


def pearson(x: str, y: str) -> str:
    """Build an aggregate for the rounded Pearson correlation, or 0 if either input is constant."""
    return f"""CASE WHEN min({x}) < max({x}) AND min({y}) < max({y})
                    THEN round(corr({x}, {y}), 9) ELSE 0 END"""


def correlations(name: str, source: str, kind: str) -> str:
    """Build a CTE of Pearson correlations for user or item pairs with at least two co-ratings."""
    id_col = f"{kind}_id"
    join_key = "user_id" if kind == "item" else "item_id"
    return f"""{name} AS (
        SELECT a.{id_col} AS {kind}_a, b.{id_col} AS {kind}_b, count(*) AS n_common,
               {pearson("a.rating", "b.rating")} AS similarity
        FROM {source} a JOIN {source} b ON a.{join_key} = b.{join_key} AND a.{id_col} < b.{id_col}
        GROUP BY a.{id_col}, b.{id_col} HAVING count(*) >= 2)"""


def both_ways(pairs: str, kind: str) -> str:
    """Build a subquery that emits each scored pair in both directions."""
    return f"""(SELECT {kind}_a AS {kind}_id, {kind}_b AS neighbor_id, similarity FROM {pairs}
                UNION ALL SELECT {kind}_b, {kind}_a, similarity FROM {pairs})"""


def clamp_rating(expr: str) -> str:
    """Build an expression that clamps `expr` to [0, 5], preserving nulls."""
    return f"CASE WHEN {expr} < 0 THEN 0 WHEN {expr} > 5 THEN 5 ELSE {expr} END"


def item_based(
    name: str,
    similarities: str = "similarities",
    train: str = "train",
    pairs: str = "pairs",
    k: int | None = None,
) -> str:
    """Build CTEs for item-based predictions (`name`) and their neighbors (`<name>_neighbors`)."""
    return f"""{name}_neighbors AS (
        SELECT p.user_id, p.item_id, s.neighbor_id, t.rating, s.similarity,
               row_number() OVER (PARTITION BY p.user_id, p.item_id
                                  ORDER BY s.similarity DESC, s.neighbor_id DESC) AS rank
        FROM {pairs} p
        JOIN {both_ways(similarities, "item")} s ON s.item_id = p.item_id
        JOIN {train} t ON t.user_id = p.user_id AND t.item_id = s.neighbor_id),
    {name} AS (
        SELECT user_id, item_id, coalesce({clamp_rating("estimate")}, mean, 3.5) AS prediction,
               coalesce(n, 0) AS n_neighbors
        FROM {pairs}
        LEFT JOIN (SELECT user_id, item_id, count(*) AS n, {WEIGHTED_RATING} AS estimate
                   FROM {name}_neighbors WHERE {f"rank <= {k}" if k else "true"} GROUP BY ALL)
             USING (user_id, item_id)
        LEFT JOIN (SELECT item_id, avg(rating) AS mean FROM {train} GROUP BY ALL)
             USING (item_id))"""


def user_based(name: str, k: int | None = 10, signed: bool = False) -> str:
    """Build a CTE of user-based predictions from `USER_NEIGHBORS`."""
    offset_expr = "coalesce(shift, 0)" if signed else "greatest(coalesce(shift, 0), 0)"
    return f"""{name} AS (
        SELECT user_id, item_id,
               CASE WHEN mean IS NULL THEN 3.5
                    WHEN item_id NOT IN (SELECT item_id FROM train) THEN mean
                    ELSE {clamp_rating(f"mean + {offset_expr}")} END AS prediction
        FROM pairs
        LEFT JOIN (SELECT user_id, item_id, sum(similarity * deviation) / sum(similarity) AS shift
                   FROM user_neighbors
                   WHERE similarity > 0 AND {f"rank <= {k}" if k else "true"} GROUP BY ALL)
             USING (user_id, item_id)
        LEFT JOIN (SELECT user_id, avg(rating) AS mean FROM train GROUP BY ALL) USING (user_id))"""


def deviations(name: str, source: str) -> str:
    """Build a CTE of ratings with their deviation from the user's leave-one-out mean."""
    return f"""{name} AS (
        SELECT user_id, item_id, rating,
               rating - (sum(rating) OVER own - rating) / nullif(count(*) OVER own - 1, 0)
                   AS deviation
        FROM {source} WINDOW own AS (PARTITION BY user_id))"""


def top_ten_unrated(name: str, scores: str, ratings: str) -> str:
    """Build a CTE of each user's top 10 items in `scores`, excluding pairs already in `ratings`."""
    return f"""{name} AS (
        SELECT user_id,
               (row_number() OVER (PARTITION BY user_id ORDER BY score DESC, item_id DESC))::INTEGER
                   AS rank,
               item_id, score
        FROM {scores} ANTI JOIN {ratings} USING (user_id, item_id) QUALIFY rank <= 10)"""


def item_based_recommendations_cte(name: str, ratings: str) -> str:
    """Build CTEs for each user's top 10 unrated items, ranked by item-based prediction."""
    return f"""{name}_scored AS (
        SELECT user_id, neighbor_id AS item_id, round({clamp_rating(WEIGHTED_RATING)}, 9) AS score
        FROM {ratings} JOIN {both_ways("similarities", "item")} USING (item_id)
        WHERE similarity != 0 GROUP BY user_id, neighbor_id),
    {top_ten_unrated(name, f"{name}_scored", ratings)}"""


def parsed_lines(
    name: str, table: str, has_number: bool = True, has_header: bool = True
) -> str:
    """Build a CTE that parses raw lines into `id_1`, `id_2`, `number`, `is_header` and `problem`."""

    def parse_field(index: int, pattern: str, sql_type: str) -> str:
        trimmed_expr = f"trim(fields[{index}], ' ' || chr(9))"
        return f"""CASE WHEN regexp_full_match({trimmed_expr}, '{pattern}')
                        THEN try_cast({trimmed_expr} AS {sql_type}) END"""

    integer_pattern = "[+-]?[0-9]+"
    decimal_pattern = r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?"
    return f"""{name} AS (
        SELECT line_no, file_name, is_header,
               {parse_field(1, integer_pattern, "BIGINT")} AS id_1,
               {parse_field(2, integer_pattern, "BIGINT")} AS id_2,
               {parse_field(3, decimal_pattern, "DOUBLE")} AS number,
               CASE WHEN is_header THEN NULL
                    WHEN len(fields) < {3 if has_number else 2} THEN 'too_few_fields'
                    WHEN id_1 IS NULL OR id_2 IS NULL THEN 'bad_id'
                    WHEN {has_number} AND NOT coalesce(isfinite(number), false) THEN 'bad_number'
               END AS problem
        FROM (SELECT *, string_split(line_text, ',') AS fields,
                     {has_header} AND line_text = arg_min(line_text, line_no) OVER () AS is_header
              FROM {table}))"""


WEIGHTED_RATING = "sum(similarity * rating) / nullif(sum(abs(similarity)), 0)"
RMSE = "sqrt(avg(pow(prediction - rating, 2)))"
UTC_TIME = "make_timestamp(epoch_us(rated_at))"

RATED = user_item_pairs("rated", "ratings")
CURRENT = latest_ratings("current", "ratings")
PAIRS = user_item_pairs("pairs", "test_pairs")

SPLIT = f"""{CURRENT}, {PAIRS},
    train AS (
        SELECT * EXCLUDE (rated_at) FROM current ANTI JOIN pairs USING (user_id, item_id)),
    truth AS (
        SELECT * EXCLUDE (rated_at) FROM current JOIN pairs USING (user_id, item_id))"""

COMBINED_LOGS = """both_logs AS (
    SELECT 0 AS log_no, seq_no, user_id, item_id, rating, rated_at FROM ratings
    UNION ALL SELECT 1, seq_no, user_id, item_id, rating, rated_at FROM new_ratings)"""

MERGED = f"""{COMBINED_LOGS}, {latest_ratings("merged", "both_logs", "log_no DESC, seq_no DESC")}"""

SIMILARITIES = """similarities AS (
    SELECT item_a, item_b, arg_max(similarity, seq_no) AS similarity FROM stored_similarities
    WHERE item_a < item_b AND isfinite(similarity) GROUP BY ALL)"""

EXACT = f"""{RATED}, {overlaps("exact", "rated")}"""

POSITIVE_ITEM_CORRELATIONS = f"""{correlations("item_correlations", "train", "item")},
    correlated AS (SELECT * FROM item_correlations WHERE similarity > 0)"""

USER_NEIGHBORS = f"""{correlations("weights", "train", "user")}, {deviations("raters", "train")},
    user_neighbors AS (
        SELECT p.user_id, p.item_id, w.neighbor_id, w.similarity, r.rating, r.deviation,
               row_number() OVER (PARTITION BY p.user_id, p.item_id
                                  ORDER BY w.similarity DESC, w.neighbor_id DESC) AS rank
        FROM pairs p
        JOIN {both_ways("weights", "user")} w ON w.user_id = p.user_id
        JOIN raters r ON r.user_id = w.neighbor_id AND r.item_id = p.item_id)"""
