"""DuckDB SQL equivalents of the plans in `tastemesh.plans.inputs`."""

from tastemesh.plans.common_sql import parsed_lines, build_query

FILE_VALIDATION = build_query(
    parsed_lines("r", "rating_lines"),
    parsed_lines("p", "pair_lines", has_number=False),
    parsed_lines("s", "similarity_lines", has_header=False),
    """SELECT source, file_name, count(*) AS n_lines,
              count(*) FILTER (is_header) AS n_headers,
              count(*) FILTER (NOT is_header AND problem IS NULL) AS n_accepted,
              count(problem) AS n_damaged,
              min(line_no) FILTER (problem IS NOT NULL) AS first_damaged
       FROM (SELECT 'rating_lines' AS source, * FROM r
             UNION ALL SELECT 'pair_lines', * FROM p
             UNION ALL SELECT 'similarity_lines', * FROM s)
       GROUP BY ALL""",
)

QUALITY_PROFILE = build_query(
    """flagged AS (
        SELECT *, user_id IS NOT NULL AND item_id IS NOT NULL AS has_ids,
               has_ids AND coalesce(isfinite(rating), false) AS usable,
               max(rated_at) OVER (ORDER BY seq_no ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
                   AS newest_before
        FROM ratings)""",
    """conflicting AS (
        SELECT user_id FROM flagged WHERE usable
        GROUP BY user_id, item_id HAVING count(DISTINCT rating) > 1)""",
    """SELECT count(*) AS n_rows,
              count(*) FILTER (NOT has_ids) AS n_missing_id,
              count(*) FILTER (has_ids AND NOT usable) AS n_bad_rating,
              count(DISTINCT (user_id, item_id)) FILTER (usable) AS n_pairs,
              count(*) FILTER (usable) - n_pairs AS n_superseded,
              (SELECT count(*) FROM conflicting) AS n_conflicting,
              count(*) FILTER (usable AND rating NOT BETWEEN 0 AND 5) AS n_off_scale,
              count(*) FILTER (epoch_us(newest_before) - epoch_us(rated_at) > 86400e6) AS n_late
       FROM flagged""",
)

PUBLISHED_SIMILARITIES = """
    SELECT least(s.item_a, s.item_b) AS item_a, greatest(s.item_a, s.item_b) AS item_b,
           arg_max(s.similarity, seq_no) AS similarity
    FROM stored_similarities s WHERE s.item_a != s.item_b AND isfinite(s.similarity)
    GROUP BY 1, 2 HAVING arg_max(s.similarity, seq_no) >= 0.5"""
