"""DuckDB reference SQL for the ``files`` queries."""

from corate.plans.dataset_sql import (
    HAS_KEY,
    SCORES_CTE,
    candidates,
    clamp,
    build_file_cells_cte,
    hashed_neighbors,
    minima,
    build_overlaps_cte,
    build_parsed_lines_cte,
)
from corate.plans.prediction_sql import RATERS_CTE, item_scores

_CANDIDATES_CTE = f"""{build_parsed_lines_cte("rating_lines")},
seen AS (
    SELECT DISTINCT user_id, item_id FROM rating_lines_parsed WHERE NOT is_header AND {HAS_KEY}
), {minima("seen")}, {candidates()}"""

FILE_SPLIT_CTE = f"""{build_file_cells_cte("rating_lines", "cells")}, {build_file_cells_cte("test_lines", "held")},
asked AS (SELECT user_id, item_id FROM held),
train AS (SELECT user_id, item_id, rating FROM cells ANTI JOIN asked USING (user_id, item_id))"""

SIMILAR_ITEMS_JOB = f"""WITH {_CANDIDATES_CTE}, {build_overlaps_cte("seen")}
SELECT item_a, item_b, jaccard FROM candidates JOIN shared USING (item_a, item_b)
WHERE item_a < item_b AND jaccard >= 0.5"""

INGEST_PAIR_FILES = f"""WITH {build_parsed_lines_cte("pair_lines")}
SELECT least(user_id, item_id) AS item_a, greatest(user_id, item_id) AS item_b, count(*) AS n_lines
FROM pair_lines_parsed WHERE {HAS_KEY} GROUP BY ALL"""

CANDIDATE_QUALITY_JOB = f"""WITH {_CANDIDATES_CTE}
SELECT count(n_bands + n_lines) AS tp, count(n_bands) - tp AS fp, count(n_lines) - tp AS fn,
       tp / nullif(tp + fp, 0) AS precision, tp / nullif(tp + fn, 0) AS recall
FROM (FROM candidates WHERE item_a < item_b) FULL JOIN ({INGEST_PAIR_FILES}) USING (item_a, item_b)
"""

USER_BASED_CF_JOB = f"""WITH {FILE_SPLIT_CTE}, {RATERS_CTE},
offsets AS (
    SELECT user_id, item_id, sum(w * deviation) / sum(abs(w)) AS shift FROM raters GROUP BY ALL
)
SELECT user_id, item_id,
       round(coalesce((user_mean + shift) * ln(3374 / n_raters), user_mean), 9) AS raw_score,
       {clamp("raw_score")} AS prediction, shift IS NULL AS used_fallback
FROM scorable LEFT JOIN offsets USING (user_id, item_id)"""

ITEM_BASED_CF_JOB = f"""WITH {FILE_SPLIT_CTE}, {hashed_neighbors("cells")}, {item_scores(gated=True)},
lists AS (SELECT item_id, list(neighbor_id ORDER BY position) AS ids FROM nearest GROUP BY ALL)
SELECT user_id, item_id, {clamp("raw_score")} AS prediction, coalesce(ids, []) AS neighbors
FROM item_scores LEFT JOIN lists USING (item_id)"""

INGEST_RATING_FILES = f"""WITH {build_parsed_lines_cte("rating_lines")}
SELECT file_id, line_no, user_id, item_id, rating FROM rating_lines_parsed
WHERE NOT is_header AND {HAS_KEY} AND rating IS NOT NULL"""

AUDIT_RATING_FILES = f"""WITH {build_parsed_lines_cte("rating_lines")}, {build_parsed_lines_cte("test_lines")},
classed AS (
    SELECT *, CASE WHEN is_header THEN 'header' WHEN n_fields < 3 THEN 'short'
                   WHEN NOT ({HAS_KEY}) THEN 'id' WHEN rating IS NULL THEN 'rating' END AS fault
    FROM (SELECT 'rating_lines' AS source, * FROM rating_lines_parsed
          UNION ALL SELECT 'test_lines', * FROM test_lines_parsed)
)
SELECT source, file_id, count(*) AS n_lines, count(*) FILTER (is_header) AS n_header,
       count(*) FILTER (fault = 'short') AS n_short, count(*) FILTER (fault = 'id') AS n_bad_id,
       count(*) FILTER (fault = 'rating') AS n_bad_rating, count(*) - count(fault) AS n_good,
       bool_or(is_header AND {HAS_KEY} AND rating IS NOT NULL) AS header_lost
FROM classed GROUP BY ALL"""

EXPORT_PREDICTION_FILES = f"""WITH {SCORES_CTE}
SELECT scorer, user_id, item_id, prediction,
       row_number() OVER (PARTITION BY scorer ORDER BY user_id, item_id) AS line_no
FROM scores"""
