"""DuckDB reference SQL for the results of ``streams`` after all input is processed."""

from corate.plans.dataset_sql import (
    CELLS_CTE,
    HAS_KEY,
    LISTED_PAIRS_CTE,
    MERGED_CTE,
    LATEST_CHANGES_CTE,
    clamp,
    build_file_cells_cte,
    weight,
)
from corate.plans.hashing_sql import MINHASH_SIGNATURES, SIMILAR_ITEMS_HASHED
from corate.plans.prediction_sql import item_scores

STREAM_RATING_FILES = (
    f"WITH {build_file_cells_cte('rating_lines', 'cells')} SELECT * FROM cells"
)

STREAM_RATING_UPSERTS = f"""WITH {LATEST_CHANGES_CTE}
SELECT user_id, item_id, CASE WHEN kind = 'put' THEN rating END AS rating,
       kind = 'delete' AS is_deleted, change_id, changed_at
FROM winners"""

STREAM_ITEM_MEANS = f"""WITH {MERGED_CTE}
SELECT item_id, count(*) AS n_raters, avg(rating) AS mean_rating FROM merged GROUP BY item_id"""

STREAM_DAILY_CHANGES = f"""WITH {LATEST_CHANGES_CTE}
SELECT item_id, make_timestamp(epoch_us(changed_at))::DATE AS day,
       count(*) FILTER (kind = 'put') AS n_puts, count(*) FILTER (kind = 'delete') AS n_deletes,
       avg(rating) FILTER (kind = 'put') AS mean_put
FROM valid WHERE epoch_us(received_at) - epoch_us(changed_at) <= 24 * 3600000000 GROUP BY ALL"""

STREAM_SIGNATURES = f"SELECT item_id, signature FROM ({MINHASH_SIGNATURES})"

STREAM_SIMILAR_ITEMS = SIMILAR_ITEMS_HASHED

STREAM_PAIR_WEIGHTS = f"""WITH {MERGED_CTE}, {LISTED_PAIRS_CTE},
corated AS (
    SELECT a.item_id AS item_a, b.item_id AS item_b, a.rating AS x, b.rating AS y
    FROM merged a JOIN merged b USING (user_id)
)
SELECT item_a, item_b, count(x) AS n_common, {weight("x", "y")} AS weight
FROM listed LEFT JOIN corated USING (item_a, item_b) WHERE item_a < item_b GROUP BY ALL"""

STREAM_SCORE_REQUESTS = f"""WITH {CELLS_CTE}, train AS (FROM cells),
asked AS (SELECT DISTINCT user_id, item_id FROM score_requests), {item_scores(gated=False)}
SELECT request_id,
       CASE WHEN item_mean IS NULL THEN 'none' WHEN NOT used_fallback THEN 'neighbors'
            ELSE 'item_mean' END AS basis,
       round({clamp("coalesce(raw_score, item_mean)")}, 9) AS prediction
FROM (SELECT DISTINCT * FROM score_requests)
LEFT JOIN items USING (item_id) LEFT JOIN item_scores USING (user_id, item_id)"""

STREAM_ONLINE_ACCURACY = f"""
SELECT scorer, make_timestamp(epoch_us(scored_at))::DATE AS day, count(*) AS n_matches,
       sqrt(avg(pow(rating - {clamp("score")}, 2))) AS rmse
FROM (SELECT DISTINCT * FROM logged_scores WHERE scorer IS NOT NULL AND isfinite(score))
JOIN (SELECT DISTINCT user_id, item_id, rating, rated_at FROM ratings
      WHERE {HAS_KEY} AND isfinite(rating)) USING (user_id, item_id)
WHERE epoch_us(rated_at) - epoch_us(scored_at) BETWEEN 0 AND 168 * 3600000000 GROUP BY ALL"""
