"""DuckDB reference SQL for the queries in ``ratings``."""

from corate.plans.dataset_sql import (
    CELLS_CTE,
    HAS_KEY,
    MERGED_CTE,
    INTERACTIONS_CTE,
    TRAIN_CTE,
    TRUTH_CTE,
)

CANONICAL_RATINGS = f"""
SELECT user_id, item_id, avg(rating) AS rating, count(*) AS n_rows,
       count(DISTINCT rating) AS n_values, max(rated_at) AS last_rated_at
FROM ratings WHERE {HAS_KEY} AND isfinite(rating) GROUP BY ALL"""

MERGE_RATING_CHANGES = f"WITH {MERGED_CTE} SELECT * FROM merged"


def _build_quality_report_sql(source: str) -> str:
    return f"""
SELECT '{source}' AS source, * FROM (
    SELECT count(*) AS n_rows, count(*) FILTER (NOT ({HAS_KEY})) AS n_null_id,
           count(*) FILTER (rating IS NULL OR NOT isfinite(rating)) AS n_no_rating,
           count(*) FILTER (isfinite(rating) AND rating NOT BETWEEN 0 AND 5) AS n_off_scale
    FROM {source}
), (
    SELECT count(*) AS n_keys, count(*) FILTER (n > 1) AS n_repeated_keys,
           count(*) FILTER (n_values > 1) AS n_conflicting_keys
    FROM (SELECT count(*) AS n, count(DISTINCT rating) FILTER (isfinite(rating)) AS n_values
          FROM {source} WHERE {HAS_KEY} GROUP BY user_id, item_id)
)"""


RATINGS_QUALITY_REPORT = f"{_build_quality_report_sql('ratings')} UNION ALL {_build_quality_report_sql('test_ratings')}"

RENUMBER_IDS = f"""WITH {CELLS_CTE}
SELECT user_id, item_id, dense_rank() OVER (ORDER BY user_id) - 1 AS user_index,
       dense_rank() OVER (ORDER BY item_id) - 1 AS item_index, rating
FROM cells"""

HOLDOUT_SPLIT = f"WITH {TRAIN_CTE} SELECT * FROM train"

HELD_OUT_KEYS = f"""
SELECT user_id, item_id FROM ratings WHERE {HAS_KEY}
INTERSECT SELECT user_id, item_id FROM test_ratings"""

HOLDOUT_AUDIT = f"""WITH {TRAIN_CTE}, {TRUTH_CTE}, {INTERACTIONS_CTE},
tested AS (
    SELECT user_id, item_id, count(*) AS n_test_rows FROM test_ratings WHERE {HAS_KEY} GROUP BY ALL
)
SELECT t.*, seen.user_id IS NOT NULL AS in_ratings, abs(rating - truth) <= 1e-9 AS same_rating,
       t.user_id IN (SELECT user_id FROM train) AS user_in_train,
       t.item_id IN (SELECT item_id FROM train) AS item_in_train
FROM tested t LEFT JOIN seen USING (user_id, item_id) LEFT JOIN cells USING (user_id, item_id)
LEFT JOIN truths USING (user_id, item_id)"""

LATEST_RATING_HOLDOUT = f"""
SELECT user_id, item_id, rating, last_rated_at AS rated_at,
       count(*) OVER (PARTITION BY user_id) - 1 AS n_remaining
FROM ({CANONICAL_RATINGS})
QUALIFY n_remaining > 0 AND row_number() OVER (
    PARTITION BY user_id ORDER BY last_rated_at DESC NULLS LAST, item_id DESC) = 1"""

FIRST_RATING_PER_USER = f"""
SELECT user_id, item_id, rating, rated_at FROM ratings WHERE {HAS_KEY} AND isfinite(rating)
QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY rated_at NULLS LAST, item_id, rating) = 1
"""

RATING_MATRIX_PROFILE = f"""WITH {INTERACTIONS_CTE}
SELECT n_users, n_items, n_pairs, n_pairs / nullif(n_users * n_items, 0) AS density,
       max_user_degree, max_item_degree, item_coratings, user_coratings
FROM (SELECT count(*) AS n_pairs FROM seen), (
    SELECT count(*) AS n_users, coalesce(max(d), 0) AS max_user_degree,
           coalesce(sum(d * (d - 1) // 2), 0)::BIGINT AS item_coratings
    FROM (SELECT count(*) AS d FROM seen GROUP BY user_id)
), (
    SELECT count(*) AS n_items, coalesce(max(d), 0) AS max_item_degree,
           coalesce(sum(d * (d - 1) // 2), 0)::BIGINT AS user_coratings
    FROM (SELECT count(*) AS d FROM seen GROUP BY item_id)
)"""

APPROX_HEAVY_KEYS = f"""WITH keys AS (SELECT * FROM ratings WHERE {HAS_KEY})
SELECT side, id, count(*) AS approx_rows
FROM (SELECT 'user' AS side, user_id AS id FROM keys UNION ALL SELECT 'item', item_id FROM keys)
GROUP BY ALL HAVING 1000 * count(*) >= (SELECT count(*) FROM keys)"""

USER_PROFILES = f"""WITH {CELLS_CTE}
SELECT user_id, count(*) AS n_items, avg(rating) AS mean_rating,
       list(item_id ORDER BY item_id) AS item_ids, list(rating ORDER BY item_id) AS item_ratings
FROM cells GROUP BY user_id"""


def _build_profile_pages_sql(side: str, other_side: str, count_col: str) -> str:
    return f"""WITH {CELLS_CTE}
SELECT {side}_id, page, {count_col}, list({other_side}_id ORDER BY {other_side}_id) AS {other_side}_ids,
       list(rating ORDER BY {other_side}_id) AS {other_side}_ratings
FROM (SELECT *, count(*) OVER (PARTITION BY {side}_id) AS {count_col},
             ((row_number() OVER (PARTITION BY {side}_id ORDER BY {other_side}_id) - 1) // 1000)::INT
                 AS page
      FROM cells)
GROUP BY ALL"""


USER_PROFILE_PAGES = _build_profile_pages_sql("user", "item", "n_items")

ITEM_PROFILES = _build_profile_pages_sql("item", "user", "n_raters")

ITEM_RATING_STATS = f"""WITH {CELLS_CTE}
SELECT item_id, count(*) AS n_raters, avg(rating) AS mean_rating, ln(3374 / count(*)) AS iuf,
       ln((SELECT count(DISTINCT user_id) FROM cells) / count(*)) AS iuf_actual
FROM cells GROUP BY item_id"""

LEAVE_ONE_OUT_MEANS = f"""WITH {CELLS_CTE}
SELECT user_id, item_id, rating, round(avg(rating) OVER rest, 9) AS loo_mean,
       round(rating - avg(rating) OVER rest, 9) AS deviation
FROM cells
WINDOW rest AS (PARTITION BY user_id ORDER BY item_id
                ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING EXCLUDE CURRENT ROW)"""

POINT_IN_TIME_MEANS = f"""
SELECT *, count(*) OVER of_user AS user_prior_n, avg(rating) OVER of_user AS user_prior_mean,
       count(*) OVER of_item AS item_prior_n, avg(rating) OVER of_item AS item_prior_mean
FROM (SELECT user_id, item_id, avg(rating) AS rating, max(rated_at) AS rated_at
      FROM ratings WHERE {HAS_KEY} AND isfinite(rating) AND rated_at IS NOT NULL GROUP BY ALL)
WINDOW of_user AS (PARTITION BY user_id ORDER BY epoch_us(rated_at)
                   RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING),
       of_item AS (PARTITION BY item_id ORDER BY epoch_us(rated_at)
                   RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"""
