"""DuckDB reference SQL for the ``evaluation`` queries."""

from corate.plans.dataset_sql import SCORES_CTE, TRAIN_CTE, TRUTH_CTE, clamp

_ERRORS_CTE = f"""{SCORES_CTE}, {TRUTH_CTE},
errors AS (
    SELECT *, abs(truth - prediction) AS miss FROM scores JOIN truths USING (user_id, item_id)
)"""

ACCURACY_REPORT = f"""WITH {_ERRORS_CTE}
SELECT scorer, (SELECT count(*) FROM truths) AS n_test, count(miss) AS n_scored,
       count(*) FILTER (floor(round(miss, 6)) = 0) AS err_0,
       count(*) FILTER (floor(round(miss, 6)) = 1) AS err_1,
       count(*) FILTER (floor(round(miss, 6)) = 2) AS err_2,
       count(*) FILTER (floor(round(miss, 6)) = 3) AS err_3,
       count(*) FILTER (floor(round(miss, 6)) >= 4) AS err_4,
       sqrt(avg(miss * miss)) AS rmse
FROM (SELECT DISTINCT scorer FROM scores) LEFT JOIN errors USING (scorer) GROUP BY scorer"""

SCORE_RANGES = f"""WITH {SCORES_CTE}
SELECT scorer, min(score) AS lowest, max(score) AS highest FROM scores GROUP BY scorer"""

RESCALE_SCORES = f"""WITH {SCORES_CTE}
SELECT scorer, user_id, item_id, round(prediction, 9) AS clamped,
       round(CASE WHEN highest - lowest < 1e-9 THEN prediction
                  ELSE 5 * (score - lowest) / (highest - lowest) END, 9) AS rescaled
FROM scores JOIN ({SCORE_RANGES}) USING (scorer)"""

WORST_PREDICTIONS = f"""WITH {_ERRORS_CTE}
SELECT scorer, row_number() OVER (
           PARTITION BY scorer ORDER BY round(miss, 9) DESC, user_id, item_id)::INT AS position,
       user_id, item_id, truth, prediction, round(miss, 9) AS abs_error
FROM errors QUALIFY position <= 100"""

_SUPPORT_BUCKET_EXPR = "pow(10, len(count(*)::VARCHAR) - 1)::BIGINT"

ERROR_BY_SUPPORT = f"""WITH {_ERRORS_CTE}, {TRAIN_CTE}
SELECT scorer, coalesce(u, 0) AS user_support, coalesce(i, 0) AS item_support,
       count(*) AS n_scored, avg(miss) AS mae, sqrt(avg(miss * miss)) AS rmse
FROM errors
LEFT JOIN (SELECT user_id, {_SUPPORT_BUCKET_EXPR} AS u FROM train GROUP BY user_id) USING (user_id)
LEFT JOIN (SELECT item_id, {_SUPPORT_BUCKET_EXPR} AS i FROM train GROUP BY item_id) USING (item_id)
GROUP BY ALL"""

SCORER_HEAD_TO_HEAD = f"""WITH {_ERRORS_CTE}
SELECT a.scorer AS scorer_a, b.scorer AS scorer_b, count(*) AS n_keys,
       sqrt(avg(a.miss * a.miss)) AS rmse_a, sqrt(avg(b.miss * b.miss)) AS rmse_b,
       count(*) FILTER (round(a.miss, 9) < round(b.miss, 9)) AS a_wins,
       count(*) FILTER (round(a.miss, 9) > round(b.miss, 9)) AS b_wins,
       count(*) FILTER (round(a.miss, 9) = round(b.miss, 9)) AS n_ties
FROM errors a JOIN errors b USING (user_id, item_id) WHERE a.scorer < b.scorer GROUP BY ALL"""

RANKING_QUALITY = f"""WITH {_ERRORS_CTE},
ranked AS (
    SELECT scorer, user_id, {clamp("truth")} AS gain,
           row_number() OVER (
               PARTITION BY scorer, user_id ORDER BY round(score, 9) DESC, item_id DESC) AS given,
           row_number() OVER (PARTITION BY scorer, user_id ORDER BY truth DESC) AS ideal
    FROM errors
),
per_user AS (
    SELECT scorer, sum(gain / log2(given + 1)) FILTER (given <= 10)
                   / sum(gain / log2(ideal + 1)) FILTER (ideal <= 10) AS ndcg
    FROM ranked GROUP BY scorer, user_id HAVING count(*) >= 2 AND max(gain) > 0
)
SELECT scorer, count(*) AS n_users, avg(ndcg) AS mean_ndcg FROM per_user GROUP BY scorer"""

SCORE_CALIBRATION = f"""WITH {_ERRORS_CTE},
lines AS (
    SELECT scorer, count(*) AS n_fit, max(score) - min(score) < 1e-9 AS is_flat,
           CASE WHEN is_flat THEN 0 ELSE regr_slope(truth, score) END AS m,
           CASE WHEN is_flat THEN avg(truth) ELSE regr_intercept(truth, score) END AS b
    FROM errors WHERE user_id % 2 = 0 GROUP BY scorer
)
SELECT scorer, n_fit, count(miss) AS n_check, round(m, 9) AS slope, round(b, 9) AS intercept,
       round(sqrt(avg(miss * miss)), 9) AS rmse_before,
       round(sqrt(avg(pow(truth - {clamp("m * score + b")}, 2))), 9) AS rmse_after
FROM lines LEFT JOIN (FROM errors WHERE user_id % 2 <> 0) USING (scorer)
GROUP BY scorer, n_fit, m, b"""
