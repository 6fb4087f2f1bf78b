"""DuckDB reference SQL for the queries in ``prediction``.

The shared CTEs read the keys to score from ``asked`` and the training ratings from ``train``.
"""

from corate.plans.dataset_sql import (
    CELLS_CTE,
    INTERACTIONS_CTE,
    TRAIN_CTE,
    TRUTH_CTE,
    clamp,
    hashed_neighbors,
    neighbors,
    build_overlaps_cte,
    weight,
)
from corate.plans.similarity_sql import USER_PEARSON

MEANS_CTE = """
users AS (SELECT user_id, avg(rating) AS user_mean FROM train GROUP BY ALL),
items AS (SELECT item_id, avg(rating) AS item_mean, count(*) AS n_raters FROM train GROUP BY ALL)"""

_SCORABLE_CTE = f"""{MEANS_CTE},
scorable AS (SELECT * FROM asked JOIN users USING (user_id) JOIN items USING (item_id))"""

_DEVIATIONS_CTE = """
deviations AS (
    SELECT user_id AS rater, item_id, rating - avg(rating) OVER (
        PARTITION BY user_id ORDER BY item_id
        ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING EXCLUDE CURRENT ROW) AS deviation
    FROM train
)"""

RATERS_CTE = f"""{_SCORABLE_CTE}, {_DEVIATIONS_CTE},
user_weights AS (
    SELECT a.user_id, b.user_id AS rater, {weight("a.rating", "b.rating")} AS w
    FROM train a JOIN train b USING (item_id)
    WHERE a.user_id IN (SELECT user_id FROM asked) GROUP BY ALL HAVING w <> 0
),
raters AS (
    SELECT user_id, item_id, rater, w, deviation
    FROM scorable JOIN user_weights USING (user_id) JOIN deviations USING (rater, item_id)
)"""

_ITEM_WEIGHTS_CTE = f"""
item_weights AS (
    SELECT a.item_id, b.item_id AS neighbor_id, {weight("a.rating", "b.rating")} AS pearson
    FROM train a JOIN train b ON a.user_id = b.user_id AND a.item_id <> b.item_id GROUP BY ALL
)"""


def item_scores(gated: bool, sizes: str = "[2]") -> str:
    """Build the ``item_scores`` CTE for each ``k`` in ``sizes``.

    If ``gated``, item pairs missing from the ``nearest`` table get zero weight.
    """
    neighbor_join = "LEFT JOIN nearest USING (item_id, neighbor_id)" if gated else ""
    weight_expr = (
        "CASE WHEN position IS NULL THEN 0 ELSE pearson END" if gated else "pearson"
    )
    return f"""{_SCORABLE_CTE}, {_ITEM_WEIGHTS_CTE},
rated AS (SELECT user_id, item_id AS neighbor_id, rating AS given FROM train),
competitors AS (
    SELECT user_id, item_id, neighbor_id, given, {weight_expr} AS w, row_number() OVER (
        PARTITION BY user_id, item_id ORDER BY {weight_expr} DESC, neighbor_id DESC) AS place
    FROM scorable JOIN rated USING (user_id) JOIN item_weights USING (item_id, neighbor_id) {neighbor_join}
),
item_scores AS (
    SELECT s.user_id, s.item_id, k, coalesce(sum(abs(w)), 0) = 0 AS used_fallback,
           round(coalesce(sum(w * given) / nullif(sum(abs(w)), 0), item_mean), 9) AS raw_score,
           coalesce(list(neighbor_id ORDER BY place) FILTER (place > 0), []) AS because_items
    FROM (SELECT *, unnest({sizes}) AS k FROM scorable) s
    LEFT JOIN competitors c ON c.user_id = s.user_id AND c.item_id = s.item_id AND place <= k
    GROUP BY s.user_id, s.item_id, k, item_mean
)"""


COLD_START_PREDICTIONS = f"""WITH {CELLS_CTE}, train AS (FROM cells), {MEANS_CTE},
answers AS (
    SELECT request_id,
           CASE WHEN user_mean + item_mean IS NOT NULL THEN 'both'
                WHEN user_mean IS NOT NULL THEN 'user'
                WHEN item_mean IS NOT NULL THEN 'item' ELSE 'global' END AS basis,
           coalesce(user_mean, overall) + coalesce(item_mean, overall) - overall AS score
    FROM (SELECT DISTINCT *, (SELECT avg(rating) FROM cells) AS overall FROM score_requests)
    LEFT JOIN users USING (user_id) LEFT JOIN items USING (item_id)
)
SELECT request_id, basis, round({clamp("score")}, 9) AS prediction FROM answers"""


def _build_bias_iteration_cte(iteration: int) -> str:
    return f"""
items_{iteration} AS (
    SELECT item_id, sum(residual - user_bias) / (count(*) + 2) AS item_bias
    FROM residuals JOIN users_{iteration - 1} USING (user_id) GROUP BY ALL
),
users_{iteration} AS (
    SELECT user_id, sum(residual - item_bias) / (count(*) + 2) AS user_bias
    FROM residuals JOIN items_{iteration} USING (item_id) GROUP BY ALL
)"""


BIAS_BASELINE = f"""WITH {TRAIN_CTE},
overall AS (SELECT avg(rating) AS m FROM train HAVING count(*) > 0),
residuals AS (SELECT *, rating - m AS residual FROM train, overall),
users_0 AS (SELECT DISTINCT user_id, 0 AS user_bias FROM train),
{",".join(_build_bias_iteration_cte(n) for n in range(1, 11))},
biases AS (
    SELECT user_id, item_id, coalesce(user_bias, 0) AS u, coalesce(item_bias, 0) AS i
    FROM asked LEFT JOIN users_10 USING (user_id) LEFT JOIN items_10 USING (item_id)
)
SELECT user_id, item_id, round(u, 9) AS user_bias, round(i, 9) AS item_bias,
       round({clamp("m + u + i")}, 9) AS prediction
FROM biases, overall"""

CROSS_VALIDATED_BASELINES = f"""WITH {CELLS_CTE},
folded AS (SELECT *, (((user_id::HUGEINT + item_id) % 5 + 5) % 5)::INT AS fold FROM cells),
known AS (SELECT held AS fold, user_id, item_id, rating FROM folded, range(5) folds(held)
          WHERE folded.fold <> held),
means AS (
    SELECT fold, rating, g, coalesce(u, g) AS u, coalesce(i, g) AS i FROM folded
    JOIN (SELECT fold, avg(rating) AS g FROM known GROUP BY ALL) USING (fold)
    LEFT JOIN (SELECT fold, user_id, avg(rating) AS u FROM known GROUP BY ALL) USING (fold, user_id)
    LEFT JOIN (SELECT fold, item_id, avg(rating) AS i FROM known GROUP BY ALL) USING (fold, item_id)
)
SELECT fold, predictor, count(*) AS n_keys, sqrt(avg(pow(rating - {clamp("score")}, 2))) AS rmse
FROM (SELECT fold, rating, unnest(['global', 'user', 'item', 'both']) AS predictor,
             unnest([g, u, i, u + i - g]) AS score FROM means)
GROUP BY ALL"""


def _build_user_cf_sql(raters_sql: str, extra_column: str) -> str:
    score_expr = "user_mean + coalesce(sum(w * deviation) / sum(abs(w)), 0)"
    return f"""WITH {TRAIN_CTE}, {RATERS_CTE}
SELECT user_id, item_id, round({clamp(score_expr)}, 9) AS prediction, {extra_column}
FROM scorable LEFT JOIN ({raters_sql}) USING (user_id, item_id) GROUP BY user_id, item_id, user_mean"""


USER_CF_PLAIN = _build_user_cf_sql("FROM raters", "count(w) AS n_neighbors")

USER_CF_AMPLIFIED = _build_user_cf_sql(
    "SELECT * REPLACE (w * sqrt(abs(w)) AS w) FROM raters",
    "coalesce(sum(abs(w)), 0) AS total_weight",
)

USER_CF_NEAREST = _build_user_cf_sql(
    """FROM raters WHERE w > 0
    QUALIFY row_number() OVER (PARTITION BY user_id, item_id ORDER BY w DESC, rater DESC) <= 10""",
    "coalesce(list(rater ORDER BY w DESC, rater DESC) FILTER (w > 0), []) AS neighbors",
)

_ITEM_PREDICTIONS = f"""
SELECT user_id, item_id, raw_score, {clamp("raw_score")} AS prediction, used_fallback
FROM item_scores"""

_EXACT_NEIGHBORS_CTE = f"{build_overlaps_cte('train')}, {neighbors('shared')}"

ITEM_CF_HASHED = f"""WITH {TRAIN_CTE}, {INTERACTIONS_CTE}, {hashed_neighbors("seen")}, {item_scores(gated=True)}
{_ITEM_PREDICTIONS}"""

ITEM_CF_LEAK_FREE = f"WITH {TRAIN_CTE}, {_EXACT_NEIGHBORS_CTE}, {item_scores(gated=True)} {_ITEM_PREDICTIONS}"

ITEM_CF_UNGATED = f"""WITH {TRAIN_CTE}, {item_scores(gated=False)}
SELECT user_id, item_id, {clamp("raw_score")} AS prediction, because_items FROM item_scores"""

ITEM_CF_SIZE_SWEEP = f"""
WITH {TRAIN_CTE}, {TRUTH_CTE}, {_EXACT_NEIGHBORS_CTE}, {item_scores(gated=True, sizes="[1, 2, 3, 5, 10]")}
SELECT k, count(truth) AS n_scored, count(*) FILTER (used_fallback) AS n_fallback,
       sqrt(avg(pow(truth - {clamp("raw_score")}, 2))) AS rmse
FROM (SELECT unnest([1, 2, 3, 5, 10]) AS k)
LEFT JOIN (FROM item_scores JOIN truths USING (user_id, item_id)) USING (k) GROUP BY k"""

POPULAR_UNRATED_ITEMS = f"""WITH {INTERACTIONS_CTE},
ranking AS (
    SELECT item_id, count(*) AS n_raters,
           row_number() OVER (ORDER BY count(*) DESC, item_id DESC) AS place
    FROM seen GROUP BY item_id
),
reach AS (SELECT user_id, unnest(range(1, count(*) + 11)) AS place FROM seen GROUP BY user_id)
SELECT user_id, row_number() OVER (PARTITION BY user_id ORDER BY place)::INT AS position,
       item_id, n_raters
FROM reach JOIN ranking USING (place) ANTI JOIN seen USING (user_id, item_id)
QUALIFY position <= 10"""


def _build_top_recommendations_sql(extra_column: str) -> str:
    return f"""
SELECT user_id, row_number() OVER (
           PARTITION BY user_id ORDER BY round(score, 6) DESC, item_id DESC)::INT AS position,
       item_id, score, {extra_column}
FROM scored ANTI JOIN train USING (user_id, item_id) QUALIFY position <= 10"""


ITEM_CF_RECOMMENDATIONS = f"""WITH {CELLS_CTE}, train AS (FROM cells), {_EXACT_NEIGHBORS_CTE}, {_ITEM_WEIGHTS_CTE},
proposals AS (
    SELECT user_id, item_id AS source, neighbor_id, rating, pearson, row_number() OVER (
        PARTITION BY user_id, neighbor_id ORDER BY pearson DESC, item_id DESC) AS place
    FROM train JOIN nearest USING (item_id) JOIN item_weights USING (item_id, neighbor_id)
    WHERE pearson > 0 QUALIFY place <= 2
),
scored AS (
    SELECT user_id, neighbor_id AS item_id, arg_min(source, place) AS because_item,
           {clamp("sum(pearson * rating) / sum(pearson)")} AS score
    FROM proposals GROUP BY ALL
) {_build_top_recommendations_sql("because_item")}"""

USER_CF_RECOMMENDATIONS = f"""WITH {CELLS_CTE}, train AS (FROM cells), {MEANS_CTE}, {_DEVIATIONS_CTE},
pairs AS (FROM ({USER_PEARSON}) WHERE weight > 0),
links AS (
    FROM (SELECT user_a AS user_id, user_b AS rater, weight FROM pairs
          UNION ALL SELECT user_b, user_a, weight FROM pairs)
    QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY weight DESC, rater DESC) <= 10
),
scored AS (
    SELECT user_id, item_id, count(*)::INT AS n_neighbors,
           round(user_mean + sum(weight * deviation) / sum(weight), 9) AS score
    FROM links JOIN deviations USING (rater) JOIN users USING (user_id)
    GROUP BY user_id, item_id, user_mean
) {_build_top_recommendations_sql("n_neighbors")}"""
