"""DuckDB reference SQL for the queries in ``similarity``."""

from corate.plans.dataset_sql import (
    CELLS_CTE,
    LISTED_PAIRS_CTE,
    INTERACTIONS_CTE,
    UPDATED_INTERACTIONS_CTE,
    neighbors,
    build_overlaps_cte,
    weight,
)

_IS_SIMILAR = "item_a < item_b AND jaccard >= 0.5"

SIMILAR_ITEMS_EXACT = f"""WITH {INTERACTIONS_CTE}, {build_overlaps_cte("seen")}
SELECT item_a, item_b, n_common, jaccard FROM shared WHERE {_IS_SIMILAR}"""

SIMILAR_ITEMS_DELTA = f"""WITH {UPDATED_INTERACTIONS_CTE}, {build_overlaps_cte("seen")}, {build_overlaps_cte("seen_after", "later")}
SELECT item_a, item_b,
       CASE WHEN old_jaccard IS NULL THEN 'added' WHEN new_jaccard IS NULL THEN 'removed'
            ELSE 'changed' END AS status,
       old_jaccard, new_jaccard
FROM (SELECT item_a, item_b, jaccard AS old_jaccard FROM shared WHERE {_IS_SIMILAR})
FULL JOIN (SELECT item_a, item_b, jaccard AS new_jaccard FROM later WHERE {_IS_SIMILAR})
    USING (item_a, item_b)
WHERE old_jaccard IS DISTINCT FROM new_jaccard"""

SIMILAR_USERS = f"""WITH {INTERACTIONS_CTE},
transposed AS (SELECT user_id AS item_id, item_id AS user_id FROM seen), {build_overlaps_cte("transposed")}
SELECT item_a AS user_a, item_b AS user_b, n_common, jaccard
FROM shared WHERE {_IS_SIMILAR} AND n_common >= 3"""

EXACT_TOP_NEIGHBORS = f"""WITH {INTERACTIONS_CTE}, {build_overlaps_cte("seen")}, {neighbors("shared")}
SELECT item_id, position, neighbor_id, n_common, jaccard FROM nearest"""

LISTED_PAIR_JACCARD = f"""WITH {INTERACTIONS_CTE}, {LISTED_PAIRS_CTE},
audiences AS (SELECT item_id, list(user_id) AS users FROM seen GROUP BY ALL)
SELECT item_a, item_b, coalesce(len(a.users), 0) AS n_a, coalesce(len(b.users), 0) AS n_b,
       CASE WHEN n_a * n_b = 0 THEN 0 ELSE len(list_intersect(a.users, b.users)) END AS n_common,
       n_common / nullif(n_a + n_b - n_common, 0) AS jaccard
FROM listed LEFT JOIN audiences a ON a.item_id = item_a LEFT JOIN audiences b ON b.item_id = item_b
"""

LISTED_PAIR_CORATINGS = f"""WITH {CELLS_CTE}, {LISTED_PAIRS_CTE}
SELECT item_a, item_b, a.user_id, a.rating AS rating_a, b.rating AS rating_b
FROM listed JOIN cells a ON a.item_id = item_a
JOIN cells b ON b.item_id = item_b AND b.user_id = a.user_id
WHERE item_a < item_b"""

COMPARE_SIMILAR_TO_LISTED = f"""WITH {LISTED_PAIRS_CTE}
SELECT item_a, item_b,
       CASE WHEN jaccard IS NULL THEN 'listed_only' WHEN listed.item_a IS NULL THEN 'found_only'
            ELSE 'both' END AS outcome
FROM ({SIMILAR_ITEMS_EXACT}) FULL JOIN listed USING (item_a, item_b)"""


def _build_pearson_sql(side: str, other_side: str, min_common: int) -> str:
    return f"""WITH {CELLS_CTE}
SELECT a.{side}_id AS {side}_a, b.{side}_id AS {side}_b, count(*) AS n_common,
       avg(a.rating) AS mean_a, avg(b.rating) AS mean_b, {weight("a.rating", "b.rating")} AS weight
FROM cells a JOIN cells b ON a.{other_side}_id = b.{other_side}_id AND a.{side}_id < b.{side}_id
GROUP BY ALL HAVING count(*) >= {min_common}"""


USER_PEARSON = _build_pearson_sql("user", "item", 3)

ITEM_PEARSON = _build_pearson_sql("item", "user", 2)


def _build_top_correlated_sql(side: str, other_side: str) -> str:
    return f"""
SELECT {side}_id, row_number() OVER (
           PARTITION BY {side}_id ORDER BY weight DESC, neighbor_id DESC)::INT AS position,
       neighbor_id, n_common, weight
FROM (SELECT unnest([{side}_a, {side}_b]) AS {side}_id,
             unnest([{side}_b, {side}_a]) AS neighbor_id, *
      FROM ({_build_pearson_sql(side, other_side, 3)}) WHERE weight > 0)
QUALIFY position <= 10"""


USER_TOP_NEIGHBORS = _build_top_correlated_sql("user", "item")

ITEM_TOP_CORRELATED = _build_top_correlated_sql("item", "user")
