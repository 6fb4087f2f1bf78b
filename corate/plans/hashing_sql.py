"""DuckDB reference SQL for the ``hashing`` queries."""

from corate.plans.dataset_sql import (
    INTERACTIONS_CTE,
    UPDATED_INTERACTIONS_CTE,
    candidates,
    hashed_neighbors,
    minima,
    build_overlaps_cte,
)

_LSH_INDEX_CTE = f"{INTERACTIONS_CTE}, {minima('seen')}, {candidates()}, {build_overlaps_cte('seen')}"

MINHASH_SIGNATURES = f"""WITH {_LSH_INDEX_CTE}
SELECT item_id, n_users, list(value ORDER BY k) AS signature
FROM minima JOIN (SELECT item_id, count(*) AS n_users FROM seen GROUP BY ALL) USING (item_id)
GROUP BY ALL"""

SIGNATURE_INDEX_REFRESH = f"""
WITH {UPDATED_INTERACTIONS_CTE}, {minima("seen")}, {minima("seen_after", "minima_after")}
SELECT item_id,
       CASE WHEN earlier IS NULL THEN 'added' WHEN signature IS NULL THEN 'removed'
            ELSE 'changed' END AS status,
       signature
FROM (SELECT item_id, list(value ORDER BY k) AS earlier FROM minima GROUP BY ALL)
FULL JOIN (SELECT item_id, list(value ORDER BY k) AS signature FROM minima_after GROUP BY ALL)
    USING (item_id)
WHERE earlier IS DISTINCT FROM signature"""

LSH_CANDIDATES = f"WITH {_LSH_INDEX_CTE} SELECT * FROM candidates WHERE item_a < item_b"

SIMILAR_ITEMS_HASHED = f"""WITH {_LSH_INDEX_CTE}
SELECT item_a, item_b, jaccard FROM candidates JOIN shared USING (item_a, item_b)
WHERE item_a < item_b AND jaccard >= 0.5"""

LSH_TOP_NEIGHBORS = f"""WITH {INTERACTIONS_CTE}, {hashed_neighbors("seen")}
SELECT item_id, position, neighbor_id, jaccard FROM nearest"""

LSH_BUCKET_PROFILE = f"""WITH {_LSH_INDEX_CTE}
SELECT band, bucket_size, count(*) AS n_buckets,
       count(*) * bucket_size * (bucket_size - 1) // 2 AS n_pairs
FROM (SELECT band, count(*) AS bucket_size FROM candidates_buckets GROUP BY band, bucket)
GROUP BY band, bucket_size"""

LSH_RECALL_CURVE = f"""WITH {_LSH_INDEX_CTE}
SELECT (10 * n_common // n_either)::INT AS tenth, count(*) AS n_pairs, count(n_bands) AS n_found,
       count(n_bands) / count(*) AS recall,
       avg(1 - pow(1 - pow(jaccard, 5), 36)) AS expected_recall
FROM shared LEFT JOIN candidates USING (item_a, item_b) WHERE item_a < item_b GROUP BY tenth"""


def _build_banding_sql(rows_per_band: int) -> str:
    return f"""(
WITH {candidates(180 // rows_per_band, rows_per_band, "banded")}
SELECT {rows_per_band} AS band_rows, {180 // rows_per_band} AS n_bands, count(first_band) AS n_candidates,
       count(*) FILTER (jaccard >= 0.5) AS n_true,
       count(first_band) FILTER (jaccard >= 0.5) AS n_found
FROM banded FULL JOIN shared USING (item_a, item_b) WHERE item_a < item_b)"""


LSH_BANDING_SWEEP = f"""WITH {_LSH_INDEX_CTE}
SELECT *, n_found / nullif(n_candidates, 0) AS precision, n_found / nullif(n_true, 0) AS recall
FROM ({" UNION ALL ".join(_build_banding_sql(rows_per_band) for rows_per_band in (3, 4, 5, 6, 10))})"""
