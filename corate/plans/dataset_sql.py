"""Common table expressions shared by the DuckDB reference queries."""

from corate.functions.minhash import PRIME

HAS_KEY = "user_id IS NOT NULL AND item_id IS NOT NULL"

CELLS_CTE = f"""
cells AS (
    SELECT user_id, item_id, avg(rating) AS rating
    FROM ratings WHERE {HAS_KEY} AND isfinite(rating) GROUP BY ALL
)"""

INTERACTIONS_CTE = (
    f"seen AS (SELECT DISTINCT user_id, item_id FROM ratings WHERE {HAS_KEY})"
)

TRAIN_CTE = f"""{CELLS_CTE},
asked AS (SELECT DISTINCT user_id, item_id FROM test_ratings WHERE {HAS_KEY}),
train AS (SELECT * FROM cells ANTI JOIN asked USING (user_id, item_id))"""

TRUTH_CTE = f"""
truths AS (
    SELECT user_id, item_id, avg(rating) AS truth
    FROM test_ratings WHERE {HAS_KEY} AND isfinite(rating) GROUP BY ALL
)"""

SCORES_CTE = f"""
scores AS (
    SELECT scorer, user_id, item_id, avg(score) AS score,
           least(greatest(avg(score), 0), 5) AS prediction
    FROM logged_scores WHERE scorer IS NOT NULL AND {HAS_KEY} AND isfinite(score) GROUP BY ALL
)"""

LISTED_PAIRS_CTE = """
listed AS (
    SELECT DISTINCT least(item_a, item_b) AS item_a, greatest(item_a, item_b) AS item_b
    FROM listed_pairs WHERE item_a IS NOT NULL AND item_b IS NOT NULL
)"""

LATEST_CHANGES_CTE = f"""
valid AS (
    SELECT DISTINCT * FROM rating_changes
    WHERE {HAS_KEY} AND changed_at IS NOT NULL
      AND (kind = 'delete' OR kind = 'put' AND isfinite(rating))
),
winners AS (
    SELECT * FROM valid
    QUALIFY row_number() OVER (
        PARTITION BY user_id, item_id ORDER BY changed_at DESC, change_id DESC) = 1
)"""

MERGED_CTE = f"""{CELLS_CTE}, {LATEST_CHANGES_CTE},
merged AS (
    SELECT *, NULL::BIGINT AS change_id FROM cells ANTI JOIN winners USING (user_id, item_id)
    UNION ALL
    SELECT user_id, item_id, rating, change_id FROM winners WHERE kind = 'put'
)"""

UPDATED_INTERACTIONS_CTE = f"""{INTERACTIONS_CTE}, {LATEST_CHANGES_CTE},
seen_after AS (
    SELECT * FROM seen ANTI JOIN winners USING (user_id, item_id)
    UNION ALL
    SELECT user_id, item_id FROM winners WHERE kind = 'put'
)"""


def clamp(score: str) -> str:
    return f"CASE WHEN {score} < 0 THEN 0 WHEN {score} > 5 THEN 5 ELSE {score} END"


def weight(x: str, y: str) -> str:
    """Build an aggregate for the rounded Pearson correlation, or 0 if either input is constant."""
    has_variance = f"max({x}) - min({x}) > 1e-12 AND max({y}) - min({y}) > 1e-12"
    return f"CASE WHEN {has_variance} THEN round(corr({x}, {y}), 9) + 0 ELSE 0 END"


def build_overlaps_cte(source: str, cte_name: str = "shared") -> str:
    """Build CTEs for the Jaccard similarity of ordered item pairs sharing a user in ``source``."""
    return f"""
{cte_name}_sized AS (SELECT *, count(*) OVER (PARTITION BY item_id) AS n FROM {source}),
{cte_name} AS (
    SELECT a.item_id AS item_a, b.item_id AS item_b, count(*) AS n_common,
           a.n + b.n - count(*) AS n_either, count(*) / (a.n + b.n - count(*)) AS jaccard
    FROM {cte_name}_sized a JOIN {cte_name}_sized b ON a.user_id = b.user_id AND a.item_id <> b.item_id
    GROUP BY a.item_id, b.item_id, a.n, b.n
)"""


def neighbors(scored_pairs: str) -> str:
    """Build a CTE for each item's top ten neighbours among the ordered ``scored_pairs``."""
    return f"""
nearest AS (
    SELECT item_a AS item_id, item_b AS neighbor_id, n_common, jaccard,
           row_number() OVER (PARTITION BY item_a ORDER BY jaccard DESC, item_b DESC)::INT
               AS position
    FROM {scored_pairs} QUALIFY position <= 10
)"""


def minima(source: str, cte_name: str = "minima") -> str:
    """Build a CTE of (item_id, k, value) with the 180 MinHash values of each item in ``source``."""

    def hash_coefficient(label: str) -> str:
        return f"('0x' || md5('42:{label}:' || k)[:8])::BIGINT"

    return f"""
{cte_name} AS (
    SELECT item_id, k, min((a * ((user_id % {PRIME} + {PRIME}) % {PRIME}) + b) % {PRIME}) AS value
    FROM {source}, (SELECT k, 1 + {hash_coefficient("a")} % {PRIME - 1} AS a, {hash_coefficient("b")} % {PRIME} AS b
                    FROM range(180) hashes(k))
    GROUP BY ALL
)"""


def candidates(
    bands: int = 36, rows_per_band: int = 5, cte_name: str = "candidates"
) -> str:
    """Build CTEs for the ordered item pairs whose ``minima`` match in at least one LSH band."""
    return f"""
{cte_name}_buckets AS (
    SELECT item_id, (k // {rows_per_band})::INT AS band, list(value ORDER BY k) AS bucket
    FROM minima WHERE k < {bands * rows_per_band} GROUP BY ALL
),
{cte_name} AS (
    SELECT a.item_id AS item_a, b.item_id AS item_b,
           count(*)::INT AS n_bands, min(band) AS first_band
    FROM {cte_name}_buckets a JOIN {cte_name}_buckets b USING (band, bucket)
    WHERE a.item_id <> b.item_id GROUP BY ALL
)"""


def hashed_neighbors(source: str) -> str:
    return f"""{minima(source)}, {candidates(bands=35)}, {build_overlaps_cte(source)},
verified AS (
    SELECT item_a, item_b, coalesce(n_common, 0) AS n_common, coalesce(jaccard, 0) AS jaccard
    FROM candidates LEFT JOIN shared USING (item_a, item_b)
), {neighbors("verified")}"""


def build_parsed_lines_cte(archive: str) -> str:
    """Build the ``<archive>_parsed`` CTE with each line's first three fields, null if invalid."""

    def parse_field(position: int, pattern: str, sql_type: str) -> str:
        raw_field = f"split_part(line, ',', {position})"
        is_valid = f"regexp_full_match({raw_field}, '{pattern}')"
        return f"CASE WHEN {is_valid} THEN try_cast({raw_field} AS {sql_type}) END"

    rating_expr = parse_field(
        3, r" *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *", "DOUBLE"
    )
    return f"""
{archive}_parsed AS (
    SELECT file_id, line_no, len(string_split(line, ',')) AS n_fields,
           line = arg_min(line, line_no) OVER (PARTITION BY file_id) AS is_header,
           {parse_field(1, "[+-]?[0-9]+", "BIGINT")} AS user_id,
           {parse_field(2, "[+-]?[0-9]+", "BIGINT")} AS item_id,
           CASE WHEN isfinite({rating_expr}) THEN {rating_expr} END AS rating
    FROM {archive}
)"""


def build_file_cells_cte(archive: str, cte_name: str) -> str:
    """Build CTEs for the mean rating and line count per key over the valid lines of ``archive``."""
    return f"""{build_parsed_lines_cte(archive)},
{cte_name} AS (
    SELECT user_id, item_id, avg(rating) AS rating, count(*) AS n_lines FROM {archive}_parsed
    WHERE NOT is_header AND {HAS_KEY} AND rating IS NOT NULL GROUP BY ALL
)"""
