"""DuckDB reference SQL for the parts of the ``ensembles`` jobs that SQL can express."""

from datetime import date

from corate.plans.dataset_sql import HAS_KEY, hashed_neighbors
from corate.plans.prediction_sql import RATERS_CTE, item_scores


def build_backtest_period_sql(start: date, end: date) -> str:
    """Build one backtest period's query for (cutoff, user_id, item_id, truth, user_score, item_score)."""
    split_cte = f"""
dated AS (
    SELECT *, make_timestamp(epoch_us(rated_at))::DATE AS day
    FROM ratings WHERE {HAS_KEY} AND isfinite(rating)
),
train AS (
    SELECT user_id, item_id, avg(rating) AS rating FROM dated WHERE day < '{start}' GROUP BY ALL
),
asked AS (
    SELECT user_id, item_id, avg(rating) AS truth
    FROM dated ANTI JOIN train USING (user_id, item_id) WHERE day < '{end}' GROUP BY ALL
)"""
    scaled_score = (
        "(user_mean + sum(w * deviation) / sum(abs(w))) * ln(3374 / n_raters)"
    )
    user_scores_sql = f"""WITH {split_cte}, {RATERS_CTE}
SELECT user_id, item_id, round(coalesce({scaled_score}, user_mean), 9) AS user_score
FROM scorable LEFT JOIN raters USING (user_id, item_id)
GROUP BY user_id, item_id, user_mean, n_raters"""
    return f"""WITH {split_cte}, {hashed_neighbors("train")}, {item_scores(gated=True)}
SELECT DATE '{start}' AS cutoff, user_id, item_id, truth, user_score, raw_score AS item_score
FROM asked LEFT JOIN item_scores USING (user_id, item_id)
LEFT JOIN ({user_scores_sql}) USING (user_id, item_id)"""
