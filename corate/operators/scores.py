"""Normalize raw scores to the rating scale."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit, when

from corate.functions.numeric import (
    MAX_RATING,
    MIN_RATING,
    TOLERANCE,
    clamp_rating,
    is_finite,
)
from corate.operators.cleaning import HAS_KEY
from corate.operators.matrix import KEY
from corate.operators.skew import lookup_join
from corate.storage import materialize


def get_valid_scores(score_log: DataFrame) -> DataFrame:
    """Return the rows that have a scorer, both ids and a finite score."""
    return score_log.where(f"scorer IS NOT NULL AND {HAS_KEY}").where(
        is_finite("score")
    )


def compute_mean_scores(score_log: DataFrame) -> DataFrame:
    """Return the mean ``score`` per scorer and key, with its clamped value as ``prediction``."""
    means = (
        get_valid_scores(score_log)
        .groupBy("scorer", *KEY)
        .agg(expr("avg(score) AS score"))
    )
    return means.withColumn("prediction", clamp_rating("score"))


def compute_score_range(
    scores: DataFrame, score_col: str, by: str | None = None
) -> DataFrame:
    """Return the ``lowest`` and ``highest`` score, overall or for each value of ``by``."""
    return scores.groupBy(*([by] if by else [])).agg(
        expr(f"min({score_col}) AS lowest"), expr(f"max({score_col}) AS highest")
    )


def rescale(scores: DataFrame, score_col: str, by: str | None = None) -> DataFrame:
    """Add a ``rescaled`` column with the scores min-max scaled to the rating range.

    If all scores are equal, their range is zero and they are clamped instead.
    """
    scores = materialize(scores)
    score_range = compute_score_range(scores, score_col, by)
    if by:
        rows = lookup_join(scores, score_range, [by])
    else:
        bounds = score_range.first().asDict()
        rows = scores.withColumns(
            {name: lit(bounds[name]).cast("double") for name in bounds}
        )
    normalized = expr(f"({score_col} - lowest) / (highest - lowest)")
    scaled = MIN_RATING + (MAX_RATING - MIN_RATING) * normalized
    rescaled = when(
        expr(f"highest - lowest < {TOLERANCE}"), clamp_rating(score_col)
    ).otherwise(scaled)
    return rows.select(*scores.columns, rescaled.alias("rescaled"))
