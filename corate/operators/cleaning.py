"""Validate and deduplicate raw ratings into one row per user and item."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr

from corate.functions.numeric import MAX_RATING, MIN_RATING, finite_or_null, is_finite
from corate.operators.matrix import KEY

HAS_KEY = "user_id IS NOT NULL AND item_id IS NOT NULL"


def standardize_ratings(
    df: DataFrame, user_col: str, item_col: str, rating_col: str
) -> DataFrame:
    """Rename and cast the given columns to this library's ratings schema."""
    return df.select(
        col(user_col).cast("bigint").alias("user_id"),
        col(item_col).cast("bigint").alias("item_id"),
        col(rating_col).cast("double").alias("rating"),
    )


def get_valid_ratings(ratings: DataFrame) -> DataFrame:
    """Return the rows with non-null ids and a finite rating. Out-of-range ratings are kept."""
    return ratings.where(_is_valid_rating())


def get_invalid_ratings(ratings: DataFrame) -> DataFrame:
    """Return the rows that ``get_valid_ratings`` drops, with a ``reason`` column."""
    reason = expr(f"IF({HAS_KEY}, 'no finite rating', 'missing id')")
    return ratings.where(~_is_valid_rating()).withColumn("reason", reason)


def compute_mean_ratings(ratings: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Return one row per key with the mean of its valid ratings and any ``extra_aggs``."""
    return (
        get_valid_ratings(ratings)
        .groupBy(*KEY)
        .agg(expr("avg(rating) AS rating"), *extra_aggs)
    )


def get_distinct_interactions(ratings: DataFrame) -> DataFrame:
    """Return the distinct non-null (user_id, item_id) pairs, regardless of rating."""
    return ratings.where(HAS_KEY).select(*KEY).distinct()


def canonicalize_pairs(pairs: DataFrame) -> DataFrame:
    """Drop item pairs with a null id and put the smaller id first. Duplicates are kept."""
    return pairs.where("item_a IS NOT NULL AND item_b IS NOT NULL").selectExpr(
        "least(item_a, item_b) AS item_a", "greatest(item_a, item_b) AS item_b"
    )


def build_quality_report(ratings: DataFrame) -> DataFrame:
    """Return one row counting null ids, invalid values, and duplicate and conflicting keys."""
    key_stats = (
        ratings.withColumn("rating", finite_or_null("rating"))
        .groupBy(*KEY)
        .agg(
            expr("count(*) AS n"),
            expr("count(rating) AS n_finite"),
            expr(f"count_if(rating < {MIN_RATING} OR rating > {MAX_RATING}) AS n_off"),
            expr("min(rating) < max(rating) AS conflicts"),
        )
    )
    return key_stats.selectExpr(
        "coalesce(sum(n), 0) AS n_rows",
        f"coalesce(sum(IF({HAS_KEY}, 0, n)), 0) AS n_null_id",
        "coalesce(sum(n - n_finite), 0) AS n_no_rating",
        "coalesce(sum(n_off), 0) AS n_off_scale",
        f"count_if({HAS_KEY}) AS n_keys",
        f"count_if({HAS_KEY} AND n > 1) AS n_repeated_keys",
        f"count_if({HAS_KEY} AND conflicts) AS n_conflicting_keys",
    )


def _is_valid_rating() -> Column:
    return expr(HAS_KEY) & is_finite("rating")
