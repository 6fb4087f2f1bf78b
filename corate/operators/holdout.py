"""Train/test splitting of ratings."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, expr

from corate.functions.numeric import TOLERANCE, finite_or_null
from corate.operators.cleaning import (
    HAS_KEY,
    get_distinct_interactions,
    compute_mean_ratings,
    get_valid_ratings,
)
from corate.operators.matrix import KEY, SIDES, join_user_item_lookups
from corate.storage import materialize

_HASH_RANGE = 2**32


def get_training_ratings(ratings: DataFrame, test: DataFrame) -> DataFrame:
    """Return the mean rating per key, excluding all keys in ``test`` regardless of their rating."""
    return compute_mean_ratings(ratings).join(
        get_distinct_interactions(test), KEY, "left_anti"
    )


def get_overlapping_keys(ratings: DataFrame, test: DataFrame) -> DataFrame:
    """Return the distinct keys present in both tables, which a holdout removes from training."""
    return get_distinct_interactions(test).join(
        get_distinct_interactions(ratings), KEY, "left_semi"
    )


def sample_test_keys(
    cells: DataFrame, test_fraction: float = 0.1, seed: int = 42
) -> DataFrame:
    """Add an ``is_test`` flag, sampled deterministically from a hash of the key and seed."""
    hash_expr = f"pmod(xxhash64({seed}L, user_id, item_id), {_HASH_RANGE})"
    return cells.selectExpr(
        "*", f"{hash_expr} < {int(test_fraction * _HASH_RANGE)} AS is_test"
    )


def get_latest_ratings(ratings: DataFrame) -> DataFrame:
    """Return the latest rated key for each user with ``n_remaining`` >= 1 other keys to train on.

    Null timestamps count as the oldest. Ties are broken by the largest item id.
    """
    return (
        compute_mean_ratings(ratings, expr("max(rated_at) AS rated_at"))
        .groupBy("user_id")
        .agg(
            expr("max(struct(rated_at, item_id, rating)) AS latest"),
            expr("count(*) - 1 AS n_remaining"),
        )
        .where("n_remaining > 0")
        .select(
            "user_id",
            "latest.item_id",
            "latest.rating",
            "latest.rated_at",
            "n_remaining",
        )
    )


def get_first_ratings(ratings: DataFrame) -> DataFrame:
    """Return each user's earliest valid rating.

    Null timestamps sort last. Ties are broken by the smallest item id, then the smallest rating.
    """
    return (
        get_valid_ratings(ratings)
        .groupBy("user_id")
        .agg(
            expr("min(struct(rated_at IS NULL, rated_at, item_id, rating)) AS earliest")
        )
        .select("user_id", "earliest.item_id", "earliest.rating", "earliest.rated_at")
    )


def audit_holdout(ratings: DataFrame, test: DataFrame) -> DataFrame:
    """Report whether each test key matches ``ratings`` and has its user and item in training."""

    def aggregate_by_key(df: DataFrame, name: str) -> DataFrame:
        mean = avg(finite_or_null("rating")).alias(f"{name}_rating")
        return (
            df.where(HAS_KEY)
            .groupBy(*KEY)
            .agg(expr(f"count(*) AS n_{name}_rows"), mean)
        )

    key_stats = materialize(
        aggregate_by_key(ratings, "given").join(
            aggregate_by_key(test, "test"), KEY, "full"
        )
    )
    train = key_stats.where("given_rating IS NOT NULL AND n_test_rows IS NULL")
    train_ids = [
        train.selectExpr(f"{side}_id", f"true AS {side}_in_train").distinct()
        for side in SIDES
    ]
    audit = join_user_item_lookups(
        key_stats.where("n_test_rows IS NOT NULL"), *train_ids, "left"
    )
    return audit.selectExpr(
        *KEY,
        "n_test_rows",
        "n_given_rows IS NOT NULL AS in_ratings",
        f"abs(given_rating - test_rating) <= {TOLERANCE} AS same_rating",
        "user_in_train IS NOT NULL AS user_in_train",
        "item_in_train IS NOT NULL AS item_in_train",
    )
