"""Mean-based baseline predictors. Other models use them as a fallback and should beat them."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, lit

from corate.functions.numeric import clamp_rating, root_mean_square, round_decimals
from corate.operators.cleaning import get_distinct_interactions
from corate.operators.matrix import (
    KEY,
    SIDES,
    RatingMatrix,
    Side,
    join_user_item_lookups,
    opposite_side,
)
from corate.storage import materialize

# Iterations within a query plan reuse the ratings shuffles. Lineage is truncated between plans.
_SWEEPS_PER_PLAN = 3


def predict_from_means(matrix: RatingMatrix, requests: DataFrame) -> DataFrame:
    """Add a ``prediction`` and its ``basis`` (both, user, item or global) to every request.

    The score is user mean + item mean - global mean. Unknown or null ids use the global mean.
    """
    df = matrix.with_means(requests, "left")
    basis = """CASE WHEN user_count > 0 AND item_count > 0 THEN 'both'
                    WHEN user_count > 0 THEN 'user'
                    WHEN item_count > 0 THEN 'item'
                    ELSE 'global' END AS basis"""
    score = "coalesce(user_mean + item_mean - global_mean, user_mean, item_mean, global_mean)"
    return df.withColumn(
        "global_mean", lit(_global_mean(matrix)).cast("double")
    ).select(
        *requests.columns,
        expr(basis),
        round_decimals(clamp_rating(score)).alias("prediction"),
    )


def predict_from_biases(
    train: RatingMatrix,
    requests: DataFrame,
    n_iterations: int = 10,
    damping: float = 2.0,
) -> DataFrame:
    """Return (user_id, item_id, user_bias, item_bias, prediction) per distinct request key.

    A prediction is the global mean plus the user and item biases. Each iteration (sweep) fits the
    item biases with the user biases fixed, then the reverse. ``damping`` regularizes each bias by
    acting as that many zero-residual ratings. Unknown ids have zero bias, and an empty training
    set returns no rows.
    """
    if n_iterations < 1:
        raise ValueError("At least one sweep is needed")
    mean = lit(_global_mean(train)).cast("double")
    residuals = train.cells.select(*KEY, (col("rating") - mean).alias("residual"))

    def fit_biases(side: Side, fixed_biases: DataFrame | None) -> DataFrame:
        other = opposite_side(side)
        df, error = residuals, "residual"
        if fixed_biases is not None:
            df = train.attach(residuals, fixed_biases, other)
            error = f"residual - {other}_bias"
        bias = expr(f"sum({error}) / (count(*) + {damping}D) AS {side}_bias")
        return df.groupBy(f"{side}_id").agg(bias)

    user_biases = None
    for remaining in reversed(range(n_iterations)):
        item_biases = fit_biases("item", user_biases)
        if remaining % _SWEEPS_PER_PLAN == 0:
            item_biases = materialize(item_biases)
        user_biases = fit_biases("user", item_biases)

    df = (
        get_distinct_interactions(requests)
        .withColumn("mean", mean)
        .where("mean IS NOT NULL")
    )
    df = join_user_item_lookups(df, user_biases, item_biases, "left")
    return df.fillna(0.0, ["user_bias", "item_bias"]).select(
        *KEY,
        round_decimals("user_bias").alias("user_bias"),
        round_decimals("item_bias").alias("item_bias"),
        round_decimals(clamp_rating("mean + user_bias + item_bias")).alias(
            "prediction"
        ),
    )


def cross_validate_means(matrix: RatingMatrix, n_folds: int = 5) -> DataFrame:
    """Return (fold, predictor, n_keys, rmse) for the global, user, item and combined predictors.

    A key's fold is the sum of its ids modulo ``n_folds``. The out-of-fold means for all folds come
    from one aggregation, so the cost does not depend on the number of folds.
    """
    fold = f"int((pmod(user_id, {n_folds}) + pmod(item_id, {n_folds})) % {n_folds}) AS fold"
    cells = matrix.cells.selectExpr("*", fold)
    means = ", ".join(
        f"avg(IF(fold = {held_out}, NULL, rating))" for held_out in range(n_folds)
    )

    df = cells.withColumn("global_means", cells.selectExpr(f"array({means})").scalar())
    for side in SIDES:
        means_by_id = cells.groupBy(f"{side}_id").agg(
            expr(f"array({means}) AS {side}_means")
        )
        df = matrix.attach(df, means_by_id, side)
    predictors = """stack(4, 'global', global_mean, 'user', user_mean, 'item', item_mean,
                          'both', user_mean + item_mean - global_mean) AS (predictor, score)"""
    return (
        df.selectExpr(
            "fold",
            "rating",
            "global_means[fold] AS global_mean",
            "coalesce(user_means[fold], global_means[fold]) AS user_mean",
            "coalesce(item_means[fold], global_means[fold]) AS item_mean",
        )
        .selectExpr("fold", "rating", predictors)
        .withColumn("prediction", clamp_rating("score"))
        .groupBy("fold", "predictor")
        .agg(
            expr("count(*) AS n_keys"),
            root_mean_square("rating - prediction").alias("rmse"),
        )
        .where("rmse IS NOT NULL")
    )


def _global_mean(matrix: RatingMatrix) -> float | None:
    return matrix.cells.selectExpr("avg(rating)").first()[0]
