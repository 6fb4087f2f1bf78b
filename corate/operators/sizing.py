"""Size and skew metrics for estimating the cost of a similarity job before it runs."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    explode,
    expr,
    lit,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union_agg,
)

from corate.functions.calendar import utc_month
from corate.operators.cleaning import HAS_KEY
from corate.operators.matrix import STACK_SIDES_EXPR, KEY

# A theta sketch keeps the 2^14 smallest hashes, for a standard error of 0.8%. Unlike a HyperLogLog
# estimate, these do not depend on duplicates or on the merge order of partial sketches.
SKETCH_PRECISION = 14


def compute_matrix_profile(cells: DataFrame) -> DataFrame:
    """Return one row with the matrix's size, density, maximum degrees and co-rating counts."""

    def agg_side(side: str, agg_expr: str) -> str:
        return f"coalesce({agg_expr} FILTER (WHERE side = '{side}'), 0)"

    degrees = (
        cells.selectExpr(STACK_SIDES_EXPR)
        .groupBy("side", "id")
        .agg(expr("count(*) AS d"))
    )
    n_users = agg_side("user", "count(*)")
    n_items = agg_side("item", "count(*)")
    n_pairs = agg_side("user", "sum(d)")
    return degrees.selectExpr(
        f"{n_users} AS n_users",
        f"{n_items} AS n_items",
        f"{n_pairs} AS n_pairs",
        f"try_divide({n_pairs}, double({n_users}) * {n_items}) AS density",
        f"{agg_side('user', 'max(d)')} AS max_user_degree",
        f"{agg_side('item', 'max(d)')} AS max_item_degree",
        f"{agg_side('user', 'sum(d * (d - 1) DIV 2)')} AS item_coratings",
        f"{agg_side('item', 'sum(d * (d - 1) DIV 2)')} AS user_coratings",
    )


def build_monthly_sketches(ratings: DataFrame) -> DataFrame:
    """Return the row count and mergeable user and item sketches per UTC month (or ``unknown``)."""
    return (
        ratings.where(HAS_KEY)
        .groupBy(coalesce(utc_month("rated_at"), lit("unknown")).alias("period"))
        .agg(
            expr("count(*) AS n_rows"),
            theta_sketch_agg("user_id", SKETCH_PRECISION).alias("users"),
            theta_sketch_agg("item_id", SKETCH_PRECISION).alias("items"),
        )
    )


def estimate_cardinalities(sketches: DataFrame) -> DataFrame:
    """Estimate distinct users and items per period and ``all``, merging sketches across loads."""

    def estimate(column: str) -> Column:
        union = theta_union_agg(column, SKETCH_PRECISION)
        return theta_sketch_estimate(union).alias(f"approx_{column}")

    return (
        sketches.withColumn("period", expr("explode(array(period, 'all'))"))
        .groupBy("period")
        .agg(expr("sum(n_rows) AS n_rows"), estimate("users"), estimate("items"))
    )


def find_heavy_hitters(ratings: DataFrame, min_support: float = 0.001) -> DataFrame:
    """Return (side, id, n_rows) for users and items in at least a ``min_support`` fraction of rows.

    A frequent-items sketch yields at most 2 / ``min_support`` candidates per side, with no false
    negatives. Only the candidates are then counted, so the shuffle does not grow with the data.
    """
    keys = ratings.where(HAS_KEY).select(*KEY)
    candidates = (
        keys.freqItems(KEY, support=min_support / 2)
        .toDF(*KEY)
        .selectExpr(STACK_SIDES_EXPR)
        .withColumn("id", explode("id"))
    )
    return (
        keys.selectExpr(STACK_SIDES_EXPR)
        .join(broadcast(candidates), ["side", "id"], "left_semi")
        .groupBy("side", "id")
        .agg(expr("count(*) AS n_rows"))
        .where(col("n_rows") / keys.selectExpr("count(*)").scalar() >= min_support)
    )
