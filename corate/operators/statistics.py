"""Per-user and per-item summaries of a rating matrix."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, unix_micros

from corate.functions.numeric import inverse_user_frequency
from corate.operators.matrix import STACK_SIDES_EXPR, KEY, SIDES, RatingMatrix, Side
from corate.operators.ordering import with_index, with_prior_totals

PAGE_SIZE = 1_000


def compute_item_statistics(matrix: RatingMatrix, population_size: int) -> DataFrame:
    """Return each item's rater count, mean rating and inverse user frequency (IUF).

    IUF is computed against both ``population_size`` and the actual number of users.
    """
    n_users = matrix.cells.selectExpr("count(DISTINCT user_id)").scalar()
    return matrix.means("item").select(
        "item_id",
        expr("item_count AS n_raters"),
        expr("item_mean AS mean_rating"),
        inverse_user_frequency("item_count", population_size).alias("iuf"),
        inverse_user_frequency("item_count", n_users).alias("iuf_actual"),
    )


def with_deviations(
    rows: DataFrame,
    matrix: RatingMatrix,
    user_col: str = "user_id",
    in_pages: bool = False,
) -> DataFrame:
    """Add ``loo_mean``, the user's leave-one-out mean rating, and the ``deviation`` from it.

    Each row holds a ``rating`` from the matrix by the user in ``user_col``. Both new columns are
    null for users with a single rating. Use ``in_pages`` for narrow rows when the output does not
    need to be grouped by user.
    """
    totals = matrix.cells.groupBy(expr(f"user_id AS {user_col}")).agg(
        expr("sum(rating) AS _total"), expr("count(*) AS _count")
    )
    join_fn = matrix.attach_in_pages if in_pages else matrix.attach
    return (
        join_fn(rows, totals, "user")
        .selectExpr(
            *rows.columns, "try_divide(_total - rating, _count - 1) AS loo_mean"
        )
        .selectExpr("*", "rating - loo_mean AS deviation")
    )


def compute_prior_means(matrix: RatingMatrix) -> DataFrame:
    """Return, per cell, the count and mean of its user's and its item's strictly earlier ratings.

    The cells must have a ``rated_at`` column.
    """
    rows = matrix.cells.withColumn("_time", unix_micros("rated_at"))
    select_exprs = {}
    # A side with hot keys scans its input three times, so process it first, directly from storage.
    for side in sorted(SIDES, key=lambda side: not matrix.hot(side)):
        count_col = f"{side}_prior_n"
        total_col = f"{side}_total"
        sum_exprs = {count_col: "1", total_col: "rating"}
        rows = with_prior_totals(
            rows, f"{side}_id", "_time", sum_exprs, matrix.hot(side)
        )
        select_exprs[side] = [
            count_col,
            f"try_divide({total_col}, {count_col}) AS {side}_prior_mean",
        ]
    return rows.selectExpr(
        *KEY, "rating", "rated_at", *select_exprs["user"], *select_exprs["item"]
    )


def build_user_records(cells: DataFrame) -> DataFrame:
    """Return one record per user with all rated items sorted by id.

    See ``build_rating_pages`` for records of bounded size.
    """
    return (
        cells.groupBy("user_id")
        .agg(
            expr("count(*) AS n_items"),
            expr("avg(rating) AS mean_rating"),
            expr("sort_array(collect_list(struct(item_id, rating))) AS rated"),
        )
        .selectExpr(
            "* EXCEPT (rated)",
            "rated.item_id AS item_ids",
            "rated.rating AS item_ratings",
        )
    )


def build_rating_pages(
    matrix: RatingMatrix, side: Side, page_size: int = PAGE_SIZE
) -> DataFrame:
    """Paginate each profile in ``via`` order, returning (id, page, size, vias, ratings)."""
    indexed = with_index(matrix.entries(side), ["id"], ["via"], matrix.hot(side))
    pages = indexed.groupBy("id", expr(f"int(index DIV {page_size}) AS page")).agg(
        expr("sort_array(collect_list(struct(via, rating))) AS listed")
    )
    return matrix.attach(pages, matrix.sizes(side), side).selectExpr(
        "id", "page", "size", "listed.via AS vias", "listed.rating AS ratings"
    )


def assign_dense_ids(matrix: RatingMatrix) -> DataFrame:
    """Return (side, id, index), giving users and items contiguous indices from 0 in id order."""
    return with_index(
        matrix.cells.selectExpr(STACK_SIDES_EXPR).distinct(), ["side"], ["id"]
    )


def renumbered(matrix: RatingMatrix, ids: DataFrame) -> DataFrame:
    """Return the cells with their ``user_index`` and ``item_index`` from ``assign_dense_ids``."""
    cells = matrix.cells
    for side in SIDES:
        cells = matrix.attach(cells, get_id_lookup(ids, side), side)
    return cells.select(*KEY, "user_index", "item_index", "rating")


def get_id_lookup(ids: DataFrame, side: Side) -> DataFrame:
    """Return one side of ``assign_dense_ids``: (user_id, user_index) or (item_id, item_index)."""
    return ids.where(f"side = '{side}'").selectExpr(
        f"id AS {side}_id", f"index AS {side}_index"
    )
