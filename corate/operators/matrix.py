"""The sparse user-item matrix used by the similarity and prediction operators."""

from copy import copy
from functools import partial
from typing import Literal

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from corate.operators.paged_rows import paged_join
from corate.operators.skew import HotKeys, can_broadcast
from corate.storage import materialize

Side = Literal["user", "item"]
SIDES: tuple[Side, Side] = ("user", "item")
KEY = ["user_id", "item_id"]

# Unpivots (user_id, item_id) into two (side, id) rows.
STACK_SIDES_EXPR = "stack(2, 'user', user_id, 'item', item_id) AS (side, id)"


def opposite_side(side: Side) -> Side:
    return "item" if side == "user" else "user"


class RatingMatrix:
    """A sparse rating matrix that materializes its cells for reuse and tracks its hot keys.

    ``cells`` must have one row per (``user_id``, ``item_id``) and no nulls, as returned by
    ``compute_mean_ratings`` and ``get_distinct_interactions``. The ``rating`` column is required
    only by operators that use rating values.
    """

    def __init__(self, cells: DataFrame):
        self.cells = materialize(cells)
        self._hot = HotKeys(self.cells, *KEY)

    def where(self, condition: str, rating: str = "rating") -> "RatingMatrix":
        """Return a filtered view of the keys and ratings without rematerializing them."""
        filtered = copy(self)
        filtered.cells = self.cells.where(condition).selectExpr(
            *KEY, f"{rating} AS rating"
        )
        return filtered

    def cells_of(self, ids: DataFrame) -> DataFrame:
        """Return the cells matching a column of distinct ``user_id`` or ``item_id`` values."""
        return self._hot.join(self.cells, ids, ids.columns, "left_semi")

    def hot(self, side: Side) -> list[int]:
        """Return the user or item ids that have too many cells for one task."""
        return self._hot.of(f"{side}_id")

    def entries(self, side: Side) -> DataFrame:
        """Return the cells with this side's key renamed to ``id`` and the other key to ``via``.

        The entries of an ``id`` form its *profile*: an item's users, or a user's items. Two ids
        are related through each ``via`` that they share.
        """
        return self.cells.withColumnsRenamed(
            {f"{side}_id": "id", f"{opposite_side(side)}_id": "via"}
        )

    def sizes(self, side: Side) -> DataFrame:
        """Return (id, size) with the number of entries in each profile."""
        return self.entries(side).groupBy("id").agg(expr("count(*) AS size"))

    def degrees(self, side: Side) -> DataFrame:
        """Return (via, degree) with the number of profiles containing each ``via``."""
        return self.entries(side).groupBy("via").agg(expr("count(*) AS degree"))

    def means(self, side: Side) -> DataFrame:
        """Return (user_id, user_count, user_mean) or the item equivalent."""
        return self.cells.groupBy(f"{side}_id").agg(
            expr(f"count(*) AS {side}_count"), expr(f"avg(rating) AS {side}_mean")
        )

    def attach(
        self, df: DataFrame, lookup: DataFrame, side: Side, how: str = "inner"
    ) -> DataFrame:
        """Join like ``lookup_join`` on the common columns, assuming ``df`` has the matrix's skew.

        The first column of ``lookup`` must be an id of ``side``.
        """
        join_keys = [name for name in lookup.columns if name in df.columns]
        return self._hot.join(df, lookup, join_keys, how, like=f"{side}_id")

    def attach_in_pages(
        self, df: DataFrame, lookup: DataFrame, side: Side, how: str = "inner"
    ) -> DataFrame:
        """Join like ``attach``, using ``paged_join`` when the lookup cannot be broadcast.

        Intended for narrow rows and a lookup keyed only by the matrix's ids.
        """
        if can_broadcast(lookup):
            return self.attach(df, lookup, side, how)
        join_fn = partial(paged_join, n_right=self.cells.count())
        return self._hot.join(
            df, lookup, lookup.columns[:1], how, f"{side}_id", join_fn
        )

    def with_means(self, df: DataFrame, how: str = "inner") -> DataFrame:
        """Add the count and mean of each row's user and item. An inner join drops unknown ids."""
        return join_user_item_lookups(df, self.means("user"), self.means("item"), how)


def join_user_item_lookups(
    df: DataFrame, user_lookup: DataFrame, item_lookup: DataFrame, how: str = "inner"
) -> DataFrame:
    """Join user and item lookups like ``lookup_join``, detecting hot keys from ``df`` itself."""
    hot_keys = HotKeys(df, *KEY)
    return hot_keys.join(
        hot_keys.join(df, user_lookup, ["user_id"], how), item_lookup, ["item_id"], how
    )
