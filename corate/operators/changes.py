"""Validate and apply the change feed (CDC), whose rows may be invalid, late or duplicated."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr, isnull, when

from corate.functions.numeric import is_finite
from corate.operators.cleaning import HAS_KEY
from corate.operators.matrix import KEY
from corate.operators.skew import Join, row_join


def invalid_reason() -> Column:
    """Return the reason a change fails validation, or null if it is valid."""
    return (
        when(~expr(HAS_KEY), "missing id")
        .when(isnull("changed_at"), "missing time")
        .when(expr("kind IS NULL OR kind NOT IN ('put', 'delete')"), "unknown kind")
        .when(expr("kind = 'put'") & ~is_finite("rating"), "no finite rating")
    )


def get_invalid_changes(changes: DataFrame) -> DataFrame:
    """Return the distinct changes that fail validation, with a ``reason`` column."""
    return (
        changes.withColumn("reason", invalid_reason())
        .where("reason IS NOT NULL")
        .distinct()
    )


def get_latest_changes(changes: DataFrame) -> DataFrame:
    """Return the latest valid change per key as (user_id, item_id, rating, change_id, changed_at).

    Deletes have a null rating.
    """
    valid = changes.where(invalid_reason().isNull())
    return get_latest_per_key(
        valid.withColumn("rating", expr("IF(kind = 'put', rating, NULL)"))
    )


def get_latest_per_key(versions: DataFrame) -> DataFrame:
    """Return the row with the greatest (changed_at, change_id) per key. Nulls sort lowest."""
    return (
        versions.groupBy(*KEY)
        .agg(expr("max(struct(changed_at, change_id, rating)) AS latest"))
        .select(*KEY, "latest.rating", "latest.change_id", "latest.changed_at")
    )


def apply_changes(
    cells: DataFrame, latest_changes: DataFrame, using: Join = row_join
) -> DataFrame:
    """Merge the upserts and deletes from ``get_latest_changes`` into ``cells``."""
    upserts = latest_changes.where("rating IS NOT NULL").select(*cells.columns)
    return using(cells, latest_changes, KEY, "left_anti").unionByName(upserts)
