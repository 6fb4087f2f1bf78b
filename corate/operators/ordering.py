"""Ranks and running totals within groups of any size.

A window function processes each group in a single task, so large groups are range-partitioned by
sort order. The window runs on each range separately, and the results are offset by the totals of
the preceding ranges.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, row_number, spark_partition_id, zeroifnull

from corate.operators.skew import is_hot, choose_task_count
from corate.storage import materialize

Order = Sequence[Column | str]


def top_k(df: DataFrame, keys: Sequence[str], order: Order, k: int) -> DataFrame:
    """Return the first ``k`` rows of each group, with a 1-based ``position``.

    Spark also applies the limit before the shuffle, so a hot group sends only ``k`` rows per task.
    """
    window = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("position", row_number().over(window)).where(
        f"position <= {k}"
    )


def with_index(
    df: DataFrame, keys: Sequence[str], order: Order, hot: Sequence | None = None
) -> DataFrame:
    """Add ``index``, the 0-based row number within each group. ``order`` must have no ties.

    ``hot`` lists the values of ``keys[0]`` with large groups; None treats every group as large.
    """

    def add_row_index(subset: DataFrame, partition_keys: Sequence[str]) -> DataFrame:
        window = Window.partitionBy(*partition_keys).orderBy(*order)
        return subset.withColumn("index", row_number().over(window).cast("bigint") - 1)

    if hot is not None and not hot:
        return add_row_index(df, keys)
    hot_df = df if hot is None else df.where(is_hot(keys[0], hot))
    partitioned = partition_by_range(hot_df, [*keys, *order])
    indexed = _add_range_offsets(
        add_row_index(partitioned, [*keys, "_range"]), partitioned, keys, {"index": "1"}
    )
    indexed = indexed.select(*df.columns, "index")
    if hot is None:
        return indexed
    return indexed.union(add_row_index(df.where(~is_hot(keys[0], hot)), keys))


def with_prior_totals(
    df: DataFrame, key: str, time_col: str, totals: dict[str, str], hot: Sequence
) -> DataFrame:
    """Add running sums over rows with the same key and a strictly smaller integer ``time_col``.

    ``totals`` maps each output column to the expression to sum. An empty sum is 0.
    """

    def add_running_totals(
        subset: DataFrame, partition_keys: Sequence[str]
    ) -> DataFrame:
        window = Window.partitionBy(*partition_keys).orderBy(time_col)
        prior_window = window.rangeBetween(Window.unboundedPreceding, -1)
        sums = {
            name: F.expr(f"sum({expr})").over(prior_window)
            for name, expr in totals.items()
        }
        return subset.withColumns(
            {name: zeroifnull(total) for name, total in sums.items()}
        )

    if not hot:
        return add_running_totals(df, [key])
    # The hash lets rows with equal timestamps span ranges. They must not count toward each other's
    # totals, so their contribution is subtracted from the offset.
    partitioned = partition_by_range(
        df.where(is_hot(key, hot)), [key, time_col, F.hash(*df.columns)]
    )
    with_offsets = _add_range_offsets(
        add_running_totals(partitioned, [key, "_range"]), partitioned, [key], totals
    )
    tie_corrections = {name: f"-({expr})" for name, expr in totals.items()}
    hot_df = _add_range_offsets(
        with_offsets, partitioned, [key, time_col], tie_corrections
    ).drop("_range")
    return add_running_totals(df.where(~is_hot(key, hot)), [key]).unionByName(hot_df)


def partition_by_range(df: DataFrame, order: Order) -> DataFrame:
    """Range-partition by ``order`` and add the partition id as ``_range``.

    The result is materialized because Spark resamples the boundaries on every evaluation.
    """
    partitioned = df.repartitionByRange(choose_task_count(df), *order)
    return materialize(partitioned.withColumn("_range", spark_partition_id()))


def _add_range_offsets(
    windowed: DataFrame,
    partitioned: DataFrame,
    keys: Sequence[str],
    totals: dict[str, str],
) -> DataFrame:
    """Offset each column in ``totals`` by its group's total over the preceding ranges."""
    window = (
        Window.partitionBy(*keys)
        .orderBy("_range")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    offsets = (
        partitioned.groupBy(*keys, "_range")
        .agg(*[F.expr(f"sum({expr}) AS _{name}") for name, expr in totals.items()])
        .withColumns({f"_{name}": F.sum(f"_{name}").over(window) for name in totals})
        .dropna(how="all", subset=[f"_{name}" for name in totals])
    )
    # Only a range's first group can start in an earlier range, so at most one row per range is
    # broadcast.
    return (
        windowed.join(broadcast(offsets), [*keys, "_range"], "left")
        .withColumns(
            {name: F.expr(f"{name} + coalesce(_{name}, 0)") for name in totals}
        )
        .drop(*[f"_{name}" for name in totals])
    )
