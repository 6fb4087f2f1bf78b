"""Skew-aware joins that stay balanced when one key accounts for a large share of the rows.

A side within Spark's broadcast threshold is broadcast, which is unaffected by skew. Otherwise, hot
keys are detected by sampling and split. The sample only affects partitioning; every row is joined.
Adaptive query execution (AQE) alone is not enough: it does not split a join against an aggregate,
and it measures skew by input bytes, while the cost of a pair join is driven by its output.
"""

from collections.abc import Callable, Sequence
from functools import cached_property

from py4j.java_gateway import JavaObject
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql.functions import (
    broadcast,
    col,
    explode,
    expr,
    isnull,
    lit,
    sequence,
    when,
    xxhash64,
)

from corate.operators.paged_rows import paged_join
from corate.settings import HOT_KEY_ROWS, SHUFFLE_PARTITIONS, TILE_ROWS
from corate.storage import materialize_bucketed

# A key is split if its work exceeds an average task's work divided by this value. There are thus
# at most this many hot keys per shuffle partition, which bounds what is collected to the driver.
_TASK_SHARE_DIVISOR = 8

# Expected number of sampled rows for a key that is just large enough to be split.
_SAMPLED_ROWS = 32

# Rows are salted by a hash of their leading columns, which are their ids. Catalyst's constraint
# inference time doubles with every hashed column that is later renamed.
_SALT_HASH_COLUMNS = 5

# Join strategy for two large tables, called with (left, right, join keys, join type).
Join = Callable[[DataFrame, DataFrame, list[str], str], DataFrame]


def row_join(left: DataFrame, right: DataFrame, keys: list[str], how: str) -> DataFrame:
    return left.join(right, keys, how)


class HotKeys:
    """Lazily detected key values that would overload a task, in columns of the same type."""

    def __init__(self, rows: DataFrame, *columns: str):
        self._keys = rows.select(*columns)

    @cached_property
    def _found(self) -> list[Row]:
        min_rows = HOT_KEY_ROWS.of(self._keys)
        columns = self._keys.columns
        fraction = get_sample_fraction(min_rows)
        sample = self._keys.sample(fraction, seed=0).unpivot([], columns, "name", "key")
        counts = sample.groupBy("name", "key").count()
        candidates = counts.where(f"count >= {min_rows * fraction}")
        return candidates.where(
            col("count") >= _split_threshold(counts, "count") / len(columns)
        ).collect()

    def of(self, column: str) -> list:
        return [row.key for row in self._found if row.name == column]

    def join(
        self,
        rows: DataFrame,
        lookup: DataFrame,
        keys: list[str],
        how: str = "inner",
        like: str | None = None,
        using: Join = row_join,
    ) -> DataFrame:
        """Run a ``lookup_join`` on rows whose ``keys[0]`` has the same skew as a tracked column."""
        if can_broadcast(lookup):
            return rows.join(broadcast(lookup), keys, how)
        hot = self.of(like or keys[0])
        if not hot:
            return using(rows, lookup, keys, how)
        salted = _add_salt(rows, keys, hot)
        replicated = _replicate_for_salts(lookup, keys[0], hot)
        return using(salted, replicated, [*keys, "_salt"], how).drop("_salt")


class BucketedRows:
    """Rows that are salted and shuffled once for repeated joins on the same key."""

    def __init__(self, rows: DataFrame, key: str, hot: Sequence):
        self._key, self._hot = key, hot
        self._rows = materialize_bucketed(_add_salt(rows, [key], hot), [key, "_salt"])

    def join(self, lookup: DataFrame) -> DataFrame:
        """Inner join to a lookup table with one row per key. Only the lookup table is shuffled."""
        replicated = _replicate_for_salts(lookup, self._key, self._hot).hint(
            "shuffle_hash"
        )
        return self._rows.join(replicated, [self._key, "_salt"]).drop("_salt")


def _add_salt(rows: DataFrame, keys: list[str], hot: Sequence) -> DataFrame:
    salt = _deterministic_salt(rows, keys, str(SHUFFLE_PARTITIONS.of(rows)))
    return rows.withColumn("_salt", when(is_hot(keys[0], hot), salt).otherwise(0))


def _replicate_for_salts(lookup: DataFrame, key: str, hot: Sequence) -> DataFrame:
    max_salt = when(is_hot(key, hot), SHUFFLE_PARTITIONS.of(lookup) - 1).otherwise(0)
    return lookup.withColumn("_salt", explode(sequence(lit(0), max_salt)))


def get_sample_fraction(min_rows: int) -> float:
    """Return the sample fraction needed to detect keys with at least ``min_rows`` rows."""
    return min(1.0, _SAMPLED_ROWS / min_rows)


def _split_threshold(keys: DataFrame, cost_expr: str) -> Column:
    """Return the cost at which a key is worth splitting, given the total cost of all ``keys``."""
    divisor = _TASK_SHARE_DIVISOR * SHUFFLE_PARTITIONS.of(keys)
    return keys.selectExpr(f"sum({cost_expr}) / {divisor}").scalar()


def find_hot_keys(rows: DataFrame, column: str) -> list:
    return HotKeys(rows, column).of(column)


def is_hot(column: str, hot: Sequence) -> Column:
    """Return whether the column's value is in ``hot``, which may include None. Never null."""
    non_null_keys = [key for key in hot if key is not None]
    return when(isnull(column), None in hot).otherwise(col(column).isin(non_null_keys))


def can_broadcast(rows: DataFrame) -> bool:
    """Return whether ``rows`` has a small input and no generator, such as explode, in its plan."""
    return (
        _has_small_input(rows)
        and "Generate " not in _get_optimized_plan(rows).toString()
    )


def _has_small_input(rows: DataFrame) -> bool:
    """Whether the stored bytes behind ``rows`` are within ``autoBroadcastJoinThreshold``."""
    threshold = _get_broadcast_threshold(rows)
    return (
        threshold >= 0
        and int(str(_get_optimized_plan(rows).stats().sizeInBytes())) <= threshold
    )


def _get_broadcast_threshold(rows: DataFrame) -> int:
    return (
        rows.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )


def _get_optimized_plan(rows: DataFrame) -> JavaObject:
    return rows._jdf.queryExecution().optimizedPlan()


def choose_task_count(*inputs: DataFrame) -> int:
    """Return the shuffle partition count for a costly stage, capped at the cores for small inputs.

    An explicit count stops AQE from coalescing a small input that produces a large output.
    """
    partitions = SHUFFLE_PARTITIONS.of(inputs[0])
    cores = inputs[0].sparkSession.sparkContext.defaultParallelism
    return (
        cores
        if cores < partitions and all(map(_has_small_input, inputs))
        else partitions
    )


def lookup_join(
    rows: DataFrame, lookup: DataFrame, keys: list[str], how: str = "inner"
) -> DataFrame:
    """Join ``rows`` to a table with a few rows per key, salting the keys that are hot in ``rows``.

    ``how`` is ``inner``, ``left``, ``left_semi`` or ``left_anti``. Hot key detection takes an extra
    scan of ``rows``, so it should be materialized or cheap to compute.
    """
    if len(keys) == 1:
        return HotKeys(rows, *keys).join(rows, lookup, keys, how)
    rows, lookup = (side.withColumn("_key", xxhash64(*keys)) for side in (rows, lookup))
    return HotKeys(rows, "_key").join(rows, lookup, ["_key", *keys], how).drop("_key")


def balanced_join(
    left: DataFrame,
    right: DataFrame,
    keys: list[str],
    cluster_by: Sequence[str] = (),
    in_pages: bool = False,
) -> DataFrame:
    """Run a many-to-many inner join, as a broadcast join if possible and a tiled join otherwise.

    If ``right`` is broadcast, ``left`` is repartitioned by ``cluster_by``, so that grouping by
    those columns does not shuffle the much larger result.
    """
    if can_broadcast(right):
        return left.repartition(choose_task_count(left), *cluster_by).join(
            broadcast(right), keys
        )
    if can_broadcast(left):
        return broadcast(left).join(right, keys)
    return tiled_join(left, right, keys, in_pages)


def tiled_join(
    left: DataFrame, right: DataFrame, keys: list[str], in_pages: bool = False
) -> DataFrame:
    """Run an inner shuffle join that splits each skewed key's rows into a grid of tiles.

    Both inputs are read twice, so they should be materialized or cheap to compute. Use ``in_pages``
    for narrow numeric rows when most of the join output is needed.
    """
    grids = _compute_skewed_key_grids(left, right, keys)
    n_tasks = choose_task_count(left, right)
    if grids is not None:
        left = _assign_tiles(left, grids, keys, own="_down", other="_across")
        right = _assign_tiles(right, grids, keys, own="_across", other="_down")
        keys = [*keys, "_down", "_across"]
    if in_pages:
        return paged_join(left, right, keys).drop("_down", "_across")
    left, right = (side.repartition(n_tasks, *keys) for side in (left, right))
    return left.join(right.hint("merge"), keys).drop("_down", "_across")


def _compute_skewed_key_grids(
    left: DataFrame, right: DataFrame, keys: list[str]
) -> DataFrame | None:
    """Return grid dimensions for the keys that exceed a tile and would overload a task, or None."""
    tile_rows = TILE_ROWS.of(left)
    fraction = get_sample_fraction(tile_rows)
    max_tiles = 4 * SHUFFLE_PARTITIONS.of(left)

    def tile_count_expr(count_col: str) -> str:
        return f"least(greatest(ceil({count_col} / {tile_rows * fraction}), 1), {max_tiles})"

    key = xxhash64(*keys).alias("key")
    counts = (
        left.select(key, expr("true AS is_left"))
        .union(right.select(key, expr("false")))
        .sample(fraction, seed=0)
        .groupBy("key")
        .agg(
            expr("count_if(is_left) AS n_left"),
            expr("count_if(NOT is_left) AS n_right"),
        )
    )
    has_large_input, has_large_output = (
        expr(cost_expr) > _split_threshold(counts, cost_expr)
        for cost_expr in ("n_left + n_right", "double(n_left) * n_right")
    )
    skewed_keys = (
        counts.where(f"greatest(n_left, n_right) > {tile_rows * fraction}")
        .where(has_large_input | has_large_output)
        .selectExpr("key", tile_count_expr("n_left"), tile_count_expr("n_right"))
        .collect()
    )
    if not skewed_keys:
        return None
    values = ", ".join(
        f"({key_hash}L, {height}, {width})" for key_hash, height, width in skewed_keys
    )
    return left.sparkSession.sql(
        f"VALUES {values} AS grids(_key, _down_tiles, _across_tiles)"
    )


def _assign_tiles(
    rows: DataFrame, grids: DataFrame, keys: list[str], own: str, other: str
) -> DataFrame:
    """Salt each row along the ``own`` axis of its key's grid and replicate it along ``other``."""
    return rows.join(broadcast(grids), xxhash64(*keys) == col("_key"), "left").select(
        *rows.columns,
        _deterministic_salt(rows, keys, f"{own}_tiles").alias(own),
        expr(f"explode(sequence(0, coalesce({other}_tiles, 1) - 1)) AS {other}"),
    )


def _deterministic_salt(rows: DataFrame, keys: list[str], n_salts: str) -> Column:
    """Return a zero-based salt hashed from the row's content, so it is stable across retries."""
    hash_columns = [f"`{name}`" for name in rows.columns if name not in keys][
        :_SALT_HASH_COLUMNS
    ]
    return expr(
        f"coalesce(pmod(hash({', '.join(['0', *hash_columns])}), {n_salts}), 0)"
    )
