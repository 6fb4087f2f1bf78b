"""Plain Parquet tables, hash-partitioned by one key column.

Partition names such as ``item_id_hash_of_200=17`` describe the layout, and Spark can read the whole
table directly. Lookups and upserts access only the partitions containing their keys. New tables
have ``spark.sql.shuffle.partitions`` partitions. Concurrent writers are not supported.
"""

import re
from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import expr, first, rank
from pyspark.sql.types import StructType

from corate.operators.paged_rows import can_page, rebalance_rows
from corate.operators.skew import can_broadcast, lookup_join
from corate.settings import SHUFFLE_PARTITIONS
from corate.sources.sinks import finish_publishing, publish, publish_partitions
from corate.storage import Folder

_PARTITION_PATTERN = re.compile(r"(\w+)_hash_of_(\d+)=\d+")


def write_partitioned(
    rows: DataFrame, path: str, key: str, in_pages: bool = False
) -> None:
    """Publish a table, replacing any existing one. Use ``in_pages`` for narrow numeric rows."""
    write = (
        _write_pages
        if in_pages and can_page(rows) and not can_broadcast(rows)
        else _write
    )
    publish(
        rows.sparkSession, path, partial(write, rows, key, SHUFFLE_PARTITIONS.of(rows))
    )


def read_partitioned(
    spark: SparkSession, path: str, schema: str, matching: DataFrame | None = None
) -> DataFrame:
    """Read all rows, or those ``matching`` a column of distinct keys. A missing table is empty."""
    partitions = _list_partitions(spark, path)
    if matching is None or not partitions:
        return _scan_partitions(spark, path, schema, partitions)
    key_partitions = _get_partitions_for_keys(matching, *_layout(partitions))
    rows = _scan_partitions(spark, path, schema, partitions & key_partitions)
    return lookup_join(rows, matching, matching.columns, "left_semi").select(
        *rows.columns
    )


def read_partitions_for_keys(keys: DataFrame, path: str, schema: str) -> DataFrame:
    """Read all rows from the partitions that ``keys`` hash to."""
    partitions = _list_partitions(keys.sparkSession, path)
    key_partitions = (
        _get_partitions_for_keys(keys, *_layout(partitions)) if partitions else set()
    )
    return _scan_partitions(
        keys.sparkSession, path, schema, partitions & key_partitions
    )


def insert(rows: DataFrame, path: str, key: str) -> None:
    """Append rows as new files, which are compacted when an upsert rewrites their partition.

    An interruption may leave a partial append. A missing table is created, partitioned by ``key``.
    """
    if partitions := _list_partitions(rows.sparkSession, path):
        _write(rows, *_layout(partitions), path, mode="append")
    else:
        write_partitioned(rows, path, key)


def upsert(
    changes: DataFrame,
    path: str,
    keys: Sequence[str],
    keep: str = "true",
    by: str | None = None,
) -> None:
    """Upsert the materialized ``changes`` that satisfy the ``keep`` predicate, matching on ``keys``.

    All other changes delete their key. The operation is idempotent. A missing table is created and
    partitioned on ``by``, which must be one of the keys and defaults to the first.
    """
    spark = changes.sparkSession
    partitions = _list_partitions(spark, path)
    if not partitions:
        write_partitioned(changes.where(keep), path, by or keys[0])
        return
    layout = _layout(partitions)
    if affected_partitions := _get_partitions_for_keys(changes, *layout):
        existing_rows = _scan_partitions(
            spark, path, changes.schema, partitions & affected_partitions
        )
        merged = changes.where(keep).unionByName(
            existing_rows.join(changes, list(keys), "left_anti")
        )
        publish_partitions(
            spark, path, partial(_write, merged, *layout), affected_partitions
        )


def upsert_unskewed(
    changes: DataFrame, path: str, keys: Sequence[str], keep: str = "true"
) -> None:
    """Upsert with one shuffle of existing rows. Keys must be unique, with no skew in the first."""
    spark = changes.sparkSession
    partitions = _list_partitions(spark, path)
    if not partitions or can_broadcast(changes):
        upsert(changes, path, keys, keep)
        return
    key, n_partitions = _layout(partitions)
    if affected_partitions := _get_partitions_for_keys(changes, key, n_partitions):
        partition_col, partition_expr = _build_partition_column(key, n_partitions)
        existing_rows = _scan_partitions(
            spark, path, changes.schema, partitions & affected_partitions
        )
        unioned = changes.selectExpr("*", "0 AS _age").union(
            existing_rows.selectExpr("*", "1")
        )
        merged = (
            unioned.withColumn(partition_col, partition_expr)
            .repartition(n_partitions, partition_col)
            .withColumn(
                "_age",
                rank().over(Window.partitionBy(partition_col, *keys).orderBy("_age")),
            )
            .where(f"_age = 1 AND ({keep})")
            .drop("_age")
        )
        publish_partitions(
            spark,
            path,
            merged.write.partitionBy(partition_col).parquet,
            affected_partitions,
        )


def merge(
    changes: DataFrame,
    path: str,
    schema: str,
    carried: Sequence[Column],
    combine: Callable[[DataFrame], DataFrame],
) -> None:
    """Upsert wide rows, shuffling existing rows once and building output rows after the shuffle.

    The table and ``changes`` must be unique on their first column, the key. The changes are full
    outer joined with the ``carried`` expressions of existing rows in the affected partitions.
    ``combine`` adds the table's columns and filters out keys to delete. A missing table is created.
    """
    spark = changes.sparkSession
    key = changes.columns[0]
    partitions = _list_partitions(spark, path)
    n_partitions = (
        _layout(partitions)[1] if partitions else SHUFFLE_PARTITIONS.of(changes)
    )
    affected_partitions = (
        _get_partitions_for_keys(changes, key, n_partitions) if partitions else set()
    )

    def write_merged(staging_path: str) -> None:
        existing_rows = _scan_partitions(
            spark, path, schema, partitions & affected_partitions
        )
        unioned = changes.unionByName(
            existing_rows.select(key, *carried), allowMissingColumns=True
        )
        partition_col, partition_expr = _build_partition_column(key, n_partitions)
        joined = (
            unioned.withColumn(partition_col, partition_expr)
            .repartition(n_partitions, partition_col)
            .groupBy(partition_col, key)
            .agg(
                *[
                    first(column, ignorenulls=True).alias(column)
                    for column in unioned.columns[1:]
                ]
            )
        )
        merged = combine(joined.sortWithinPartitions(partition_col)).select(
            *existing_rows.columns, partition_col
        )
        merged.write.partitionBy(partition_col).parquet(
            staging_path, compression="zstd"
        )

    if not partitions:
        publish(spark, path, write_merged)
    elif affected_partitions:
        publish_partitions(spark, path, write_merged, affected_partitions)


def _list_partitions(spark: SparkSession, path: str) -> set[str]:
    finish_publishing(spark, path)
    return set(filter(_PARTITION_PATTERN.fullmatch, Folder(spark, path).names()))


def _layout(partitions: set[str]) -> tuple[str, int]:
    key, n_partitions = _PARTITION_PATTERN.fullmatch(min(partitions)).groups()
    return key, int(n_partitions)


def _build_partition_column(key: str, n_partitions: int) -> tuple[str, Column]:
    """Return the column name and expression. Keys hash as strings, so type width has no effect."""
    return f"{key}_hash_of_{n_partitions}", expr(
        f"pmod(xxhash64(string({key})), {n_partitions})"
    )


def _get_partitions_for_keys(rows: DataFrame, key: str, n_partitions: int) -> set[str]:
    partition_col, partition_expr = _build_partition_column(key, n_partitions)
    return {
        f"{partition_col}={partition_id}"
        for (partition_id,) in rows.select(partition_expr).distinct().collect()
    }


def _scan_partitions(
    spark: SparkSession, path: str, schema: str | StructType, partitions: set[str]
) -> DataFrame:
    return spark.read.schema(schema).parquet(
        *[f"{path}/{name}" for name in sorted(partitions)]
    )


def _write_pages(rows: DataFrame, key: str, n_partitions: int, path: str) -> None:
    partition_col, partition_expr = _build_partition_column(key, n_partitions)
    rebalance_rows(rows, partition_expr, key).withColumn(
        partition_col, partition_expr
    ).write.partitionBy(partition_col).parquet(path)


def _write(
    rows: DataFrame, key: str, n_partitions: int, path: str, mode: str = "error"
) -> None:
    """Write with a rebalance hint to limit small files and split skewed partitions across tasks."""
    partition_col, partition_expr = _build_partition_column(key, n_partitions)
    rows = rows.withColumn(partition_col, partition_expr).hint(
        "rebalance", partition_col
    )
    rows.write.mode(mode).partitionBy(partition_col).parquet(path)
