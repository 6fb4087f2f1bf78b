"""Split a corpus into contiguous shards of nearly equal byte size.

Rows are range-partitioned by ``doc_id``. A row's global byte offset is the running sum within its
range plus the totals of all preceding ranges. Only those totals, one row per range, are ever
shuffled to a single task.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    expr,
    monotonically_increasing_id,
    row_number,
    struct,
    zeroifnull,
)

from corate.llm.corpus import with_doc_key
from corate.operators.ordering import partition_by_range
from corate.sources.sinks import publish
from corate.storage import materialize

# The serial number breaks ties between duplicate rows, so a range boundary can fall between them.
_SORT_COLUMNS = ["doc_id", "checksum", "size", "serial"]


def assign_shards(docs: DataFrame, n_shards: int, *extra_cols: Column) -> DataFrame:
    """Return (doc_id, checksum, size, offset, shard, slot) and ``extra_cols`` for each row.

    ``size`` is the text's UTF-8 length plus one separator byte, so a null or empty text has size 1.
    ``offset`` is the total size of the preceding rows, ordered by ``doc_id`` with nulls first and
    ties broken by the text's CRC-32 ``checksum``. Shard boundaries are evenly spaced byte offsets,
    and a row is assigned to the shard containing its midpoint. A shard therefore differs from its
    target size by at most the largest row, and may be empty. ``slot`` is the zero-based row index
    within a shard. Duplicate texts and duplicate rows each get their own slot.
    """
    if n_shards < 1:
        raise ValueError("n_shards must be positive")
    rows = with_doc_key(docs, *extra_cols).withColumn(
        "size", expr("octet_length(text) + 1L")
    )
    rows = rows.drop("doc_key", "text")
    numbered_rows = materialize(
        rows.withColumn("serial", monotonically_increasing_id())
    )
    doubled_midpoint = "CAST(2 * offset + size AS decimal(20))"
    sharded_rows = materialize(
        _with_prefix_sums(partition_by_range(numbered_rows, _SORT_COLUMNS)).withColumn(
            "shard", expr(f"int({doubled_midpoint} * {n_shards} DIV (2 * all_bytes))")
        )
    )
    shard_starts = sharded_rows.groupBy("shard").agg(expr("min(index) AS start"))
    return sharded_rows.join(broadcast(shard_starts), "shard").select(
        *rows.columns, "offset", "shard", expr("index - start AS slot")
    )


def write_shards(docs: DataFrame, n_shards: int, path: str) -> None:
    """Publish a ``shard=<n>`` partition of (slot, row) Parquet files for each non-empty shard.

    A large shard is written by multiple tasks; reading its files in name order gives slot order.
    """
    rows = assign_shards(docs, n_shards, struct("*").alias("row")).select(
        "shard", "slot", "row"
    )
    writer = rows.orderBy("shard", "slot").write.partitionBy("shard")
    publish(docs.sparkSession, path, writer.parquet)


def _with_prefix_sums(partitioned: DataFrame) -> DataFrame:
    """Add each row's global byte ``offset`` and row ``index``, and the total size ``all_bytes``."""
    range_window = Window.orderBy("_range")
    preceding_ranges = range_window.rowsBetween(Window.unboundedPreceding, -1)
    all_ranges = range_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    range_totals = (
        partitioned.groupBy("_range")
        .agg(expr("sum(size) AS n_bytes"), expr("count(*) AS n_rows"))
        .select(
            "_range",
            zeroifnull(F.sum("n_bytes").over(preceding_ranges)).alias("bytes_before"),
            zeroifnull(F.sum("n_rows").over(preceding_ranges)).alias("rows_before"),
            F.sum("n_bytes").over(all_ranges).alias("all_bytes"),
        )
    )
    running_window = (
        Window.partitionBy("_range")
        .orderBy(*_SORT_COLUMNS)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return partitioned.join(broadcast(range_totals), "_range").withColumns(
        {
            "offset": expr("bytes_before - size") + F.sum("size").over(running_window),
            "index": expr("rows_before - 1") + row_number().over(running_window),
        }
    )
