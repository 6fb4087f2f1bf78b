"""Aggregate very long, narrow numeric tables, such as pair co-occurrences, by partition.

Spark would shuffle a wide partial aggregate for nearly every input row. Here each task packs its
rows into compressed columnar pages by logical partition, and each partition is reduced in NumPy.
"""

import sys
from collections.abc import Callable, Iterator
from itertools import pairwise
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit, pmod, xxhash64

from corate.settings import SHUFFLE_PARTITIONS

# Serialize this module with the task closure, so executors do not need it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

Columns = dict[str, np.ndarray]

# Batch size for packing, and approximate maximum size of a partition to reduce, in values.
_NUMBERS_AT_ONCE = 2**22
_NUMBERS_PER_PART = 2**24

_LEAST_ROWS_PER_TASK = 2**16
_LEAST_PARTS_PER_TASK = 4

# A profile's pairs are salted across one extra partition per this many profile entries.
_ENTRIES_PER_SLICE = 64


def pair_partition_keys() -> list[Column]:
    """Return partition keys that colocate the rows of a sized pair, and usually of an ``id_a``."""
    return [
        F.col("id_a"),
        expr(f"pmod(hash(id_b), size_a DIV {_ENTRIES_PER_SLICE} + 1)"),
    ]


def reduce_by_partition(
    rows: DataFrame,
    values: dict[str, Column],
    partition_keys: list[Column],
    n_rows: float,
    reducer: Callable[[Columns], Columns],
    schema: str,
) -> DataFrame:
    """Partition rows by ``partition_keys`` and apply ``reducer`` to each partition's ``values``.

    Values are non-null integers, or doubles whose nulls arrive as NaN. ``n_rows`` is an upper bound
    on the row count. It determines the number of partitions, so that each fits in a task's memory.
    """
    n_tasks = min(SHUFFLE_PARTITIONS.of(rows), int(n_rows) // _LEAST_ROWS_PER_TASK + 1)
    n_parts = max(
        _LEAST_PARTS_PER_TASK * n_tasks, ceil(n_rows * len(values) / _NUMBERS_PER_PART)
    )
    part = pmod(xxhash64(*partition_keys), lit(n_parts))
    rows = rows.select(
        *[value.alias(name) for name, value in values.items()], part.alias("part")
    )
    dtypes = {
        name: np.float64 if dtype == "double" else np.int64
        for name, dtype in rows.dtypes[:-1]
    }

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer, n_values = [], 0
        for batch in batches:
            buffer.append(batch)
            n_values += len(batch) * len(dtypes)
            if n_values >= _NUMBERS_AT_ONCE:
                yield _encode_pages(pa.Table.from_batches(buffer), dtypes)
                buffer, n_values = [], 0
        if n_values:
            yield _encode_pages(pa.Table.from_batches(buffer), dtypes)

    pages = rows.mapInArrow(pack, "part bigint, n_rows bigint, data binary")
    grouped = pages.repartition(n_tasks, "part").groupBy("part")
    return grouped.applyInArrow(
        lambda group: pa.table(reducer(_decode_pages(group, dtypes))), schema
    )


def factorize_pairs(
    left: np.ndarray, right: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return a representative row index for each distinct pair, and the pair code of each row."""
    high, low = (
        pa.array(side).dictionary_encode().indices.to_numpy() for side in (left, right)
    )
    uniques, codes = np.unique(
        high.astype(np.int64) * len(low) + low, return_inverse=True
    )
    row_indices = np.empty(len(uniques), np.int64)
    row_indices[codes] = np.arange(len(codes))
    return row_indices, codes


def _encode_pages(rows: pa.Table, dtypes: dict[str, type]) -> pa.RecordBatch:
    """Encode one page per partition, sorted by the first column and compressed as byte planes."""
    parts = rows["part"].to_numpy()
    sort_indices = np.lexsort((rows[0].to_numpy(), parts))
    parts, counts = np.unique(parts, return_counts=True)
    planes = np.empty((len(dtypes), 8, len(rows)), np.uint8)
    for column_planes, (name, dtype) in zip(planes, dtypes.items()):
        column_planes[:] = (
            np.asarray(rows[name].to_numpy(), dtype)[sort_indices]
            .view(np.uint8)
            .reshape(-1, 8)
            .T
        )
    data = [
        pa.compress(planes[:, :, start:stop].copy().ravel(), "zstd", asbytes=True)
        for start, stop in pairwise([0, *counts.cumsum()])
    ]
    return pa.record_batch(
        {"part": parts, "n_rows": counts, "data": pa.array(data, pa.binary())}
    )


def _decode_pages(pages: pa.Table, dtypes: dict[str, type]) -> Columns:
    offsets = [0, *pages["n_rows"].to_numpy().cumsum()]
    planes = np.empty((len(dtypes), 8, offsets[-1]), np.uint8)
    for (start, stop), data in zip(pairwise(offsets), pages["data"]):
        page = pa.decompress(data.as_py(), 8 * len(dtypes) * (stop - start), "zstd")
        planes[:, :, start:stop] = np.frombuffer(page, np.uint8).reshape(
            len(dtypes), 8, -1
        )
    for column_planes in planes:
        column_planes.ravel()[:] = np.stack(column_planes, axis=1).ravel()
    return {
        name: col.ravel().view(dtype)
        for col, (name, dtype) in zip(planes, dtypes.items())
    }
