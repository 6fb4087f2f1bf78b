"""Shuffle and join long, narrow numeric tables, such as ratings, as compressed columnar pages.

Spark's row-based shuffle takes several times the bytes of a sorted, compressed columnar layout.
Here each task packs its rows into pages by logical partition (``part``), and Spark shuffles and
sorts those pages.
"""

import sys
from collections.abc import Iterable, Iterator
from itertools import groupby, pairwise
from math import ceil
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, lit, pmod, xxhash64

from corate.settings import SHUFFLE_PARTITIONS

# Serialize this module with the task closure, so executors do not need it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_WIDENED = dict.fromkeys(["boolean", "tinyint", "smallint", "int", "bigint"], "bigint")
_WIDENED |= dict.fromkeys(["float", "double"], "double")

# Batch size for packing and joining, and target size of a join's right-side partition, in values.
_NUMBERS_AT_ONCE = 2**21
_NUMBERS_PER_PART = 2**23

_MULTIPLIER = np.int64(0x2545F4914F6CDD1D)


def can_page(rows: DataFrame) -> bool:
    return all(dtype in _WIDENED for _, dtype in rows.dtypes)


def page_schema(rows: DataFrame) -> pa.Schema:
    """Return the Arrow schema that ``unpack_pages`` produces: 64-bit integers and doubles."""
    arrow_types = {"bigint": pa.int64(), "double": pa.float64()}
    return pa.schema(
        [(name, arrow_types[_WIDENED[dtype]]) for name, dtype in rows.dtypes]
    )


def pack_pages(rows: DataFrame, part: Column, sort_by: str) -> DataFrame:
    """Pack rows into (part, n_rows, data) pages by integer ``part``, each sorted by ``sort_by``."""
    schema = page_schema(rows)

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer, n_values = [], 0
        for batch in batches:
            buffer.append(batch)
            n_values += len(batch) * len(schema)
            if n_values >= _NUMBERS_AT_ONCE:
                yield _encode_pages(
                    pa.Table.from_batches(buffer), schema.names, sort_by
                )
                buffer, n_values = [], 0
        if n_values:
            yield _encode_pages(pa.Table.from_batches(buffer), schema.names, sort_by)

    widened_columns = [col(name).cast(_WIDENED[dtype]) for name, dtype in rows.dtypes]
    rows = rows.select(*widened_columns, part.cast("bigint").alias("_part"))
    return rows.mapInArrow(pack, "part bigint, n_rows bigint, data binary")


def unpack_pages(pages: Iterable[dict], schema: pa.Schema) -> pa.Table:
    """Decode pages into a single Arrow table. Runs inside a task."""
    batches = []
    for page in pages:
        data = pa.decompress(page["data"], 9 * len(schema) * page["n_rows"], "zstd")
        columns = [
            pa.array(
                np.stack(column_planes[:8], axis=1)
                .view(dtype.to_pandas_dtype())
                .ravel(),
                mask=column_planes[8].view(bool) if column_planes[8].any() else None,
            )
            for column_planes, dtype in zip(
                np.frombuffer(data, np.uint8).reshape(len(schema), 9, -1), schema.types
            )
        ]
        batches.append(pa.record_batch(columns, schema=schema))
    return pa.Table.from_batches(batches, schema).combine_chunks()


def rebalance_rows(rows: DataFrame, part: Column, sort_by: str) -> DataFrame:
    """Colocate the rows of each ``part`` in few tasks. Spark splits oversized partitions."""
    schema = page_schema(rows)

    def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for page in _iter_pages(batches):
            yield from unpack_pages([page], schema).to_batches()

    pages = pack_pages(rows, part, sort_by).hint("rebalance", "part")
    return _restore_column_types(
        pages.mapInArrow(unpack, _widen_schema(rows.dtypes)), rows.dtypes
    )


def paged_join(
    left: DataFrame,
    right: DataFrame,
    keys: list[str],
    how: str = "inner",
    n_right: float | None = None,
    part_by: list[Column] | None = None,
) -> DataFrame:
    """Run the paged equivalent of ``left.join``, for ``inner``, ``left_semi`` or ``left_anti``.

    Each task holds one partition of ``right`` in memory and streams the pages of ``left`` against
    it. Callers must handle key skew. ``right`` is counted unless ``n_right`` gives an upper bound
    on its row count. Rows are partitioned by all join keys, or by the key expressions in
    ``part_by``. Falls back to Spark's join for non-numeric columns or non-integer keys.
    """
    if how not in ("inner", "left_semi", "left_anti"):
        raise ValueError(f"A join in pages cannot be {how}")
    key_types = {
        _WIDENED.get(dict(side.dtypes)[key]) for side in (left, right) for key in keys
    }
    if not (can_page(left) and can_page(right) and key_types == {"bigint"}):
        return left.join(right, keys, how)

    n_right = right.count() if n_right is None else n_right
    right = (right if how == "inner" else right.select(*keys)).dropna(subset=keys)
    left = left.select(*keys, *[name for name in left.columns if name not in keys])
    left_schema = page_schema(left)
    right_schema = page_schema(right)
    n_tasks = SHUFFLE_PARTITIONS.of(left)
    n_parts = n_tasks * max(
        1, ceil(n_right * len(right_schema) / _NUMBERS_PER_PART / n_tasks)
    )

    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, pages in groupby(_iter_pages(batches), itemgetter("part")):
            index = _HashIndex(right_schema.empty_table(), keys)
            for is_left, side_pages in groupby(pages, itemgetter("is_left")):
                if not is_left:
                    index = _HashIndex(unpack_pages(side_pages, right_schema), keys)
                    continue
                for page in side_pages:
                    for joined in index.joined(unpack_pages([page], left_schema), how):
                        yield from joined.to_batches()

    # The leading constant keeps the partitioning independent of any earlier hash of the same keys.
    key_hash = xxhash64(
        lit("pages"), *[c.cast("bigint") for c in part_by or map(col, keys)]
    )
    part = pmod(key_hash, lit(n_parts))
    pages = pack_pages(left, part, keys[0]).withColumn("is_left", lit(True))
    pages = pages.union(
        pack_pages(right, part, keys[0]).withColumn("is_left", lit(False))
    )
    pages = pages.repartitionById(n_tasks, expr(f"int(part % {n_tasks})"))
    columns = left.dtypes + right.drop(*keys).dtypes
    joined = pages.sortWithinPartitions("part", "is_left").mapInArrow(
        join, _widen_schema(columns)
    )
    return _restore_column_types(joined, columns)


class _HashIndex:
    """Index over one partition of a join's right (build) side, sorted by join key hash."""

    def __init__(self, rows: pa.Table, keys: list[str]):
        self._keys = keys
        hashes = self._codes_of(rows)
        sort_indices = np.argsort(hashes, kind="stable")
        self._codes = hashes[sort_indices]
        self._rows = rows.take(sort_indices)

    def joined(self, rows: pa.Table, how: str) -> Iterator[pa.Table]:
        is_matched = np.zeros(len(rows), bool)
        payload = self._rows.drop_columns(self._keys)
        for left_idx, right_idx in self._matches(rows):
            is_matched[left_idx] = True
            if how == "inner":
                columns = [
                    *rows.take(left_idx).columns,
                    *(c.take(right_idx) for c in payload.columns),
                ]
                yield pa.table(columns, names=rows.column_names + payload.column_names)
        if how != "inner":
            yield rows.filter(is_matched == (how == "left_semi"))

    def _matches(self, rows: pa.Table) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the (left, right) indices of rows with equal join keys, in bounded batches."""
        hashes = self._codes_of(rows)
        starts, stops = (
            np.searchsorted(self._codes, hashes, side) for side in ("left", "right")
        )
        end_offsets = (stops - starts).cumsum()
        batch_size = _NUMBERS_AT_ONCE // (rows.num_columns + self._rows.num_columns) + 1
        for batch_start in range(0, end_offsets[-1], batch_size):
            pair_idx = np.arange(
                batch_start, min(batch_start + batch_size, end_offsets[-1])
            )
            left_idx = np.searchsorted(end_offsets, pair_idx, "right")
            right_idx = stops[left_idx] - (end_offsets[left_idx] - pair_idx)
            is_equal = np.ones(len(pair_idx), bool)
            for key in self._keys:
                left_values = rows[key].take(left_idx)
                is_equal &= left_values.is_valid().to_numpy()
                is_equal &= _to_numpy(left_values) == _to_numpy(
                    self._rows[key].take(right_idx)
                )
            yield left_idx[is_equal], right_idx[is_equal]

    def _codes_of(self, rows: pa.Table) -> np.ndarray:
        hashes = np.zeros(len(rows), np.int64)
        for key in reversed(self._keys):
            hashes = hashes * _MULTIPLIER + _to_numpy(rows[key])
        return hashes


def _encode_pages(rows: pa.Table, names: list[str], sort_by: str) -> pa.RecordBatch:
    """Encode one page per partition, storing each column as eight byte planes and a null mask."""
    sort_indices = np.lexsort((_to_numpy(rows[sort_by]), _to_numpy(rows["_part"])))
    parts, counts = np.unique(_to_numpy(rows["_part"]), return_counts=True)
    planes = np.zeros((len(names), 9, len(rows)), np.uint8)
    for column_planes, name in zip(planes, names):
        column_planes[:8] = (
            _to_numpy(rows[name])[sort_indices].view(np.uint8).reshape(-1, 8).T
        )
        if rows[name].null_count:
            column_planes[8] = rows[name].is_null().to_numpy()[sort_indices]
    data = [
        pa.compress(planes[:, :, start:stop].copy().ravel(), "zstd", asbytes=True)
        for start, stop in pairwise([0, *counts.cumsum()])
    ]
    return pa.record_batch(
        {"part": parts, "n_rows": counts, "data": pa.array(data, pa.binary())}
    )


def _to_numpy(column: pa.ChunkedArray) -> np.ndarray:
    return (column.fill_null(0) if column.null_count else column).to_numpy()


def _iter_pages(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    return (page for batch in batches for page in batch.to_pylist())


def _widen_schema(columns: list[tuple[str, str]]) -> str:
    return ", ".join(f"`{name}` {_WIDENED[dtype]}" for name, dtype in columns)


def _restore_column_types(rows: DataFrame, columns: list[tuple[str, str]]) -> DataFrame:
    return rows.select(*[col(name).cast(dtype) for name, dtype in columns])
