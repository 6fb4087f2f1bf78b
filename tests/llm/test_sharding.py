"""Test shard assignment against a cumulative sum over the sorted rows."""

from collections import Counter
from zlib import crc32

import pyarrow.parquet as pq
import pytest

from corate.llm.queries import byte_balanced_shards
from corate.llm.sharding import assign_shards, write_shards
from tests.llm.support import (
    CONFLICTING_COLUMN_NAMES,
    EDGE_CASE_DOCS,
    documents,
    sort_nulls_first,
    read_table_rows,
)
from tests.support import collect_sorted_rows


def cut(rows, n_shards):
    texts = [(doc_id, (text or "").encode()) for doc_id, text in rows]
    sized_rows = sort_nulls_first(
        (doc_id, crc32(text), len(text) + 1) for doc_id, text in texts
    )
    total_bytes = sum(row[2] for row in sized_rows)
    offset = 0
    shard_counts = Counter()
    result = []
    for row in sized_rows:
        shard = int((offset + row[2] / 2) * n_shards // total_bytes)
        result.append((*row, offset, shard, shard_counts[shard]))
        offset, shard_counts[shard] = offset + row[2], shard_counts[shard] + 1
    return result


def test_query_returns_contiguous_balanced_shards(spark, sample_dir):
    expected = cut(read_table_rows(sample_dir, "documents", "doc_id", "text"), 8)
    assert collect_sorted_rows(byte_balanced_shards(spark, sample_dir)) == [
        (doc_id, size, checksum, "bytes", shard, slot, None, offset)
        for doc_id, checksum, size, offset, shard, slot in expected
    ]
    sizes = [sum(row[2] for row in expected if row[4] == shard) for shard in range(8)]
    assert max(abs(size - sum(sizes) / 8) for size in sizes) <= max(
        row[2] for row in expected
    )


@pytest.mark.parametrize("n_shards", [1, 500])
def test_handles_duplicate_oversized_and_edge_case_rows(strained, n_shards):
    rows = (
        [(n, "é" * n) for n in range(60)]
        + [(30, "again")] * 80
        + [(61, "x" * 9_000), *EDGE_CASE_DOCS]
    )
    shards_df = assign_shards(documents(strained, rows), n_shards)
    actual_df = shards_df.select(
        "doc_id", "checksum", "size", "offset", "shard", "slot"
    )
    assert collect_sorted_rows(actual_df) == cut(rows, n_shards)


def test_write_shards_preserves_all_rows_in_order(strained, tmp_path):
    rows = [(n, "x" * (n % 7)) for n in range(100)]
    write_shards(documents(strained, rows[::-1]), 3, str(tmp_path / "shards"))
    files = sorted(tmp_path.glob("shards/shard=*/part-*"))
    written = [row for file in files for row in pq.read_table(file)["row"].to_pylist()]
    assert [tuple(row.values()) for row in written] == [
        (*row, *CONFLICTING_COLUMN_NAMES) for row in rows
    ]
    assert len({file.parent for file in files}) == 3


def test_empty_table(spark):
    assert assign_shards(documents(spark, []), 8).count() == 0
