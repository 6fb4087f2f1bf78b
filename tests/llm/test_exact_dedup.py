"""Test exact deduplication against a reference that groups texts in a dictionary."""

from collections import defaultdict
from hashlib import sha256

import numpy as np
import pytest
from pyspark.sql.functions import lit, sha2, unhex

from corate.llm import exact_dedup
from corate.llm.digest_index import SHARD_DIGESTS, DigestIndex
from corate.llm.exact_dedup import (
    exact_duplicate_groups,
    extend_history,
    find_incremental_duplicates,
    index_history,
    select_retained_documents,
)
from corate.llm.perfect_hash import PerfectHash
from corate.llm.queries import exact_duplicates
from corate.llm.queries_sql import EXACT_DUPLICATES
from tests.llm.support import (
    CONFLICTING_COLUMN_NAMES,
    EDGE_CASE_DOCS,
    documents,
    sort_nulls_first,
    run_sql,
    read_table_rows,
)
from tests.support import assert_same_table, collect_sorted_rows

GROUP = ["doc_id", "keep_id", "group_size", "kept"]

# Synthetic texts: a hot key, near-duplicates, and long texts that differ only in the last character.
ROWS = [
    *[(n, "the same text") for n in range(0, 120, 2)],
    *[(n, f"text {n % 35}") for n in range(1, 120, 2)],
    *enumerate(["The same text", "the same text ", "é", "é"], 200),
    *enumerate(["long " * 200_000 + suffix for suffix in "aba"], 300),
    (None, "the same text"),
    *EDGE_CASE_DOCS,
]


def reference_duplicate_groups(rows):
    ids_by_text = defaultdict(list)
    for doc_id, text in sort_nulls_first(rows):
        ids_by_text[text or ""].append(doc_id)
    return sort_nulls_first(
        (
            doc_id,
            group[-1],
            len(group),
            n == len(group),
            sha256(text.encode()).hexdigest(),
        )
        for text, group in ids_by_text.items()
        for n, doc_id in enumerate(group, 1)
    )


@pytest.mark.parametrize("n_keys", [0, 1, 2, 3, 50_000])
def test_hash_is_minimal_and_perfect(n_keys):
    keys = np.zeros((n_keys, 4), np.uint64)
    keys[:, 3] = np.arange(n_keys, dtype=np.uint64) << 40
    perfect_hash = PerfectHash.of(keys)
    assert sorted(perfect_hash.slots(keys)) == list(range(n_keys))
    assert 8 * len(perfect_hash.bits) <= 3.5 * n_keys + 64
    assert set(perfect_hash.slots(np.ones((5, 4), np.uint64))) <= set(range(-1, n_keys))


def test_query_matches_brute_force_and_sql(spark, sample_dir):
    result_df = exact_duplicates(spark, sample_dir)
    expected = reference_duplicate_groups(
        read_table_rows(sample_dir, "documents", "doc_id", "text")
    )
    assert collect_sorted_rows(result_df) == expected and not all(
        row[3] for row in expected
    )
    assert_same_table(result_df.toArrow(), run_sql(sample_dir, EXACT_DUPLICATES))


def test_handles_skew_edge_cases_and_conflicting_column_names(strained):
    docs_df = documents(strained, ROWS)
    expected = reference_duplicate_groups(ROWS)
    groups_df = exact_duplicate_groups(docs_df)
    assert (
        collect_sorted_rows(groups_df.selectExpr(*GROUP, "lower(hex(digest))"))
        == expected
    )
    retained_df = select_retained_documents(docs_df, groups_df)
    assert retained_df.columns == docs_df.columns
    assert collect_sorted_rows(retained_df.drop("text")) == [
        (row[0], *CONFLICTING_COLUMN_NAMES) for row in expected if row[3]
    ]


def test_digest_collisions_do_not_merge_distinct_texts(spark, monkeypatch):
    monkeypatch.setattr(
        exact_dedup, "_digest", lambda text: unhex(sha2(lit("all"), 256))
    )
    groups_df = exact_duplicate_groups(documents(spark, ROWS))
    assert collect_sorted_rows(groups_df.select(*GROUP)) == [
        row[:4] for row in reference_duplicate_groups(ROWS)
    ]


def test_incremental_dedup_drops_texts_already_in_history(spark, tmp_path):
    session = spark.newSession()
    session.conf.set(SHARD_DIGESTS.key, "4")
    history_rows = [(1, "known"), (2, "known"), (3, "sent again"), (4, "withdrawn")]
    new_rows = [
        (9, "known"),
        (3, "sent again"),
        (7, "new"),
        (8, "new"),
        (6, "withdrawn"),
    ]
    unique_rows = [(n, f"other {n}") for n in range(100, 300)]
    index_history(documents(session, history_rows), f"{tmp_path}/index")
    index = DigestIndex(session, f"{tmp_path}/index")
    history_df = documents(session, history_rows[:3])
    assert index.shards.selectExpr(
        "sum(size(winners))", "sum(length(digests))"
    ).first() == (3, 96)
    groups_df = find_incremental_duplicates(
        documents(session, new_rows + unique_rows), index, history_df
    )
    assert collect_sorted_rows(groups_df.select(*GROUP, "in_history")) == [
        (3, 3, 1, False, True),
        (6, 6, 1, True, False),
        (7, 8, 2, False, False),
        (8, 8, 2, True, False),
        (9, 2, 1, False, True),
        *[(n, n, 1, True, False) for n, _ in unique_rows],
    ]


def test_extended_index_covers_texts_from_all_batches(spark, tmp_path):
    index_dir = f"{tmp_path}/index"
    history_rows = [(n, f"old {n}") for n in range(40)]
    new_rows = [
        (50, "old 1"),
        (51, "withdrawn"),
        (52, "new"),
        (53, "new"),
        (None, None),
    ]
    index = index_history(
        documents(spark, [*history_rows, (99, "withdrawn")]), index_dir
    )
    groups_df = find_incremental_duplicates(
        documents(spark, new_rows), index, documents(spark, history_rows)
    )
    for batch_df in (groups_df, groups_df, groups_df.limit(0)):
        index = extend_history(index, batch_df, index_dir)

    indexed_rows = [*history_rows, (51, "withdrawn"), (53, "new"), (None, "")]
    entries_df = index.entries().selectExpr("winner.doc_id", "lower(hex(digest))")
    assert collect_sorted_rows(entries_df) == sort_nulls_first(
        (n, sha256(text.encode()).hexdigest()) for n, text in indexed_rows
    )
    next_batch_df = documents(
        spark, [(60, "new"), (61, "withdrawn"), (62, "old 1"), (63, "newer")]
    )
    result_df = find_incremental_duplicates(
        next_batch_df, index, documents(spark, indexed_rows)
    )
    assert collect_sorted_rows(result_df.select("doc_id", "keep_id")) == [
        (60, 53),
        (61, 51),
        (62, 1),
        (63, 63),
    ]


@pytest.mark.parametrize("rows", [[], [(None, None), (None, "")]])
def test_empty_table_and_all_null_ids(spark, rows):
    groups_df = exact_duplicate_groups(documents(spark, rows))
    assert collect_sorted_rows(groups_df.select(*GROUP)) == [
        row[:4] for row in reference_duplicate_groups(rows)
    ]
