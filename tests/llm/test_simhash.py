"""Test SimHash near-duplicate groups against brute-force pairwise comparison."""

import random
from itertools import combinations

import pytest

from corate.llm.hamming import find_spanning_edges
from corate.llm.queries import simhash_components
from corate.llm.simhash import drop_near_duplicates, near_duplicate_groups
from tests.llm.support import (
    CONFLICTING_COLUMN_NAMES,
    EDGE_CASE_DOCS,
    group_near_duplicates,
    documents,
    sort_nulls_first,
    generate_words,
    simhash,
    read_table_rows,
)
from tests.support import make_df, collect_sorted_rows


def expected_groups(rows):
    fingerprints = [(doc_id, simhash(text)) for doc_id, text in rows]
    groups = group_near_duplicates(value for _, value in fingerprints)

    def get_min_doc_id(value):
        return min(
            {
                doc_id
                for doc_id, fingerprint in fingerprints
                if fingerprint in groups[value]
            }
            - {None},
            default=None,
        )

    return sort_nulls_first(
        (doc_id, value, get_min_doc_id(value)) for doc_id, value in fingerprints
    )


def find_connected_components(vertices, edges):
    components = {vertex: {vertex} for vertex in vertices}
    for a, b in edges:
        if components[a] is not components[b]:
            merged = components[a] | components[b]
            components |= dict.fromkeys(merged, merged)
    return components


def test_query_matches_brute_force(spark, sample_dir):
    expected = expected_groups(
        read_table_rows(sample_dir, "documents", "doc_id", "text")
    )
    assert len({row[2] for row in expected}) < len(expected)
    expected_hex = [
        (doc_id, f"{value:016x}", component_id)
        for doc_id, value, component_id in expected
    ]
    assert collect_sorted_rows(simhash_components(spark, sample_dir)) == expected_hex


def test_handles_near_duplicates_edge_cases_and_long_text(strained):
    words = generate_words(1, 1_500)
    rows = [(n, " ".join(words[:n] + ["EDIT"] + words[n:])) for n in range(10, 400, 13)]
    rows += [(n, "Many  exact\ncopies of one text") for n in range(500, 540)]
    rows += [(600, " ".join(generate_words(2, 70_000))), *EDGE_CASE_DOCS]
    actual = near_duplicate_groups(documents(strained, rows))
    actual = collect_sorted_rows(actual.select("doc_id", "fingerprint", "component_id"))
    unsigned = sort_nulls_first(
        (doc_id, value % 2**64, component_id) for doc_id, value, component_id in actual
    )
    assert unsigned == expected_groups(rows)


def test_deduplication_keeps_one_row_per_group_with_all_columns(spark):
    rows = [
        (None, "same text"),
        *[(7, "Same   TEXT")] * 2,
        (8, "same text"),
        *EDGE_CASE_DOCS,
    ]
    deduplicated = collect_sorted_rows(drop_near_duplicates(documents(spark, rows)))
    expected = {(7, "Same   TEXT"), *EDGE_CASE_DOCS} - set(EDGE_CASE_DOCS[1:3])
    assert deduplicated == [
        (*row, *CONFLICTING_COLUMN_NAMES) for row in sort_nulls_first(expected)
    ]


@pytest.mark.parametrize("max_distance, bucket_rows", [(0, 1), (3, 100), (5, 1_000)])
def test_spanning_edges_match_brute_force_components(spark, max_distance, bucket_rows):
    rng = random.Random(max_distance)
    base_fingerprint = rng.getrandbits(64)
    bit_flips = (rng.sample(range(64), rng.randint(1, 6)) for _ in range(700))
    values = {
        (base_fingerprint ^ sum(1 << bit for bit in bits)) - 2**63 for bits in bit_flips
    }
    fingerprints_df = make_df(
        spark, [(value,) for value in values], "fingerprint bigint"
    )
    edges = collect_sorted_rows(
        find_spanning_edges(fingerprints_df, max_distance, bucket_rows)
    )
    assert find_connected_components(values, edges) == group_near_duplicates(
        values, max_distance
    )


def test_dense_component_has_linear_edge_count(spark):
    values = [(1 << a | 1 << b,) for a, b in combinations(range(63), 2)]
    edges = collect_sorted_rows(
        find_spanning_edges(make_df(spark, values, "fingerprint bigint"), 3)
    )
    assert len(values) - 1 <= len(edges) < 10 * len(values)


def test_empty_table(spark):
    assert drop_near_duplicates(documents(spark, [])).count() == 0
