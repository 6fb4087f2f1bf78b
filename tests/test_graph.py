"""Tests and brute-force reference implementations for connected components and k-cores."""

import random
from collections import Counter

import pytest

from corate.operators.graph import label_connected_components, compute_k_core
from tests.support import make_df, make_rating_matrix, collect_sorted_rows


def find_connected_components(nodes, edges):
    components = {node: frozenset([node]) for node in nodes}
    for a, b in edges:
        if b not in components[a]:
            merged = components[a] | components[b]
            components.update(dict.fromkeys(merged, merged))
    return components


def reference_k_core(cells, min_degree):
    while True:
        user_degrees, item_degrees = Counter(row[0] for row in cells), Counter(
            row[1] for row in cells
        )
        remaining_cells = [
            row
            for row in cells
            if min(user_degrees[row[0]], item_degrees[row[1]]) >= min_degree
        ]
        if len(remaining_cells) == len(cells):
            return sorted(remaining_cells)
        cells = remaining_cells


def test_each_long_chain_forms_one_component(strained):
    ids = random.Random(0).sample(range(10_000), 200)
    chains = [ids[:150], ids[150:]]
    edges = [edge for chain in chains for edge in zip(chain, chain[1:])]
    labels = dict(
        collect_sorted_rows(
            label_connected_components(
                make_df(strained, edges, "id_a bigint, id_b bigint")
            )
        )
    )
    assert [len({labels[node] for node in chain}) for chain in (*chains, ids)] == [
        1,
        1,
        2,
    ]


def test_k_core_prunes_chain_and_keeps_cycle(spark):
    cycle = [(n, (n + step) % 6, 1.0) for n in range(6) for step in (0, 1)]
    chain = [(0, 10, 1.0)] + [
        (n, n + step, 1.0) for n in range(10, 400) for step in (0, 1)
    ]
    assert collect_sorted_rows(
        compute_k_core(make_rating_matrix(spark, cycle + chain), min_degree=2)
    ) == sorted(cycle)
