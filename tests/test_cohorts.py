"""Test the tree search for correlated users against all-pairs scoring, and check how it scales."""

import random

import numpy as np
import pytest

from corate.operators import coratings, top_correlated
from corate.settings import COHORT_CLASSES, MAX_TAIL_LENGTH, TILE_ROWS
from tests.test_top_correlated import assert_equal_to_all_pairs

DIRECTIONS_SCHEMA = "space string, id bigint, vector array<double>"


def reference_nearest_neighbors(queries, points, k):
    candidates = {}
    for space, query_id, query_vector in queries:
        scores = [
            (round(np.dot(query_vector, v), 9), point_id)
            for point_space, point_id, v in points
            if point_space == space
        ]
        candidates.setdefault(query_id, []).extend(
            pair for pair in scores if pair[0] > 0
        )
    return sorted(
        (query_id, point_id, rank)
        for query_id, scores in candidates.items()
        for rank, (_, point_id) in enumerate(sorted(scores, reverse=True)[:k], 1)
    )


def test_users_are_not_joined_on_hot_items(spark, tmp_path, monkeypatch):
    session = spark.newSession()
    rng = random.Random(3)
    pair_counts = []
    n_users = 600
    for setting, value in ((TILE_ROWS, 64), (COHORT_CLASSES, 40)):
        session.conf.set(setting.key, str(value))

    def pair_up_spy(left, right):
        pairs_df = coratings.pair_up(left, right)
        pair_counts.append(pairs_df.count())
        return pairs_df

    monkeypatch.setattr(top_correlated, "pair_up", pair_up_spy)
    keys = [
        (user, -n)
        for user in range(n_users)
        for n in range(1, 13)
        if rng.random() < 0.99
    ]
    # Apart from the 12 hot items, each user shares one item with one other user.
    keys += [(user, user // 2) for user in range(n_users)]
    cells = [(*key, float(rng.randint(1, 5))) for key in keys]
    assert_equal_to_all_pairs(session, tmp_path, cells)
    assert pair_counts == [n_users]


@pytest.mark.parametrize(
    "n_dominant, room", [(0, 8), (3, 8), (12, 12), (50, MAX_TAIL_LENGTH.default)]
)
def test_only_dominant_entries_increase_tail_length(spark, n_dominant, room):
    degrees_df = spark.range(10_000).selectExpr(
        f"IF(id < {n_dominant}, 100000, 600) AS degree"
    )
    assert top_correlated._choose_tail_length(degrees_df) == room
