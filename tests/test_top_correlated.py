"""Test the top-k correlation search against an all-pairs baseline and check how it scales."""

import random

import pytest

from corate.operators import top_correlated
from corate.plans.similarity_sql import USER_TOP_NEIGHBORS
from tests import odd_tables
from tests.support import (
    assert_same_table,
    make_rating_matrix,
    run_sql,
    collect_sorted_rows,
)


def rated(keys, seed=0):
    rng = random.Random(seed)
    return [(*key, rng.choice([1.0, 2.0, 3.0, 4.5, 5.0])) for key in sorted(set(keys))]


def assert_equal_to_all_pairs(session, data_dir, ratings):
    odd_tables.write(data_dir, {"ratings": ratings})
    neighbors_df = top_correlated.find_top_correlated(
        make_rating_matrix(session, ratings), "user"
    )
    assert_same_table(neighbors_df.toArrow(), run_sql(data_dir, USER_TOP_NEIGHBORS))


@pytest.fixture
def depths(monkeypatch):
    """Record the depth passed to each `_TailClasses.rankings` call."""
    original_rankings = top_correlated._TailClasses.rankings
    recorded_depths = []

    def rankings_spy(self, query_df, depth):
        recorded_depths.append(depth)
        return original_rankings(self, query_df, depth)

    monkeypatch.setattr(top_correlated._TailClasses, "rankings", rankings_spy)
    return recorded_depths


def test_neighbors_match_hand_computed_values(spark):
    ratings_by_user = {
        1: [1, 2, 3],
        2: [2, 3, 4],
        3: [1, 3, 5],
        4: [1, 3, 2],
        5: [3, 2, 1],
    }
    ratings_by_user |= {6: [4, 4, 4], 7: [1, 2]}
    ratings = [
        (user, item, float(r))
        for user, row in ratings_by_user.items()
        for item, r in enumerate(row)
    ]
    neighbors_df = top_correlated.find_top_correlated(
        make_rating_matrix(spark, ratings), "user", k=2
    )
    assert collect_sorted_rows(neighbors_df.drop("n_common")) == [
        (1, 1, 3, 1.0),
        (1, 2, 2, 1.0),
        (2, 1, 3, 1.0),
        (2, 2, 1, 1.0),
        (3, 1, 2, 1.0),
        (3, 2, 1, 1.0),
        (4, 1, 3, 0.5),
        (4, 2, 2, 0.5),
    ]


def test_handles_many_popular_items_and_duplicate_profiles(strained, tmp_path, depths):
    rng = random.Random(1)
    keys = [
        (user, -n) for user in range(300) for n in range(1, 11) if rng.random() < 2 / n
    ]
    keys += [(user, rng.randrange(100)) for user in range(300)]
    keys += [(user, -item) for user in range(0, 300, 30) for item in range(1, 11)]
    shared_items = [-1, -2, -3, *range(200, 212)]
    duplicate_profile_rows = [
        (user, item, item % 3.0) for user in range(-150, 0) for item in shared_items
    ]
    assert_equal_to_all_pairs(strained, tmp_path, rated(keys) + duplicate_profile_rows)
    assert depths


def test_ranking_depth_increases_for_users_linked_to_top_candidates(
    spark, tmp_path, depths
):
    session = spark.newSession()
    session.conf.set("spark.sql.optimizer.windowGroupLimitThreshold", "200")
    ratings = [(user, -item, float(item)) for user in range(600) for item in (1, 2, 3)]
    ratings += [(user, user, 0.0) for user in range(2, 600)]
    ratings += [(0, item, 9.0) for item in range(20, 600)]
    ratings += [(1, item, 9.0) for item in range(550, 600)]
    assert_equal_to_all_pairs(session, tmp_path, ratings)
    assert depths == [22, 132, None]


def test_constant_tail_with_rounding_error_is_not_assigned_a_class(strained, tmp_path):
    ratings = [
        (user, -n, 1.0 + (n == 2) * (user + 1)) for user in range(15) for n in (1, 2, 3)
    ]
    noisy_ratings = [(99, -1, 0.3), (99, -2, 0.1 + 0.2), (99, -3, 0.3), (99, 7, 5.0)]
    assert_equal_to_all_pairs(strained, tmp_path, ratings + noisy_ratings)


def test_moderately_popular_items_do_not_split_tail_classes(strained):
    keys = [(user, item) for user in range(2_000) for item in (-1, -2, -3, user // 20)]
    top_entries_df = top_correlated._get_most_popular_entries(
        make_rating_matrix(strained, rated(keys)), "user"
    )
    popularity_threshold, length = top_correlated._choose_popularity_threshold(
        top_entries_df, min_common=3
    )
    assert popularity_threshold > 20 and length == 3
