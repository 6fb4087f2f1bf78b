"""Test that co-ratings are shuffled in pages and their aggregates match pair-by-pair results."""

import re
from collections import Counter
from itertools import combinations

import numpy as np
from pytest import approx

from corate.operators import coratings, correlation, pages, top_correlated
from corate.operators.overlaps import compute_overlap_histogram
from corate.operators.profiles import DistinctProfiles
from corate.storage import scratch_scope
from tests.support import make_df, make_rating_matrix, collect_sorted_rows

USERS = [-(2**63), *range(18), 2**63 - 1]
RATINGS_BY_USER = {
    user: {
        item: 1 + n * (item + 2) % 11 / 3 for item in range(9) if (n + 1) * item % 7 < 4
    }
    for n, user in enumerate(USERS)
}
CELLS = [
    (user, item, rating)
    for user in USERS
    for item, rating in RATINGS_BY_USER[user].items()
]


def weights(pairs, min_common):
    rows = []
    for a, b in sorted(pairs):
        if (
            len(common_items := RATINGS_BY_USER[a].keys() & RATINGS_BY_USER[b].keys())
            >= min_common
        ):
            x, y = np.array(
                [
                    [RATINGS_BY_USER[user][item] for item in common_items]
                    for user in (a, b)
                ]
            )
            weight = np.corrcoef(x, y)[0, 1] if np.ptp(x) and np.ptp(y) else 0
            stats = (approx(value, abs=1e-9) for value in (x.mean(), y.mean(), weight))
            rows.append((a, b, len(common_items), *stats))
    return rows


def count_column_shuffles(column, df, capsys):
    df.explain("formatted")
    exchange_inputs = re.findall(r"\bExchange\nInput .*", capsys.readouterr().out)
    return sum(bool(re.search(rf"\b{column}#", columns)) for columns in exchange_inputs)


def test_overlap_histogram_avoids_shuffling_one_row_per_pair(unbroadcast, capsys):
    histogram_df = compute_overlap_histogram(
        DistinctProfiles(make_rating_matrix(unbroadcast, CELLS), "user")
    )
    assert count_column_shuffles("in_tails", histogram_df, capsys) == 0
    pairs = combinations(map(set, RATINGS_BY_USER.values()), 2)
    expected = Counter((len(a & b), len(a | b)) for a, b in pairs)
    assert collect_sorted_rows(histogram_df) == sorted(
        (*overlap, n, 0) for overlap, n in expected.items()
    )


def test_pair_weights_use_pages_regardless_of_which_side_is_larger_or_hot(
    spark, capsys
):
    session = spark.newSession()
    session.conf.set("spark.corate.hotKeyRows", "9")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    matrix = make_rating_matrix(session, CELLS)
    pairs = [(a, b) for a in USERS for b in USERS]
    pairs_df = make_df(session, [*pairs, (3, 99), (None, 3)], "a bigint, b bigint")
    weights_df = correlation.compute_pair_weights(pairs_df, matrix, "user")
    assert matrix.hot("user") and count_column_shuffles("id_b", weights_df, capsys) == 0
    assert collect_sorted_rows(weights_df) == weights(pairs, 1)


def test_index_computes_weights_for_successive_batches_with_small_pages(
    unbroadcast, monkeypatch, capsys
):
    monkeypatch.setattr(pages, "_NUMBERS_AT_ONCE", 1)
    monkeypatch.setattr(pages, "_NUMBERS_PER_PART", 300)
    monkeypatch.setattr(pages, "_ENTRIES_PER_SLICE", 2)
    index = correlation.CorrelationIndex(
        make_rating_matrix(unbroadcast, CELLS), "user", min_common=3
    )
    for user in USERS[:2]:
        with scratch_scope(unbroadcast):
            user_entries_df = index.entries.where(index.entries.id == user)
            weights_df = index.weigh(coratings.pair_up(user_entries_df, index.entries))
            assert count_column_shuffles("id_b", weights_df, capsys) == 1
            assert collect_sorted_rows(weights_df) == weights(
                [(user, b) for b in USERS if b != user], 3
            )


def spy_on_joined_rows(monkeypatch):
    join_input_counts = []
    original_join = coratings.balanced_join

    def join_spy(left_df, right_df, *args, **kwargs):
        join_input_counts.append((left_df.count(), right_df.count()))
        return original_join(left_df, right_df, *args, **kwargs)

    monkeypatch.setattr(coratings, "balanced_join", join_spy)
    return join_input_counts


def test_find_top_correlated_does_not_duplicate_entries(spark, monkeypatch):
    join_input_counts = spy_on_joined_rows(monkeypatch)
    assert not top_correlated.find_top_correlated(
        make_rating_matrix(spark, CELLS), "user"
    ).isEmpty()
    ((n_left, n_right),) = join_input_counts
    assert n_left < n_right


def test_request_neighbors_are_listed_without_extra_shuffle(unbroadcast, capsys):
    index = correlation.CorrelationIndex(
        make_rating_matrix(unbroadcast, CELLS), "user", min_common=2
    )
    requests_df = make_df(
        unbroadcast,
        [(0, 2, len(RATINGS_BY_USER[0]))],
        "id bigint, via bigint, size bigint",
    )
    _, neighbors_df = index.partners(requests_df)
    assert count_column_shuffles("id_a", neighbors_df, capsys) == 0


def test_pearson_pairs_are_all_found_from_prefix_entries(spark, monkeypatch):
    join_input_counts = spy_on_joined_rows(monkeypatch)
    pairs_df = correlation.compute_pearson_pairs(
        make_rating_matrix(spark, CELLS), "user", min_common=3
    )
    assert collect_sorted_rows(pairs_df) == weights(combinations(USERS, 2), 3)
    assert join_input_counts == [(len(CELLS) - 2 * len(USERS), len(CELLS))]


def test_pair_weights_fetch_smaller_profiles_in_pages(strained, capsys):
    pairs = list(combinations(USERS, 2))
    pairs_df = make_df(strained, pairs, "a bigint, b bigint")
    weights_df = correlation.compute_pair_weights(
        pairs_df, make_rating_matrix(strained, CELLS), "user"
    )
    assert count_column_shuffles("rating_small", weights_df, capsys) == 0
    assert collect_sorted_rows(weights_df) == weights(pairs, 1)
