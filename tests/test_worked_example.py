"""Check hand-computed results for a rating matrix of six users and five items."""

from itertools import combinations
from math import sqrt

import pytest
from pytest import approx

from corate.functions.minhash import MinHashScheme
from corate.operators.cleaning import standardize_ratings, compute_mean_ratings
from corate.operators.correlation import compute_pearson_pairs, compute_pair_weights
from corate.operators.jaccard import find_similar_pairs
from corate.operators.scores import rescale
from corate.operators.signatures import compute_item_signatures
from tests.support import make_df, make_rating_matrix, collect_sorted_rows

RATING_MATRIX = [
    [1, 3, 5, 0, 0],
    [2, 4, 5, 4, 1],
    [3, 0, 0, 0, 1],
    [2, 4, 4, 3, 0],
    [5, 2, 0, 1, 0],
    [4, 2, 3, 2, 4],
]
HELD_OUT = [(1, 0), (1, 1), (2, 4), (4, 0), (5, 0)]
RATINGS = [
    (u, i, float(r))
    for u, row in enumerate(RATING_MATRIX)
    for i, r in enumerate(row)
    if r
]
ITEM_NEIGHBOR_SCHEMA = "item_id bigint, neighbor_id bigint"


@pytest.fixture(scope="module")
def train(spark):
    return make_rating_matrix(
        spark, [row for row in RATINGS if row[:2] not in HELD_OUT]
    )


@pytest.fixture(scope="module")
def truth(spark):
    return make_df(spark, [row for row in RATINGS if row[:2] in HELD_OUT])


def collect_values_sorted_by_key(predictions_df, column):
    return [
        row[-1]
        for row in collect_sorted_rows(
            predictions_df.select("user_id", "item_id", column)
        )
    ]


def test_similarity_threshold_is_inclusive(spark):
    pairs_df = find_similar_pairs(make_rating_matrix(spark, RATINGS))
    assert {(a, b): jaccard for a, b, _, jaccard in collect_sorted_rows(pairs_df)} == {
        (0, 1): 5 / 6,
        (0, 2): 4 / 6,
        (0, 3): 4 / 6,
        (0, 4): 3 / 6,
        (1, 2): 4 / 5,
        (1, 3): 4 / 5,
        (2, 3): 3 / 5,
    }


def test_user_weights_exist_only_where_users_overlap(spark, train):
    user_pairs_df = make_df(
        spark, list(combinations(range(6), 2)), ITEM_NEIGHBOR_SCHEMA
    )
    weights = {
        row[:2]: row[-1]
        for row in collect_sorted_rows(
            compute_pair_weights(user_pairs_df, train, "user")
        )
    }
    zero_weights = dict.fromkeys([(0, 1), (0, 2), (0, 4), (1, 4), (2, 3), (4, 5)], 0)
    unit_weights = dict.fromkeys([(0, 5), (1, 3), (3, 4)], 1)
    fractional_weights = {(0, 3): 0.866025, (1, 5): -0.720577, (3, 5): 0.5}
    assert weights == approx(zero_weights | unit_weights | fractional_weights, abs=1e-6)


@pytest.mark.parametrize(
    "first, second, weight",
    [
        ((1, 1, 1, 2, 5), (1, 1, 4, 1, 2), 0),
        ((10 / 3,) * 7, (1, 2, 3, 4, 5, 1, 2), 0),
        ((3, 3, 3.00001), (4, 4, 5), 1),
        ((1e6 + 1, 1e6 + 2, 1e6 + 3), (3, 2, 1), -1),
    ],
)
def test_pearson_weight_is_numerically_stable(spark, first, second, weight):
    rows = [
        (u, i, float(r))
        for i, ratings in enumerate((first, second))
        for u, r in enumerate(ratings)
    ]
    assert (
        compute_pearson_pairs(make_rating_matrix(spark, rows), "item").first().weight
        == weight
    )


def test_signatures_match_published_values(spark):
    assert MinHashScheme().coefficients(0) == (1432885918, 1222348878)
    row = compute_item_signatures(
        make_rating_matrix(spark, [(user, 9, 1.0) for user in range(3)])
    ).first()
    assert row.signature[:5] == [507751149, 758777338, 595950061, 616265765, 823285793]


@pytest.mark.parametrize(
    "scores, rescaled", [([-1, 0, 3], [0, 1.25, 5]), ([7, 7], [5, 5])]
)
def test_rescale_applies_min_max_scaling_or_clamps_constant_scores(
    spark, scores, rescaled
):
    scores_df = make_df(
        spark, [(user, 0, float(score)) for user, score in enumerate(scores)]
    )
    assert (
        collect_values_sorted_by_key(rescale(scores_df, "rating"), "rescaled")
        == rescaled
    )


def test_standardize_ratings_accepts_custom_schema(spark):
    raw_df = make_df(
        spark, [("1", 2, 2), ("1", 2, 4)], "who string, film int, stars int"
    )
    assert collect_sorted_rows(
        compute_mean_ratings(standardize_ratings(raw_df, "who", "film", "stars"))
    ) == [(1, 2, 3.0)]
