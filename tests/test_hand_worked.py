"""Test named queries on small synthetic inputs against results hand-computed from their definitions."""

from math import log2, sqrt

import pytest
from pytest import approx

from corate.plans import evaluation, files, ratings
from tests import odd_tables
from tests.support import collect_sorted_rows

NAN = float("nan")

# The target is user 1's rating of item 9. On items 1 to 3, users 2, 3 and 4 correlate with user 1 at
# 1, 0.5 and -1. Their ratings of item 9 deviate from the mean of their other ratings by 2, -1 and 3.
NEIGHBOR_TABLES = {
    "ratings": [
        (user, item, float(rating))
        for user, row in {1: "123", 2: "2345", 3: "1321", 4: "3215"}.items()
        for item, rating in zip([1, 2, 3, 9], row)
    ],
    "test_ratings": [(1, 9, 4.0)],
}

# Absolute errors are 1, 2 (after clamping), 0 and 1 for scorer "a", and 1, 0 and 2 for scorer "b",
# which has no score for the last key.
SCORING_TABLES = {
    "test_ratings": [
        (2, 1, 2.0),
        (2, 2, 3.0),
        (3, 1, 4.0),
        (3, 2, 0.5),
        (3, 2, 1.5),
        (3, 3, NAN),
    ],
    "logged_scores": [
        *[
            (2, 1, 1.0, "a"),
            (2, 2, 7.0, "a"),
            (3, 1, 4.0, "a"),
            (3, 2, 2.0, "a"),
            (3, 3, 1.0, "a"),
        ],
        *[(2, 1, 3.0, "b"), (2, 2, 2.0, "b"), (2, 2, 4.0, "b"), (3, 1, 2.0, "b")],
    ],
}


@pytest.fixture
def run(spark, tmp_path):
    return lambda query, tables: collect_sorted_rows(
        query(spark, odd_tables.write(tmp_path, tables))
    )


def close(*rows):
    return [approx(row, abs=1e-8) for row in rows]


def test_head_to_head_uses_only_keys_common_to_both_scorers(run):
    expected = ("a", "b", 3, sqrt(5 / 3), sqrt(5 / 3), 1, 1, 1)
    assert run(evaluation.scorer_head_to_head, SCORING_TABLES) == close(expected)


def test_calibration_fits_on_even_user_ids_and_evaluates_on_odd(run):
    # The fit for "a" passes through (1, 2) and (7, 3); the training scores for "b" are constant.
    calibrated_rmse = sqrt(((4 - 15 / 6) ** 2 + (1 - 13 / 6) ** 2) / 2)
    assert run(evaluation.score_calibration, SCORING_TABLES) == close(
        ("a", 2, 2, 1 / 6, 11 / 6, sqrt(1 / 2), calibrated_rmse),
        ("b", 2, 1, 0, 2.5, 2, 1.5),
    )


def test_error_by_support_buckets_training_counts_by_powers_of_ten(run):
    train_ratings = [(2, item, 3.0) for item in range(2, 13)] + [(7, 1, 3.0)]
    scorer_a_rows = [row for row in SCORING_TABLES["logged_scores"] if row[3] == "a"]
    tables = SCORING_TABLES | {
        "ratings": train_ratings,
        "logged_scores": scorer_a_rows + [(5, 2, 4.0, "a")],
    }
    tables["test_ratings"] = SCORING_TABLES["test_ratings"] + [(5, 2, 1.0)]
    assert run(evaluation.error_by_support, tables) == close(
        ("a", 0, 0, 2, 2, sqrt(5)),
        ("a", 0, 1, 1, 0, 0),
        ("a", 10, 0, 1, 2, 2),
        ("a", 10, 1, 1, 1, 1),
    )


def test_ranking_quality_breaks_ties_by_item_and_skips_trivial_rankings(run):
    true_ratings = [
        (1, 1, 9.0),
        (1, 2, 1.0),
        (1, 3, 3.0),
        (2, 1, 4.0),
        (3, 1, 0.0),
        (3, 2, -1.0),
    ]
    scores = [
        (user, item, 6.0 if item == 3 else 5.0, "a") for user, item, _ in true_ratings
    ]
    ndcg = (3 + 1 / log2(3) + 5 / 2) / (5 + 3 / log2(3) + 1 / 2)
    tables = {"test_ratings": true_ratings, "logged_scores": scores}
    assert run(evaluation.ranking_quality, tables) == close(("a", 1, ndcg))


def test_holdout_audit(run):
    tables = {
        "ratings": [
            (1, 1, 2.0),
            (1, 1, 4.0),
            (1, 2, 5.0),
            (2, 1, 1.0),
            (2, 3, None),
            (3, 2, 1.0),
        ],
        "test_ratings": [
            (1, 1, 3.0),
            (1, 1, NAN),
            (2, 3, 1.0),
            (3, 2, 2.0),
            (4, 4),
            (None, 1),
        ],
    }
    assert run(ratings.holdout_audit, tables) == [
        (1, 1, 2, True, True, True, True),
        (2, 3, 1, True, None, True, False),
        (3, 2, 1, True, False, False, True),
        (4, 4, 1, False, None, False, False),
    ]


def test_candidates_are_evaluated_against_ground_truth_pairs(run):
    # Items 1, 2 and 3 have identical user sets and always collide; item 4 shares no users with them.
    rating_lines = [
        "user,item",
        *(f"{user},{item}" for user in (1, 2) for item in (1, 2, 3)),
        "9,4",
    ]
    ground_truth_lines = ["2,1", "1,2", "1,4", "5,5", "8,9"]
    tables = {
        "rating_lines": [(0, n, line) for n, line in enumerate(rating_lines)],
        "pair_lines": [(0, n, line) for n, line in enumerate(ground_truth_lines)],
    }
    assert run(files.candidate_quality_job, tables) == close((1, 2, 3, 1 / 3, 1 / 4))
