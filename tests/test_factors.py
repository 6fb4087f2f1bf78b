"""Test the matrix factorization model against least squares and exhaustive search in NumPy."""

from collections import Counter, defaultdict
from inspect import signature

import numpy as np
import pytest
from pytest import approx
from corate.plans import files, streams
from corate.plans.dataset_sql import CELLS_CTE
from corate.plans.files_sql import FILE_SPLIT_CTE
from tests.support import fetch_sql_rows, collect_sorted_rows


def collect_factor_vectors(model):
    factors = {"user": {}, "item": {}}
    for side, entity_id, _, features in collect_sorted_rows(model.vectors):
        factors[side][entity_id] = np.array(features)
    return factors["user"], factors["item"]


def solve_least_squares(cells, fixed_factors, reg_param=0.5):
    """Solve for the factors of the first ID column, given ``fixed_factors`` for the second."""
    observations = defaultdict(list)
    for entity_id, fixed_id, rating in cells:
        if fixed_id in fixed_factors:
            observations[entity_id].append((fixed_factors[fixed_id], rating))
    factors = {}
    for entity_id, pairs in observations.items():
        x, y = (np.array(column) for column in zip(*pairs))
        factors[entity_id] = np.linalg.solve(
            x.T @ x + reg_param * len(y) * np.eye(x.shape[1]), x.T @ y
        )
    return factors


def transposed(cells):
    return [(item, user, rating) for user, item, rating in cells]


def reference_als_fit(cells, n_factors=3, reg_param=0.5):
    rng = np.random.default_rng(0)
    user_factors = {user: rng.normal(size=n_factors) for user, _, _ in sorted(cells)}
    for _ in range(10):
        item_factors = solve_least_squares(transposed(cells), user_factors, reg_param)
        user_factors = solve_least_squares(cells, item_factors, reg_param)
    return user_factors, item_factors


def compute_loss(cells, user_factors, item_factors):
    pairs = [
        (user_factors[user], item_factors[item], rating) for user, item, rating in cells
    ]
    return sum((rating - x @ y) ** 2 + 0.5 * (x @ x + y @ y) for x, y, rating in pairs)


def rmse(errors):
    return np.sqrt(np.mean(np.square(errors)))


def assert_same_vectors(actual, expected):
    assert actual == {
        entity_id: approx(vector, abs=1e-4) for entity_id, vector in expected.items()
    }


def assert_complete(rows, cells):
    """Assert that each rating has vectors for both IDs or neither, and that rating counts match."""
    n_ratings = {row[:2]: row[2] for row in rows}
    edges = [(("user", user), ("item", item)) for user, item, *_ in cells]
    assert all((user in n_ratings) == (item in n_ratings) for user, item in edges)
    assert n_ratings == Counter(
        vertex for edge in edges for vertex in edge if vertex in n_ratings
    )


def test_model_based_job_predicts_held_out_ratings(spark, larger_sample_dir):
    rows = collect_sorted_rows(files.model_based_cf_job(spark, larger_sample_dir))
    train = fetch_sql_rows(larger_sample_dir, f"WITH {FILE_SPLIT_CTE} FROM train")
    user_factors, item_factors = reference_als_fit(train)
    held_out = sorted(
        fetch_sql_rows(larger_sample_dir, f"WITH {FILE_SPLIT_CTE} FROM held")
    )
    held_out = [
        row for row in held_out if row[0] in user_factors and row[1] in item_factors
    ]
    assert [row[:2] for row in rows] == [row[:2] for row in held_out]

    predictions = np.array([row[2] for row in rows])
    labels = np.array([row[2] for row in held_out])
    assert [row[3] for row in rows] == approx(
        5 * (predictions - predictions.min()) / np.ptp(predictions)
    )
    assert np.corrcoef(predictions, labels)[0, 1] > 0.45
    assert (
        np.corrcoef(
            predictions, [user_factors[row[0]] @ item_factors[row[1]] for row in rows]
        )[0, 1]
        > 0.75
    )
    assert rmse(labels - predictions) < 1.1 * rmse(
        labels - np.mean([row[2] for row in train])
    )


@pytest.fixture(scope="module")
def larger_cells(larger_sample_dir):
    return fetch_sql_rows(larger_sample_dir, f"WITH {CELLS_CTE} FROM cells")
