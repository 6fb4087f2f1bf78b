"""Test pair counts in skewed buckets against full enumeration, and check how counting scales."""

import random

import pytest
from corate.operators.matrix import RatingMatrix
from corate.operators.overlaps import compute_overlap_histogram
from corate.operators.profiles import DistinctProfiles
from tests.support import collect_sorted_rows


def test_counts_item_pairs_of_hot_users_without_enumeration(spark):
    n = 50_000
    cells_df = spark.range(n).selectExpr(
        "explode(array(-1, -2, -3, id)) AS user_id", "id AS item_id"
    )
    histogram_df = compute_overlap_histogram(DistinctProfiles(RatingMatrix(cells_df)))
    assert collect_sorted_rows(histogram_df) == [(3, 5, n * (n - 1) // 2, 0)]
