"""Tests for the paged lookup of neighbor ratings for prediction requests."""

import re

from corate.operators.coratings import build_windowed_index
from corate.operators.correlation import CorrelationIndex
from tests.support import make_rating_matrix, collect_sorted_rows
from tests.test_pair_moments import CELLS


def test_windowed_index_matches_join_based_index(spark):
    matrix = make_rating_matrix(spark, [*CELLS, (77, 0, 1.0)])
    joined_df = CorrelationIndex(matrix, "user", min_common=3).entries
    windowed_df = build_windowed_index(matrix, "user", min_size=3, length=2)
    assert windowed_df.dtypes == joined_df.dtypes and collect_sorted_rows(
        windowed_df
    ) == collect_sorted_rows(joined_df)
