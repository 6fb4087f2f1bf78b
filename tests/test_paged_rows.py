"""Test that paged shuffles preserve rows and paged joins match native Spark joins."""

import pytest

from corate.operators import paged_rows
from corate.operators.paged_rows import paged_join, rebalance_rows
from tests.support import make_df, collect_sorted_rows

IDS = [None, -(2**63), -1, 0, 1, 2**63 - 1]
LEFT = [
    (a, b, x)
    for a in IDS
    for b in (None, False, True)
    for x in (None, 1 / 3, 1 / 3, -1e308)
]
RIGHT_ROWS = [
    (a, b, y)
    for a in IDS[:-2] + [7, IDS[-1]]
    for b in (None, False)
    for y in (None, 2, 2, 5)
]


@pytest.mark.parametrize("how", ["inner", "left_semi", "left_anti"])
def test_paged_join_matches_spark_with_nulls_duplicates_and_hash_collisions(
    strained, monkeypatch, how
):
    monkeypatch.setattr(paged_rows, "_NUMBERS_AT_ONCE", 20)
    monkeypatch.setattr(paged_rows, "_NUMBERS_PER_PART", 30)
    monkeypatch.setattr(paged_rows, "_MULTIPLIER", 0)
    left_df = make_df(strained, LEFT, "a bigint, b boolean, x double")
    right_df = make_df(strained, RIGHT_ROWS, "a bigint, b boolean, y int")
    for other_df in (right_df, right_df.limit(0)):
        actual_df = paged_join(left_df, other_df, ["b", "a"], how)
        expected_df = left_df.join(other_df, ["b", "a"], how)
        assert actual_df.dtypes == expected_df.dtypes and collect_sorted_rows(
            actual_df
        ) == collect_sorted_rows(expected_df)


def test_rebalanced_rows_are_unchanged(spark):
    df = make_df(spark, LEFT, "a bigint, b boolean, x double")
    rebalanced_df = rebalance_rows(df, df.b.isNull(), "a")
    assert rebalanced_df.dtypes == df.dtypes and collect_sorted_rows(
        rebalanced_df
    ) == collect_sorted_rows(df)
