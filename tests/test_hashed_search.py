"""Test that LSH search stores and joins only rows that can produce a candidate pair."""

from corate.functions.minhash import MinHashScheme
from corate.operators.buckets import Buckets
from tests.support import make_rating_matrix, collect_sorted_rows


def make_matrix_from_audiences(spark, users_by_item):
    return make_rating_matrix(
        spark,
        [(user, item, 1.0) for item in users_by_item for user in users_by_item[item]],
    )


def test_singleton_buckets_are_excluded_from_join(spark, monkeypatch):
    join_input_counts = []
    original_collisions = Buckets._collisions

    def collisions_spy(buckets, df):
        join_input_counts.append(df.count())
        return original_collisions(buckets, df)

    monkeypatch.setattr(Buckets, "_collisions", collisions_spy)
    signature_expr = "array(id, 7, greatest(id, 1), 7) AS signature"
    signatures_df = spark.range(1_000).selectExpr(
        "id", "1 AS size", "1 AS copies", signature_expr
    )
    assert collect_sorted_rows(
        Buckets(signatures_df, MinHashScheme(bands=2, rows=2)).all_pairs()
    ) == [(0, 1, 1, 1)]
    assert join_input_counts == [2]
