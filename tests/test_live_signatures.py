"""Test that streaming signature updates keep no state beyond the stored index."""

from corate.functions.minhash import MinHashScheme
from corate.operators.signatures import compute_item_signatures
from corate.sources.tables import read_table_stream
from corate.stores.signatures import SignatureIndex
from corate.streaming.similarity import SignatureUpdater
from tests.support import make_df, make_rating_matrix, collect_sorted_rows


def test_signatures_are_not_duplicated_in_state_store(spark, tmp_path):
    cells = [(1, 10, 3.0), (2, 10, 3.0), (2, 11, 3.0)]
    make_df(spark, [*cells, *cells, (None, 12, 3.0)]).write.parquet(f"{tmp_path}/in")
    ratings_stream = read_table_stream(spark, f"{tmp_path}/in", "ratings")
    index_df = SignatureUpdater(spark, f"{tmp_path}/job").catch_up(ratings_stream)
    assert collect_sorted_rows(index_df) == collect_sorted_rows(
        compute_item_signatures(make_rating_matrix(spark, cells)).drop("n_users")
    )
    assert not list(tmp_path.rglob("state"))


def test_extend_reports_changes_and_preserves_counts_of_unchanged_items(
    spark, tmp_path
):
    initial_cells = [(1, item, 3.0) for item in (10, 11, 12)]
    scheme = MinHashScheme(bands=4, rows=5)
    index = SignatureIndex.build(
        spark, f"{tmp_path}/index", make_rating_matrix(spark, initial_cells), scheme
    )
    changes_df = index.extend(
        make_df(spark, [(2, 10, 3.0), (1, 11, 3.0), (1, 13, 3.0)])
    )
    assert collect_sorted_rows(changes_df.drop("signature")) == [
        (10, "changed"),
        (13, "added"),
    ]
    assert index.lower(index.read().selectExpr("item_id AS id", "signature")).isEmpty()
    assert collect_sorted_rows(index.read().drop("signature")) == [
        (10, None),
        (11, 1),
        (12, 1),
        (13, None),
    ]
