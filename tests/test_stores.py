"""Test that updates to stored tables are atomic, idempotent and equivalent to a full rebuild."""

from types import SimpleNamespace

import pytest

from corate.functions.minhash import MinHashScheme
from corate.operators import jaccard
from corate.operators.changes import (
    apply_changes,
    get_invalid_changes,
    get_latest_changes,
)
from corate.operators.jaccard import find_similar_pairs
from corate.operators.matrix import KEY, RatingMatrix
from corate.operators.signatures import compute_item_signatures
from corate.plans.dataset import Dataset
from corate.plans.ratings_sql import MERGE_RATING_CHANGES
from corate.session import run_concurrently
from corate.sources.partitioned import read_partitioned, upsert, write_partitioned
from corate.storage import Folder, materialize, scratch_scope, get_shared_folder
from corate.stores.pairs import SimilarPairStore
from corate.stores.ratings import RatingStore
from corate.stores.signatures import SignatureIndex
from tests.support import (
    assert_same_table,
    make_df,
    make_rating_matrix,
    run_sql,
    collect_sorted_rows,
)

COUNTS_SCHEMA = "key bigint, n bigint"


@pytest.fixture(scope="module")
def data(spark, odd_dir):
    return Dataset(spark, odd_dir)


@pytest.fixture(scope="module")
def edit(data):
    initial_matrix = data.audiences()
    latest_changes_df = materialize(get_latest_changes(data.table("rating_changes")))
    updated_matrix = RatingMatrix(
        apply_changes(initial_matrix.cells, latest_changes_df)
    )
    return SimpleNamespace(
        before=initial_matrix,
        after=updated_matrix,
        items=latest_changes_df.select("item_id").distinct(),
    )


def test_upsert_inserts_updates_and_deletes_idempotently(spark, tmp_path):
    path = f"{tmp_path}/table"
    assert collect_sorted_rows(read_partitioned(spark, path, COUNTS_SCHEMA)) == []
    upsert(make_df(spark, [(1, 10), (2, 20), (3, 30)], COUNTS_SCHEMA), path, ["key"])
    for _ in range(2):
        upsert(
            make_df(spark, [(2, None), (3, 31), (4, 40)], COUNTS_SCHEMA),
            path,
            ["key"],
            keep="n > 0",
        )
        assert collect_sorted_rows(read_partitioned(spark, path, COUNTS_SCHEMA)) == [
            (1, 10),
            (3, 31),
            (4, 40),
        ]
    assert collect_sorted_rows(spark.read.parquet(path).select("key", "n")) == [
        (1, 10),
        (3, 31),
        (4, 40),
    ]


def test_single_key_read_and_upsert_touch_one_partition(spark, strained, tmp_path):
    path = f"{tmp_path}/table"
    write_partitioned(spark.range(500).selectExpr("id AS key", "id AS n"), path, "key")
    files_before = set(read_partitioned(spark, path, COUNTS_SCHEMA).inputFiles())
    upsert(make_df(strained, [(7, -7)], COUNTS_SCHEMA), path, ["key"])
    matched_df = read_partitioned(
        strained, path, COUNTS_SCHEMA, matching=make_df(strained, [(7,)], "key int")
    )
    files_after = set(read_partitioned(spark, path, COUNTS_SCHEMA).inputFiles())
    assert collect_sorted_rows(matched_df) == [(7, -7)] and len(files_before) == 8
    assert (
        files_after - files_before == set(matched_df.inputFiles())
        and len(files_before - files_after) == 1
    )


@pytest.mark.parametrize("n_moves", [0, 1, 6, 7])
def test_interrupted_upsert_is_atomic(spark, tmp_path, monkeypatch, n_moves):
    path = f"{tmp_path}/table"
    original_move_to = Folder.move_to
    allowed_moves = iter(range(n_moves))

    def move_or_raise(folder, target):
        if next(allowed_moves, None) is None:
            raise InterruptedError("made-up stop")
        original_move_to(folder, target)

    write_partitioned(spark.range(99).selectExpr("id AS key", "0L AS n"), path, "key")
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(Folder, "move_to", move_or_raise)
        upsert(spark.range(99).selectExpr("id AS key", "1L AS n"), path, ["key"])
    assert collect_sorted_rows(read_partitioned(spark, path, COUNTS_SCHEMA)) == [
        (n, n_moves > 0) for n in range(99)
    ]


def test_merge_is_idempotent_and_handles_out_of_order_changes(data, tmp_path):
    store = RatingStore(data.spark, str(tmp_path))
    changes_df = data.table("rating_changes")
    store.start_from(data.cells())
    store.merge(changes_df.where("changed_at >= '2024-03-13'"))
    store.merge(changes_df)
    merged_rows = collect_sorted_rows(store.states())
    store.merge(changes_df)
    assert collect_sorted_rows(store.states()) == merged_rows
    ratings_df = (
        store.states().where("rating IS NOT NULL").select(*KEY, "rating", "change_id")
    )
    assert_same_table(ratings_df.toArrow(), run_sql(data.folder, MERGE_RATING_CHANGES))
    assert store.quarantine().count() == get_invalid_changes(changes_df).count() > 0


def test_index_refresh_matches_full_rebuild(spark, edit, tmp_path):
    scheme = MinHashScheme(bands=7, rows=3, seed=5)
    index_path = f"{tmp_path}/index"
    SignatureIndex.build(spark, index_path, edit.before, scheme)
    index = SignatureIndex(spark, index_path)
    statuses = {
        row.status for row in index.refresh(edit.after.cells, edit.items).collect()
    }
    assert statuses == {"added", "changed", "removed"}
    assert index.refresh(edit.after.cells, edit.items).isEmpty()
    assert collect_sorted_rows(index.read()) == collect_sorted_rows(
        compute_item_signatures(edit.after, scheme)
    )


def test_pair_refresh_matches_full_rebuild(spark, edit, tmp_path):
    store = SimilarPairStore(spark, str(tmp_path))
    store.start_from(edit.before)
    statuses = {row.status for row in store.refresh(edit.after, edit.items).collect()}
    assert statuses == {"added", "changed", "removed"}
    assert store.refresh(edit.after, edit.items).isEmpty()
    assert collect_sorted_rows(store.read()) == collect_sorted_rows(
        find_similar_pairs(edit.after).drop("n_common")
    )


def test_refresh_verifies_only_pairs_containing_changed_item(
    spark, tmp_path, monkeypatch
):
    initial_cells = [(item + n, item, 1.0) for item in range(40) for n in range(6)]
    updated_matrix = make_rating_matrix(spark, [*initial_cells, (26, 20, 1.0)])
    store = SimilarPairStore(spark, str(tmp_path))
    store.start_from(make_rating_matrix(spark, initial_cells))
    original_verify = jaccard.verify
    verified_pairs = []

    def verify_spy(pairs_df, entries_df):
        verified_pairs.extend(collect_sorted_rows(pairs_df.select("id_a", "id_b")))
        return original_verify(pairs_df, entries_df)

    monkeypatch.setattr(jaccard, "verify", verify_spy)
    store.refresh(updated_matrix, make_df(spark, [(20,)], "item_id bigint"))
    assert verified_pairs and all(20 in pair for pair in verified_pairs)
    assert collect_sorted_rows(store.read()) == collect_sorted_rows(
        find_similar_pairs(updated_matrix).drop("n_common")
    )


def test_intermediate_tables_are_written_to_shared_folder(spark):
    assert all(
        get_shared_folder(spark) in file
        for file in materialize(spark.range(3)).inputFiles()
    )


def test_scratch_scope_deletes_only_its_own_tables(spark):
    def get_table_folder(df):
        return Folder(spark, df.inputFiles()[0].rsplit("/", 1)[0])

    outer_folder = get_table_folder(materialize(spark.range(3)))
    with scratch_scope(spark):
        (inner_folder,) = run_concurrently(
            spark, lambda: get_table_folder(materialize(spark.range(3)))
        )
        assert inner_folder.exists()
    assert outer_folder.exists() and not inner_folder.exists()


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    configured_session = SimpleNamespace(
        sparkContext=context, conf={"spark.checkpoint.dir": "hdfs:///work/"}
    )
    assert get_shared_folder(configured_session) == "hdfs:///work"
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(sparkContext=context, conf={}))
