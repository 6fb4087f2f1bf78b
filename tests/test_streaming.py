"""Streaming jobs must survive a stop at the worst moment, and any order of arrival."""

import shutil
from functools import partial
from itertools import product
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from corate import cli
from corate.functions.minhash import MinHashScheme
from corate.operators.signatures import compute_item_signatures
from corate.plans import streams, streams_sql
from corate.plans.dataset import Dataset
from corate.plans.dataset_sql import LATEST_CHANGES_CTE
from corate.sources import sinks
from corate.sources.tables import read_table_stream
from corate.sources.text_files import scan_text
from corate.stores.signatures import SignatureIndex
from corate.streaming.ratings import DailyChangesJob, RatingFilesJob
from corate.streaming.serving import OnlineAccuracy
from corate.streaming.similarity import SignatureUpdater, SimilarItemsUpdater
from tests.support import (
    assert_same_table,
    make_df,
    run_in_background,
    make_rating_matrix,
    run_sql,
    fetch_sql_rows,
    collect_sorted_rows,
)

# For each job, a table and which write to it is the last before the job is stopped. That is before
# the batch's other writes, and before Spark has marked the batch as done.
STOP_AFTER = {
    streams.stream_rating_files: ("lines", 2),
    streams.stream_rating_upserts: ("ratings", 2),
    streams.stream_item_means: ("edits_by_item_id", 2),
    streams.stream_daily_changes: ("days", 2),
    streams.stream_signatures: ("signatures", 2),
    streams.stream_similar_items: ("signatures", 2),
    streams.stream_pair_weights: ("edits_by_item_id", 2),
    streams.stream_score_requests: ("answers", 2),
    streams.stream_online_accuracy: ("days", 1),
    streams.stream_als_refresh: ("edits_by_user_id", 2),
}


@pytest.fixture(scope="module")
def resumed(spark, odd_dir, tmp_path_factory):
    """Each job's result after it was stopped amid its last batch and started again."""
    folders = {query: tmp_path_factory.mktemp(query.__name__) for query in STOP_AFTER}
    writes_left = {
        (folders[query], table): n for query, (table, n) in STOP_AFTER.items()
    }
    write = sinks._write_and_swap

    def write_and_stop(session, path, *more):
        write(session, path, *more)
        for table in writes_left.keys() & product(
            Path(path).parents, Path(path).parts[-2:]
        ):
            writes_left[table] -= 1
            if writes_left[table] == 0:
                raise InterruptedError("made-up stop")

    def run(query):
        with pytest.raises(StreamingQueryException, match="made-up stop"):
            query(spark, odd_dir, str(folders[query]))
        return query(spark, odd_dir, str(folders[query])).toArrow(), folders[query]

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(sinks, "_write_and_swap", write_and_stop)
        yield from run_in_background(
            {query: partial(run, query) for query in STOP_AFTER}
        )


@pytest.mark.parametrize(
    "query", [q for q in STOP_AFTER if q is not streams.stream_als_refresh]
)
def test_a_resumed_job_loses_nothing_and_counts_nothing_twice(resumed, odd_dir, query):
    result, _ = resumed[query].result()
    assert_same_table(
        result, run_sql(odd_dir, getattr(streams_sql, query.__name__.upper()))
    )


def test_a_resumed_model_equals_one_that_never_stopped(
    spark, resumed, odd_dir, tmp_path
):
    result, folder = resumed[streams.stream_als_refresh].result()
    shutil.copytree(folder / "inbox", tmp_path / "inbox")
    assert_same_table(
        result, streams.stream_als_refresh(spark, odd_dir, str(tmp_path)).toArrow()
    )


def test_a_pair_leaves_the_table_when_audiences_drift_apart(spark, tmp_path):
    def deliver(*keys):
        make_df(spark, [(*key, 3.0) for key in keys]).write.mode("append").parquet(
            f"{tmp_path}/in"
        )
        feed = read_table_stream(spark, f"{tmp_path}/in", "ratings")
        return collect_sorted_rows(
            SimilarItemsUpdater(spark, f"{tmp_path}/job").catch_up(feed)
        )

    assert deliver((1, 10), (1, 11), (2, 12)) == [(10, 11, 1.0)]
    assert deliver((1, 10), (3, 11), (4, 11), (2, 13)) == [(12, 13, 1.0)]


def test_live_signatures_lower_a_built_index(spark, tmp_path):
    scheme = MinHashScheme(bands=4, rows=5)
    start, *batches = [
        [(1, 10, 3.0), (1, 11, 3.0)],
        [(2, 10, 3.0), (2, 12, 3.0)],
        [(3, 10, 3.0)],
    ]
    SignatureIndex.build(
        spark, f"{tmp_path}/job/index", make_rating_matrix(spark, start), scheme
    )
    for batch in batches:
        make_df(spark, batch).write.mode("append").parquet(f"{tmp_path}/in")
        feed = read_table_stream(spark, f"{tmp_path}/in", "ratings")
        index = SignatureUpdater(spark, f"{tmp_path}/job").catch_up(feed)
    rebuilt = compute_item_signatures(
        make_rating_matrix(spark, sum(batches, start)), scheme
    )
    assert collect_sorted_rows(index) == collect_sorted_rows(rebuilt.drop("n_users"))


def test_scores_and_ratings_delivered_again_match_once(spark, tmp_path):
    noon = "TIMESTAMP '2024-03-01 12:00:00Z'"
    for zero in ("0D", "double('-0.0')"):
        key = spark.range(1).selectExpr("1L AS user_id", "2L AS item_id")
        score = key.selectExpr(
            "*", "2D AS score", "'a' AS scorer", f"{noon} AS scored_at"
        )
        rating = key.selectExpr("*", f"{zero} AS rating", f"{noon} AS rated_at")
        feeds = []
        for name, rows in (("logged_scores", score), ("ratings", rating)):
            rows.write.mode("append").parquet(f"{tmp_path}/{name}")
            feeds.append(read_table_stream(spark, f"{tmp_path}/{name}", name))
        days = OnlineAccuracy(spark, f"{tmp_path}/job").catch_up(*feeds)
        assert collect_sorted_rows(days.drop("day")) == [("a", 1, 2.0)]


def test_a_change_delivered_again_in_a_later_batch_counts_once(
    spark, odd_dir, tmp_path
):
    changes = Dataset(spark, odd_dir).table("rating_changes")
    for batch in (changes.where("change_id % 2 = 0"), changes, changes):
        batch.write.mode("append").parquet(f"{tmp_path}/in")
        job = DailyChangesJob(spark, f"{tmp_path}/job")
        job.catch_up(read_table_stream(spark, f"{tmp_path}/in", "rating_changes"))
    expected = run_sql(odd_dir, streams_sql.STREAM_DAILY_CHANGES)
    assert_same_table(job.result().toArrow(), expected)

    n_valid = len(
        fetch_sql_rows(
            odd_dir, f"WITH {LATEST_CHANGES_CTE} SELECT change_id FROM valid"
        )
    )
    n_counted = sum(row["n_puts"] + row["n_deletes"] for row in expected.to_pylist())
    assert job.set_aside().where("reason = 'late'").count() == n_valid - n_counted
    assert job.set_aside().count() == changes.distinct().count() - n_counted


def test_watch_command_takes_each_file_once(spark, tmp_path):
    inbox = tmp_path / "inbox"
    output = str(tmp_path / "output")
    inbox.mkdir()
    # Made-up deliveries; the first has a broken line.
    for name, text in [
        ("a.csv", "u,i,r\n1,2,2\nbroken\n"),
        ("b.csv", "U,I,R\n1,2,4\n1,3,5\n"),
    ]:
        (inbox / name).write_text(text)
        cli.main(["watch-ratings", str(inbox), output])
    job = RatingFilesJob(spark, output)
    assert collect_sorted_rows(job.result()) == [(1, 2, 3.0, 2), (1, 3, 5.0, 1)]
    assert collect_sorted_rows(job.quarantine().select("line_no", "line")) == [
        (3, "broken")
    ]


def test_a_running_job_passes_new_files_through_both_of_its_stages(spark, tmp_path):
    (tmp_path / "inbox").mkdir()
    job = RatingFilesJob(spark, f"{tmp_path}/job")
    queries = job.start(scan_text(spark.readStream, f"{tmp_path}/inbox"))
    # A made-up delivery, moved in whole.
    (tmp_path / "a.csv").write_text("u,i,r\n1,2,2\n1,2,5\n")
    (tmp_path / "a.csv").rename(tmp_path / "inbox" / "a.csv")
    for query in queries:
        query.processAllAvailable()
        query.stop()
    assert collect_sorted_rows(job.result()) == [(1, 2, 3.5, 2)]
