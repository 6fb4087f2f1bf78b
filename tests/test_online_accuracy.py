"""Test that online accuracy stores its history in tables, so it is not limited by memory."""

from datetime import timedelta

from corate.sources.tables import SCHEMAS, read_table_stream
from corate.streaming.serving import OnlineAccuracy
from tests.odd_tables import START
from tests.support import make_df, collect_sorted_rows


def test_rows_match_exactly_once_across_batches_without_join_state(spark, tmp_path):
    def process_batch(**rows_by_table):
        for name in rows_by_table:
            make_df(spark, rows_by_table[name], SCHEMAS[name]).write.parquet(
                f"{tmp_path}/{name}", "append"
            )
        streams = [
            read_table_stream(spark, f"{tmp_path}/{name}", name)
            for name in rows_by_table
        ]
        return collect_sorted_rows(
            OnlineAccuracy(spark, f"{tmp_path}/job").catch_up(*streams).drop("day")
        )

    window_end = START + timedelta(hours=168)
    scores = [(user, 9, 2.0, "a", START) for user in (1, 2)]
    ratings = [(user, 9, 5.0, window_end, None) for user in (1, 2)]
    out_of_window_rating = (1, 9, 1.0, window_end + timedelta(microseconds=1), None)
    assert process_batch(logged_scores=scores[:1], ratings=ratings[1:]) == []
    assert process_batch(
        logged_scores=scores, ratings=[*ratings, out_of_window_rating]
    ) == [("a", 2, 3.0)]
    assert not (tmp_path / "job/checkpoints/matches/state").exists()
