"""Streaming jobs that replay the archived feeds until all available input is processed.

Pass the ``output_dir`` of an earlier run to resume from its checkpoint.
"""

from pyspark.sql import DataFrame, SparkSession

from corate.plans.dataset import Dataset, resolve_output_folder
from corate.sources.archive import replay_files, replay_table
from corate.streaming.ratings import (
    DailyChangesJob,
    ItemMeansJob,
    RatingFilesJob,
    RatingUpsertsJob,
)
from corate.streaming.serving import FactorModelUpdater, OnlineAccuracy, RequestScorer
from corate.streaming.similarity import (
    PairWeightsUpdater,
    SignatureUpdater,
    SimilarItemsUpdater,
)

_ARRIVAL_TIME = {
    "ratings": "rated_at",
    "rating_changes": "received_at",
    "score_requests": "requested_at",
    "logged_scores": "scored_at",
}


def stream_rating_files(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Ingest rating files from a watched folder into a table with one rating per key."""
    output = resolve_output_folder(spark, output_dir, "rating_files")
    stream = replay_files(
        Dataset(spark, data_dir).table("rating_lines"), f"{output}/inbox"
    )
    return RatingFilesJob(spark, output).catch_up(stream)


def stream_rating_upserts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert the latest state of each changed rating, including deletes."""
    data = Dataset(spark, data_dir)
    output = resolve_output_folder(spark, output_dir, "upserts")
    return RatingUpsertsJob(spark, output).catch_up(
        _replay(data, "rating_changes", output)
    )


def stream_item_means(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Maintain each item's rater count and mean as ratings are inserted, updated and deleted."""
    data = Dataset(spark, data_dir)
    output = resolve_output_folder(spark, output_dir, "item_means")
    return ItemMeansJob(data.cells(), output).catch_up(
        _replay(data, "rating_changes", output)
    )


def stream_daily_changes(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Count changes per item and day, excluding events that arrive more than a day late."""
    data = Dataset(spark, data_dir)
    output = resolve_output_folder(spark, output_dir, "daily_changes")
    return DailyChangesJob(spark, output).catch_up(
        _replay(data, "rating_changes", output)
    )


def stream_signatures(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Update the MinHash index as ratings arrive."""
    data = Dataset(spark, data_dir)
    output = resolve_output_folder(spark, output_dir, "live_signatures")
    return SignatureUpdater(spark, output).catch_up(_replay(data, "ratings", output))


def stream_similar_items(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Update the table of item pairs with similar rater sets as ratings arrive."""
    data = Dataset(spark, data_dir)
    output = resolve_output_folder(spark, output_dir, "live_pairs")
    return SimilarItemsUpdater(spark, output).catch_up(_replay(data, "ratings", output))


def stream_pair_weights(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Update the Pearson weights of the listed item pairs as ratings change."""
    data = Dataset(spark, data_dir)
    output = resolve_output_folder(spark, output_dir, "pair_weights")
    job = PairWeightsUpdater(data.cells(), data.table("listed_pairs"), output)
    return job.catch_up(_replay(data, "rating_changes", output))


def stream_score_requests(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Score each incoming request exactly once with an item-based prediction."""
    data = Dataset(spark, data_dir)
    output = resolve_output_folder(spark, output_dir, "answers")
    return RequestScorer(data.matrix(), output).catch_up(
        _replay(data, "score_requests", output)
    )


def stream_online_accuracy(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Track each scorer's daily RMSE against ratings given up to a week after scoring."""
    data = Dataset(spark, data_dir)
    output = resolve_output_folder(spark, output_dir, "online_accuracy")
    scores = _replay(data, "logged_scores", output)
    ratings = _replay(data, "ratings", output)
    return OnlineAccuracy(spark, output).catch_up(scores, ratings)


def stream_als_refresh(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Update a saved factor model from the change feed and return its factor vectors."""
    data = Dataset(spark, data_dir)
    output = resolve_output_folder(spark, output_dir, "live_factors")
    return FactorModelUpdater(data.cells(), output).catch_up(
        _replay(data, "rating_changes", output)
    )


def _replay(data: Dataset, name: str, output: str) -> DataFrame:
    table = data.table(name).drop("review")
    return replay_table(table, _ARRIVAL_TIME[name], f"{output}/inbox/{name}")
