"""Streaming jobs that maintain rating tables and their counts and means."""

from abc import abstractmethod
from collections.abc import Iterator, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, expr, when

from corate.functions.calendar import MICROS_PER_HOUR, micros_between, utc_day
from corate.operators.changes import (
    apply_changes,
    get_invalid_changes,
    invalid_reason,
    get_latest_changes,
)
from corate.operators.matrix import KEY
from corate.operators.paged_rows import paged_join
from corate.operators.skew import HotKeys, can_broadcast
from corate.sources.csv_files import RATINGS, CsvFiles
from corate.sources.partitioned import (
    read_partitions_for_keys,
    read_partitioned,
    upsert,
    write_partitioned,
)
from corate.sources.sinks import append_batch, read_batches, read_batches_stream
from corate.storage import Folder, materialize
from corate.stores.ratings import REJECTED_CHANGES_SCHEMA, RATING_STATE_SCHEMA
from corate.streaming.job import (
    Stage,
    StreamingJob,
    append_sink,
    for_each_batch,
    for_each_stateful_batch,
    upsert_sink,
)

# A change is late if it is received more than this many hours after its event time.
ALLOWED_LATENESS_HOURS = 24

_CELLS_SCHEMA = "user_id bigint, item_id bigint, rating double"


class RatingFilesJob(StreamingJob):
    """Maintains the mean rating per key from incoming CSV files read by ``scan_text``.

    One query parses whole files into the ``lines`` table, and a second aggregates that table.
    """

    def stages(self, stream: DataFrame) -> Iterator[Stage]:
        yield {"lines": for_each_batch(stream, self._parse)}
        lines = read_batches_stream(self.spark, f"{self.folder}/lines", _CELLS_SCHEMA)
        agg_exprs = expr("avg(rating) AS rating"), expr("count(*) AS n_lines")
        means = lines.groupBy(*KEY).agg(*agg_exprs)
        yield {"ratings": upsert_sink(means, f"{self.folder}/ratings", KEY)}

    def _parse(self, batch_df: DataFrame, batch_id: int) -> None:
        files = CsvFiles(batch_df, RATINGS)
        append_batch(files.malformed(), f"{self.folder}/quarantine", batch_id)
        append_batch(files.rows(), f"{self.folder}/lines", batch_id)

    def result(self) -> DataFrame:
        return read_partitioned(
            self.spark, f"{self.folder}/ratings", f"{_CELLS_SCHEMA}, n_lines bigint"
        )

    def quarantine(self) -> DataFrame:
        schema = "file string, line_no bigint, line string, reason string"
        return read_batches(self.spark, f"{self.folder}/quarantine", schema)


class RatingUpsertsJob(StreamingJob):
    """Maintains the latest state of each key in the change feed, including tombstones."""

    def stages(self, stream: DataFrame) -> Iterator[Stage]:
        yield {
            "quarantine": append_sink(
                get_invalid_changes(stream), f"{self.folder}/quarantine"
            ),
            "ratings": upsert_sink(
                get_latest_changes(stream), f"{self.folder}/ratings", KEY
            ),
        }

    def result(self) -> DataFrame:
        return read_partitioned(
            self.spark, f"{self.folder}/ratings", RATING_STATE_SCHEMA
        ).selectExpr(
            *KEY, "rating", "rating IS NULL AS is_deleted", "change_id", "changed_at"
        )


class IncrementalRefreshJob(StreamingJob):
    """Base class for jobs that recompute the results affected by each batch of rating changes.

    ``initial_ratings`` is written once as an immutable snapshot. Spark keeps the latest change per
    key in state, and those changes are upserted into a separate table. Both tables are stored once
    per ID column in ``looked_up_by``, partitioned by that column.
    """

    def __init__(
        self,
        initial_ratings: DataFrame,
        folder: str,
        looked_up_by: Sequence[str] = ("item_id",),
    ):
        super().__init__(initial_ratings.sparkSession, folder)
        self._ids = looked_up_by
        for id_col in looked_up_by:
            path = f"{folder}/start_by_{id_col}"
            if not Folder(self.spark, path).exists():
                write_partitioned(initial_ratings, path, id_col, in_pages=True)
            initial_ratings = read_partitioned(self.spark, path, _CELLS_SCHEMA)

    @abstractmethod
    def refresh(self, changes: DataFrame) -> None:
        """Update the output table from the current ``cells`` of the changed users or items."""

    def stages(self, stream: DataFrame) -> Iterator[Stage]:
        yield {
            "quarantine": append_sink(
                get_invalid_changes(stream), f"{self.folder}/quarantine"
            ),
            "edits": for_each_stateful_batch(get_latest_changes(stream), self._absorb),
        }

    def cells(self, filter_ids: DataFrame | None = None) -> DataFrame:
        """Return current (user_id, item_id, rating) rows, optionally filtered by an ID column."""
        id_col = self._ids[0] if filter_ids is None else filter_ids.columns[0]
        path = f"{self.folder}/start_by_{id_col}"
        changes = read_partitioned(
            self.spark,
            f"{self.folder}/edits_by_{id_col}",
            RATING_STATE_SCHEMA,
            filter_ids,
        )
        if filter_ids is None or can_broadcast(filter_ids):
            return apply_changes(
                read_partitioned(self.spark, path, _CELLS_SCHEMA, filter_ids), changes
            )
        snapshot = read_partitions_for_keys(filter_ids, path, _CELLS_SCHEMA)
        snapshot = HotKeys(snapshot, id_col).join(
            snapshot, filter_ids, [id_col], "left_semi", using=paged_join
        )
        changes = materialize(changes.select(*KEY, "rating"))
        return apply_changes(snapshot.select(*KEY, "rating"), changes, using=paged_join)

    def _absorb(self, changes: DataFrame, _: int) -> None:
        for id_col in self._ids:
            upsert(changes, f"{self.folder}/edits_by_{id_col}", KEY, by=id_col)
        self.refresh(changes)


class ItemMeansJob(IncrementalRefreshJob):
    """Maintains each item's rater count and mean from ``initial_ratings`` and the change feed."""

    def __init__(self, initial_ratings: DataFrame, folder: str):
        super().__init__(initial_ratings, folder)
        self._path = f"{folder}/item_means"
        if not Folder(self.spark, self._path).exists():
            write_partitioned(_item_means(self.cells()), self._path, "item_id")

    def refresh(self, changes: DataFrame) -> None:
        item_ids = changes.select("item_id").distinct()
        means = materialize(
            item_ids.join(_item_means(self.cells(item_ids)), "item_id", "left")
        )
        upsert(means, self._path, ["item_id"], keep="n_raters IS NOT NULL")

    def result(self) -> DataFrame:
        schema = "item_id bigint, n_raters bigint, mean_rating double"
        return read_partitioned(self.spark, self._path, schema)


def _item_means(ratings: DataFrame) -> DataFrame:
    agg_exprs = expr("count(*) AS n_raters"), expr("avg(rating) AS mean_rating")
    return ratings.groupBy("item_id").agg(*agg_exprs)


class DailyChangesJob(StreamingJob):
    """Aggregates the change feed by item and UTC day, quarantining late and invalid changes.

    Lateness comes from each row's timestamps, so a replay rejects the same changes as the live run.
    """

    def stages(self, stream: DataFrame) -> Iterator[Stage]:
        delay = micros_between("changed_at", "received_at")
        is_late = delay > ALLOWED_LATENESS_HOURS * MICROS_PER_HOUR
        flagged = stream.withColumn(
            "reason", coalesce(invalid_reason(), when(is_late, "late"))
        )
        rejected = flagged.where("reason IS NOT NULL").dropDuplicates(["change_id"])
        daily_stats = (
            flagged.where("reason IS NULL")
            .dropDuplicates(["change_id"])
            .groupBy("item_id", utc_day("changed_at").alias("day"))
            .agg(
                expr("count_if(kind = 'put') AS n_puts"),
                expr("count_if(kind = 'delete') AS n_deletes"),
                expr("avg(IF(kind = 'put', rating, NULL)) AS mean_put"),
            )
        )
        yield {
            "set_aside": append_sink(rejected, f"{self.folder}/set_aside"),
            "days": upsert_sink(daily_stats, f"{self.folder}/days", ["item_id", "day"]),
        }

    def result(self) -> DataFrame:
        schema = (
            "item_id bigint, day date, n_puts bigint, n_deletes bigint, mean_put double"
        )
        return read_partitioned(self.spark, f"{self.folder}/days", schema)

    def set_aside(self) -> DataFrame:
        return self.spark.read.schema(REJECTED_CHANGES_SCHEMA).parquet(
            f"{self.folder}/set_aside"
        )
