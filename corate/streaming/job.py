"""Base class and sinks shared by all streaming jobs."""

from abc import ABC, abstractmethod
from collections.abc import Callable, Iterator, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from corate.sources.partitioned import upsert
from corate.storage import new_scratch_path, scratch_scope

# Queries that can run concurrently, keyed by checkpoint name.
Stage = dict[str, DataStreamWriter]

BatchHandler = Callable[[DataFrame, int], None]


class StreamingJob(ABC):
    """A resumable streaming job that stores its checkpoints and tables under one folder.

    On restart, Spark replays the unfinished micro-batch from the same state. Every sink tolerates
    replays: it either overwrites values instead of incrementing them, or deduplicates by batch ID.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    @abstractmethod
    def stages(self, *streams: DataFrame) -> Iterator[Stage]:
        """Yield the job's queries by stage. A stage may stream the output of an earlier one."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the current output table. Call again after each batch, as files are replaced."""

    def start(
        self, *streams: DataFrame, every: str = "0 seconds"
    ) -> list[StreamingQuery]:
        """Start all stages in the background with trigger interval ``every``, e.g. "5 minutes"."""
        stages = self.stages(*streams)
        return [
            query
            for stage in stages
            for query in self._start(stage, processingTime=every)
        ]

    def catch_up(self, *streams: DataFrame) -> DataFrame:
        """Process all data that has arrived since the last run, then stop and return the result."""
        for stage in self.stages(*streams):
            queries = self._start(stage, availableNow=True)
            try:
                for query in queries:
                    query.awaitTermination()
            finally:
                for query in queries:
                    query.stop()
        return self.result()

    def _start(self, stage: Stage, **trigger: str | bool) -> list[StreamingQuery]:
        return [
            writer.trigger(**trigger).start(
                checkpointLocation=f"{self.folder}/checkpoints/{name}"
            )
            for name, writer in stage.items()
        ]


def append_sink(stream: DataFrame, path: str) -> DataStreamWriter:
    """Return a Parquet file sink that appends rows with exactly-once semantics."""
    return stream.writeStream.format("parquet").option("path", path)


def upsert_sink(agg_df: DataFrame, path: str, keys: Sequence[str]) -> DataStreamWriter:
    """Return a sink that syncs a table with a streaming aggregate by upserting changed groups."""
    return for_each_stateful_batch(
        agg_df, lambda batch_df, _: upsert(batch_df, path, keys)
    )


def for_each_stateful_batch(
    stream: DataFrame, handler: BatchHandler
) -> DataStreamWriter:
    """Like ``for_each_batch``, but for stateful queries, where each batch read updates the state.

    The batch is written to scratch storage first so that it is evaluated only once. It is read back
    in the job's session, because Spark disables adaptive query execution in the query's session.
    """

    def materialize_and_process(batch_df: DataFrame, batch_id: int) -> None:
        path = new_scratch_path(batch_df.sparkSession)
        batch_df.write.parquet(path)
        handler(
            stream.sparkSession.read.schema(batch_df.schema).parquet(path), batch_id
        )

    return for_each_batch(stream, materialize_and_process)


def for_each_batch(stream: DataFrame, handler: BatchHandler) -> DataStreamWriter:
    """Call ``handler`` with each micro-batch and its ID, then clean up its scratch tables."""

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with scratch_scope(batch_df.sparkSession):
            handler(batch_df, batch_id)

    return stream.writeStream.outputMode("update").foreachBatch(process_batch)
