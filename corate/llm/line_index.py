"""An incremental inverted index from lines to documents, stored as LSM-style sorted runs.

A *run* is an immutable Parquet table of (line_hash, doc_id, position), bucketed and sorted by hash
so a sort-merge join can read it without a shuffle. It stores only the largest ``min_docs`` ids per
line, which is enough to tell whether the line is repeated and which document retains it. Storage
per line is therefore bounded, even for a line that appears in a third of the corpus.
"""

from collections.abc import Iterator
from contextlib import contextmanager
from functools import reduce
from typing import NamedTuple
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import desc, expr

from corate.operators.ordering import top_k
from corate.settings import SHUFFLE_PARTITIONS
from corate.storage import Folder

_SCHEMA = "line_hash binary, doc_id bigint, position int"


class Run(NamedTuple):
    """Metadata for a run covering batches [``start``, ``end``), encoded in its directory name."""

    start: int
    end: int
    level: int
    n_buckets: int
    min_docs: int
    attempt: int

    @property
    def name(self) -> str:
        return "-".join(["run", *map(str, self)])


class LineIndex:
    """An index under ``path`` that compacts every ``fanout`` runs of a level into one at the next.

    A run becomes visible only once fully written, so an interruption leaves the index consistent,
    and adding a batch is idempotent. Concurrent writers are not supported. Runs superseded by
    compaction are ignored but not deleted.
    """

    def __init__(self, spark: SparkSession, path: str, min_docs: int, fanout: int = 4):
        if min_docs < 1 or fanout < 2:
            raise ValueError("min_docs must be at least 1 and fanout at least 2")
        self._spark = spark
        self._path = path
        self._min_docs = min_docs
        self._fanout = fanout
        if any(run.min_docs != min_docs for run in self.runs()):
            raise ValueError(f"The index in {path} was built with another min_docs")

    def runs(self) -> list[Run]:
        """Return the active runs, oldest first."""
        committed = [
            Run(*map(int, name.split("-")[1:]))
            for name in Folder(self._spark, self._path).names()
            if name.startswith("run-")
            and Folder(self._spark, f"{self._path}/{name}").is_complete()
        ]
        active: list[Run] = []
        for run in sorted(committed, key=lambda run: (run.start, -run.end)):
            if not active or run.start >= active[-1].end:
                active.append(run)
        return active

    def add(self, lines: DataFrame) -> None:
        """Write a (line_hash, doc_id) batch as a run, skipping rows earlier runs make redundant."""
        runs = self.runs()
        new_entries = self._largest_holders(lines)
        is_redundant = expr(
            "line_hash = known_hash AND (doc_id <=> known_id OR "
            f"known_position = {self._min_docs} AND coalesce(known_id > doc_id, doc_id IS NULL))"
        )
        for run in runs:
            existing = self._read(run).toDF("known_hash", "known_id", "known_position")
            new_entries = new_entries.join(
                existing.hint("merge"), is_redundant, "left_anti"
            )
        batch_id = runs[-1].end if runs else 0
        self._write(new_entries, batch_id, batch_id + 1, level=0)
        self._compact()

    def repeated(self) -> DataFrame:
        """Return (line_hash, keeper) for lines found in at least ``min_docs`` documents.

        ``keeper`` is the largest ``doc_id`` containing the line.
        """
        return (
            self._merged(self.runs())
            .groupBy("line_hash")
            .agg(expr("max(doc_id) AS keeper"), expr("count(*) AS n_docs"))
            .where(f"n_docs = {self._min_docs}")
            .drop("n_docs")
        )

    def _compact(self) -> None:
        level = 0
        while (
            len(level_runs := [run for run in self.runs() if run.level == level])
            >= self._fanout
        ):
            level += 1
            self._write(
                self._merged(level_runs), level_runs[0].start, level_runs[-1].end, level
            )

    def _merged(self, runs: list[Run]) -> DataFrame:
        if not runs:
            return self._spark.createDataFrame([], _SCHEMA)
        # Spark 4.1 plans a union of unfiltered bucketed scans as if it preserved bucketing, but
        # columnar execution does not. The filter forces row-based execution, which preserves it.
        run_dfs = (self._read(run).where("position > 0") for run in runs)
        return self._largest_holders(reduce(DataFrame.union, run_dfs))

    def _largest_holders(self, lines: DataFrame) -> DataFrame:
        postings = lines.select("line_hash", "doc_id").distinct()
        return top_k(postings, ["line_hash"], [desc("doc_id")], self._min_docs)

    def _write(self, entries: DataFrame, start: int, end: int, level: int) -> None:
        run = Run(
            start,
            end,
            level,
            SHUFFLE_PARTITIONS.of(entries),
            self._min_docs,
            uuid4().node,
        )
        writer = entries.write.bucketBy(run.n_buckets, "line_hash").sortBy("line_hash")
        with self._table_name() as table:
            writer.saveAsTable(table, format="parquet", path=self._location(run))

    def _read(self, run: Run) -> DataFrame:
        layout = f"CLUSTERED BY (line_hash) SORTED BY (line_hash) INTO {run.n_buckets} BUCKETS"
        with self._table_name() as table:
            statement = f"CREATE TABLE {table} ({_SCHEMA}) USING parquet {layout} LOCATION {{path}}"
            self._spark.sql(statement, path=self._location(run))
            return self._spark.table(table)

    def _location(self, run: Run) -> str:
        """Return the run's absolute path; the catalog resolves relative paths in the warehouse."""
        return Folder(self._spark, f"{self._path}/{run.name}").sibling(run.name)

    @contextmanager
    def _table_name(self) -> Iterator[str]:
        """Yield a temporary table name and drop the table on exit, keeping its data files.

        The table is needed because Spark reads bucketing metadata only from the catalog.
        """
        table = f"line_run_{uuid4().hex}"
        try:
            yield table
        finally:
            self._spark.sql(f"DROP TABLE IF EXISTS {table}")
