"""Restore and replay archived input for the file and streaming jobs.

Input files are archived as a table of (file_id, line_no, line), and feeds as plain tables.
Restoring and replaying them lets a backfill use the same code path as live input.
"""

from math import ceil

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, first, rank, regexp_extract

from corate.operators.ordering import with_index
from corate.operators.skew import lookup_join
from corate.settings import LINES_PER_PART
from corate.sources.csv_files import CsvFiles, Layout
from corate.sources.sinks import publish
from corate.sources.text_files import scan_text
from corate.storage import Folder, materialize, new_scratch_path

# Approximate number of micro-batches per replay.
REPLAY_BATCHES = 2

_PART_KEY = ["file_id", "part"]


def with_header_flags(archive: DataFrame) -> DataFrame:
    """Add an ``is_header`` column that flags lines equal to the first line of their file."""
    first_lines = archive.groupBy("file_id").agg(
        expr("min_by(line, line_no) AS first_line")
    )
    lines = lookup_join(archive, first_lines, ["file_id"])
    return lines.selectExpr(*archive.columns, "line = first_line AS is_header")


def restore_files(
    archive: DataFrame, has_header: bool = True, folder: str | None = None
) -> str:
    """Restore archived files to ``folder`` (a scratch folder by default) and return its path.

    Each file is written by a single task, so large files are split into parts that repeat the header.
    """
    folder = folder or new_scratch_path(archive.sparkSession)
    parts = (
        _split_into_parts(archive, has_header)
        .repartition(*_PART_KEY)
        .sortWithinPartitions(*_PART_KEY, "line_no")
    )
    publish(
        archive.sparkSession,
        folder,
        parts.drop("line_no").write.partitionBy(*_PART_KEY).text,
    )
    return folder


def read_restored(archive: DataFrame, layout: Layout) -> DataFrame:
    """Restore and parse the files, preserving the archived ``file_id`` and ``line_no``."""
    parts = _split_into_parts(archive, layout.has_header).drop("line")
    line_lookup = with_index(parts, _PART_KEY, ["line_no"], hot=[]).where(
        "line_no IS NOT NULL"
    )
    folder = restore_files(archive, layout.has_header)
    parsed = CsvFiles(scan_text(archive.sparkSession.read, folder), layout).numbered()
    data_cols = parsed.drop("file", "line_no").columns
    path_pattern = r"/file_id=(-?\d+)/part=(-?\d+)/[^/]+$"
    lines = parsed.select(
        regexp_extract("file", path_pattern, 1).cast("bigint").alias("file_id"),
        regexp_extract("file", path_pattern, 2).cast("bigint").alias("part"),
        expr("line_no - 1 AS index"),
        *data_cols,
    )
    return materialize(
        lines.join(line_lookup, [*_PART_KEY, "index"]).select(
            "file_id", "line_no", *data_cols
        )
    )


def _split_into_parts(archive: DataFrame, has_header: bool) -> DataFrame:
    """Split files into parts and return (file_id, part, line_no, line) rows.

    Headers repeated in later parts have a null ``line_no``.
    """
    part_expr = f"line_no DIV {LINES_PER_PART.of(archive)} AS part"
    lines = archive.selectExpr("file_id", part_expr, "line_no", "line")
    if not has_header:
        return lines
    file_window = Window.partitionBy("file_id").orderBy("part")
    headers = (
        lines.groupBy(*_PART_KEY)
        .agg(expr("min_by(line, line_no) AS line"))
        .withColumns(
            {"line": first("line").over(file_window), "rank": rank().over(file_window)}
        )
        .where("rank > 1")
        .drop("rank")
    )
    return lines.unionByName(headers, allowMissingColumns=True)


def replay_files(
    archive: DataFrame, landing_dir: str, n_batches: int = REPLAY_BATCHES
) -> DataFrame:
    """Replay archived files as a stream of ``scan_text`` rows, reusing a complete ``landing_dir``."""
    spark = archive.sparkSession
    if not Folder(spark, landing_dir).is_complete():
        restore_files(archive, folder=landing_dir)
    n_files = len(scan_text(spark.read, landing_dir).inputFiles())
    reader = spark.readStream.option(
        "maxFilesPerTrigger", max(1, ceil(n_files / n_batches))
    )
    return scan_text(reader, landing_dir)


def replay_table(
    table: DataFrame, time_col: str, landing_dir: str, n_batches: int = REPLAY_BATCHES
) -> DataFrame:
    """Replay a table as a stream of files range-partitioned by ``time_col``, in arbitrary order.

    A complete ``landing_dir`` is reused so that a resumed job sees the same files.
    """
    spark = table.sparkSession
    files_per_batch = max(1, ceil(len(table.inputFiles()) / n_batches))
    if not Folder(spark, landing_dir).is_complete():
        partitioned = table.repartitionByRange(
            n_batches * files_per_batch, time_col, F.hash(*table.columns)
        )
        publish(spark, landing_dir, partitioned.write.parquet)
    reader = spark.readStream.schema(table.schema).option(
        "maxFilesPerTrigger", files_per_batch
    )
    return reader.parquet(landing_dir)
