"""Output sinks. A rerun replaces the previous output, and a failed rerun leaves it intact."""

from collections.abc import Callable, Iterable
from contextlib import ExitStack
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, from_csv, regexp_extract
from pyspark.sql.types import StructType

from corate.operators.matrix import KEY
from corate.operators.pairs import ITEM_PAIR
from corate.sources.text_files import read_lines
from corate.storage import Folder, materialize

PREDICTION_SCHEMA = "user_id bigint, item_id bigint, prediction double"

_READY = "_ready"
_PARTITIONS_READY = "_partitions"


def publish(spark: SparkSession, path: str, write: Callable[[str], None]) -> None:
    """Call ``write`` on a staging folder, then swap that folder into ``path``.

    ``path`` never contains partial output. One rename commits the staging folder, and two more swap
    it in. An interruption before the commit leaves the old output in place. After the commit,
    ``finish_publishing`` completes the swap, which the next run does automatically. Nothing is
    deleted: the previous output is moved to the sibling folder ``_replaced``.
    """
    _write_and_swap(spark, path, write, _READY)


def publish_partitions(
    spark: SparkSession, path: str, write: Callable[[str], None], names: Iterable[str]
) -> None:
    """Publish only the partitions in ``names``, emptying any that ``write`` does not produce.

    Partitions are swapped one at a time, so call ``finish_publishing`` before reading after a crash.
    """

    def write_partitions(staging_path: str) -> None:
        write(staging_path)
        for name in set(names) - set(Folder(spark, staging_path).names()):
            Folder(spark, f"{staging_path}/{name}").create()

    _write_and_swap(spark, path, write_partitions, _PARTITIONS_READY)


def finish_publishing(spark: SparkSession, path: str) -> None:
    """Complete any pending swap of committed output into ``path``."""
    target = Folder(spark, path)
    ready_table_path = target.sibling(f"{_READY}-{target.name}")
    ready_partitions_path = target.sibling(f"{_PARTITIONS_READY}-{target.name}")
    backup_path = target.sibling(f"_replaced/{target.name}-{uuid4().hex}")
    if Folder(spark, ready_table_path).exists():
        _swap_folder(spark, ready_table_path, path, backup_path)
    if (ready_folder := Folder(spark, ready_partitions_path)).exists():
        for name in ready_folder.names():
            _swap_folder(
                spark,
                f"{ready_partitions_path}/{name}",
                f"{path}/{name}",
                f"{backup_path}/{name}",
            )
        ready_folder.move_to(f"{backup_path}/{_PARTITIONS_READY}")


def _write_and_swap(
    spark: SparkSession, path: str, write: Callable[[str], None], mark: str
) -> None:
    finish_publishing(spark, path)
    target = Folder(spark, path)
    staging_path = target.sibling(f"_incoming-{target.name}-{uuid4().hex}")
    write(staging_path)
    Folder(spark, staging_path).move_to(target.sibling(f"{mark}-{target.name}"))
    finish_publishing(spark, path)


def _swap_folder(spark: SparkSession, new: str, path: str, replaced: str) -> None:
    """Move ``new`` to ``path``, backing up the old folder to ``replaced``. Roll back on failure."""
    with ExitStack() as rollback:
        if (existing_folder := Folder(spark, path)).exists():
            existing_folder.move_to(replaced)
            rollback.callback(lambda: Folder(spark, replaced).move_to(path))
        Folder(spark, new).move_to(path)
        rollback.pop_all()


def append_batch(rows: DataFrame, path: str, batch_id: int | None = None) -> None:
    """Append rows to a table as a batch subfolder. Idempotent when ``batch_id`` is given."""
    batch_path = f"{path}/batch-{uuid4().hex if batch_id is None else batch_id}"
    finish_publishing(rows.sparkSession, batch_path)
    if not Folder(rows.sparkSession, batch_path).exists():
        publish(rows.sparkSession, batch_path, rows.write.parquet)


def read_batches(spark: SparkSession, path: str, schema: str | StructType) -> DataFrame:
    """Read all batches written by ``append_batch``. A missing table is empty."""
    paths = [path] if Folder(spark, path).exists() else []
    return spark.read.schema(schema).parquet(*paths, recursiveFileLookup=True)


def read_batches_stream(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read the batches written by ``append_batch`` as a stream."""
    return spark.readStream.schema(schema).parquet(f"{path}/batch-*")


def write_table(rows: DataFrame, path: str) -> DataFrame:
    """Publish a Parquet table and return a DataFrame that reads from it."""
    publish(rows.sparkSession, path, rows.write.parquet)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def write_sorted_csv(rows: DataFrame, path: str, columns: list[str]) -> DataFrame:
    """Publish headerless CSV files, globally sorted by ``columns`` when read in filename order.

    Returns ``rows``, which should be materialized because a global sort reads its input twice.
    """
    publish(rows.sparkSession, path, rows.select(*columns).orderBy(*columns).write.csv)
    return rows


def write_similar_pairs(pairs: DataFrame, path: str) -> DataFrame:
    return write_sorted_csv(pairs, path, [*ITEM_PAIR, "jaccard"])


def write_predictions(predictions: DataFrame, path: str) -> DataFrame:
    return write_sorted_csv(predictions, path, [*KEY, "prediction"])


def write_rating_files(ratings: DataFrame, path: str) -> None:
    """Publish ratings in the jobs' input format: CSV files that each start with a header."""
    rows = ratings.select(*KEY, "rating").toDF("user", "item", "rating")
    publish(ratings.sparkSession, path, rows.write.option("header", True).csv)


def write_scorer_folders(predictions: DataFrame, path: str) -> None:
    """Publish predictions as sorted, headerless CSV files partitioned by ``scorer``.

    Scorer names may be empty, very long, or differ only in case, so folders are named
    ``predictions/scorer=<label>-<checksum>``. The ``scorers`` table stores the original names.
    """
    predictions = materialize(predictions.select("scorer", *KEY, "prediction"))
    folder_expr = "left(regexp_replace(scorer, '[^A-Za-z0-9]', '_'), 40) || '-' || hex(xxhash64(scorer))"

    def write_outputs(staging_path: str) -> None:
        rows = predictions.withColumn("scorer", expr(folder_expr)).orderBy(
            "scorer", *KEY
        )
        rows.write.partitionBy("scorer").csv(f"{staging_path}/predictions")
        scorers = (
            predictions.select("scorer")
            .distinct()
            .selectExpr("*", f"{folder_expr} AS folder")
        )
        scorers.write.parquet(f"{staging_path}/scorers")

    publish(predictions.sparkSession, path, write_outputs)


def read_scorer_folders(spark: SparkSession, path: str) -> DataFrame:
    """Read (scorer, user_id, item_id, prediction, line_no), numbered across each scorer's files."""
    lines = read_lines(spark, f"{path}/predictions")
    scorers = spark.read.schema("scorer string, folder string").parquet(
        f"{path}/scorers"
    )
    cumulative_count = F.sum("count").over(Window.partitionBy("folder").orderBy("file"))
    file_offsets = (
        lines.groupBy("file")
        .count()
        .withColumn("folder", regexp_extract("file", r"/scorer=([^/]*)/[^/]+$", 1))
        .withColumn("lines_before", cumulative_count - col("count"))
    )
    file_offsets = materialize(file_offsets.join(scorers, "folder"))
    return (
        lines.join(file_offsets, "file")
        .withColumn("fields", from_csv("line", PREDICTION_SCHEMA, {"mode": "FAILFAST"}))
        .selectExpr("scorer", "fields.*", "lines_before + line_no AS line_no")
    )
