"""Read text files with line numbers, while still splitting large files across tasks."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, DataFrameReader, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, expr, first, zeroifnull
from pyspark.sql.streaming import DataStreamReader

from corate.operators.skew import lookup_join
from corate.settings import BROADCAST_BLOCKS
from corate.storage import materialize

BYTE_ORDER_MARK = "\ufeff"

# Extensions of the files that Spark decompresses on read.
_COMPRESSED_EXTENSIONS = (
    "bz2",
    "deflate",
    "gz",
    "gzip",
    "lz4",
    "snappy",
    "zst",
    "zstd",
)


def scan_text(reader: DataFrameReader | DataStreamReader, path: str) -> DataFrame:
    """Read the raw lines of all files under ``path``, with their file path and block offset.

    Compressed files are decompressed and have a null ``file_size``.
    """
    raw_lines = reader.schema("value string").text(
        path, lineSep="\n", recursiveFileLookup=True
    )
    is_compressed = (
        f"substring_index(_metadata.file_name, '.', -1) IN {_COMPRESSED_EXTENSIONS}"
    )
    return raw_lines.selectExpr(
        "_metadata.file_path AS file",
        f"IF({is_compressed}, NULL, _metadata.file_size) AS file_size",
        "_metadata.file_block_start AS block",
        "value",
    )


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read (file, line_no, line) from the files under ``path``. Line numbers start at 1."""
    staged = StagedLines(scan_text(spark.read, path))
    line_expr = (
        f"IF(line_no = 1 AND is_marked, '{BYTE_ORDER_MARK}', '') || line AS line"
    )
    return staged.numbered(staged.lines).selectExpr("file", "line_no", line_expr)


class StagedLines:
    """Materialized ``scan_text`` rows, with a small summary of each block.

    ``transform`` can modify ``line`` and add columns during the scan, so only the required data is
    stored. For each numeric column in ``openings``, the summary records the value from the file's
    first line as ``first_<name>``.

    ``sequence`` orders the lines within a block, and the summary records each block's line offset.
    Its ``is_marked`` column flags files that start with a byte order mark (BOM). The scan strips a
    BOM from the first line only, so its presence is inferred when three bytes are unaccounted for,
    or two if the file has no trailing newline. Compressed files are always treated as having no
    BOM.
    """

    def __init__(
        self,
        raw_lines: DataFrame,
        transform: Callable[[DataFrame], DataFrame] = lambda lines: lines,
        openings: Sequence[str] = (),
    ):
        lines = raw_lines.selectExpr(
            "* EXCEPT (value)",
            "xxhash64(file) AS file_key",
            "octet_length(value) + 1 AS n_bytes",
            "monotonically_increasing_id() AS sequence",
            "IF(endswith(value, '\\r'), left(value, length(value) - 1), value) AS line",
        )
        self.lines = materialize(transform(lines))
        blocks = _summarize_blocks(self.lines, ["sequence", *openings])
        max_broadcast_blocks = BROADCAST_BLOCKS.of(raw_lines)
        collected_blocks = blocks.limit(max_broadcast_blocks + 1).toArrow()
        self._is_small = len(collected_blocks) <= max_broadcast_blocks
        if self._is_small:
            self._blocks = raw_lines.sparkSession.createDataFrame(
                collected_blocks, blocks.schema
            )
        else:
            self._blocks = materialize(blocks)

    @property
    def files(self) -> DataFrame:
        """One row per file, with ``file_key``, ``is_marked`` and the values from its first line."""
        return self._blocks.where("block = 0").drop("block", "shift")

    def with_file(self, rows: DataFrame, files: DataFrame) -> DataFrame:
        """Left join a subset of ``lines`` to a subset of ``files`` on ``file_key``."""
        return self._look_up(rows, files, ["file_key"])

    def numbered(self, rows: DataFrame) -> DataFrame:
        """Add ``line_no`` and the columns of ``files`` to a subset of ``lines``."""
        joined = self._look_up(rows, self._blocks, ["file_key", "block"])
        return joined.withColumn("line_no", expr("sequence + shift"))

    def _look_up(
        self, rows: DataFrame, summary: DataFrame, join_keys: list[str]
    ) -> DataFrame:
        if self._is_small:
            return rows.join(broadcast(summary), join_keys, "left")
        return lookup_join(rows, summary, join_keys, "left")


def _summarize_blocks(lines: DataFrame, openings: Sequence[str]) -> DataFrame:
    file_window = Window.partitionBy("file_key")
    running_window = file_window.orderBy("block")
    unaccounted_bytes = col("file_size") - F.sum("n_bytes").over(file_window)
    return (
        lines.groupBy("file_key", "block", "file_size")
        .agg(
            expr("count(*) AS n_lines"),
            expr("sum(n_bytes) AS n_bytes"),
            *[expr(f"min_by({name}, sequence) AS first_{name}") for name in openings],
        )
        .select(
            "file_key",
            "block",
            (
                F.sum("n_lines").over(running_window)
                - expr("n_lines + first_sequence - 1")
            ).alias("shift"),
            zeroifnull(unaccounted_bytes).isin(2, 3).alias("is_marked"),
            *[
                first(f"first_{name}").over(running_window).alias(f"first_{name}")
                for name in openings
            ],
        )
    )
