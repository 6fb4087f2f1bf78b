"""Count the tokens per document in flat, unindexed token files.

Each file contains only little-endian token ids, with a separator after each document. Files of any
size are split into blocks, and each task scans its blocks for the separator. A prefix scan over one
summary row per block then gives the start offset and ordinal of each block's first document.
"""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, expr, lit, zeroifnull

from corate.llm.batches import Batches, resolve_file_system
from corate.settings import SHUFFLE_PARTITIONS
from corate.storage import materialize

BLOCK_TOKENS = 1 << 22

_BLOCK_KEY = ["file", "block_start"]


def count_tokens(
    spark: SparkSession,
    path: str,
    separator: int,
    token_bytes: int = 2,
    block_tokens: int = BLOCK_TOKENS,
) -> DataFrame:
    """Return (file, ordinal, start, n_tokens, terminated) for each document under ``path``.

    ``ordinal`` and ``start`` are the zero-based document index and token offset within a file, and
    ``n_tokens`` excludes the separator. Consecutive separators delimit an empty document. Tokens
    after a file's last separator form a document with ``terminated`` false. Empty files have no
    documents, and a trailing partial token is ignored. Executors read files with ``pyarrow.fs``.
    """
    if (
        token_bytes not in (1, 2, 4)
        or not 0 <= separator < 256**token_bytes
        or block_tokens < 1
    ):
        raise ValueError(
            "The separator must fit a token of 1, 2 or 4 bytes, and a token a block"
        )
    files = spark.read.format("binaryFile").load(path, recursiveFileLookup=True)
    blocks = (
        files.selectExpr(
            "_metadata.file_path AS file", f"length DIV {token_bytes} AS file_tokens"
        )
        .where("file_tokens > 0")
        .selectExpr(
            "*",
            f"explode(sequence(0L, file_tokens - 1, {block_tokens})) AS block_start",
        )
        .repartition(SHUFFLE_PARTITIONS.of(files), *_BLOCK_KEY)
    )
    scan = partial(
        _find_document_ends, separator, np.dtype(f"<u{token_bytes}"), block_tokens
    )
    scanned = materialize(
        blocks.mapInArrow(
            scan, "file string, file_tokens long, block_start long, ends array<long>"
        )
    )

    file_window = Window.partitionBy("file").orderBy("block_start")
    preceding_blocks = file_window.rowsBetween(Window.unboundedPreceding, -1)
    summaries = scanned.selectExpr(
        *_BLOCK_KEY, "size(ends) AS n_ends", "array_max(ends) AS last_end"
    )
    block_offsets = summaries.select(
        *_BLOCK_KEY,
        zeroifnull(F.sum("n_ends").over(preceding_blocks)).alias("docs_before"),
        coalesce(F.max("last_end").over(preceding_blocks), lit(-1)).alias("end_before"),
    )
    return (
        scanned.join(block_offsets, _BLOCK_KEY)
        .selectExpr("*", "posexplode(ends) AS (n, end)")
        .withColumn("start", expr("coalesce(get(ends, n - 1), end_before) + 1"))
        .selectExpr(
            "file",
            "docs_before + n AS ordinal",
            "start",
            "end - start AS n_tokens",
            "end < file_tokens AS terminated",
        )
    )


def _find_document_ends(
    separator: int, token: np.dtype, block_tokens: int, batches: Batches
) -> Batches:
    """Add each block's ``ends``: separator offsets, plus the end of the file if unterminated."""
    for batch in batches:
        for row_idx, block in enumerate(batch.to_pylist()):
            start = block["block_start"]
            file_tokens = block["file_tokens"]
            n_tokens = min(block_tokens, file_tokens - start)
            filesystem, path = resolve_file_system(block["file"])
            with filesystem.open_input_file(path) as file:
                content = file.read_at(
                    n_tokens * token.itemsize, start * token.itemsize
                )
            tokens = np.frombuffer(content, token, n_tokens)
            ends = start + np.flatnonzero(tokens == separator)
            if start + n_tokens == file_tokens and tokens[-1] != separator:
                ends = np.append(ends, file_tokens)
            yield batch.slice(row_idx, 1).append_column(
                "ends", pa.array([ends], pa.list_(pa.int64()))
            )
