"""Deduplicate lines repeated across many documents, such as menus, footers and licence notices.

Text is split on line feeds; a null or empty text counts as one empty line. Lines are normalized
before comparison by trimming whitespace and lowercasing ASCII letters. Only 128-bit hashes of the
normalized lines are stored and shuffled, and everything uses built-in Spark functions.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    btrim,
    coalesce,
    col,
    expr,
    lit,
    md5,
    posexplode,
    split,
    unhex,
)

from corate.functions.structure import evaluate_once
from corate.llm.corpus import DOC_KEY, ascii_lower, with_doc_key, nest_rows_with_key
from corate.llm.line_index import LineIndex
from corate.operators.skew import lookup_join
from corate.storage import materialize, new_scratch_path

MIN_CHARS = 20
MIN_DOCS = 3


def line_hashes(docs: DataFrame, min_chars: int = MIN_CHARS) -> DataFrame:
    """Return the document key, doc_id, line_no and line_hash for each line.

    Lines with fewer than ``min_chars`` code points after trimming are skipped.
    """
    lines = posexplode(split("text", "\n")).alias("line_no", "line")
    return (
        with_doc_key(docs)
        .select(*DOC_KEY, "doc_id", lines)
        .select("*", evaluate_once({"stripped": btrim("line", lit(" \t\n\v\f\r"))}))
        .where(f"length(stripped) >= {min_chars}")
        .withColumn("line_hash", unhex(md5(ascii_lower("stripped"))))
        .drop("line", "stripped")
    )


def dedup_lines(
    docs: DataFrame,
    min_chars: int = MIN_CHARS,
    min_docs: int = MIN_DOCS,
    n_batches: int = 4,
) -> DataFrame:
    """Index the corpus in ``n_batches`` batches, then apply ``remove_repeated_lines``.

    The result does not depend on ``n_batches``; more batches make each sort smaller.
    """
    spark = docs.sparkSession
    scratch_path = new_scratch_path(spark)
    batch_expr = expr(f"pmod(hash(doc_key), {n_batches})")
    lines = line_hashes(docs, min_chars).withColumn("batch", batch_expr)
    lines.write.partitionBy("batch").parquet(f"{scratch_path}/lines")
    lines = spark.read.schema(lines.schema).parquet(f"{scratch_path}/lines")

    index = LineIndex(spark, f"{scratch_path}/index", min_docs)
    for batch_id in range(n_batches):
        index.add(lines.where(f"batch = {batch_id}"))
    return remove_repeated_lines(docs, lines, index)


def remove_repeated_lines(
    docs: DataFrame, lines: DataFrame, index: LineIndex
) -> DataFrame:
    """Remove repeated lines and return (row, n_lines, n_dropped) for each row of ``docs``.

    ``lines`` must be the ``line_hashes`` of ``docs``. ``row`` contains all input columns. A line
    that ``index`` reports as repeated is kept only in the largest ``doc_id`` containing it. Text
    with no lines removed is unchanged, even if null, and text with all lines removed becomes empty.
    Rows that share an id count as one document, as do rows with a null id, which rank lowest.
    """
    dropped_lines = materialize(
        lookup_join(lines, materialize(index.repeated()), ["line_hash"])
        .where("doc_id IS DISTINCT FROM keeper")
        .groupBy(*DOC_KEY)
        .agg(expr("collect_set(line_no) AS dropped"))
    )
    retained_sql = (
        "transform(array_except(sequence(0, size(lines) - 1), dropped), n -> lines[n])"
    )
    deduped_text = expr(
        f"IF(dropped IS NULL, row.text, array_join({retained_sql}, '\\n'))"
    )
    # Too many documents are affected to broadcast. A shuffle hash join avoids sorting the text.
    return (
        nest_rows_with_key(docs)
        .join(dropped_lines.hint("shuffle_hash"), DOC_KEY, "left")
        .withColumn("lines", split(coalesce("row.text", lit("")), "\n"))
        .select(
            col("row").withField("text", deduped_text).alias("row"),
            expr("bigint(size(lines)) AS n_lines"),
            expr("coalesce(array_size(dropped), 0L) AS n_dropped"),
        )
    )
