"""Corpus pipeline that filters, deduplicates, decontaminates and tokenizes raw documents.

Each stage takes (spark, docs, sf_dir), where ``sf_dir`` is the input table directory. All but the
last preserve the columns of ``documents``, including extra columns of any name. Every stage
processes full texts, treats null text as empty, and returns an empty table for empty input. The
first and last stages call ``use_small_batches`` on the session.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, inline, length, when

from corate.llm import bpe
from corate.llm.corpus import read_table
from corate.llm.decontamination import decontaminate
from corate.llm.line_dedup import dedup_lines
from corate.llm.queries import default_vocabulary
from corate.llm.simhash import drop_near_duplicates
from corate.llm.toxicity import drop_toxic
from corate.session import use_small_batches
from corate.storage import new_scratch_path, scratch_scope


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose toxicity score is at or above the threshold for their language.

    A null language uses the pooled threshold. Empty texts are also scored, and duplicate rows are
    either all kept or all dropped.
    """
    use_small_batches(spark)
    return drop_toxic(docs, read_table(spark, sf_dir, "labels"))


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove lines repeated across many documents and update ``n_chars``. No rows are dropped.

    Null and empty texts are unchanged. Duplicate rows count once in a line's document frequency.
    """
    updated = col("row").withField("n_chars", length("row.text").cast("bigint"))
    unchanged = col("row").withField("n_chars", col("row.n_chars").cast("bigint"))
    row = when(col("n_dropped") > 0, updated).otherwise(unchanged)
    return dedup_lines(docs).select(inline(array(row)))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest ID in each near-duplicate cluster.

    Texts with no words form one cluster. Duplicate rows are reduced to one.
    """
    return drop_near_duplicates(docs)


def remove_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item.

    Texts with no words are kept, and duplicate rows are either all kept or all dropped. An item
    shorter than five words only matches documents that contain nothing else.
    """
    return decontaminate(docs, read_table(spark, sf_dir, "benchmark"))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return (doc_id, token_ids, n_tokens, text), with the text decoded from the token IDs.

    Null and empty texts produce no tokens. Duplicate rows are each encoded.
    """
    use_small_batches(spark)
    vocabulary = default_vocabulary()
    decoded = bpe.decode(bpe.encode(docs, vocabulary), vocabulary)
    return decoded.selectExpr(
        "doc_id", "ids AS token_ids", "bigint(size(ids)) AS n_tokens", "text"
    )


STAGES = [
    ("toxicity", remove_toxic),
    ("line_dedup", remove_repeated_lines),
    ("simhash_near_dedup", remove_near_duplicates),
    ("decontamination", remove_contaminated),
    ("bpe", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run ``STAGES`` on ``documents``, writing each output and cleaning up its scratch tables."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        path = f"{new_scratch_path(spark)}/{name}"
        with scratch_scope(spark):
            stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
