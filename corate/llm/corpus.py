"""Document key and tokenization helpers shared by the corpus operators.

Documents are rows with ``doc_id`` and ``text``. Other columns are ignored or passed through
unchanged, regardless of their names. Null text is treated as empty.
"""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    crc32,
    expr,
    lit,
    lower,
    regexp_extract_all,
    struct,
    translate,
    xxhash64,
)

# Join key for matching results back to documents. These columns are never null, and they
# distinguish texts with duplicate or null ids.
DOC_KEY = ["doc_key", "checksum"]

_LETTERS = r"\p{L}\p{M}\p{N}"

# Scripts without spaces between words: Thai, Lao, Burmese, Khmer, Tai, kana, Bopomofo, Han and Yi.
_UNSPACED_SCRIPTS = (
    r"฀-໿က-႟ក-៿ᥐ-᧟ᨠ-᪯々-ㄯㆠ-ㇿ" r"㐀-꒏豈-﫿ｦ-ﾟ\x{1B000}-\x{1B16F}\x{20000}-\x{3FFFF}"
)


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def with_doc_key(docs: DataFrame, *extra_columns: Column | str) -> DataFrame:
    """Return the ``DOC_KEY`` columns, ``doc_id``, a non-null ``text`` and ``extra_columns``."""
    doc_id = col("doc_id").cast("bigint")
    text = coalesce("text", lit(""))
    return docs.select(
        coalesce(doc_id, xxhash64(text)).alias("doc_key"),
        crc32(text).alias("checksum"),
        doc_id.alias("doc_id"),
        text.alias("text"),
        *extra_columns,
    )


def nest_rows_with_key(docs: DataFrame) -> DataFrame:
    """Return ``DOC_KEY`` plus all input columns, nested in ``row`` to avoid name collisions."""
    return with_doc_key(docs, struct("*").alias("row")).select(*DOC_KEY, "row")


def exclude_documents(docs: DataFrame, excluded_keys: DataFrame) -> DataFrame:
    """Return the rows of ``docs`` whose key is not in ``excluded_keys``."""
    return (
        nest_rows_with_key(docs)
        .join(excluded_keys, DOC_KEY, "left_anti")
        .select("row.*")
    )


def is_held_out(n_folds: int) -> Column:
    """Flag about one in ``n_folds`` ids, by the CRC-32 of the id string, and all null ids."""
    return expr(f"coalesce(crc32(CAST(doc_id AS string)) % {n_folds} = 0, true)")


def ascii_lower(text: Column | str) -> Column:
    return translate(text, ascii_uppercase, ascii_lowercase)


def tokenize_words(text: Column | str) -> Column:
    """Split text into lowercase alphanumeric tokens in any script, ignoring punctuation.

    In scripts written without spaces, each character and its combining marks form one token.
    """
    # Listing a-z first lets most letters skip the slower Unicode class checks.
    word_pattern = rf"[a-z[{_LETTERS}&&[^{_UNSPACED_SCRIPTS}]]]+|[{_LETTERS}]\p{{M}}*"
    return regexp_extract_all(lower(text), lit(word_pattern), 0)
