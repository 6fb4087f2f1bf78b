"""Word counts. The vocabulary grows with the corpus, so only frequent words can be broadcast."""

from collections.abc import Callable, Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, octet_length

from corate.llm.batches import Batches, split_batch_by_size

# Tokenizes an array of texts into an array of word lists.
Splitter = Callable[[pa.Array], pa.ListArray]

# Maximum number of frequent words to broadcast. These include every word hot enough to skew a
# join, and cover at least 90% of typical text.
BROADCAST_WORDS = 500_000

_BROADCAST_WORD_BYTES = 64
_BYTES_PER_BATCH = 1 << 24


def tokenize_batches(
    tokenize: Splitter, batches: Batches
) -> Iterator[tuple[pa.RecordBatch, pa.ListArray]]:
    """Yield (other columns, tokenized ``text``) for each size-bounded chunk of a task's rows."""
    for batch in batches:
        for chunk in split_batch_by_size(
            batch, pc.binary_length(batch["text"]).to_numpy(), _BYTES_PER_BATCH
        ):
            yield chunk.drop_columns("text"), tokenize(chunk["text"])


def count_words(texts: DataFrame, tokenize: Splitter) -> DataFrame:
    """Return (word, count) aggregated over the ``text`` column, which must not contain nulls."""

    def count_per_batch(batches: Batches) -> Batches:
        for _, words in tokenize_batches(tokenize, batches):
            yield pa.record_batch(
                words.flatten().value_counts().flatten(), ["word", "count"]
            )

    partial_counts = texts.select("text").mapInArrow(
        count_per_batch, "word string, count bigint"
    )
    return partial_counts.groupBy("word").agg(expr("sum(count) AS count"))


def split_by_frequency(counts: DataFrame, max_words: int) -> tuple[pa.Table, DataFrame]:
    """Split materialized ``counts`` into an Arrow table to broadcast and a DataFrame of the rest.

    The Arrow table holds up to ``max_words`` short words, most frequent first.
    """
    should_broadcast = octet_length("word") <= _BROADCAST_WORD_BYTES
    histogram = (
        counts.where(should_broadcast)
        .groupBy(expr("floor(8 * log2(count))"))
        .agg(expr("max(count) AS highest"), expr("count(*) AS n_words"))
    )
    n_words = 0
    for row in sorted(histogram.collect(), key=lambda row: -row.highest):
        n_words += row.n_words
        if n_words > max_words:
            should_broadcast &= col("count") > row.highest
            break
    frequent_counts = (
        counts.where(should_broadcast).toArrow().sort_by([("count", "descending")])
    )
    pa.default_memory_pool().release_unused()
    return frequent_counts, counts.where(~should_broadcast)
