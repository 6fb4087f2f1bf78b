"""A smoothed unigram model, used as the baseline for language model scores."""

from math import log10

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import explode, expr

from corate.llm.batches import Batches
from corate.llm.corpus import DOC_KEY, with_doc_key
from corate.llm.word_counts import (
    BROADCAST_WORDS,
    count_words,
    split_by_frequency,
    tokenize_batches,
)
from corate.storage import materialize, releasing_shuffles

SMOOTHING = 0.1

_PARTIAL_SCORE_SCHEMA = "doc_key bigint, checksum bigint, n_tokens bigint, frequent_logs double, rare array<string>"


def unigram_scores(
    docs: DataFrame,
    train_docs: DataFrame,
    smoothing: float = SMOOTHING,
    broadcast_words: int = BROADCAST_WORDS,
) -> DataFrame:
    """Return the key, n_tokens, n_known, train_tokens and base_score of each distinct document.

    Tokens are the ASCII-lowercased words of a text plus an end-of-text token; a null or empty text
    has only the end token. Given N tokens and a vocabulary of size V in ``train_docs``, a token
    seen c times has probability (c + s) / (N + s (V + 1)). ``base_score`` is the sum of the log10
    probabilities. Training rows are not deduplicated.
    """
    spark = docs.sparkSession

    def score_frequent_tokens(batches: Batches) -> Batches:
        """Score frequent tokens map-side, so only rare tokens need a join."""
        for keys, token_lists in tokenize_batches(_tokenize, batches):
            tokens = token_lists.flatten()
            offsets = token_lists.offsets.to_numpy()
            token_counts = vocab_bc.value["count"].take(
                pc.index_in(tokens, vocab_bc.value["word"])
            )
            log_counts = (
                pc.log10(pc.add(token_counts, smoothing)).fill_null(0).to_numpy()
            )
            rare_idx = np.flatnonzero(token_counts.is_null())
            columns = {
                "n_tokens": np.diff(offsets).astype(np.int64),
                "frequent_logs": np.add.reduceat(log_counts, offsets[:-1]),
                "rare": pa.ListArray.from_arrays(
                    np.searchsorted(rare_idx, offsets), tokens.take(rare_idx)
                ),
            }
            yield pa.record_batch({name: keys[name] for name in DOC_KEY} | columns)

    with releasing_shuffles(spark):
        counts = materialize(count_words(with_doc_key(train_docs), _tokenize))
        frequent_counts, rare_counts = split_by_frequency(counts, broadcast_words)
        vocab_bc = spark.sparkContext.broadcast(frequent_counts)
        scored = with_doc_key(docs).mapInArrow(
            score_frequent_tokens, _PARTIAL_SCORE_SCHEMA
        )
        scored = materialize(scored.dropDuplicates(DOC_KEY))
    rare_sums = (
        scored.select(*DOC_KEY, explode("rare").alias("word"))
        .join(rare_counts, "word", "left")
        .groupBy(*DOC_KEY)
        .agg(
            expr("count_if(count IS NULL) AS n_unknown"),
            expr(f"sum(log10(coalesce(count, 0) + {smoothing}D)) AS rare_logs"),
        )
    )
    n_tokens, vocab_size = counts.selectExpr(
        "coalesce(sum(count), 0)", "count(*)"
    ).first()
    log_normalizer = log10(n_tokens + smoothing * (vocab_size + 1))
    return scored.join(rare_sums, DOC_KEY, "left").selectExpr(
        *DOC_KEY,
        "n_tokens",
        "n_tokens - coalesce(n_unknown, 0) AS n_known",
        f"{n_tokens}L AS train_tokens",
        f"frequent_logs + coalesce(rare_logs, 0) - n_tokens * ({log_normalizer}D) AS base_score",
    )


def _tokenize(texts: pa.Array) -> pa.ListArray:
    """Split each text into words, followed by an empty string as the end-of-text token."""
    normalized = pc.ascii_trim_whitespace(pc.ascii_lower(texts))
    terminated = pc.ascii_ltrim_whitespace(
        pc.binary_join_element_wise(normalized, "", " ")
    )
    return pc.ascii_split_whitespace(terminated)
