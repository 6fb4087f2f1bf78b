"""Corpus operators configured with production settings, run over a directory of tables.

The tables are ``documents`` (doc_id, text, lang), ``labels`` (doc_id, toxic), ``benchmark``
(item_id, text), ``embeddings`` (vec_id, embedding, label) and ``conversations`` (conv_id, turn,
role, text), each stored as ``<name>.parquet``. Two queries read a directory of raw files instead.
Queries that score or tokenise full texts call ``use_small_batches`` on their session.
"""

import os
from hashlib import sha256
from math import log10

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, col, expr, when

from corate.llm import bpe
from corate.llm.batches import iter_list_arrays
from corate.llm.context_mixing import fit_mixer, score_bits
from corate.llm.conversations import repair_conversations, repair_report
from corate.llm.corpus import DOC_KEY, is_held_out, read_table
from corate.llm.decontamination import contamination_report
from corate.llm.exact_dedup import exact_duplicate_groups
from corate.llm.hard_negatives import mine_hard_negatives
from corate.llm.inner_product import quantize, top_inner_products
from corate.llm.line_dedup import dedup_lines
from corate.llm.revisits import resolve_revisits
from corate.llm.sharding import assign_shards
from corate.llm.simhash import near_duplicate_groups
from corate.llm.token_files import count_tokens
from corate.llm.toxicity import classify_toxicity
from corate.llm.unigram import unigram_scores
from corate.llm.warc import fetch_payloads, read_warc
from corate.session import use_small_batches
from corate.storage import materialize

TOXICITY_FOLDS = 5
LANGUAGE_MODEL_FOLDS = 10

# End-of-document token id in the default vocabulary.
END_OF_TEXT = 50_256


def default_vocabulary(tokenizer_dir: str | None = None) -> bpe.Vocabulary:
    """Load the 50,257-token byte-level vocabulary from ``tokenizer_dir`` or ``$TOKENIZER_DIR``."""
    return bpe.Vocabulary(
        f"{tokenizer_dir or os.environ['TOKENIZER_DIR']}/byte_bpe_50k.json"
    )


def simhash_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's fingerprint and the minimum id in its near-duplicate group."""
    return near_duplicate_groups(read_table(spark, data_dir, "documents")).selectExpr(
        "doc_id",
        "lower(lpad(hex(fingerprint), 16, '0')) AS fingerprint",
        "component_id",
    )


def nearest_by_inner_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the exact top 20 inner products for every 20th embedding, quantized to 1/64."""
    embeddings = read_table(spark, data_dir, "embeddings")
    vectors = embeddings.select("vec_id", quantize("embedding", 64).alias("vector"))
    return top_inner_products(vectors.where("vec_id % 20 = 0"), vectors, k=20)


def restored_revisits(spark: SparkSession, warc_dir: str) -> DataFrame:
    """Return every "not modified" WARC record, with the original payload for resolved ones."""
    records = read_warc(spark, warc_dir, payloads=False)
    return fetch_payloads(materialize(resolve_revisits(records)))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document for toxicity, holding out a fifth of the labels from training.

    ``predicted`` thresholds the score at 0.5, and ``rejected`` uses the per-language ``threshold``.
    """
    use_small_batches(spark)
    held_out = is_held_out(TOXICITY_FOLDS)
    labels = read_table(spark, data_dir, "labels").where(~held_out)
    return classify_toxicity(read_table(spark, data_dir, "documents"), labels).select(
        "doc_id",
        held_out.alias("held_out"),
        "score",
        expr("int(score >= 0.5) AS predicted"),
        "threshold",
        "rejected",
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report benchmark contamination per document: the matched item, similarity and location."""
    docs, benchmark = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return contamination_report(docs, benchmark)


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and SHA-256 digests of its token ids and decoded text."""

    @arrow_udf("string")
    def hash_token_ids(ids: pa.Array) -> pa.Array:
        digests = (
            sha256(row.astype("<u4")).hexdigest() for row in iter_list_arrays(ids)
        )
        return pa.array(digests, pa.string())

    use_small_batches(spark)
    vocabulary = default_vocabulary()
    encoded = bpe.encode(read_table(spark, data_dir, "documents"), vocabulary)
    return bpe.decode(encoded, vocabulary).select(
        "doc_id",
        expr("bigint(size(ids)) AS n_tokens"),
        hash_token_ids("ids").alias("ids_sha256"),
        expr("sha2(text, 256) AS decoded_sha256"),
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log10 probability under context mixing and a unigram baseline.

    Both models train on all documents except a held-out tenth. They memorise the training set, so
    filter on ``unseen_bits_per_byte``, which uses leave-one-out counts for each byte of a training
    text.
    """
    use_small_batches(spark)
    docs = read_table(spark, data_dir, "documents")
    held_out = is_held_out(LANGUAGE_MODEL_FOLDS)
    train_docs = docs.where(~held_out)
    scored = score_bits(docs, fit_mixer(train_docs)).join(
        unigram_scores(docs, train_docs), DOC_KEY
    )
    unseen_bits = when(held_out, col("bits")).otherwise(col("left_out_bits"))
    return scored.select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        "train_tokens",
        "base_score",
        (col("bits") * -log10(2)).alias("score"),
        "n_bytes",
        "bits_per_byte",
        (unseen_bits / col("n_bytes")).alias("unseen_bits_per_byte"),
    )


def repeated_line_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's count of dropped duplicate lines and a digest of the retained text."""
    return dedup_lines(read_table(spark, data_dir, "documents")).selectExpr(
        "row.doc_id",
        "n_lines",
        "n_dropped",
        "sha2(coalesce(row.text, ''), 256) AS kept_sha256",
    )


def byte_balanced_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document a position in one of eight contiguous shards of similar byte size."""
    return assign_shards(
        read_table(spark, data_dir, "documents"), n_shards=8
    ).selectExpr(
        "doc_id",
        "size",
        "checksum AS text_crc32",
        "'bytes' AS law",
        "shard",
        "slot",
        "CAST(NULL AS int) AS grown_shard",
        "offset AS byte_offset",
    )


def flat_token_counts(spark: SparkSession, token_dir: str) -> DataFrame:
    """Return the offset and length of every document in flat files of 16-bit token ids."""
    return count_tokens(spark, token_dir, END_OF_TEXT)


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the maximum id and the size of each document's exact-duplicate group."""
    return exact_duplicate_groups(read_table(spark, data_dir, "documents")).selectExpr(
        "doc_id", "keep_id", "group_size", "kept", "lower(hex(digest)) AS text_sha256"
    )


def conversation_repairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each conversation's errors and the minimum-cost edits that make roles alternate."""
    return repair_report(
        repair_conversations(read_table(spark, data_dir, "conversations"))
    )


def contrastive_triples(
    spark: SparkSession, data_dir: str, anchor_every: int = 50
) -> DataFrame:
    """Mine three hard negatives for each of five positives per anchor, quantized to 1/256."""
    embeddings = read_table(spark, data_dir, "embeddings")
    vectors = embeddings.select(
        "vec_id", "label", quantize("embedding", 256).alias("vector")
    )
    return mine_hard_negatives(
        vectors.where(col("vec_id") % anchor_every == 0), vectors
    )
