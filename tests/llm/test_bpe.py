"""Tests that compare BPE encoding and decoding with the tokenizers library on full texts."""

import os
import random
import struct
from hashlib import sha256

import pyarrow as pa
import pytest
from pyspark.sql.functions import arrow_udf, size
from tokenizers import Tokenizer

from corate.llm import bpe
from corate.llm.queries import bpe_round_trip, default_vocabulary
from tests.llm.support import (
    CONFLICTING_COLUMN_NAMES,
    EDGE_CASE_DOCS,
    documents,
    sort_nulls_first,
    generate_words,
    read_table_rows,
)
from tests.support import get_python_operators, collect_sorted_rows

# Fragments whose boundaries would tokenize differently under naive pre-tokenization.
FRAGMENTS = [
    *" \n\t\r\x0b\x1c\x85\xa0   　.,;:!?'\"-<|aZ9é×ß漢😀́\U0001e290",
    *["  ", "\n\n", "'s", "'ll", "...", " the", "2024", "<|endoftext|>", "<|endoftext"],
]


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_file(f"{os.environ['TOKENIZER_DIR']}/byte_bpe_50k.json")


def ids_of(tokenizer, text):
    return tokenizer.encode(text or "", add_special_tokens=False).ids


def test_query_matches_reference_tokenizer(spark, sample_dir, tokenizer):
    expected = []
    for doc_id, text in sorted(
        read_table_rows(sample_dir, "documents", "doc_id", "text")
    ):
        ids = ids_of(tokenizer, text)
        digests = (sha256(struct.pack(f"<{len(ids)}I", *ids)), sha256(text.encode()))
        expected.append((doc_id, len(ids), *(digest.hexdigest() for digest in digests)))
    assert collect_sorted_rows(bpe_round_trip(spark, sample_dir)) == expected


@pytest.mark.parametrize("broadcast_words", [0, 200, 10**6])
def test_edge_case_texts_round_trip_for_any_broadcast_size(
    strained, tokenizer, broadcast_words
):
    rng = random.Random(broadcast_words)
    rows = [(i, "".join(rng.choices(FRAGMENTS, k=i % 40))) for i in range(1_000, 4_000)]
    rows += [
        (1, " ".join(generate_words(1, 50_000))),
        (2, "x" * 20_000),
        (3, " " * 5_000),
        *EDGE_CASE_DOCS,
    ]
    vocabulary = default_vocabulary()
    encoded = bpe.encode(documents(strained, rows), vocabulary, broadcast_words)
    expected = [(doc_id, ids_of(tokenizer, text), text or "") for doc_id, text in rows]
    assert collect_sorted_rows(bpe.decode(encoded, vocabulary)) == sort_nulls_first(
        expected
    )


def test_decoding_arbitrary_ids_matches_reference_tokenizer(spark, tokenizer):
    rng = random.Random(0)
    sequences = [
        rng.choices([*range(94, 256), 50_256, 60_000], k=12) for _ in range(300)
    ]
    sequences += [list(range(50_257)), []]
    expected = [
        tokenizer.decode(ids, skip_special_tokens=False) for ids in sequences
    ] + ["", "a"]
    rows = list(enumerate([*sequences, None, [None, 64, -1]]))
    df = documents(spark, rows, "n int, ids array<int>").selectExpr(
        "*", "'old' AS text"
    )
    decoded = collect_sorted_rows(bpe.decode(df, default_vocabulary()).drop("ids"))
    assert decoded == [
        (i, *CONFLICTING_COLUMN_NAMES, text) for i, text in enumerate(expected)
    ]


def test_rejects_tokenizer_with_normalizer():
    with pytest.raises(ValueError, match="word by word"):
        bpe.Vocabulary(f"{os.environ['TOKENIZER_DIR']}/word_bpe_49k.json")


@pytest.mark.parametrize("rows", [[], [(1, None)]])
def test_round_trip_handles_empty_table_and_null_text(spark, rows):
    vocabulary = default_vocabulary()
    decoded = bpe.decode(bpe.encode(documents(spark, rows), vocabulary), vocabulary)
    assert collect_sorted_rows(decoded) == [(doc_id, [], "") for doc_id, _ in rows]


def test_round_trip_uses_one_python_worker_per_task(spark, sample_dir):
    assert get_python_operators(bpe_round_trip(spark, sample_dir)) == [
        "ArrowEvalPython"
    ]


def test_repetitive_texts_are_encoded_in_small_arrow_batches(spark):
    @arrow_udf("bigint")
    def count_ids_in_batch(ids: pa.Array) -> pa.Array:
        return pa.repeat(len(ids.flatten()), len(ids))

    session = spark.newSession()
    session.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", "64k")
    docs = documents(session, [(i, " the" * 5_000) for i in range(200)])
    encoded = bpe.encode(docs, default_vocabulary())
    sizes = collect_sorted_rows(encoded.select(size("ids"), count_ids_in_batch("ids")))
    assert len(sizes) == 200 and set(sizes) <= {(5_000, 5_000), (5_000, 10_000)}
