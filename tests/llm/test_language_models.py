"""Test the unigram baseline's counts and the context-mixing model's invariants and held-out loss."""

import random
import re
import zlib
from collections import Counter
from dataclasses import replace
from math import exp, floor, log, log2, log10

import numpy as np
import pytest
from pytest import approx

from corate.llm import context_mixing
from corate.llm.batches import deserialize_arrays
from corate.llm.bit_predictors import code_lengths, iter_text_events
from corate.llm.context_mixing import BYTES_PER_SHARD, fit_mixer, score_bits
from corate.llm.corpus import DOC_KEY, with_doc_key
from corate.llm.queries import language_model_scores
from corate.llm.unigram import unigram_scores
from tests.llm.support import (
    EDGE_CASE_DOCS,
    documents,
    sort_nulls_first,
    reference_tokenize,
    generate_words,
    read_table_rows,
)
from tests.support import collect_sorted_rows

TRAINING_DOCS = [
    (n, " ".join(generate_words(n, 150)) + " the quick brown fox jumps")
    for n in range(120)
]


def reference_scores(rows, training_rows):
    counts = Counter(
        token
        for _, text in training_rows
        for token in [*reference_tokenize(text), None]
    )
    smoothed_total = counts.total() + 0.1 * (len(counts) + 1)
    result = []
    for doc_id, text in rows:
        token_counts = [counts[token] for token in [*reference_tokenize(text), None]]
        score = sum(log10((count + 0.1) / smoothed_total) for count in token_counts)
        result.append(
            (
                doc_id,
                len(token_counts),
                np.count_nonzero(token_counts),
                counts.total(),
                score,
            )
        )
    return [(*row[:-1], approx(row[-1])) for row in sort_nulls_first(result)]


def extract_events(text):
    return np.concatenate(list(iter_text_events((text or "").encode())))


def compute_total_code_length(model, text):
    return code_lengths(model.predict(extract_events(text))).sum()


def extract_byte_contexts(text):
    """Yield each byte's bit string, its five contexts and the length of the current word prefix."""
    padded = b"\n" * 16 + " ".join(reference_tokenize(text)).encode() + b"\n"
    for offset in range(16, len(padded)):
        prefix = re.split(rb"\s", padded[offset - 16 : offset])[-1]
        contexts = [padded[offset - order : offset] for order in (1, 2, 3, 4)]
        contexts.append(contexts[len(prefix)] if len(prefix) < 4 else prefix)
        yield f"{padded[offset]:08b}", contexts, len(prefix)


def iter_context_nodes(text):
    for bits, contexts, _ in extract_byte_contexts(text):
        for kind, context in enumerate(contexts):
            yield from ((kind, context, bits[: n + 1]) for n in range(8))


def reference_code_length(model, node_counts, text, leave_one_out):
    def get_confidence_bucket(pair):
        return 5 * sum(min(pair) >= n for n in (1, 4)) + sum(
            max(pair) >= n for n in (1, 3, 12, 64)
        )

    total = 0
    for bits, contexts, prefix_length in extract_byte_contexts(text):
        for n, bit in enumerate(bits):
            counts = [
                [
                    node_counts[kind, context, bits[:n] + b]
                    - (leave_one_out and b == bit)
                    for b in "01"
                ]
                for kind, context in enumerate(contexts)
            ]
            weight_index = (
                min(prefix_length, 4) * 15 + get_confidence_bucket(counts[3])
            ) * 15 + get_confidence_bucket(counts[4])
            inputs = [log((ones + 0.15) / (zeros + 0.15)) for zeros, ones in counts] + [
                1
            ]
            mixed_logit = sum(
                x * float(weight)
                for x, weight in zip(inputs, model.weights[:, weight_index])
            )
            position = min(max(mixed_logit, -12), 12) + 12
            lower, upper = model.corrections[
                26 * int("1" + bits[:n], 2) + floor(position) :
            ][:2]
            calibrated_logit = mixed_logit + lower + position % 1 * (upper - lower)
            total += log2(
                1 + exp(-calibrated_logit if bit == "1" else calibrated_logit)
            )
    return total


@pytest.fixture(scope="module")
def model(spark):
    return fit_mixer(
        documents(spark, TRAINING_DOCS + EDGE_CASE_DOCS).coalesce(1), table_bits=18
    )


def test_query_has_exact_counts_and_held_out_loss_comparable_to_baseline(
    spark, sample_dir
):
    docs = read_table_rows(sample_dir, "documents", "doc_id", "text")
    training_rows = [row for row in docs if zlib.crc32(str(row[0]).encode()) % 10]
    rows = collect_sorted_rows(language_model_scores(spark, sample_dir))
    assert [(row[0], *row[2:6]) for row in rows] == reference_scores(
        docs, training_rows
    )
    assert [row[0] for row in rows if not row[1]] == sorted(
        doc_id for doc_id, _ in training_rows
    )
    baseline_score, score, n_bytes = np.sum(
        [row[5:8] for row in rows if row[1]], axis=0
    )
    assert 1.15 * baseline_score < score < 0 and -score / log10(2) / n_bytes < 2.6


@pytest.mark.parametrize("broadcast_words", [0, 30])
def test_unigram_scores_handle_edge_cases(strained, broadcast_words):
    rows = TRAINING_DOCS[:30] + EDGE_CASE_DOCS
    training_rows = TRAINING_DOCS[20:] + EDGE_CASE_DOCS[:1] + EDGE_CASE_DOCS[-4:]
    docs_df = documents(strained, rows)
    scores_df = unigram_scores(
        docs_df, documents(strained, training_rows), broadcast_words=broadcast_words
    )
    result_df = with_doc_key(docs_df).join(scores_df, DOC_KEY).drop(*DOC_KEY, "text")
    assert collect_sorted_rows(result_df) == reference_scores(rows, training_rows)


def test_next_byte_probabilities_sum_to_one(model):
    for event in extract_events("the quick zebra"):
        candidate_events = (event & ~0xFF) + np.arange(256)
        assert np.exp2(-code_lengths(model.predict(candidate_events))).sum() == approx(
            1, abs=1e-4
        )


def test_events_are_independent_of_chunk_boundaries():
    pattern = "an-unusually-long-word-of-many-bytes and a few short ones "
    events = extract_events(pattern * 3_000)[len(pattern) : -1]
    assert (events[len(pattern) :] == events[: -len(pattern)]).all()


def test_event_encodes_five_bytes_and_word_prefix_hash():
    text = " Tea\t\t \r\n steam   TEAM 'tea' é a-word-of-over-sixteen b-word-of-over-sixteen\f"
    padded = b"\n" * 16 + " ".join(reference_tokenize(text)).encode() + b"\n"
    events = extract_events(text).tolist()
    offsets = range(16, len(padded))
    assert [event % 256**5 for event in events] == [
        int.from_bytes(padded[offset - 4 : offset + 1], "big") for offset in offsets
    ]
    prefixes = [
        re.split(rb"\s", padded[offset - 16 : offset])[-1] for offset in offsets
    ]
    hashes = [event >> 40 for event in events]
    assert len(set(prefixes)) == len(set(hashes)) == len(set(zip(prefixes, hashes)))


def test_document_score_is_sum_of_byte_code_lengths(spark, model):
    rows = [(1, " ".join(generate_words(-1, 60_000))), *EDGE_CASE_DOCS]
    actual = collect_sorted_rows(
        score_bits(documents(spark, rows), model).select("doc_id", "n_bytes", "bits")
    )
    expected = [
        (
            doc_id,
            len(" ".join(reference_tokenize(text)).encode()) + 1,
            compute_total_code_length(model, text),
        )
        for doc_id, text in rows
    ]
    assert actual == [(*row[:2], approx(row[2])) for row in sort_nulls_first(expected)]


def test_training_reduces_loss_and_captures_word_order(model):
    held_out_text = " ".join(generate_words(-2, 3_000))
    uniform_weights = np.zeros_like(model.weights) + np.float32([[0.25]] * 5 + [[0]])
    untrained_mixer = replace(
        model, weights=uniform_weights, corrections=0 * model.corrections
    )
    assert compute_total_code_length(model, held_out_text) < compute_total_code_length(
        untrained_mixer, held_out_text
    )
    assert (
        compute_total_code_length(model, "w1 the quick brown fox")
        < compute_total_code_length(model, "w1 fox the brown quick") / 2
    )


def test_model_is_independent_of_partitioning(strained, model):
    repartitioned_model = fit_mixer(
        documents(strained, TRAINING_DOCS + EDGE_CASE_DOCS).repartition(3),
        table_bits=18,
    )
    assert (repartitioned_model.counts.value == model.counts.value).all()
    assert repartitioned_model.weights == approx(model.weights, abs=1e-4)


def test_mixer_inputs_match_exact_per_context_counts(model):
    node_counts = Counter(
        node
        for _, text in TRAINING_DOCS + EDGE_CASE_DOCS
        for node in iter_context_nodes(text)
    )
    text = (
        " ".join(generate_words(-3, 100)) + " the quick zebra, never seen: ÉCOLE 漢字"
    )
    expected = [
        np.log(
            (node_counts[kind, context, bits[:-1] + "1"] + 0.15)
            / (node_counts[kind, context, bits[:-1] + "0"] + 0.15)
        )
        for kind, context, bits in iter_context_nodes(text)
    ]
    actual = np.transpose(model.predict(extract_events(text)).inputs[:5], (2, 0, 1))
    assert np.allclose(actual.ravel(), expected, atol=1e-4)


def test_scores_are_independent_of_sharding_and_broadcast_table_size(spark):
    session = spark.newSession()
    session.conf.set("spark.corate.llm.bytesPerShard", "200")
    training_rows = TRAINING_DOCS + [(200, " ".join(str(n**5) for n in range(2_000)))]
    rows = training_rows[100:] + EDGE_CASE_DOCS + [(201, "\x00" * 30)]

    def fit_and_score(session, table_bits):
        model = fit_mixer(documents(session, training_rows), table_bits)
        return collect_sorted_rows(
            score_bits(documents(session, rows), model).select("doc_id", "bits")
        )

    assert fit_and_score(session, 14) == [
        (doc_id, approx(bits)) for doc_id, bits in fit_and_score(spark, 20)
    ]


def test_standard_and_leave_one_out_scores_match_reference_mixer(spark, model):
    node_counts = Counter(
        node
        for _, text in TRAINING_DOCS + EDGE_CASE_DOCS
        for node in iter_context_nodes(text)
    )
    scores_df = score_bits(documents(spark, TRAINING_DOCS[:3]), model)
    assert collect_sorted_rows(scores_df.select("doc_id", "bits", "left_out_bits")) == [
        (
            n,
            *[
                approx(
                    reference_code_length(model, node_counts, text, leave_one_out),
                    rel=1e-4,
                )
                for leave_one_out in (False, True)
            ],
        )
        for n, text in TRAINING_DOCS[:3]
    ]


def test_memorized_noise_has_high_leave_one_out_loss(spark):
    noise_rows = [
        (
            -1,
            "".join(
                random.Random(0).choices([chr(n) for n in range(33, 127)], k=2_000)
            ),
        )
    ]
    model = fit_mixer(documents(spark, TRAINING_DOCS + noise_rows), table_bits=14)
    scored = score_bits(documents(spark, noise_rows), model).first()
    assert scored.left_out_bits / scored.n_bytes > 5 > scored.bits_per_byte


def test_max_shard_size_is_stable_for_unsegmented_text_with_character_skew(spark):
    session = spark.newSession()
    rng = random.Random(0)
    session.conf.set(BYTES_PER_SHARD.key, "5000")
    alphabet = ["的"] * 1_500 + [chr(0x4E00 + n) for n in range(3_000)]

    def get_max_shard_size(n_docs):
        rows = [(n, "".join(rng.choices(alphabet, k=500))) for n in range(n_docs)]
        texts_df = documents(session, rows).selectExpr("binary(text) AS text")
        shards = context_mixing._count_events_by_shard(
            texts_df, context_mixing._layout(texts_df)
        ).collect()
        return max(
            list(deserialize_arrays(shard.tallies))[-1].shape[1] for shard in shards
        )

    assert get_max_shard_size(800) < 1.25 * get_max_shard_size(400)


def test_empty_training_set(spark):
    empty_df = documents(spark, [])
    single_doc_df = documents(spark, [(1, "abc")])
    untrained_mixer = fit_mixer(empty_df, table_bits=14)
    assert score_bits(single_doc_df, untrained_mixer).first().bits_per_byte == approx(8)
    assert score_bits(empty_df, untrained_mixer).count() == 0
    assert collect_sorted_rows(
        unigram_scores(single_doc_df, empty_df).drop(*DOC_KEY)
    ) == [(2, 0, 0, approx(0))]
