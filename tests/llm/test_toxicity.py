"""Test the toxicity classifier's held-out accuracy. "Toxic" texts contain synthetic marker words."""

import random

import numpy as np
import pytest
from pytest import approx

from corate.llm import text_cnn, toxicity
from corate.llm.queries import toxicity_scores
from corate.llm.text_cnn import CnnSettings
from corate.llm.toxicity import (
    ToxicitySettings,
    calibrate,
    drop_toxic,
    classify_toxicity,
)
from tests.llm.support import (
    CONFLICTING_COLUMN_NAMES,
    EDGE_CASE_DOCS,
    documents,
    sort_nulls_first,
    generate_words,
    read_table_rows,
)
from tests.support import make_df, collect_sorted_rows

DOCS_SCHEMA = "doc_id bigint, text string, lang string"
LABELS_SCHEMA = "doc_id bigint, toxic int"
FAST_SETTINGS = ToxicitySettings(network=CnnSettings(table_bits=16, min_steps=1_500))


def make_marked_text(seed, n_words=60):
    words = generate_words(seed, n_words)
    if seed % 4 == 0:
        for marker in random.Random(seed).sample(
            ["Zorble!", "grumph", "BLATT,", "snerk"], 2
        ):
            words.insert(random.Random(marker + str(seed)).randrange(n_words), marker)
    return " ".join(words)


def test_query_is_accurate_on_held_out_labels(spark, larger_sample_dir):
    rows = toxicity_scores(spark, larger_sample_dir).collect()
    assert len(rows) == len(read_table_rows(larger_sample_dir, "documents", "doc_id"))
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.5) for row in rows
    )
    labels = dict(read_table_rows(larger_sample_dir, "labels", "doc_id", "toxic"))
    held_out = [row for row in rows if row.held_out and row.doc_id in labels]
    clean, toxic = (
        [row.predicted for row in held_out if labels[row.doc_id] == label]
        for label in (0, 1)
    )
    assert np.mean(clean) < 0.03 and np.mean(toxic) > 0.6


def test_drops_unlabelled_toxic_documents_and_keeps_edge_case_rows(strained):
    rows = [(n, make_marked_text(n), ["en", "de", None][n % 3]) for n in range(400)]
    rows += [
        (
            1_000,
            " ".join(generate_words(5, 40_000)) + " zorble grumph snerk blatt",
            "en",
        )
    ]
    edge_cases = [(*row, None) for row in EDGE_CASE_DOCS]
    labels = [(n, int(n % 4 == 0)) for n in range(250)] * 2
    labels += [(None, 1), (301, None), (302, 7), (900, 0), (905, 0), (777, 1)]
    filtered_df = drop_toxic(
        documents(strained, rows + edge_cases, DOCS_SCHEMA),
        make_df(strained, labels, LABELS_SCHEMA),
        FAST_SETTINGS,
    )
    expected = [row for row in rows if row[0] % 4] + edge_cases
    assert collect_sorted_rows(filtered_df) == [
        (*row, *CONFLICTING_COLUMN_NAMES) for row in sort_nulls_first(expected)
    ]


def test_score_depends_only_on_text_regardless_of_partitioning(spark):
    rows = [(n, make_marked_text(n % 100), f"lang {n % 7}") for n in range(200)]
    labels_df = make_df(
        spark, [(n, int(n % 4 == 0)) for n in range(100)], LABELS_SCHEMA
    )
    docs_df = make_df(spark, rows, DOCS_SCHEMA)
    single_partition, multi_partition = (
        collect_sorted_rows(
            classify_toxicity(docs_df.repartition(n), labels_df, FAST_SETTINGS).select(
                "doc_id", "score"
            )
        )
        for n in (1, 5)
    )
    assert single_partition == multi_partition
    assert [score for _, score in single_partition[:100]] == [
        score for _, score in single_partition[100:]
    ]


def test_training_sample_respects_text_and_word_limits_without_truncation(spark):
    docs_df = make_df(
        spark,
        [(n, "word " * (10 if n % 2 else 100), "en") for n in range(200)],
        DOCS_SCHEMA,
    )
    labels_df = make_df(spark, [(n, n % 2) for n in range(200)], LABELS_SCHEMA)
    sample_df = toxicity._sample_training_texts(
        docs_df, labels_df, ToxicitySettings(sample_texts=20, sample_words=550)
    )
    assert (
        collect_sorted_rows(sample_df.selectExpr("toxic", "size(words)"))
        == [(0, 100)] * 5 + [(1, 10)] * 20
    )


def test_each_language_with_enough_labels_gets_its_own_threshold(spark):
    rows = [("low", 0.1, 0), ("low", 0.3, 1), (None, 0.701, 0), (None, 0.9, 1)] * 3
    rows += [("low", 0.3, 1), ("rare", 0.6, 0), ("rare", 0.7, 1), ("rare", 0.4, 1)]
    thresholds_df, fallback = calibrate(
        make_df(spark, rows, "lang string, score double, toxic int"), 3
    )
    assert (
        collect_sorted_rows(thresholds_df.select("threshold")) == [(0.3,), (0.705,)]
        and fallback == 0.3
    )


def test_calibration_uses_out_of_sample_scores_for_all_labels(spark, monkeypatch):
    rows = [(n, make_marked_text(n), "en" if n < 48 else "de") for n in range(96)]
    labels_df = make_df(spark, [(n, int(n % 4 == 0)) for n in range(96)], LABELS_SCHEMA)
    calibration_inputs = []

    def calibrate_spy(scored, min_labels):
        calibration_inputs.append(scored)
        return calibrate(scored, min_labels)

    monkeypatch.setattr(toxicity, "calibrate", calibrate_spy)
    classified_df = classify_toxicity(
        make_df(spark, rows, DOCS_SCHEMA), labels_df, FAST_SETTINGS
    )
    in_sample, out_of_sample = (
        collect_sorted_rows(df.select("doc_id", "score"))
        for df in (classified_df, *calibration_inputs)
    )
    assert [doc_id for doc_id, _ in out_of_sample] == list(range(96))
    assert set(in_sample).isdisjoint(out_of_sample)
    assert calibrate(calibration_inputs[0], FAST_SETTINGS.min_labels)[0].count() == 2


def test_filters_learn_word_order_and_span_chunk_boundaries():
    rng = np.random.default_rng(0)
    first, second, *filler_words = rng.integers(-(2**63), 2**63, 12)

    def make_text(label):
        bigram = [first, second] if label else [second, first]
        return np.array(
            [*rng.choice(filler_words, 3), *bigram, *rng.choice(filler_words, 3)]
        )

    labels = [n % 2 for n in range(200)]
    settings = CnnSettings(table_bits=12, pooled=1, min_steps=6_000, learning_rate=0.1)
    model = text_cnn.train([make_text(label) for label in labels], labels, settings)
    assert [round(model.probability(make_text(label))) for label in labels] == labels

    def score_bigram_at(offset):
        words = np.full(20_000, filler_words[0])
        words[offset : offset + 2] = first, second
        return model.probability(words)

    assert (
        score_bigram_at(2**14 - 1) == approx(score_bigram_at(100), abs=1e-5)
        and score_bigram_at(100) > 0.5
    )


@pytest.mark.parametrize("rows", [[], [(1, "some text", "en")]])
def test_drops_no_rows_without_labels(spark, rows):
    assert (
        collect_sorted_rows(
            drop_toxic(
                make_df(spark, rows, DOCS_SCHEMA),
                make_df(spark, [], LABELS_SCHEMA),
                FAST_SETTINGS,
            )
        )
        == rows
    )
