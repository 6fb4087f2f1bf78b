"""Test the CNN against a loop-based forward pass, and its SGD steps against numerical gradients."""

from math import exp, log, log1p

import numpy as np
import pytest
from pytest import approx

from corate.llm import text_cnn
from corate.llm.text_cnn import CnnSettings, TextCnn

SMALL_SETTINGS = CnnSettings(
    table_bits=10,
    embedding_bits=5,
    dimensions=2,
    filters_per_width=2,
    pooled=2,
    min_steps=20,
)
VOCABULARY = np.random.default_rng(0).integers(2**63, size=40)
TEXTS = [
    np.random.default_rng(n).choice(VOCABULARY, 9, replace=False) for n in range(10)
]
LABELS = [n % 2 for n in range(10)]


@pytest.fixture
def model():
    counts, *weights = text_cnn.train(TEXTS, LABELS, SMALL_SETTINGS)
    return TextCnn(counts, *[np.array(tensor, float) for tensor in weights])


def reference_probability(model, words, own_class=None):
    def log_count_ratio(rows):
        class_counts = [
            min(int(model.counts[row, label]) for row in rows) - (label == own_class)
            for label in (0, 1)
        ]
        return log1p(class_counts[1] / model.prior[1]) - log1p(
            class_counts[0] / model.prior[0]
        )

    vectors = []
    for rows in model.rows(words).T:
        embedding = sum(model.embeddings[row % len(model.embeddings)] for row in rows)
        vectors.append(
            [log_count_ratio(rows[:3]), log_count_ratio(rows[3:]), *embedding]
        )
    logit = float(model.output_bias)
    for kernel, (bias,), weights in zip(model.filters, model.filter_bias, model.output):
        feature_map = [
            bias
            + sum(
                w * x for pair in zip(kernel, vectors[offset:]) for w, x in zip(*pair)
            )
            for offset in range(max(len(words), len(weights)))
        ]
        top_k = sorted(feature_map)[-len(weights) :]
        logit += sum(weight * max(value, 0) for weight, value in zip(weights, top_k))
    return 1 / (1 + exp(-logit))


@pytest.mark.parametrize("n_words", [0, 1, 2, 9, 100])
def test_forward_pass_matches_reference_across_chunks(model, monkeypatch, n_words):
    monkeypatch.setattr(text_cnn, "_WINDOWS_AT_ONCE", 16)
    words = np.random.default_rng(n_words).choice(VOCABULARY, n_words)
    assert model.probability(words) == approx(
        reference_probability(model, words), abs=1e-5
    )


@pytest.mark.parametrize(
    "name", ["embeddings", "filters", "filter_bias", "output", "output_bias"]
)
def test_sgd_step_descends_log_loss_gradient(model, name):
    weights = getattr(model, name)
    initial_weights = weights.copy()
    gradient = np.zeros_like(weights)
    for index in np.ndindex(weights.shape):
        for epsilon in (1e-6, -1e-6):
            weights[index] = initial_weights[index] + epsilon
            gradient[index] += (
                log(reference_probability(model, TEXTS[1], own_class=1)) / epsilon / 2
            )
        weights[index] = initial_weights[index]
    text_cnn._sgd_step(model, np.ones((6, 3, 1)), TEXTS[1], label=1, rate=1)
    # The step size for a filter's output weights is divided by the number of pooled values.
    step_scale = 1 / SMALL_SETTINGS.pooled if name == "output" else 1
    assert gradient.any() and np.allclose(
        weights - initial_weights, step_scale * gradient, atol=1e-4
    )
