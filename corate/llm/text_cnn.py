"""A small convolutional classifier over hashed word embeddings (Kim, 2014).

A text is an array of 64-bit word hashes, whose low ``STEM_BITS`` hash only the word's prefix.
Each word maps to three table rows and its stem to two, so two words almost never collide on all of
them (Svenstrup et al., 2017). Filters of several widths are convolved with the word vectors, k-max
pooling keeps each filter's top activations (Kalchbrenner et al., 2014), and a logistic output layer
combines them.

Pooling backpropagates to only a few positions, so a randomly initialised model rarely finds the
discriminative words among hundreds. Two input channels therefore hold the class log-count ratios of
the word and its stem (Wang and Manning, 2012), and the filters are initialised to respond to them.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

STEM_BITS = 24

# Five multiply-shift hashes: three of the whole word, then two of its stem.
_HASHED_BITS = np.array([-1] * 3 + [(1 << STEM_BITS) - 1] * 2)[:, None]
_MULTIPLIERS = np.random.default_rng(0).integers(2**63, size=(5, 1)) | 1

_N_RATIOS = 2
_WINDOWS_AT_ONCE = 1 << 14

# Additive smoothing for a word's class counts: this many pseudo-texts, split by class frequency.
_PRIOR_TEXTS = 8.0


@dataclass(frozen=True)
class CnnSettings:
    """Model hyperparameters. ``pooled`` is the k in k-max pooling; 1 gives plain max pooling."""

    table_bits: int = 20
    embedding_bits: int = 16
    dimensions: int = 4
    widths: tuple[int, ...] = (1, 2, 3)
    filters_per_width: int = 6
    pooled: int = 4
    epochs: int = 2
    min_steps: int = 3_000
    learning_rate: float = 0.05
    seed: int = 0


class TextCnn(NamedTuple):
    """Model weights. ``counts`` holds the negative and positive text counts per hash table row."""

    counts: np.ndarray
    prior: np.ndarray
    embeddings: np.ndarray
    filters: np.ndarray
    filter_bias: np.ndarray
    output: np.ndarray
    output_bias: np.ndarray

    def probability(self, words: np.ndarray) -> float:
        """Return the positive-class probability. An empty text is scored on padding alone."""
        overlap = self.filters.shape[1] - 1
        pool_size = self.output.shape[1]
        pooled = np.zeros_like(self.output)
        for start in range(0, max(len(words), 1), _WINDOWS_AT_ONCE):
            rows = self.rows(words[start : start + _WINDOWS_AT_ONCE + overlap])
            feature_maps = self.responses(self.windows(rows)[:, :, :_WINDOWS_AT_ONCE])
            pooled = np.partition(np.hstack([pooled, feature_maps]), -pool_size)[
                :, -pool_size:
            ]
        return self.chance(np.sort(pooled))

    def rows(self, words: np.ndarray) -> np.ndarray:
        return ((words & _HASHED_BITS) * _MULTIPLIERS >> 36) & (len(self.counts) - 1)

    def windows(self, rows: np.ndarray, own_class: int | None = None) -> np.ndarray:
        """Return word-vector windows for the widest filter, shaped (tap, channel, position).

        Pass ``own_class`` for a training text to exclude it from the counts, as if it were unseen.
        """
        _, width, channels = self.filters.shape
        n_words = rows.shape[1]
        bucket_counts = self.counts.take(rows, axis=0)
        counts = np.stack(
            [bucket_counts[:3].min(axis=0), bucket_counts[3:].min(axis=0)],
            dtype=np.float32,
        )
        log_negative, log_positive = (
            np.log1p((counts[:, :, label] - (label == own_class)) / self.prior[label])
            for label in (0, 1)
        )
        n_positions = max(n_words, self.output.shape[1])
        vectors = np.zeros((channels, n_positions + width - 1), np.float32)
        vectors[:_N_RATIOS, :n_words] = log_positive - log_negative
        embedded = self.embeddings.take(rows & len(self.embeddings) - 1, axis=0)
        vectors[_N_RATIOS:, :n_words] = embedded.sum(axis=0).T
        return np.stack([vectors[:, tap : tap + n_positions] for tap in range(width)])

    def responses(self, windows: np.ndarray) -> np.ndarray:
        """Return the feature maps before ReLU, shaped (filter, position)."""
        filters = self.filters.reshape(len(self.filters), -1)
        return filters @ windows.reshape(filters.shape[1], -1) + self.filter_bias

    def chance(self, pooled: np.ndarray) -> float:
        return 0.5 + 0.5 * float(
            np.tanh(float(np.vdot(pooled, self.output) + self.output_bias) / 2)
        )


def train(
    texts: Sequence[np.ndarray], labels: Sequence[int], settings: CnnSettings
) -> TextCnn:
    """Fit by stochastic gradient descent on the log loss. Without examples, all scores are low."""
    rng = np.random.default_rng(settings.seed)
    model, tap_mask = _init_model(labels, settings, rng)
    for words, label in zip(texts, labels):
        model.counts[np.unique(model.rows(words)), label] += 1

    n_steps = max(settings.epochs * len(texts), settings.min_steps) if texts else 0
    for step, example_idx in enumerate(np.resize(rng.permutation(len(texts)), n_steps)):
        rate = settings.learning_rate * (1 - step / n_steps)
        _sgd_step(model, tap_mask, texts[example_idx], labels[example_idx], rate)
    return model


def _init_model(
    labels: Sequence[int], settings: CnnSettings, rng: np.random.Generator
) -> tuple[TextCnn, np.ndarray]:
    """Return the initial model and a mask of the taps within each filter's width."""
    widths = np.repeat(settings.widths, settings.filters_per_width)
    tap_mask = (np.arange(widths.max()) < widths[:, None])[:, :, None]
    filters = (
        rng.normal(0, 0.2, (*tap_mask.shape[:2], _N_RATIOS + settings.dimensions))
        * tap_mask
    )
    filters[:, 0, 0], filters[:, 0, 1] = 1, rng.uniform(0, 1, len(widths))
    filter_bias = np.tile(
        np.linspace(0, -1.5, settings.filters_per_width), len(settings.widths)
    )
    embeddings = rng.uniform(
        -0.05, 0.05, (1 << settings.embedding_bits, settings.dimensions)
    )
    positive_rate = (sum(labels) + 1) / (len(labels) + 2)
    n_pooled = len(widths) * settings.pooled
    model = TextCnn(
        counts=np.zeros((1 << settings.table_bits, 2), np.min_scalar_type(len(labels))),
        prior=_PRIOR_TEXTS * np.float32([1 - positive_rate, positive_rate]),
        embeddings=np.float32(embeddings),
        filters=np.float32(filters),
        filter_bias=np.float32(filter_bias[:, None]),
        output=np.full((len(widths), settings.pooled), 2 / n_pooled, np.float32),
        output_bias=np.array(-2, np.float32),
    )
    return model, tap_mask


def _sgd_step(
    model: TextCnn, tap_mask: np.ndarray, words: np.ndarray, label: int, rate: float
) -> None:
    """Apply one SGD update for a single text. Only windows selected by pooling get a gradient."""
    rows = model.rows(words)
    windows = model.windows(rows, own_class=label)
    feature_maps = model.responses(windows)
    top_indices = feature_maps.argsort()[:, -model.output.shape[1] :]
    pooled = np.maximum(np.take_along_axis(feature_maps, top_indices, axis=1), 0)

    logit_delta = rate * (label - model.chance(pooled))
    pooled_delta = logit_delta * model.output * (pooled > 0)
    positions = top_indices[:, :, None] + np.arange(tap_mask.shape[1])
    is_word = positions < len(words)
    word_delta = (
        pooled_delta[:, :, None, None] * model.filters[:, None, :, _N_RATIOS:]
    )[is_word]
    embedding_rows = rows[:, positions[is_word]] & len(model.embeddings) - 1
    np.add.at(model.embeddings, embedding_rows, word_delta[None])
    model.filters[...] += (
        np.einsum("fp,tcfp->ftc", pooled_delta, windows[:, :, top_indices]) * tap_mask
    )
    model.filter_bias[...] += pooled_delta.sum(axis=1, keepdims=True)
    model.output[...] += logit_delta * pooled / pooled.shape[1]
    model.output_bias[...] += logit_delta
