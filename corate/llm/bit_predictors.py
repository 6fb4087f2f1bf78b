"""Logistic context mixing (Mahoney, 2005), vectorized over arrays of events.

An *event* packs one byte of text and its context into 64 bits. From most to least significant: a
24-bit hash of the current word prefix, the previous four bytes, and the byte itself. Identical
events have the same code length, so bit-level computation runs once per distinct event.

Each bit is predicted from five contexts: the previous one to four bytes, and the word prefix. Each
context has its own counts of observed 0 and 1 bits. The mixer combines their log-odds with a weight
set selected by the position in the word and the confidence of the two longest contexts. An adaptive
probability map (APM) then refines the result, conditioned on the preceding bits of the byte.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

_N_CONTEXTS = 5

# Odd multipliers for hashing.
_HASH_MULTIPLIERS = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F], np.uint64)
_WORD_HASH_BASE = np.uint32(0x85EBCA6B)

_END_MARKER = b"\n"
_HISTORY_BYTES = 16
_BYTES_PER_CHUNK = 1 << 16
_FIVE_BYTE_MASK = np.uint64((1 << 40) - 1)
_NORMALIZATION_TABLE = bytes.maketrans(b"\t\n\v\f\r", b"     ").lower()

_PRIOR_COUNT = np.float32(0.15)

# For each of the 8 bit positions in each byte value: the bit, and its prefix with a leading 1.
_BIT_PREFIXES = (np.arange(256) | 0x100) >> np.arange(7, -1, -1)[:, None]
_BITS = (_BIT_PREFIXES & 1).astype(bool)
_UNFINISHED = _BIT_PREFIXES >> 1

# Lookup table for a context's confidence class, which buckets its minority and majority bit
# counts, each capped at _HIGH_CONFIDENCE_COUNT.
_HIGH_CONFIDENCE_COUNT = 64
_RARER, _COMMONER = np.sort(
    np.indices((_HIGH_CONFIDENCE_COUNT + 1, _HIGH_CONFIDENCE_COUNT + 1)), axis=0
).reshape(2, -1)
_CONFIDENCE_CLASSES = 5 * np.digitize(_RARER, [1, 4]) + np.digitize(
    _COMMONER, [1, 3, 12, _HIGH_CONFIDENCE_COUNT]
)
_N_CONFIDENCE_CLASSES = 15

N_INPUTS = _N_CONTEXTS + 1
N_GATES = 5 * _N_CONFIDENCE_CLASSES**2

# For each partial byte, the APM has an interpolation knot at every integer logit up to this limit.
_MAP_LOGIT_LIMIT = 12
N_KNOTS = 256 * (2 * _MAP_LOGIT_LIMIT + 2)


class Prediction(NamedTuple):
    """Mixer inputs and the log-odds of a 1 before and after the APM, for 8 x n bits."""

    bits: np.ndarray
    inputs: list[np.ndarray]
    gates: np.ndarray
    mixed: np.ndarray
    knots: np.ndarray
    past_knot: np.ndarray
    refined: np.ndarray


def iter_text_events(text: bytes) -> Iterator[np.ndarray]:
    """Yield event chunks after lowercasing ASCII, normalizing whitespace and adding an end marker."""
    normalized = text.translate(_NORMALIZATION_TABLE).strip()
    while len(collapsed := normalized.replace(b"  ", b" ")) < len(normalized):
        normalized = collapsed
    padded = _END_MARKER * _HISTORY_BYTES + normalized + _END_MARKER
    for start in range(_HISTORY_BYTES, len(padded), _BYTES_PER_CHUNK):
        chunk = padded[start - _HISTORY_BYTES : start + _BYTES_PER_CHUNK]
        word_hashes = _word_hashes(np.frombuffer(chunk, np.uint8)[:-1])
        windows = np.ndarray(
            len(word_hashes), ">u8", chunk, _HISTORY_BYTES - 7, strides=1
        ).astype(np.uint64)
        yield (
            (word_hashes >> 8).astype(np.uint64) << 40 | windows & _FIVE_BYTE_MASK
        ).view(np.int64)


def _word_hashes(values: np.ndarray) -> np.ndarray:
    """Compute a polynomial hash of the bytes after the last delimiter in each ``_HISTORY_BYTES`` window.

    Each step merges two windows, doubling the width. Delimiters have factor 0, which resets the hash.
    """
    factors = ((values != 0x20) & (values != _END_MARKER[0])) * _WORD_HASH_BASE
    hashes, width = factors * values, 1
    while width < _HISTORY_BYTES:
        hashes = hashes[width:] + factors[width:] * hashes[:-width]
        factors = factors[width:] * factors[:-width]
        width *= 2
    return hashes


def hashed(values: np.ndarray, n_bits: int) -> np.ndarray:
    values = values.view(np.uint64) * _HASH_MULTIPLIERS[0]
    return ((values ^ values >> 32) * _HASH_MULTIPLIERS[1] >> 64 - n_bits).view(
        np.int64
    )


def extract_bits(events: np.ndarray) -> np.ndarray:
    """Return the bits of each event's byte as an (8 x n) array, most significant bit first."""
    return _BITS.take(events & 0xFF, axis=1)


def predict(
    events: np.ndarray,
    counts: list[np.ndarray],
    weights: np.ndarray,
    corrections: np.ndarray,
    counted: bool = False,
) -> Prediction:
    """Predict every bit. If ``counted``, exclude each event from its own counts (leave-one-out).

    ``counts`` holds (n x 8 x 2) arrays for orders 1 to 4 and for the full event context. A word
    prefix of up to three bytes uses the order that includes its preceding delimiter.
    """
    bits = extract_bits(events)
    bit_prefixes = _UNFINISHED.take(events & 0xFF, axis=1)
    prev_bytes = events >> np.arange(8, 40, 8)[:, None] & 0xFF
    word_lengths = np.cumprod(
        (prev_bytes != 0x20) & (prev_bytes != _END_MARKER[0]), axis=0
    ).sum(axis=0)
    inputs, gates = [], np.cumprod(prev_bytes > 0x20, axis=0).sum(axis=0)
    for context_counts in (
        *counts[:-1],
        np.stack(counts)[word_lengths, np.arange(len(events))],
    ):
        zeros, ones = np.ascontiguousarray(context_counts.T)
        if counted:
            zeros = zeros - (~bits & (zeros > 0))
            ones = ones - (bits & (ones > 0))
        inputs.append(np.log((ones + _PRIOR_COUNT) / (zeros + _PRIOR_COUNT)))
        if len(inputs) > _N_CONTEXTS - 2:
            count_index = np.minimum(zeros, _HIGH_CONFIDENCE_COUNT) * (
                _HIGH_CONFIDENCE_COUNT + 1
            ) + np.minimum(ones, _HIGH_CONFIDENCE_COUNT)
            gates = gates * _N_CONFIDENCE_CLASSES + _CONFIDENCE_CLASSES.take(
                count_index.astype(np.intp)
            )
    inputs.append(np.ones_like(inputs[0]))
    mixed_logits = sum(
        feature * gate_weights.take(gates)
        for feature, gate_weights in zip(inputs, weights)
    )

    map_position = (
        mixed_logits.clip(-_MAP_LOGIT_LIMIT, _MAP_LOGIT_LIMIT) + _MAP_LOGIT_LIMIT
    )
    interp_weight = map_position - np.floor(map_position)
    knots = bit_prefixes * (N_KNOTS // 256) + map_position.astype(np.int64)
    lower = corrections.take(knots)
    upper = corrections[1:].take(knots)
    refined_logits = mixed_logits + lower + interp_weight * (upper - lower)
    return Prediction(
        bits, inputs, gates, mixed_logits, knots, interp_weight, refined_logits
    )


def code_lengths(prediction: Prediction) -> np.ndarray:
    """Return the code length (negative log-likelihood) of each event's byte, in bits."""
    error_logits = prediction.refined * (1 - 2 * np.float32(prediction.bits))
    return np.log1p(np.exp(error_logits.clip(-30, 30))).sum(
        axis=0, dtype=np.float64
    ) / np.log(2)
