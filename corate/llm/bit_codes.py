"""Binary quantization of rotated vectors, with guaranteed bounds on inner products.

Each vector is randomly rotated and quantized to its sign bits (RaBitQ; Gao and Long, 2024), stored
with its *alignment*: the least-squares scale factor for those signs. The residual has about 0.6 of
the original norm, too much to prune candidates among weakly related vectors. The residual is
therefore rotated and quantized in turn, and each additional code shrinks it by the same factor.

Queries are rotated the same way and quantized to a few bit planes, so the inner product with a code
is a sum of popcounts. By Cauchy-Schwarz, the final residual adds at most its norm times the query
norm. Query quantization adds at most the alignment times its L1 error. Both bounds are deterministic.
"""

from typing import NamedTuple

import numpy as np

_WORD_BITS = 64
_QUERY_PLANES = 5

# Bounds are widened by this fraction of the product of the norms to cover floating-point error.
_BOUND_TOLERANCE = 1e-9


class Codes(NamedTuple):
    """Quantized vectors: ``signs`` (code, word, vector), ``alignments`` (code, vector), residual norms."""

    signs: np.ndarray
    alignments: np.ndarray
    residuals: np.ndarray

    def at(self, vector_slice: slice) -> "Codes":
        return Codes(*(field[..., vector_slice] for field in self))


class QueryCodes(NamedTuple):
    """Quantized queries: bit ``planes`` (code, plane, word, query) and L1 ``errors`` (code, query)."""

    planes: np.ndarray
    steps: np.ndarray
    errors: np.ndarray
    lengths: np.ndarray

    def at(self, query_slice: slice) -> "QueryCodes":
        return QueryCodes(*(field[..., query_slice] for field in self))


def random_rotation(n_components: int, seed: int) -> np.ndarray:
    """Return a random orthogonal matrix of size ``n_components``, rounded up to whole 64-bit words."""
    padded_dim = -(-max(n_components, 1) // _WORD_BITS) * _WORD_BITS
    return np.linalg.qr(
        np.random.default_rng(seed).standard_normal((padded_dim, padded_dim))
    ).Q


def encode(vectors: np.ndarray, rotation: np.ndarray, n_codes: int) -> Codes:
    residuals = vectors.astype(float)
    signs = []
    alignments = []
    tolerance = _BOUND_TOLERANCE * np.linalg.norm(residuals, axis=1)
    for _ in range(n_codes):
        residuals = residuals @ rotation
        signs.append(_pack_bits(residuals > 0))
        alignments.append(np.abs(residuals).mean(axis=1))
        residuals -= np.where(residuals > 0, 1, -1) * alignments[-1][:, None]
    return Codes(
        np.array(signs),
        np.array(alignments),
        np.linalg.norm(residuals, axis=1) + tolerance,
    )


def encode_queries(
    vectors: np.ndarray, rotation: np.ndarray, n_codes: int
) -> QueryCodes:
    stages = [vectors.astype(float)]
    for _ in range(n_codes):
        stages.append(stages[-1] @ rotation)
    rotated = np.array(stages[1:])
    max_level = 2**_QUERY_PLANES - 1
    steps = np.abs(rotated).max(axis=(0, 2))[:, None] * 2 / (max_level + 1)
    scaled = rotated / np.where(steps > 0, steps, 1)
    levels = np.rint(scaled + max_level / 2).clip(0, max_level).astype(np.uint8)
    errors = np.abs(rotated - (levels - max_level / 2) * steps).sum(axis=2)
    planes = [
        [_pack_bits(code >> n & 1) for n in reversed(range(_QUERY_PLANES))]
        for code in levels
    ]
    return QueryCodes(
        np.array(planes), steps[:, 0], errors, np.linalg.norm(stages[0], axis=1)
    )


def inner_product_bounds(
    queries: QueryCodes, codes: Codes
) -> tuple[np.ndarray, np.ndarray]:
    """Return lower and upper bounds on the inner product of each query-vector pair."""
    max_distance = (2**_QUERY_PLANES - 1) * _WORD_BITS * codes.signs.shape[1]
    estimates = np.zeros((len(queries.steps), len(codes.residuals)))
    for planes, signs, alignments in zip(queries.planes, codes.signs, codes.alignments):
        weighted_hamming = np.zeros(estimates.shape, np.min_scalar_type(max_distance))
        for plane in planes:
            weighted_hamming += weighted_hamming
            for query_words, vector_words in zip(plane, signs):
                weighted_hamming += np.bitwise_count(
                    query_words[:, None] ^ vector_words
                )
        estimates += (max_distance / 2 - weighted_hamming) * alignments
    estimates *= queries.steps[:, None]
    error_factors = np.vstack([queries.lengths, queries.errors])
    error_bounds = error_factors.T @ np.vstack([codes.residuals, codes.alignments])
    return estimates - error_bounds, estimates + error_bounds


def _pack_bits(bits: np.ndarray) -> np.ndarray:
    """Pack a bit matrix with one row per vector into uint64 words with one column per vector."""
    return np.packbits(bits, axis=1).view(np.uint64).T
