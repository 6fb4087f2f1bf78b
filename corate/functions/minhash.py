"""A seeded MinHash family that any system with MD5 and 64-bit integers can reproduce."""

from dataclasses import dataclass
from hashlib import md5

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, expr

PRIME = 2_147_483_647


@dataclass(frozen=True)
class MinHashScheme:
    """``bands`` x ``rows`` hash functions of the form (a * (x mod PRIME) + b) mod PRIME."""

    bands: int = 36
    rows: int = 5
    seed: int = 42

    def __post_init__(self) -> None:
        if self.bands < 1 or self.rows < 1:
            raise ValueError(
                "A MinHash scheme needs at least one band of at least one row"
            )

    @property
    def length(self) -> int:
        return self.bands * self.rows

    def coefficients(self, k: int) -> tuple[int, int]:
        """Return ``a`` and ``b`` for hash ``k``. They depend on the seed but not on the banding."""

        def seeded_hash(name: str) -> int:
            digest = md5(f"{self.seed}:{name}:{k}".encode(), usedforsecurity=False)
            return int(digest.hexdigest()[:8], 16)

        return 1 + seeded_hash("a") % (PRIME - 1), seeded_hash("b") % PRIME

    def signature(self, elements: str, *signatures: Column | str) -> Column:
        """Compute the signature of an array of integers mod PRIME and merge in ``signatures``.

        Null inputs are treated as empty sets. The result is null if the union is empty.
        """
        coefficients = [self.coefficients(k) for k in range(self.length)]

        @arrow_udf("array<bigint>")
        def compute_min_hashes(sets: pa.Array, *other_signatures: pa.Array) -> pa.Array:
            sizes = sets.value_lengths().fill_null(0).to_numpy()
            x = sets.flatten().to_numpy().astype(np.int64)
            non_empty = sizes > 0
            starts = (sizes.cumsum() - sizes)[non_empty]
            min_hashes = np.full((len(coefficients), len(sets)), PRIME)
            for row, (a, b) in zip(min_hashes, coefficients):
                hashes = a * x + b
                # In NumPy, floor division by a constant is much faster than modulo.
                row[non_empty] = np.minimum.reduceat(
                    hashes - hashes // PRIME * PRIME, starts
                )
            min_hashes = min_hashes.T.copy()
            for other in other_signatures:
                not_null = other.is_valid().to_numpy(zero_copy_only=False)
                values = other.flatten().to_numpy().reshape(-1, len(coefficients))
                min_hashes[not_null] = np.minimum(min_hashes[not_null], values)
                non_empty |= not_null
            offsets = np.append(0, non_empty.cumsum() * len(coefficients)).astype(
                np.int32
            )
            return pa.ListArray.from_arrays(
                offsets, min_hashes[non_empty].ravel(), mask=pa.array(~non_empty)
            )

        return compute_min_hashes(elements, *signatures)

    def holders(self, signature: str) -> Column:
        """Recover the distinct elements (mod PRIME) that produced the minima in ``signature``.

        They reproduce the signature and are usually far fewer than its hash values.
        """
        a, b = np.array([self.coefficients(k) for k in range(self.length)]).T
        a_inverse = np.array([pow(int(factor), -1, PRIME) for factor in a])

        @arrow_udf("array<int>")
        def invert_hashes(signatures: pa.Array) -> pa.Array:
            not_null = signatures.is_valid().to_numpy(zero_copy_only=False)
            x = (signatures.flatten().to_numpy().reshape(-1, len(b)) - b) * a_inverse
            x = np.sort((x - x // PRIME * PRIME).astype(np.int32))
            is_first = np.diff(x, prepend=-1) != 0
            sizes = np.zeros(len(signatures), np.int32)
            sizes[not_null] = is_first.sum(axis=1)
            offsets = np.append(0, sizes.cumsum()).astype(np.int32)
            return pa.ListArray.from_arrays(
                offsets, x[is_first], mask=pa.array(~not_null)
            )

        return invert_hashes(signature)

    def collision_probability(self, similarity: str) -> Column:
        """Return the probability that two sets with this Jaccard similarity collide in any band."""
        return expr(f"1 - pow(1 - pow({similarity}, {self.rows}), {self.bands})")

    def collide(self, signature_a: str, signature_b: str) -> Column:
        """Check whether two signatures match on every row of at least one band."""
        slice_args = f"band * {self.rows} + 1, {self.rows}"
        band_matches = (
            f"slice({signature_a}, {slice_args}) = slice({signature_b}, {slice_args})"
        )
        return expr(f"exists(sequence(0, {self.bands - 1}), band -> {band_matches})")


# LSH banding for the similar-item search and for the item-based predictor's neighbor search.
SEARCH_SCHEME = MinHashScheme(bands=36, rows=5)
NEIGHBOR_SCHEME = MinHashScheme(bands=35, rows=5)
