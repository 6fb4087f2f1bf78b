"""A minimal perfect hash over one shard's digests (Limasset et al., 2017).

Keys are hashed into a bit array with two bits per key. Keys without a collision set their bit, and
colliding keys are rehashed into the next, smaller level. A key's slot is the number of set bits
before its own, so n keys fill exactly the slots 0 to n - 1, using about 3.3 bits per key.
"""

from typing import NamedTuple

import numpy as np

_BITS_PER_KEY = 2

# The increment of SplitMix64, and the shifts and multipliers of its finaliser.
_INCREMENT = 0x9E3779B97F4A7C15
_FINALISER = [(30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB), (31, 1)]


class PerfectHash(NamedTuple):
    """A minimal perfect hash whose keys are the rows of a matrix of unsigned 64-bit words."""

    level_sizes: list[int]
    bits: bytes

    @classmethod
    def of(cls, keys: np.ndarray) -> "PerfectHash":
        """Build a perfect hash from ``keys``, which must be distinct."""
        levels = []
        while len(keys):
            size = _BITS_PER_KEY * len(keys)
            positions = _hash_positions(keys, len(levels), size)
            levels.append(np.bincount(positions, minlength=size) == 1)
            keys = keys[~levels[-1][positions]]
        bits = np.packbits(np.concatenate(levels)).tobytes() if levels else b""
        return cls([len(level) for level in levels], bits)

    def slots(self, keys: np.ndarray) -> np.ndarray:
        """Return each key's slot. An unknown key maps to -1 or to another key's slot."""
        is_set = np.unpackbits(np.frombuffer(self.bits, np.uint8)).view(bool)
        ranks = np.cumsum(is_set) - 1
        slots = np.full(len(keys), -1)
        pending = np.arange(len(keys))
        offset = 0
        for level, size in enumerate(self.level_sizes):
            positions = offset + _hash_positions(keys[pending], level, size)
            is_hit = is_set[positions]
            slots[pending[is_hit]] = ranks[positions[is_hit]]
            pending, offset = pending[~is_hit], offset + size
        return slots


def _hash_positions(keys: np.ndarray, level: int, size: int) -> np.ndarray:
    hashes = np.full(len(keys), (level + 1) * _INCREMENT % 2**64, np.uint64)
    for word in keys.T:
        hashes ^= word
        for shift, multiplier in _FINALISER:
            hashes = (hashes ^ hashes >> shift) * np.uint64(multiplier)
    return (hashes % size).astype(np.int64)
