"""Exact next-byte counts for each context, stored in shards whose number grows with the corpus.

Events are sharded by the last three bytes of their context (the trigram), so a shard holds all
counts for their three longest contexts. The two shortest contexts span shards, but their
cardinality is bounded by the alphabet size. To handle skew, each hot trigram gets dedicated shards,
and its events are distributed over them by the current word prefix. The trigram's order-3 and
order-4 counts, also bounded by the alphabet size, are replicated to each of those shards.

A *count table* is a (2 x n) array of distinct keys in ascending order and their counts. A key is
an event masked to one context, together with the byte that followed.
"""

from collections.abc import Iterable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from zstandard import compress, decompress

from corate.llm.bit_predictors import hashed

# Key masks for orders 1 to 4. The fifth count table uses full events, including the word prefix.
ORDER_MASKS = (0xFFFF, 0xFFFFFF, 0xFFFFFFFF, 0xFFFFFFFFFF)

TRIGRAM_MASK = 0xFFFFFF00

_PAIRS_PER_CHUNK = 1 << 20
_EVENTS_PER_SEARCH = 1 << 17
_EVENTS_PER_CHUNK = 2_000


def coalesce_chunks(chunks: Iterable[np.ndarray]) -> Iterator[np.ndarray]:
    """Concatenate (2 x n) arrays into chunks of about a million pairs."""
    buffer, size = [], 0
    for chunk in chunks:
        buffer.append(chunk)
        size += chunk.shape[1]
        if size >= _PAIRS_PER_CHUNK:
            yield np.hstack(buffer)
            buffer, size = [], 0
    if size:
        yield np.hstack(buffer)


def aggregate_counts(chunks: Iterable[np.ndarray]) -> np.ndarray:
    """Sum counts by key into one count table. Input keys may be unsorted or duplicated."""
    total = np.zeros((2, 0), np.int64)
    for chunk in coalesce_chunks(chunks):
        total = np.hstack([total, chunk])
        keys, counts = total.take(total[0].argsort(kind="stable"), axis=1)
        group_starts = np.flatnonzero(np.append(True, keys[1:] != keys[:-1]))
        total = np.stack([keys[group_starts], np.add.reduceat(counts, group_starts)])
    return total


def marginalize_counts(counts: np.ndarray, order: int) -> np.ndarray:
    """Roll up a higher-order count table to contexts of ``order`` bytes."""
    return aggregate_counts([np.stack([counts[0] & ORDER_MASKS[order - 1], counts[1]])])


class ShardLayout(NamedTuple):
    """Assignment of events to shards.

    The n-th ``hot`` trigram's shards begin at ``starts[n]``. Shards below ``starts[0]`` are shared
    by all other trigrams.
    """

    hot: np.ndarray
    starts: np.ndarray

    def shard_of(self, events: np.ndarray) -> np.ndarray:
        trigrams = events & TRIGRAM_MASK
        shards = hashed(trigrams, 32) % self.starts[0]
        positions = self.hot.searchsorted(trigrams)
        hot_rows = np.flatnonzero(np.append(self.hot, -1)[positions] == trigrams)
        n = positions[hot_rows]
        shards[hot_rows] = (
            self.starts[n] + hashed(events[hot_rows] >> 8, 32) % np.diff(self.starts)[n]
        )
        return shards.astype(np.min_scalar_type(self.starts[-1]))

    def siblings(self, shard: int) -> range:
        """Return all shards of the hot trigram that ``shard`` belongs to."""
        n = self.starts.searchsorted(shard, side="right")
        return range(self.starts[n - 1], self.starts[n])


def partition_by_shard(pairs: np.ndarray, layout: ShardLayout) -> pa.RecordBatch:
    """Partition (event, value) pairs by shard and return compressed (shard, piece) rows."""
    shards = layout.shard_of(pairs[0])
    sort_order = shards.argsort(kind="stable")
    shards, starts = np.unique(shards[sort_order], return_index=True)
    payloads = [
        compress(pairs.take(indices, axis=1).tobytes())
        for indices in np.split(sort_order, starts)[1:]
    ]
    return pa.record_batch(
        {"shard": shards.astype(np.int64), "piece": pa.array(payloads, "binary")}
    )


def deserialize_pairs(payload: pa.Scalar) -> np.ndarray:
    return np.frombuffer(decompress(payload.as_py()), np.int64).reshape(2, -1)


def iter_bit_counts(
    events: np.ndarray, count_tables: Sequence[np.ndarray]
) -> Iterator[tuple[slice, list[np.ndarray]]]:
    """Yield CPU-cache-sized slices of ``events`` with their ``bit_counts`` from each table."""
    for start in range(0, len(events), _EVENTS_PER_SEARCH):
        batch, lookups = events[start : start + _EVENTS_PER_SEARCH], []
        for mask, count_table in zip((*ORDER_MASKS, -1), count_tables, strict=True):
            keys, inverse = np.unique(batch & mask, return_inverse=True)
            lookups.append((bit_counts(keys, count_table), inverse))
        for low in range(0, len(batch), _EVENTS_PER_CHUNK):
            high = min(low + _EVENTS_PER_CHUNK, len(batch))
            chunk_counts = [
                counts.take(inverse[low:high], axis=0) for counts, inverse in lookups
            ]
            yield slice(start + low, start + high), chunk_counts


def bit_counts(keys: np.ndarray, count_table: np.ndarray) -> np.ndarray:
    """Return (n x 8 x 2) counts of 0 and 1 given each key's context and its byte's preceding bits.

    Bytes that share a bit prefix form a contiguous range of the table, which each bit bisects.
    """
    cumulative = np.append(0, count_table[1].cumsum())
    low = cumulative[np.searchsorted(count_table[0], keys & ~0xFF)]
    high = cumulative[np.searchsorted(count_table[0], keys | 0xFF, side="right")]
    counts = np.empty((2, 8, len(keys)), np.float32)
    for bit_index, shift in enumerate(range(7, -1, -1)):
        middle = cumulative[
            np.searchsorted(count_table[0], (keys >> shift | 1) << shift)
        ]
        counts[0, bit_index], counts[1, bit_index] = middle - low, high - middle
        is_one = (keys >> shift & 1).astype(bool)
        low = np.where(is_one, middle, low)
        high = np.where(is_one, high, middle)
    return np.ascontiguousarray(counts.T)
