"""Link 64-bit fingerprints by Hamming distance using pigeonhole blocking (Manku et al., 2007).

The bits are split into d + 3 blocks. Two fingerprints within distance d match on at least three
blocks, so they share a *bucket*: the fingerprints with the same ``bits`` under the ``mask`` of
those blocks. Oversized buckets are split by applying the same principle to the unmasked bits. This
terminates after a few rounds, since f free bits allow only 2^f distinct fingerprints.

The self-join within buckets therefore runs on groups of bounded size. It verifies the distance and
emits only the edges needed to keep near-duplicates connected, rather than every matching pair.
"""

from collections.abc import Iterator
from functools import partial, reduce
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, explode, expr, lit

from corate.llm.batches import Batches, flatten
from corate.operators.skew import lookup_join
from corate.storage import materialize

BUCKET_ROWS = 1_024

_BUCKET_KEY = ["bits", "mask"]
_MATCHING_BLOCKS = 3


def bit_blocks(n_blocks: int, taken: int = 0) -> list[list[int]]:
    """Assign the bits outside the mask ``taken`` to blocks round-robin, as signed 64-bit values."""
    bits = [*(1 << position for position in range(63)), -(1 << 63)]
    free_bits = [bit for bit in bits if not taken & bit]
    return [free_bits[block::n_blocks] for block in range(n_blocks)]


def find_spanning_edges(
    fingerprints: DataFrame, max_distance: int, bucket_rows: int = BUCKET_ROWS
) -> DataFrame:
    """Return (id_a, id_b) edges spanning each connected component of near-duplicate fingerprints.

    ``fingerprints`` must be materialized and have distinct values in ``fingerprint``.
    """
    buckets = _iter_candidate_buckets(
        fingerprints, max_distance, max(bucket_rows, 2**max_distance)
    )
    return (
        reduce(DataFrame.union, buckets)
        .groupBy(*_BUCKET_KEY)
        .agg(expr("collect_set(fingerprint) AS members"))
        .where("size(members) > 1")
        .select("members")
        .mapInArrow(
            partial(_link_bucket_members, max_distance), "id_a bigint, id_b bigint"
        )
    )


def _iter_candidate_buckets(
    fingerprints: DataFrame, max_distance: int, bucket_rows: int
) -> Iterator[DataFrame]:
    """Yield (bits, mask, fingerprint) DataFrames, splitting oversized buckets in each round.

    Every pair within ``max_distance`` shares a bucket in at least one of the DataFrames.
    """
    columns = ["fingerprint & mask AS bits", "mask", "fingerprint"]
    block_masks = map(sum, bit_blocks(max_distance + _MATCHING_BLOCKS))
    masks = lit([sum(subset) for subset in combinations(block_masks, _MATCHING_BLOCKS)])
    entries = fingerprints.withColumn("mask", explode(masks.cast("array<bigint>")))
    while True:
        entries = entries.selectExpr(*columns)
        bucket_sizes = entries.groupBy(*_BUCKET_KEY).count()
        oversized = materialize(
            bucket_sizes.where(f"count > {bucket_rows}").select(*_BUCKET_KEY)
        )
        refinements = [
            (mask, mask | sum(block))
            for (mask,) in oversized.select("mask").distinct().collect()
            for block in bit_blocks(max_distance + 1, taken=mask)
        ]
        if not refinements:
            yield entries
            return
        yield lookup_join(entries, oversized, _BUCKET_KEY, "left_anti")
        mask_lookup = entries.sparkSession.createDataFrame(
            refinements, "mask bigint, finer bigint"
        )
        entries = materialize(
            lookup_join(entries, oversized, _BUCKET_KEY, "left_semi")
            .join(broadcast(mask_lookup), "mask")
            .selectExpr("fingerprint", "finer AS mask")
            .distinct()
        )


def _link_bucket_members(max_distance: int, batches: Batches) -> Batches:
    """Compare bucket members pairwise and link each to the minimum of its connected component."""
    for batch in batches:
        members, offsets = flatten(batch["members"])
        sizes = np.diff(offsets)
        bucket_end = np.repeat(offsets[1:], sizes)
        distinct, node_ids = np.unique(members, return_inverse=True)
        roots = np.arange(len(distinct))
        left = np.arange(len(members))
        for gap in range(1, sizes.max(initial=0)):
            left = left[left + gap < bucket_end[left]]
            diff_bits = (members[left] ^ members[left + gap]).view(np.uint64)
            matches = left[np.bitwise_count(diff_bits) <= max_distance]
            roots = _union_sets(roots, node_ids[matches], node_ids[matches + gap])
        is_child = distinct != distinct[roots]
        yield pa.record_batch(
            {"id_a": distinct[roots[is_child]], "id_b": distinct[is_child]}
        )


def _union_sets(roots: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Run union-find on the edges (``a``, ``b``); ``roots`` maps each node to its set's minimum."""
    while (is_disjoint := roots[a] != roots[b]).any():
        a = roots[a[is_disjoint]]
        b = roots[b[is_disjoint]]
        np.minimum.at(roots, np.maximum(a, b), np.minimum(a, b))
        while (roots != roots[roots]).any():
            roots = roots[roots]
    return roots
