"""Mine hard negatives for contrastive training: rows of other labels scoring just below a positive.

Two exact searches run, one for positives and then one for negatives. Both return the top rows
within score ranges called *bands*. Vectors are materialized once, in buckets, with their
``bit_codes``. Each task compares one anchor block with one bucket at a time. A row's exact integer
score is computed only if its score bounds overlap a band. Once a band has enough hits, its lower
bound rises to the k-th best score. Block and bucket sizes are bounded regardless of label skew.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from math import ceil, sqrt
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, desc, expr, lit, spark_partition_id

from corate.functions.structure import evaluate_once, collect_list_ordered
from corate.llm import bit_codes
from corate.llm.batches import Batches, flatten, serialize_arrays, deserialize_arrays
from corate.operators.ordering import top_k
from corate.settings import SHUFFLE_PARTITIONS
from corate.storage import materialize

_HIT_SCHEMA = "anchor_id bigint, band bigint, vec_id bigint, score bigint"
_LOWEST, _HIGHEST = -(2**63), 2**63 - 1

# Chunk sizes for comparing anchors with rows, chosen so the score bounds fit in the CPU cache.
_ANCHORS_AT_ONCE, _ROWS_AT_ONCE = 64, 512


@dataclass(frozen=True)
class MiningSettings:
    """Settings for hard negative mining.

    A negative must score between ``least_percent`` and ``most_percent`` of its positive's score,
    inclusive. Lower scores give little training signal, and higher ones are often mislabelled
    positives. The fields from ``n_codes`` onward tune execution and never change the result.
    """

    n_positives: int = 5
    n_negatives: int = 3
    least_percent: int = 50
    most_percent: int = 95
    n_codes: int = 4
    bucket_rows: int = 8_192
    block_rows: int = 1_024
    seed: int = 0

    def __post_init__(self) -> None:
        sizes = (
            self.n_positives,
            self.n_negatives,
            self.n_codes,
            self.bucket_rows,
            self.block_rows,
        )
        if min(sizes) < 1:
            raise ValueError("Counts and sizes must be positive")


class _VectorBlock(NamedTuple):
    """A block of anchors or a bucket of candidates, sorted by label."""

    ids: np.ndarray
    labels: np.ndarray
    matrix: np.ndarray


def mine_hard_negatives(
    anchors: DataFrame, vectors: DataFrame, settings: MiningSettings = MiningSettings()
) -> DataFrame:
    """Find hard negatives for each anchor's positives by exact search.

    Returns (anchor_id, positive_id, rank, negative_id, positive_score, negative_score).

    Both inputs need ``vec_id``, an integer ``label`` and an integer ``vector``; other columns are
    ignored. Rows are ranked by descending inner product, with ties broken by the smaller id. An
    anchor's positives are the top rows with the same label and a different id. Each positive's
    negatives are the top rows with a different label within its band, so a positive with a score
    below 0 has none.

    Rows with a null id, label, vector or component are dropped, and an empty input gives no rows.
    Shorter vectors are zero-padded. Duplicate candidates are ranked separately. Anchors are
    deduplicated by id, keeping the greatest (label, vector). The search fails if a required score
    overflows 64 bits.
    """
    index = _CodeIndex(materialize(_select_valid_vectors(vectors)), settings)
    anchors = (
        _select_valid_vectors(anchors)
        .groupBy("id")
        .agg(expr("max(struct(label, vector)) AS one"))
    )
    anchors = materialize(anchors.select("id", "one.*"))
    search = partial(index.best_in_bands, n_anchors=anchors.count())

    unbounded_anchors = anchors.withColumns(
        {"lows": lit([_LOWEST]), "highs": lit([_HIGHEST])}
    )
    percent_of_score = "CAST(score AS decimal(19)) * {} * 0.01".format
    positives = materialize(
        search(unbounded_anchors, settings.n_positives, same_label=True).selectExpr(
            "anchor_id",
            "position - 1L AS band",
            "vec_id AS positive_id",
            "score AS positive_score",
            f"bigint(ceil({percent_of_score(settings.least_percent)})) AS low",
            f"bigint(floor({percent_of_score(settings.most_percent)})) AS high",
        )
    )
    bands = positives.groupBy(expr("anchor_id AS id")).agg(
        collect_list_ordered("low", "band").alias("lows"),
        collect_list_ordered("high", "band").alias("highs"),
    )
    negatives = search(
        anchors.join(bands, "id"), settings.n_negatives, same_label=False
    )
    return negatives.join(positives, ["anchor_id", "band"]).selectExpr(
        "anchor_id",
        "positive_id",
        "position AS rank",
        "vec_id AS negative_id",
        "positive_score",
        "score AS negative_score",
    )


class _CodeIndex:
    """Materialized candidate buckets, each holding integer vectors and their bit codes."""

    def __init__(self, vectors: DataFrame, settings: MiningSettings):
        self._settings = settings
        self._n_rows, n_dims = vectors.selectExpr(
            "count(*)", "max(size(vector))"
        ).first()
        rotation = bit_codes.random_rotation(n_dims or 0, settings.seed)
        self._rotation = vectors.sparkSession.sparkContext.broadcast(rotation)
        self._n_buckets = max(ceil(self._n_rows / settings.bucket_rows), 1)
        encode = partial(_encode_buckets, self._rotation, settings.n_codes)
        buckets = vectors.repartition(self._n_buckets).mapInArrow(
            encode, "candidates binary"
        )
        self._buckets = materialize(buckets.withColumn("bucket", spark_partition_id()))

    def best_in_bands(
        self, anchors: DataFrame, k: int, same_label: bool, n_anchors: int
    ) -> DataFrame:
        """Return the top ``k`` rows per anchor and band, from ``lows[band]`` to ``highs[band]``."""
        n_blocks = max(ceil(n_anchors / self._settings.block_rows), 1)
        blocks = (
            anchors.withColumn("block", expr(f"pmod(xxhash64(id), {n_blocks}L)"))
            .groupBy("block")
            .applyInArrow(_pack_block, "block bigint, anchors binary")
        )
        # Shape the task grid so the replicated anchors and candidates have equal shuffle volume.
        n_tasks = SHUFFLE_PARTITIONS.of(anchors)
        balanced_width = ceil(sqrt(n_tasks * (self._n_rows + 1) / (n_anchors + 1)))
        width = min(balanced_width, n_tasks, self._n_buckets)
        height = min(ceil(n_tasks / width), n_blocks)
        left = blocks.selectExpr(
            "anchors",
            f"explode(sequence(block % {height}, {width * height - 1}, {height})) AS cell",
        )
        first_cell = f"bigint(bucket % {width}) * {height}"
        right = self._buckets.selectExpr(
            "candidates",
            f"explode(sequence({first_cell}, {first_cell} + {height - 1})) AS cell",
        )
        left, right = (df.repartition(width * height, "cell") for df in (left, right))
        tiles = left.join(right.hint("merge"), "cell").drop("cell")
        hits = tiles.mapInArrow(
            partial(_search_tiles, self._rotation, k, same_label), _HIT_SCHEMA
        )
        return top_k(hits, ["anchor_id", "band"], [desc("score"), "vec_id"], k)


def _select_valid_vectors(vectors: DataFrame) -> DataFrame:
    types = {"vec_id": "bigint", "label": "bigint", "vector": "array<bigint>"}
    df = vectors.select(
        evaluate_once({name: col(name).cast(dtype) for name, dtype in types.items()})
    )
    return (
        df.toDF("id", "label", "vector")
        .dropna()
        .where("forall(vector, x -> x IS NOT NULL)")
    )


def _to_padded_matrix(lists: pa.Array, fill_value: int = 0) -> np.ndarray:
    """Convert integer lists to padded matrix rows, using the smallest dtype that fits."""
    values, offsets = flatten(lists)
    sizes = np.diff(offsets)
    signed_bound = min(int(values.min(initial=-1)), -int(values.max(initial=0)) - 1)
    matrix = np.full(
        (len(sizes), sizes.max()), fill_value, np.min_scalar_type(signed_bound)
    )
    matrix[np.arange(matrix.shape[1]) < sizes[:, None]] = values
    return matrix


def _resize_width(matrix: np.ndarray, width: int) -> np.ndarray:
    """Truncate or zero-pad the matrix to ``width`` columns.

    Truncation is safe because components beyond the widest candidate are multiplied by zero.
    """
    return np.pad(matrix[:, :width], [(0, 0), (0, max(width - matrix.shape[1], 0))])


def _encode_buckets(rotation: Broadcast, n_codes: int, batches: Batches) -> Batches:
    for batch in batches:
        rows = batch.sort_by("label")
        matrix = _resize_width(_to_padded_matrix(rows["vector"]), len(rotation.value))
        codes = bit_codes.encode(matrix, rotation.value, n_codes)
        payload = serialize_arrays(
            [rows["id"].to_numpy(), rows["label"].to_numpy(), matrix, *codes]
        )
        yield pa.record_batch({"candidates": [payload]})


def _pack_block(anchors: pa.Table) -> pa.Table:
    """Serialize an anchor block to one row, padding missing bands with the empty range [1, 0]."""
    (rows,) = anchors.sort_by("label").combine_chunks().to_batches()
    matrices = (
        _to_padded_matrix(rows["vector"]),
        _to_padded_matrix(rows["lows"], 1),
        _to_padded_matrix(rows["highs"], 0),
    )
    payload = serialize_arrays(
        [rows["id"].to_numpy(), rows["label"].to_numpy(), *matrices]
    )
    return pa.table({"block": rows["block"][:1], "anchors": [payload]})


def _search_tiles(
    rotation: Broadcast, k: int, same_label: bool, batches: Batches
) -> Batches:
    for batch in batches:
        for anchors, candidates in zip(batch["anchors"], batch["candidates"]):
            tile = _Tile(anchors.as_py(), candidates.as_py(), rotation.value)
            yield tile.best(k, same_label)


class _Tile:
    """Searches one bucket for one anchor block. Each hit is an (anchor, band, id, score) column."""

    def __init__(self, block: bytes, bucket: bytes, rotation: np.ndarray):
        ids, labels, matrix, *codes = deserialize_arrays(bucket)
        self._rows = _VectorBlock(ids, labels, matrix)
        self._codes = bit_codes.Codes(*codes)
        ids, labels, matrix, *bands = deserialize_arrays(block)
        self._anchors = _VectorBlock(ids, labels, _resize_width(matrix, len(rotation)))
        self._lows, self._highs = (bounds.astype(np.int64) for bounds in bands)
        n_codes = len(self._codes.signs)
        self._queries = bit_codes.encode_queries(
            self._anchors.matrix, rotation, n_codes
        )

    def best(self, k: int, same_label: bool) -> pa.RecordBatch:
        no_hits = np.empty((4, 0), np.int64)
        results = [no_hits]
        for anchor_range, row_range in self._meetings(same_label):
            for anchor_slice in _split_range(anchor_range, _ANCHORS_AT_ONCE):
                best = no_hits
                for row_slice in _split_range(row_range, _ROWS_AT_ONCE):
                    best = self._keep_best(
                        np.hstack(
                            [best, self._hits(anchor_slice, row_slice, same_label)]
                        ),
                        k,
                    )
                results.append(best)
        anchor, band, ids, scores = np.hstack(results)
        columns = [self._anchors.ids[anchor], band, ids, scores]
        return pa.record_batch(columns, ["anchor_id", "band", "vec_id", "score"])

    def _meetings(self, same_label: bool) -> Iterator[list[range]]:
        label_arrays = self._anchors.labels, self._rows.labels
        if not same_label:
            yield [range(len(labels)) for labels in label_arrays]
            return
        for label in np.intersect1d(*label_arrays):
            yield [
                range(a.searchsorted(label), a.searchsorted(label, "right"))
                for a in label_arrays
            ]

    def _hits(
        self, anchor_slice: slice, row_slice: slice, same_label: bool
    ) -> np.ndarray:
        anchors = self._anchors
        rows = self._rows
        lows = self._lows[anchor_slice]
        highs = self._highs[anchor_slice]
        lower, upper = bit_codes.inner_product_bounds(
            self._queries.at(anchor_slice), self._codes.at(row_slice)
        )
        may_overflow = max(upper.max(), -lower.min()) >= _HIGHEST
        if may_overflow:
            lower = lower.clip(max=_HIGHEST)
            upper = upper.clip(min=_LOWEST)
        is_nonempty = lows <= highs
        is_candidate = upper >= lows.min(
            axis=1, keepdims=True, where=is_nonempty, initial=_HIGHEST
        )
        is_candidate &= lower <= highs.max(
            axis=1, keepdims=True, where=is_nonempty, initial=_LOWEST
        )
        if same_label:
            is_candidate &= anchors.ids[anchor_slice, None] != rows.ids[row_slice]
        else:
            is_candidate &= anchors.labels[anchor_slice, None] != rows.labels[row_slice]
        anchor, row = np.nonzero(is_candidate)
        scores = _rowwise_inner_products(
            anchors.matrix[anchor_slice][anchor],
            rows.matrix[row_slice][row],
            may_overflow,
        )
        band, hit = np.nonzero((lows[anchor].T <= scores) & (scores <= highs[anchor].T))
        return np.array(
            [
                anchor_slice.start + anchor[hit],
                band,
                rows.ids[row_slice][row[hit]],
                scores[hit],
            ]
        )

    def _keep_best(self, hits: np.ndarray, k: int) -> np.ndarray:
        """Keep the top ``k`` hits per band, raising a full band's lower bound to its k-th score."""
        anchor, band, ids, scores = hits
        groups = anchor * self._lows.shape[1] + band
        order = np.lexsort([ids, ~scores, groups])
        ranks = np.arange(len(order)) - groups[order].searchsorted(groups[order])
        kth_hits = order[ranks == k - 1]
        self._lows[anchor[kth_hits], band[kth_hits]] = scores[kth_hits]
        return hits[:, order[ranks < k]]


def _split_range(indices: range, size: int) -> Iterator[slice]:
    return (slice(start, min(start + size, indices.stop)) for start in indices[::size])


def _rowwise_inner_products(
    left: np.ndarray, right: np.ndarray, may_overflow: bool
) -> np.ndarray:
    """Compute the inner product of each pair of corresponding rows.

    With ``may_overflow``, use exact Python integers so the cast to int64 raises on overflow.
    """
    if may_overflow:
        return (left.astype(object) * right.astype(object)).sum(axis=1).astype(np.int64)
    return np.einsum("ij,ij->i", left, right, dtype=np.int64)
