"""Exact top-k inner product search over buckets of vectors with similar norms.

This implements LEMP (Teflioudi et al., 2015). Candidates are sorted by descending norm (``length``)
and split into buckets, which are searched in rounds of increasing size. A query's k-th best score
so far is its score threshold (``floor``). Dividing it by the query's norm and the bucket's maximum
norm gives the minimum cosine similarity for that bucket. This local threshold either skips the
bucket or selects a pruning strategy: by one coordinate if it is high, by a partial inner product if
it is well above chance, and otherwise by norm. The remaining candidates are verified with exact
integer products.

Each task compares one query block with one bucket at a time. Both have a bounded size even if most
vectors are equal.
"""

from collections.abc import Iterator
from functools import partial
from math import ceil
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, desc, expr, lit

from corate.llm.batches import Batches, flatten, serialize_arrays, deserialize_arrays
from corate.operators.ordering import top_k, with_index
from corate.settings import SHUFFLE_PARTITIONS
from corate.storage import materialize

_HIT_SCHEMA = "query_id bigint, vec_id bigint, score bigint"
_WAVE_GROWTH = 8
_QUERIES_PER_BATCH = 128
_QUERIES_PER_SHORTLIST = 8
_NO_LOWER_BOUND = -(2**63) + 1
_MAX_SCORE = 2**63 - 1
_OVERFLOW_MESSAGE = "An inner product among the best does not fit 64 bits"

# Norms are binned on a log scale, four classes per doubling; the last class has no upper bound.
_N_NORM_CLASSES = 128

# Random directions have cosines of about 1 / sqrt(dimensions). Partial-product pruning is
# worthwhile once the cosine threshold reaches this multiple of that value.
_PRUNING_COSINE_FACTOR = 2.0

# Bounds are relaxed by this tolerance so that rounding errors never prune a tie.
_BOUND_TOLERANCE = 1e-6


class _VectorBlock(NamedTuple):
    """A block of queries or a bucket of candidates, sorted by descending norm."""

    ids: np.ndarray
    floors: np.ndarray
    lengths: np.ndarray
    matrix: np.ndarray


def quantize(vector: str, scale: int) -> Column:
    """Map each component x to floor(scale * x), which must fit 64 bits, or null if not finite."""
    scaled = f"{scale} * double(x)"
    error = "raise_error('A component does not fit 64 bits')"
    quantized = f"IF(abs({scaled}) < {2**63}D, floor({scaled}), {error})"
    return expr(
        f"transform({vector}, x -> IF(abs(x) < double('inf'), {quantized}, NULL))"
    )


def top_inner_products(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    bucket_rows: int = 4_096,
    block_rows: int = 1_024,
) -> DataFrame:
    """Return (query_id, rank, vec_id, score) for up to ``k`` top candidates per query.

    Both inputs need ``vec_id`` and an integer ``vector``. Ties are broken by the smaller id, and a
    query never matches its own id. Shorter vectors are zero-padded. Rows with a null id, vector or
    component are dropped. Duplicate candidates are ranked separately. Queries are deduplicated by
    id, keeping the greatest vector. The search fails if a score that belongs in the result
    overflows int64, whose two lowest values are reserved. Other columns are ignored, and an empty
    input gives no rows.
    """
    if min(k, bucket_rows, block_rows) < 1:
        raise ValueError("k, bucket_rows and block_rows must be positive")
    ordered = with_index(_select_valid_vectors(candidates), [], [desc("length"), "id"])
    buckets = materialize(
        _serialize_groups(
            ordered.withColumn("floor", lit(_NO_LOWER_BOUND))
            .withColumn("bucket", expr(f"index DIV {bucket_rows}"))
            .groupBy("bucket"),
            "bucket bigint, longest double, candidates binary",
        )
    )
    last_bucket = _last_bucket_by_norm_class(buckets)
    queries = (
        _select_valid_vectors(queries)
        .groupBy("id")
        .agg(expr("max(struct(vector, length)) AS one"))
    )
    queries = materialize(queries.select("id", "one.*"))
    n_blocks = max(ceil(queries.count() / block_rows), 1)

    best = queries.sparkSession.createDataFrame(
        [], f"{_HIT_SCHEMA}, position int"
    ).limit(0)
    bucket_ids = range(1)
    while bucket_ids.start <= last_bucket[0]:
        thresholds = best.where(f"position = {k}").selectExpr(
            "query_id AS id", "score AS floor"
        )
        blocks = _blocks(
            queries.join(thresholds, "id", "left"), n_blocks, last_bucket, bucket_ids
        )
        hits = _tiles(blocks, buckets, n_blocks, bucket_ids).mapInArrow(
            partial(_search_tiles, k), _HIT_SCHEMA
        )
        merged = best.drop("position").union(hits)
        best = materialize(top_k(merged, ["query_id"], [desc("score"), "vec_id"], k))
        bucket_ids = range(
            bucket_ids.stop, min(bucket_ids.stop * _WAVE_GROWTH, last_bucket[0] + 1)
        )
    score_sql = f"IF(score = {_NO_LOWER_BOUND}L, raise_error('{_OVERFLOW_MESSAGE}'), score) AS score"
    return best.selectExpr("query_id", "position AS rank", "vec_id", score_sql)


def _select_valid_vectors(vectors: DataFrame) -> DataFrame:
    norm_sql = (
        "sqrt(aggregate(vector, 0D, (total, x) -> total + double(x) * x)) AS length"
    )
    df = vectors.selectExpr(
        "bigint(vec_id) AS id", "CAST(vector AS array<bigint>) AS vector"
    )
    return materialize(df).selectExpr("*", norm_sql).dropna()


def _norm_class_sql(norm_sql: str) -> str:
    return f"int(least(4 * log2(greatest({norm_sql}, 1)), {_N_NORM_CLASSES - 1}))"


def _last_bucket_by_norm_class(buckets: DataFrame) -> list[int]:
    """For each norm class, return the last bucket with a vector in that class or above, or -1."""
    class_ends = (
        buckets.groupBy(expr(_norm_class_sql("longest"))).agg(F.max("bucket")).collect()
    )
    return [
        max(
            (bucket for norm_class, bucket in class_ends if norm_class >= min_class),
            default=-1,
        )
        for min_class in range(_N_NORM_CLASSES)
    ]


def _blocks(
    queries: DataFrame, n_blocks: int, last_bucket: list[int], bucket_ids: range
) -> DataFrame:
    """Serialize the queries still active in this round, in blocks that need the same buckets."""
    min_class = _norm_class_sql(f"try_divide(floor, length) * {1 - _BOUND_TOLERANCE}")
    max_bucket = f"least(array({', '.join(map(str, last_bucket))})[{min_class}], {bucket_ids[-1]}L)"
    return _serialize_groups(
        queries.withColumn("floor", coalesce("floor", lit(_NO_LOWER_BOUND)))
        .selectExpr(
            "*", f"{max_bucket} AS reach", f"pmod(xxhash64(id), {n_blocks}) AS block"
        )
        .where(f"reach >= {bucket_ids.start}")
        .groupBy("reach", "block"),
        "reach bigint, block bigint, longest double, queries binary",
    )


def _tiles(
    blocks: DataFrame, buckets: DataFrame, n_blocks: int, bucket_ids: range
) -> DataFrame:
    """Join each block to the buckets it needs, replicating buckets if the round has only a few."""
    n_partitions = SHUFFLE_PARTITIONS.of(blocks)
    n_replicas = min(ceil(n_partitions / len(bucket_ids)), n_blocks)
    left = blocks.selectExpr(
        "queries",
        f"explode(sequence({bucket_ids.start}L, reach)) AS bucket",
        f"block % {n_replicas} AS copy",
    )
    right = buckets.where(
        f"bucket BETWEEN {bucket_ids.start} AND {bucket_ids[-1]}"
    ).selectExpr(
        "candidates", "bucket", f"explode(sequence(0L, {n_replicas - 1})) AS copy"
    )
    left, right = (
        df.repartition(n_partitions, "bucket", "copy") for df in (left, right)
    )
    return left.join(right.hint("merge"), ["bucket", "copy"]).select(
        "queries", "candidates"
    )


def _serialize_groups(groups: GroupedData, schema: str) -> DataFrame:
    """Return one row per group with its key, maximum norm and serialized ``_VectorBlock``."""
    names = [field.split()[0] for field in schema.split(", ")]

    def serialize_group(key: tuple[pa.Scalar, ...], rows: pa.Table) -> pa.Table:
        rows = rows.sort_by([("length", "descending")])
        values, offsets = flatten(rows["vector"].combine_chunks())
        sizes = np.diff(offsets)
        max_abs = max(int(values.max(initial=0)), -int(values.min(initial=0)))
        dtype = np.min_scalar_type(-min(max_abs, _MAX_SCORE) - 1)
        matrix = np.zeros((len(rows), sizes.max(initial=1)), dtype)
        matrix[np.arange(matrix.shape[1]) < sizes[:, None]] = values
        payload = serialize_arrays(
            [*(rows[name].to_numpy() for name in ("id", "floor", "length")), matrix]
        )
        return pa.table(
            [[value] for value in (*key, rows["length"][0], payload)], names
        )

    return groups.applyInArrow(serialize_group, schema)


def _search_tiles(k: int, batches: Batches) -> Batches:
    for batch in batches:
        for tile in zip(batch["queries"], batch["candidates"]):
            queries, bucket = (
                _VectorBlock(*deserialize_arrays(payload.as_py())) for payload in tile
            )
            groups = (
                group for group in _prune_candidates(queries, bucket) if len(group[1])
            )
            if hits := [
                _verify_candidates(queries, rows, bucket, columns, k)
                for rows, columns in groups
            ]:
                yield pa.concat_batches(hits)


def _prune_candidates(
    queries: _VectorBlock, bucket: _VectorBlock
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield groups of queries with the candidates that could meet any of their score thresholds."""
    min_norm = queries.floors / np.maximum(queries.lengths, 1) * (1 - _BOUND_TOLERANCE)
    min_cosine = min_norm / max(bucket.lengths[0], 1)
    n_eligible = np.searchsorted(-bucket.lengths, -min_norm, side="right")

    # A match's angle to any axis differs from the query's by at most arccos(min_cosine).
    query_matrix = queries.matrix[:, : bucket.matrix.shape[1]]
    axis = np.abs(query_matrix).argmax(axis=1)
    axis_cosine = query_matrix[np.arange(len(axis)), axis] / np.maximum(
        queries.lengths, 1
    )
    angle = np.arccos(axis_cosine.clip(-1, 1))
    max_delta = np.arccos(min_cosine.clip(-1, 1))
    low = np.cos(np.minimum(angle + max_delta, np.pi)) - _BOUND_TOLERANCE
    high = np.cos(np.maximum(angle - max_delta, 0)) + _BOUND_TOLERANCE

    # Normalized coordinates cluster around 0, so a range that includes 0 would prune little.
    by_coordinate = (min_cosine > 0) & (low * high > 0) & (n_eligible > 0)
    signed_axis = 2 * axis + (axis_cosine > 0)
    for axis_key in np.unique(signed_axis[by_coordinate]):
        rows = np.flatnonzero(by_coordinate & (signed_axis == axis_key))
        end = n_eligible[rows].max()
        values = bucket.matrix[:end, axis_key // 2] / bucket.lengths[:end]
        yield rows, np.flatnonzero(
            (values >= low[rows].min()) & (values <= high[rows].max())
        )

    is_selective = min_cosine * np.sqrt(query_matrix.shape[1]) >= _PRUNING_COSINE_FACTOR
    for by_product in (False, True):
        remaining = np.flatnonzero(
            ~by_coordinate & (n_eligible > 0) & (is_selective == by_product)
        )
        remaining = remaining[np.argsort(n_eligible[remaining])]
        for start in range(0, len(remaining), _QUERIES_PER_BATCH):
            rows = remaining[start : start + _QUERIES_PER_BATCH]
            end = n_eligible[rows[-1]]
            if not by_product:
                yield rows, np.arange(end)
                continue
            vectors = bucket.matrix[:end, : query_matrix.shape[1]] / np.float32(
                bucket.lengths[0]
            )
            bounds = _product_bounds(
                query_matrix[rows] / queries.lengths[rows, None], vectors
            )
            is_candidate = bounds >= np.float32(
                min_cosine[rows, None] - _BOUND_TOLERANCE * query_matrix.shape[1]
            )
            for offset in range(0, len(rows), _QUERIES_PER_SHORTLIST):
                query_slice = slice(offset, offset + _QUERIES_PER_SHORTLIST)
                yield rows[query_slice], np.flatnonzero(
                    is_candidate[query_slice].any(axis=0)
                )


def _product_bounds(directions: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    """Return upper bounds on the inner products.

    The smallest quarter of each direction's components is bounded by Cauchy-Schwarz and added to
    the partial product over the rest.
    """
    directions = np.float32(directions)
    vectors = np.float32(vectors)
    is_small = np.abs(directions).argsort().argsort() < directions.shape[1] // 4
    bounds = np.sqrt(np.float32(is_small) @ np.square(vectors).T)
    bounds *= np.linalg.norm(directions * is_small, axis=1, keepdims=True)
    return bounds + (directions * ~is_small) @ vectors.T


def _verify_candidates(
    queries: _VectorBlock,
    rows: np.ndarray,
    bucket: _VectorBlock,
    columns: np.ndarray,
    k: int,
) -> pa.RecordBatch:
    """Return the exact scores that meet a query's threshold and may be in its local top ``k``."""
    columns = columns[np.argsort(bucket.ids[columns])]
    n_dims = min(queries.matrix.shape[1], bucket.matrix.shape[1])
    # float64 multiplication is much faster and is exact for integers up to 2^53.
    dtype = np.float64 if queries.lengths[0] * bucket.lengths[0] < 2**52 else np.int64
    left = queries.matrix[rows, :n_dims]
    right = bucket.matrix[columns, :n_dims]
    scores = (left.astype(dtype) @ right.astype(dtype).T).astype(np.int64)
    is_self_match = queries.ids[rows, None] == bucket.ids[columns]
    scores[is_self_match] = _NO_LOWER_BOUND - 1
    if dtype is np.int64:
        bounds = np.outer(queries.lengths[rows], bucket.lengths[columns])
        for row, column in np.argwhere(
            (bounds > _MAX_SCORE * (1 - _BOUND_TOLERANCE)) & ~is_self_match
        ):
            scores[row, column] = _checked_product(left[row], right[column])

    thresholds = queries.floors[rows, None]
    if len(columns) > k:
        thresholds = np.maximum(thresholds, np.partition(scores, -k, axis=1)[:, [-k]])
    tied = scores == thresholds
    row, column = np.nonzero(
        (scores > thresholds) | tied & (tied.cumsum(axis=1, dtype=np.int32) <= k)
    )
    hits = [queries.ids[rows[row]], bucket.ids[columns[column]], scores[row, column]]
    return pa.record_batch(hits, ["query_id", "vec_id", "score"])


def _checked_product(query: np.ndarray, candidate: np.ndarray) -> int:
    """Compute an exact inner product, raising if it exceeds ``_MAX_SCORE``.

    Scores below ``_NO_LOWER_BOUND`` are clamped instead, as they may still drop out of the top k.
    """
    score = query.astype(object) @ candidate.astype(object)
    if score > _MAX_SCORE:
        raise OverflowError(_OVERFLOW_MESSAGE)
    return max(score, _NO_LOWER_BOUND)
