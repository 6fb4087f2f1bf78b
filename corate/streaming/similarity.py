"""Streaming jobs that maintain MinHash signatures, similar item pairs and pair weights."""

from collections.abc import Iterator
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from corate.operators import lsh
from corate.operators.cleaning import (
    HAS_KEY,
    canonicalize_pairs,
    get_distinct_interactions,
)
from corate.operators.correlation import compute_pair_weights
from corate.operators.jaccard import get_candidate_submatrix
from corate.operators.matrix import KEY, RatingMatrix
from corate.operators.pairs import ITEM_PAIR, symmetrize_pairs
from corate.session import run_concurrently
from corate.sources.partitioned import read_partitioned, upsert, write_partitioned
from corate.storage import Folder, materialize
from corate.stores.pairs import SimilarPairStore
from corate.stores.parameters import has_parameters
from corate.stores.signatures import SignatureIndex
from corate.streaming.job import Stage, StreamingJob, for_each_stateful_batch
from corate.streaming.ratings import IncrementalRefreshJob

_PAIRS_SCHEMA = "item_a bigint, item_b bigint"


class SignatureUpdater(StreamingJob):
    """Maintains each item's MinHash signature from a stream of ratings.

    The only state is the stored index, which may already exist in the folder. A batch can only
    lower the minimum hash values, so replays are idempotent.
    """

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self._index = _open_index(spark, f"{folder}/index")

    def stages(self, stream: DataFrame) -> Iterator[Stage]:
        yield {
            "index": for_each_stateful_batch(
                stream.where(HAS_KEY).select(*KEY), self._absorb
            )
        }

    def _absorb(self, batch_df: DataFrame, _: int) -> None:
        self._index.extend(batch_df)

    def result(self) -> DataFrame:
        return self._index.read().select("item_id", "signature")


class SimilarItemsUpdater(StreamingJob):
    """Maintains the similar item pairs found by LSH from a stream of ratings.

    Each batch uses the stored signatures and verifies candidates only for items with a new user.
    The table always equals the output of ``lsh.similar_items`` on the ratings processed so far.
    """

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self._index = _open_index(spark, f"{folder}/index")
        self._pairs = SimilarPairStore(spark, folder)
        self._cells = {id_col: f"{folder}/cells_by_{id_col}" for id_col in KEY}

    def stages(self, stream: DataFrame) -> Iterator[Stage]:
        yield {
            "pairs": for_each_stateful_batch(
                get_distinct_interactions(stream), self._absorb
            )
        }

    def _absorb(self, batch_df: DataFrame, _: int) -> None:
        changed_items, *_ = run_concurrently(
            self.spark,
            partial(materialize, batch_df.select("item_id").distinct()),
            partial(self._index.extend, batch_df),
            *[
                partial(upsert, batch_df, self._cells[id_col], KEY, by=id_col)
                for id_col in KEY
            ],
        )
        threshold = self._pairs.threshold
        scheme = self._index.scheme
        submatrix = get_candidate_submatrix(self._cells_of, changed_items, threshold)
        signatures = self._index.around(submatrix.cells.select("item_id"))
        self._pairs.replace(
            lsh.similar_items(submatrix, threshold, scheme, signatures, changed_items),
            changed_items,
        )

    def _cells_of(self, ids: DataFrame) -> DataFrame:
        path = self._cells[ids.columns[0]]
        return read_partitioned(self.spark, path, "user_id bigint, item_id bigint", ids)

    def result(self) -> DataFrame:
        return self._pairs.read()


class PairWeightsUpdater(IncrementalRefreshJob):
    """Maintains the Pearson weights of ``item_pairs`` from ``initial_ratings`` and the change feed.

    Weights involving a changed item are fully recomputed. Subtracting ratings from running moments
    would leave floating-point error, making a zero-variance item appear perfectly correlated.
    """

    def __init__(self, initial_ratings: DataFrame, item_pairs: DataFrame, folder: str):
        super().__init__(initial_ratings, folder)
        self._listed = f"{folder}/listed"
        self._weights = f"{folder}/weights"
        if not Folder(self.spark, self._weights).exists():
            pairs = materialize(
                canonicalize_pairs(item_pairs).where("item_a < item_b").distinct()
            )
            write_partitioned(symmetrize_pairs(pairs), self._listed, "item_a")
            self._weigh(pairs)

    def refresh(self, changes: DataFrame) -> None:
        item_ids = changes.selectExpr("item_id AS item_a").distinct()
        affected_pairs = read_partitioned(
            self.spark, self._listed, _PAIRS_SCHEMA, item_ids
        )
        self._weigh(materialize(canonicalize_pairs(affected_pairs).distinct()))

    def _weigh(self, pairs: DataFrame) -> None:
        item_ids = (
            pairs.selectExpr("item_a AS item_id")
            .union(pairs.select("item_b"))
            .distinct()
        )
        weights = compute_pair_weights(
            pairs, RatingMatrix(self.cells(item_ids)), "item"
        )
        weights = pairs.join(weights, ITEM_PAIR, "left").select(
            *ITEM_PAIR, "n_common", "weight"
        )
        upsert(materialize(weights.fillna(0)), self._weights, ITEM_PAIR)

    def result(self) -> DataFrame:
        schema = f"{_PAIRS_SCHEMA}, n_common bigint, weight double"
        return read_partitioned(self.spark, self._weights, schema)


def _open_index(spark: SparkSession, folder: str) -> SignatureIndex:
    if has_parameters(spark, folder):
        return SignatureIndex(spark, folder)
    return SignatureIndex.build(spark, folder)
