"""A persisted table of similar item pairs."""

from pyspark.sql import DataFrame, SparkSession

from corate.operators.jaccard import (
    SIMILARITY_THRESHOLD,
    find_similar_pairs,
    get_candidate_submatrix,
)
from corate.operators.matrix import RatingMatrix
from corate.operators.pairs import ITEM_PAIR, filter_pairs_by_ids, symmetrize_pairs
from corate.sources.partitioned import read_partitioned, upsert, write_partitioned
from corate.storage import Folder, materialize

_SCHEMA = "item_a bigint, item_b bigint, jaccard double"


class SimilarPairStore:
    """Item pairs with their Jaccard similarity. Updates change only the pairs of affected items.

    Each pair is stored in both directions, so all pairs for an item are in a single partition.
    """

    def __init__(
        self, spark: SparkSession, folder: str, threshold: float = SIMILARITY_THRESHOLD
    ):
        self.threshold = threshold
        self._spark, self._path = spark, f"{folder}/pairs"

    def start_from(self, matrix: RatingMatrix) -> None:
        """Initialize the table with the exact similar pairs of ``matrix`` if it does not exist."""
        if not Folder(self._spark, self._path).exists():
            pairs = find_similar_pairs(matrix, "item", self.threshold).select(
                *ITEM_PAIR, "jaccard"
            )
            write_partitioned(symmetrize_pairs(pairs), self._path, "item_a")

    def read(self) -> DataFrame:
        """Return (item_a, item_b, jaccard) with the smaller ID first."""
        return read_partitioned(self._spark, self._path, _SCHEMA).where(
            "item_a < item_b"
        )

    def similar_to(self, items: DataFrame) -> DataFrame:
        """Return the pairs whose ``item_a`` is in ``items``, a single column of distinct IDs."""
        return read_partitioned(self._spark, self._path, _SCHEMA, items.toDF("item_a"))

    def refresh(self, matrix: RatingMatrix, affected_items: DataFrame) -> DataFrame:
        """Recompute the exact pairs for the distinct ``affected_items`` and ``replace`` them."""
        submatrix = get_candidate_submatrix(
            matrix.cells_of, affected_items, self.threshold
        )
        return self.replace(
            find_similar_pairs(
                submatrix, "item", self.threshold, touched=affected_items
            ),
            affected_items,
        )

    def replace(self, pairs: DataFrame, affected_items: DataFrame) -> DataFrame:
        """Sync the table with ``pairs`` for every pair involving one of the ``affected_items``.

        Returns the differences: (item_a, item_b, status, old_jaccard, new_jaccard).
        """
        old_pairs = (
            symmetrize_pairs(self.similar_to(affected_items))
            .where("item_a < item_b")
            .distinct()
        )
        new_pairs = filter_pairs_by_ids(
            materialize(pairs.select(*ITEM_PAIR, "jaccard")), affected_items
        )
        status_expr = """CASE WHEN old_jaccard IS NULL THEN 'added'
                         WHEN new_jaccard IS NULL THEN 'removed'
                         ELSE 'changed' END AS status"""
        differences = materialize(
            old_pairs.toDF(*ITEM_PAIR, "old_jaccard")
            .join(new_pairs.toDF(*ITEM_PAIR, "new_jaccard"), ITEM_PAIR, "full")
            .where("NOT old_jaccard <=> new_jaccard")
            .selectExpr(*ITEM_PAIR, status_expr, "old_jaccard", "new_jaccard")
        )
        changes = differences.selectExpr(*ITEM_PAIR, "new_jaccard AS jaccard")
        symmetric_changes = changes.union(changes.select("item_b", "item_a", "jaccard"))
        upsert(symmetric_changes, self._path, ITEM_PAIR, keep="jaccard IS NOT NULL")
        return differences
