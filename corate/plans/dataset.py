"""Access to the input tables and derived views shared by the named queries."""

from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from corate.operators.cleaning import (
    canonicalize_pairs,
    get_distinct_interactions,
    compute_mean_ratings,
)
from corate.operators.holdout import get_training_ratings
from corate.operators.matrix import RatingMatrix
from corate.operators.scores import compute_mean_scores
from corate.session import run_concurrently
from corate.sources.archive import restore_files
from corate.sources.tables import read_table
from corate.storage import new_shared_path


@dataclass(frozen=True)
class Dataset:
    spark: SparkSession
    folder: str

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.folder, name)

    def cells(self) -> DataFrame:
        """Return the mean valid rating for each user-item pair."""
        return compute_mean_ratings(self.table("ratings"))

    def matrix(self) -> RatingMatrix:
        return RatingMatrix(self.cells())

    def audiences(self) -> RatingMatrix:
        """Return the matrix of distinct user-item interactions, ignoring rating values."""
        return RatingMatrix(get_distinct_interactions(self.table("ratings")))

    def train(self) -> RatingMatrix:
        """Return the training matrix, which excludes the keys in ``test_ratings``."""
        return RatingMatrix(
            get_training_ratings(self.table("ratings"), self.table("test_ratings"))
        )

    def truth(self) -> DataFrame:
        """Return the mean valid held-out rating for each user-item pair."""
        return compute_mean_ratings(self.table("test_ratings"))

    def scores(self) -> DataFrame:
        """Return each scorer's mean logged score for each user-item pair."""
        return compute_mean_scores(self.table("logged_scores"))

    def listed_pairs(self) -> DataFrame:
        """Return the distinct editor-curated item pairs, smaller id first."""
        return canonicalize_pairs(self.table("listed_pairs")).distinct()

    def files(self, *archives: str) -> tuple[str, ...]:
        """Restore the CSV files from each ``*_lines`` table and return one directory per table."""
        restore_tasks = [
            partial(restore_files, self.table(name), has_header=name != "pair_lines")
            for name in archives
        ]
        return run_concurrently(self.spark, *restore_tasks)


def resolve_output_folder(
    spark: SparkSession, output_dir: str | None, label: str
) -> str:
    """Return ``output_dir`` if set, otherwise a new path on shared storage."""
    return output_dir or new_shared_path(spark, label)
