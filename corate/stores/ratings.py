"""A persisted table of the latest rating per key, updated by merging the change feed."""

from pyspark.sql import DataFrame, SparkSession

from corate.operators.changes import (
    get_invalid_changes,
    get_latest_per_key,
    get_latest_changes,
)
from corate.operators.matrix import KEY
from corate.session import run_concurrently
from corate.sources.sinks import finish_publishing, write_table
from corate.sources.tables import SCHEMAS
from corate.storage import Folder, materialize

REJECTED_CHANGES_SCHEMA = f"{SCHEMAS['rating_changes']}, reason string"
RATING_STATE_SCHEMA = "user_id bigint, item_id bigint, rating double, change_id bigint, changed_at timestamp"


class RatingStore:
    """A ``ratings`` table that tracks each key's latest change, plus a ``quarantine`` table.

    Deleted keys remain as tombstones with a null rating, so a stale, late-arriving put cannot
    restore them. The result is independent of redelivery and of the order and batching of changes.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self._spark = spark
        self._ratings = f"{folder}/ratings"
        self._quarantine = f"{folder}/quarantine"

    def start_from(self, ratings: DataFrame) -> None:
        """Initialize the table from ``ratings`` if it does not exist."""
        if not self._exists(self._ratings):
            null_change_columns = (
                "bigint(NULL) AS change_id",
                "timestamp(NULL) AS changed_at",
            )
            write_table(
                ratings.selectExpr(*KEY, "rating", *null_change_columns), self._ratings
            )

    def merge(self, changes: DataFrame) -> None:
        """Apply valid changes and quarantine invalid ones. Only changed keys are deduplicated."""

        def apply_valid_changes() -> None:
            latest_changes = materialize(get_latest_changes(changes))
            existing_rows = self.states()
            updated_rows = get_latest_per_key(
                existing_rows.join(latest_changes, KEY, "left_semi").union(
                    latest_changes
                )
            )
            write_table(
                existing_rows.join(latest_changes, KEY, "left_anti").union(
                    updated_rows
                ),
                self._ratings,
            )

        def quarantine_invalid_changes() -> None:
            rejected = self.quarantine().unionByName(get_invalid_changes(changes))
            write_table(rejected.distinct(), self._quarantine)

        run_concurrently(self._spark, apply_valid_changes, quarantine_invalid_changes)

    def states(self) -> DataFrame:
        """Return (user_id, item_id, rating, change_id, changed_at), including tombstones."""
        return self._read(self._ratings, RATING_STATE_SCHEMA)

    def quarantine(self) -> DataFrame:
        """Return the deduplicated invalid changes with their rejection ``reason``."""
        return self._read(self._quarantine, REJECTED_CHANGES_SCHEMA)

    def _exists(self, path: str) -> bool:
        finish_publishing(self._spark, path)
        return Folder(self._spark, path).exists()

    def _read(self, path: str, schema: str) -> DataFrame:
        return self._spark.read.schema(schema).parquet(*filter(self._exists, [path]))
