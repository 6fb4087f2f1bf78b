"""The input tables. Each is read with its declared schema from ``<folder>/<name>.parquet``."""

from pyspark.sql import DataFrame, SparkSession

_RATINGS_SCHEMA = (
    "user_id bigint, item_id bigint, rating double, rated_at timestamp, review string"
)
_LINES_SCHEMA = "file_id bigint, line_no bigint, line string"

SCHEMAS = {
    "ratings": _RATINGS_SCHEMA,
    "test_ratings": _RATINGS_SCHEMA,
    "listed_pairs": "item_a bigint, item_b bigint",
    "rating_changes": (
        "change_id bigint, user_id bigint, item_id bigint, kind string, rating double, "
        "changed_at timestamp, received_at timestamp"
    ),
    "score_requests": "request_id bigint, user_id bigint, item_id bigint, requested_at timestamp",
    "logged_scores": (
        "user_id bigint, item_id bigint, score double, scorer string, scored_at timestamp"
    ),
    "rating_lines": _LINES_SCHEMA,
    "test_lines": _LINES_SCHEMA,
    "pair_lines": _LINES_SCHEMA,
}


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.schema(SCHEMAS[name]).parquet(f"{folder}/{name}.parquet")


def read_table_stream(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Stream the Parquet files arriving in ``path``, using the schema of table ``name``."""
    return spark.readStream.schema(SCHEMAS[name]).parquet(path)
