"""Spark session setup and concurrency helpers. Library functions use the caller's session."""

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

_MAX_CONCURRENT = 4
_ARROW_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
_ROCKSDB_STATE_STORE_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)


def get_session(app_name: str = "corate") -> SparkSession:
    """Get or create a session, leaving master and resource settings to ``spark-submit``."""
    spark = (
        SparkSession.builder.appName(app_name)
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config(
            "spark.sql.streaming.stateStore.providerClass",
            _ROCKSDB_STATE_STORE_PROVIDER,
        )
        .getOrCreate()
    )
    use_small_batches(spark)
    return spark


def use_small_batches(spark: SparkSession) -> None:
    """Limit Arrow batches sent to Python workers to 8 MB, unless a limit is already configured.

    A worker needs several times the batch size in memory, and the JVM buffers each batch twice.
    DataFrames are evaluated lazily, so the setting must stay in effect. Call this from job entry
    points, never from operators.
    """
    if spark.conf.get(_ARROW_BATCH_BYTES_KEY, None) is None:
        spark.conf.set(_ARROW_BATCH_BYTES_KEY, "8m")


def run_concurrently(spark: SparkSession, *tasks: Callable[[], Any]) -> tuple[Any, ...]:
    """Run independent sequences of Spark jobs concurrently to reduce executor idle time."""
    with ThreadPoolExecutor(max_workers=min(len(tasks), _MAX_CONCURRENT) or 1) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(task))
            for task in tasks
        ]
        return tuple(future.result() for future in futures)
