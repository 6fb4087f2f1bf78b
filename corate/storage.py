"""Access to the cluster's shared storage, where intermediate results survive executor loss."""

import tempfile
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from contextvars import ContextVar
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from corate.settings import SHUFFLE_PARTITIONS

_application_scratch: dict[str, str] = {}
_scoped_scratch: ContextVar[str | None] = ContextVar("scoped_scratch", default=None)


class Folder:
    """A folder on any Hadoop-compatible file system."""

    def __init__(self, spark: SparkSession, path: str):
        self._to_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._path = self._to_path(path)
        self._fs = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    @property
    def name(self) -> str:
        return self._path.getName()

    def exists(self) -> bool:
        return self._fs.exists(self._path)

    def is_complete(self) -> bool:
        """Return whether the folder has the ``_SUCCESS`` marker of a completed Spark write."""
        return self._fs.exists(self._to_path(self._path, "_SUCCESS"))

    def names(self) -> list[str]:
        """Return the sorted entry names, or an empty list if the folder does not exist."""
        if not self.exists():
            return []
        return sorted(
            status.getPath().getName() for status in self._fs.listStatus(self._path)
        )

    def sibling(self, name: str) -> str:
        """Return the path of ``name`` in this folder's parent."""
        return self._to_path(
            self._fs.makeQualified(self._path).getParent(), name
        ).toString()

    def create(self) -> None:
        self._fs.mkdirs(self._path)

    def move_to(self, path: str) -> None:
        target = self._to_path(path)
        self._fs.mkdirs(self._fs.makeQualified(target).getParent())
        if not self._fs.rename(self._path, target):
            raise OSError(f"Could not move {self._path.toString()} to {path}")


class _ScratchFolder(Folder):
    """A scratch folder created by this run. No other kind of folder is ever deleted."""

    def __init__(self, spark: SparkSession):
        self.path = new_shared_path(spark, "scratch")
        super().__init__(spark, self.path)
        self.create()

    def remove(self) -> None:
        self._fs.delete(self._path, True)

    def remove_at_exit(self) -> None:
        self._fs.deleteOnExit(self._path)


def get_shared_folder(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a local session may leave it unset."""
    context = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    if folder:
        return folder.rstrip("/")
    if context.master != "local" and not context.master.startswith("local["):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that all executors can reach"
        )
    context.setCheckpointDir(tempfile.mkdtemp(prefix="corate-"))
    return context.getCheckpointDir()


def new_shared_path(spark: SparkSession, label: str) -> str:
    """Return a unique path in the shared folder."""
    return f"{get_shared_folder(spark)}/corate/{label}-{uuid4().hex}"


def new_scratch_path(spark: SparkSession) -> str:
    """Return a unique path that is deleted when the ``scratch_scope`` or application ends."""
    app_id = spark.sparkContext.applicationId
    if app_id not in _application_scratch:
        root = _ScratchFolder(spark)
        root.remove_at_exit()
        _application_scratch[app_id] = root.path
    return f"{_scoped_scratch.get() or _application_scratch[app_id]}/{uuid4().hex}"


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete the block's intermediate tables on exit. Intended for long-running applications."""
    root = _ScratchFolder(spark)
    token = _scoped_scratch.set(root.path)
    try:
        yield
    finally:
        _scoped_scratch.reset(token)
        root.remove()


@contextmanager
def releasing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Clean up shuffle files after each action instead of waiting for garbage collection.

    Use this for blocks whose results are materialized, so their shuffle files are never reused.
    """
    key = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    previous_value = spark.conf.get(key)
    spark.conf.set(key, "true")
    try:
        yield
    finally:
        if previous_value != "true":
            spark.conf.set(key, previous_value)


def materialize(frame: DataFrame) -> DataFrame:
    """Compute ``frame`` once by writing it to Parquet at a scratch path and reading it back.

    This truncates the lineage, survives executor loss and gives the planner accurate size
    statistics, so it broadcasts only results that are actually small.
    """
    return _store(frame, new_scratch_path(frame.sparkSession))


def materialize_bucketed(
    frame: DataFrame, keys: Sequence[str], is_prepartitioned: bool = False
) -> DataFrame:
    """Materialize ``frame`` as a bucketed table, so joins on ``keys`` do not shuffle it.

    Spark requires a named table for bucketing, so the catalog entry is dropped once it is loaded.
    Set ``is_prepartitioned`` to skip the shuffle if each partition already holds one bucket.
    """
    spark = frame.sparkSession
    table_name = f"corate_scratch_{uuid4().hex}"
    n_buckets = SHUFFLE_PARTITIONS.of(frame)
    partitioned = frame if is_prepartitioned else frame.repartition(n_buckets, *keys)
    writer = partitioned.write.bucketBy(n_buckets, *keys)
    writer.saveAsTable(table_name, format="parquet", path=new_scratch_path(spark))
    bucketed = spark.table(table_name)
    spark.sql(f"DROP TABLE {table_name}")
    return bucketed


def materialize_result(
    spark: SparkSession, compute: Callable[[], DataFrame]
) -> DataFrame:
    """Materialize the result of ``compute`` and delete the intermediate tables it created."""
    path = new_scratch_path(spark)
    with scratch_scope(spark):
        return _store(compute(), path)


def _store(frame: DataFrame, path: str) -> DataFrame:
    frame.write.parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)
