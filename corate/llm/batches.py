"""Helpers for processing Arrow batches inside a Spark task."""

import io
from collections.abc import Iterable, Iterator
from itertools import pairwise
from typing import TypeVar

import numpy as np
import pyarrow as pa
from pyarrow import fs
from zstandard import compress, decompress

Batches = Iterator[pa.RecordBatch]
Rows = TypeVar("Rows", pa.RecordBatch, pa.Array)


def flatten(list_array: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a list column's flattened values and the n + 1 offsets that delimit its n lists."""
    offsets = list_array.offsets.to_numpy()
    return list_array.flatten().to_numpy(), offsets - offsets[0]


def iter_list_arrays(list_array: pa.Array) -> Iterator[np.ndarray]:
    """Iterate over a numeric list column as zero-copy NumPy views."""
    values, offsets = flatten(list_array)
    return (values[start:end] for start, end in pairwise(offsets))


def split_batch_by_size(batch: Rows, sizes: np.ndarray, limit: int) -> Iterator[Rows]:
    """Split a batch into chunks whose total row ``sizes`` exceed ``limit`` by at most one row."""
    chunk_ids = (np.cumsum(sizes) - sizes) // limit
    bounds = [*np.flatnonzero(np.diff(chunk_ids, prepend=-1)), len(batch)]
    for start, end in pairwise(bounds):
        yield batch.slice(start, end - start)
    # Release Arrow's pooled memory so that an idle worker does not hold it while others are busy.
    pa.default_memory_pool().release_unused()


def serialize_arrays(arrays: Iterable[np.ndarray]) -> bytes:
    """Serialize arrays of any shape and dtype into one compressed binary value."""
    buffer = io.BytesIO()
    for array in arrays:
        np.save(buffer, array)
    return compress(buffer.getvalue())


def deserialize_arrays(payload: bytes) -> Iterator[np.ndarray]:
    buffer = io.BytesIO(content := decompress(payload))
    while buffer.tell() < len(content):
        yield np.load(buffer)


def resolve_file_system(uri: str) -> tuple[fs.FileSystem, str]:
    """Resolve a Spark-style URI to an Arrow file system and path."""
    return fs.FileSystem.from_uri(uri.replace("s3a://", "s3://", 1))
