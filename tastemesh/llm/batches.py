"""Helpers for applying vectorized kernels to a column in chunks of bounded size."""

from __future__ import annotations

import pickle
from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, arrow_udf, inline
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

CHUNK_BYTES = 3 * 1024**2

_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"

Kernel = Callable[[pa.Array], Sequence]


def with_derived_columns(
    df: DataFrame, source: Column | str, schema: str, kernel: Kernel
) -> DataFrame:
    """Append the columns in `schema`, computed by applying `kernel` to chunks of `source`.

    Only `source` is sent to Python, and a chunk exceeds `CHUNK_BYTES` only if a single value does.
    Also sets a matching Arrow batch size on the session if none is configured.
    """
    conf = df.sparkSession.conf
    if conf.get(_BATCH_BYTES_SETTING, None) is None:
        conf.set(_BATCH_BYTES_SETTING, CHUNK_BYTES * 3 // 2)
    return_type = StructType.fromDDL(schema)
    fields = list(to_arrow_schema(return_type))

    def derive_chunk(chunk: pa.Array) -> pa.StructArray:
        columns = zip(kernel(chunk), fields, strict=True)
        return pa.StructArray.from_arrays(
            [pa.array(c, f.type) for c, f in columns], fields=fields
        )

    @arrow_udf(return_type)
    def derive(values: pa.Array) -> pa.Array:
        derived = pa.concat_arrays(
            [derive_chunk(chunk) for chunk in _iter_chunks(values)]
        )
        # Workers are reused across tasks and would otherwise retain their peak memory allocation.
        pa.default_memory_pool().release_unused()
        return derived

    # The generator blocks predicate pushdown, which would evaluate the kernel a second time.
    return df.select("*", inline(array(derive(source))))


def cache_on_workers(spark: SparkSession, kernel: Kernel) -> Kernel:
    """Broadcast a `kernel` of bounded size so it loads once per Python worker, not once per task.

    Any state that the kernel caches is reused across tasks until the worker runs unrelated work.
    """
    broadcast_kernel = spark.sparkContext.broadcast(_PickleByValue(kernel))
    return lambda values: broadcast_kernel.value(values)


def sizes_to_offsets(sizes: Sequence[int] | np.ndarray) -> np.ndarray:
    """Convert segment sizes to start offsets, followed by the end offset of the last segment."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def offsets_to_segment_ids(offsets: np.ndarray) -> np.ndarray:
    """Return the segment index of each element, given the segment `offsets`."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    """Build an Arrow list array by splitting `values` at `offsets`."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def to_binary_array(data: bytes, offsets: np.ndarray) -> pa.Array:
    """Build a zero-copy Arrow binary array by splitting `data` at `offsets`."""
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def matrix_to_list_array(matrix: np.ndarray) -> pa.ListArray:
    """Convert a matrix to an Arrow list array with one list per row."""
    return to_list_array(matrix.ravel(), np.arange(len(matrix) + 1) * matrix.shape[1])


def to_matrix(lists: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    """Convert a column of numeric arrays to a matrix of doubles, zero-padding shorter rows."""
    if isinstance(lists, pa.ChunkedArray):
        lists = lists.combine_chunks()
    matrix = np.zeros((len(lists), width))
    matrix[np.arange(width) < lists.value_lengths().to_numpy()[:, None]] = (
        lists.flatten()
    )
    return matrix


class _PickleByValue:
    """Wrapper that unpickles as the kernel, including code a broadcast would pickle by reference."""

    def __init__(self, kernel: Kernel) -> None:
        self._kernel = kernel

    def __reduce__(self) -> tuple:
        return pickle.loads, (cloudpickle.dumps(self._kernel),)


def _iter_chunks(values: pa.Array) -> Iterator[pa.Array]:
    if len(values) <= 1 or values.nbytes <= CHUNK_BYTES:
        yield values
    else:
        yield from _iter_chunks(values[: len(values) // 2])
        yield from _iter_chunks(values[len(values) // 2 :])
