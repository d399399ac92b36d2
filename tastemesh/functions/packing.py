"""Pack many rows into one compressed binary value to reduce shuffle size.

The module is pickled by value, so executors need NumPy and PyArrow but not this package.
"""

from __future__ import annotations

import json
import sys
from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])

Columns = dict[str, np.ndarray]

SCHEMA = "block int, packed binary"
ROWS_PER_PACK = 500_000


def pack(columns: Columns) -> bytes:
    """Compress columns losslessly, splitting values into byte planes for a better ratio."""
    header, planes = [], []
    for name, values in columns.items():
        byte_view = (
            np.ascontiguousarray(values)
            .ravel()
            .view(np.uint8)
            .reshape(-1, values.itemsize)
        )
        compressed = [
            pa.compress(plane.tobytes(), "zstd", asbytes=True) for plane in byte_view.T
        ]
        header.append(
            [name, values.dtype.str, values.shape, [len(plane) for plane in compressed]]
        )
        planes += compressed
    return b"".join(
        [json.dumps(header, separators=(",", ":")).encode(), b"\n", *planes]
    )


def unpack(packed: bytes) -> Columns:
    """Decompress the columns serialized by `pack`."""
    start = packed.index(b"\n") + 1
    columns = {}
    for name, dtype, shape, lengths in json.loads(packed[:start]):
        values = columns[name] = np.empty(shape, dtype)
        byte_view = values.ravel().view(np.uint8).reshape(-1, values.itemsize)
        for byte_index, length in enumerate(lengths):
            plane = pa.decompress(
                packed[start : start + length], values.size, "zstd", asbytes=True
            )
            byte_view[:, byte_index] = np.frombuffer(plane, np.uint8)
            start += length
    return columns


def concat(tables: Iterable[Columns]) -> Columns:
    """Concatenate `tables` row-wise, emptying them in place. Return `{}` if there are none."""
    tables = list(tables)
    names = list(tables[0]) if tables else []
    return {
        name: np.concatenate([table.pop(name) for table in tables]) for name in names
    }


def take(columns: Columns, indexer: np.ndarray | slice) -> Columns:
    return {name: values[indexer] for name, values in columns.items()}


def run_start_mask(*keys: np.ndarray) -> np.ndarray:
    """Return a boolean mask of the first row in each run of equal `keys`."""
    is_first = np.ones(len(keys[0]), bool)
    is_first[1:] = np.any([key[1:] != key[:-1] for key in keys], axis=0)
    return is_first


def iter_key_runs(keys: np.ndarray) -> Iterator[tuple[int, slice]]:
    """Yield each distinct key with its row slice. `keys` must be sorted."""
    for start, end in pairwise([*np.flatnonzero(run_start_mask(keys)), len(keys)]):
        yield int(keys[start]), slice(start, end)


def iter_key_aligned_slices(keys: np.ndarray, size: int) -> Iterator[slice]:
    """Yield slices of about `size` rows, aligned to key boundaries. `keys` must be sorted."""
    for start, end in pairwise(
        [*np.unique(keys.searchsorted(keys[::size])), len(keys)]
    ):
        yield slice(start, end)


def hash_partition(ids: np.ndarray, n_partitions: int) -> np.ndarray:
    """Hash each id to a partition index in `[0, n_partitions)`."""
    hashes = ids.astype(np.int64).view(np.uint64)
    for multiplier in (0xBF58476D1CE4E5B9, 0x94D049BB133111EB):
        hashes = (hashes ^ (hashes >> np.uint64(31))) * np.uint64(multiplier)
    return ((hashes >> np.uint64(32)) % np.uint64(n_partitions)).astype(np.int32)


def pack_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pack batches of non-null numeric columns into rows matching `SCHEMA`."""
    return (pack_block_batch(0, columns) for columns in iter_column_chunks(batches))


def iter_column_chunks(batches: Iterable[pa.RecordBatch]) -> Iterator[Columns]:
    """Combine batches of non-null numeric columns into chunks of about `ROWS_PER_PACK` rows."""
    buffered, n_rows = [], 0
    for batch in batches:
        buffered.append(
            {name: batch[name].to_numpy(False) for name in batch.schema.names}
        )
        n_rows += batch.num_rows
        if n_rows >= ROWS_PER_PACK:
            yield concat(buffered)
            buffered, n_rows = [], 0
    if n_rows:
        yield concat(buffered)


def pack_block_batch(block: int, columns: Columns) -> pa.RecordBatch:
    """Pack a block's columns into a single-row batch matching `SCHEMA`."""
    return pa.record_batch(
        {"block": pa.array([block], pa.int32()), "packed": [pack(columns)]}
    )


def unpack_block_batches(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[int, Columns]]:
    """Yield the block id and unpacked columns of each row in batches matching `SCHEMA`."""
    for batch in batches:
        for block, packed in zip(batch["block"], batch["packed"], strict=True):
            yield block.as_py(), unpack(packed.as_py())
