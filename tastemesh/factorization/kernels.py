"""The dense linear algebra that runs inside tasks, on Arrow batches.

The module is pickled by value, so executors need NumPy and PyArrow but not this package.
"""

from __future__ import annotations

import sys
from collections.abc import Iterable

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])

Batches = Iterable[pa.RecordBatch]

_ROWS_PER_CHUNK = 4096
_SCORES_PER_CHUNK = 2**18
_GROUPS_PER_RANK = 16


def top_k_in_tile(tile: pa.Table, k: int) -> pa.Table:
    """Each query's `k` highest dot products within one tile, ties to the higher item id.

    A row with only a `query_id` is a query, one with only an `item_id` is an item, and one with
    both names a pair to leave out.
    """
    queries = tile.filter(tile["item_id"].is_null()).sort_by("query_id")
    items = tile.filter(tile["query_id"].is_null()).sort_by("item_id")
    excluded = tile.filter(tile["vector"].is_null()).sort_by("query_id")
    query_ids = queries["query_id"].to_numpy()
    item_ids = items["item_id"].to_numpy()
    if not len(query_ids) or not len(item_ids):
        return pa.table(
            {"query_id": query_ids[:0], "item_id": item_ids[:0], "score": np.empty(0)}
        )

    asked = to_matrix(queries["vector"])
    offered = to_matrix(items["vector"]).T.copy()
    barred_rows = query_ids.searchsorted(excluded["query_id"].to_numpy())
    barred_columns = item_ids.searchsorted(excluded["item_id"].to_numpy())
    found = []
    step = max(_SCORES_PER_CHUNK // len(item_ids), 1)
    for start in range(0, len(query_ids), step):
        scores = asked[start : start + step] @ offered
        barred = slice(*barred_rows.searchsorted([start, start + step]))
        scores[barred_rows[barred] - start, barred_columns[barred]] = -np.inf
        rows, columns = _top_k_indices(scores, k)
        found.append(
            (query_ids[start + rows], item_ids[columns], scores[rows, columns])
        )
    arrays = [np.concatenate(parts) for parts in zip(*found, strict=True)]
    return pa.table(arrays, names=["query_id", "item_id", "score"])


def _top_k_indices(scores: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """The rows and columns of each row's `k` highest finite scores, ties to the later column."""
    # The k-th best among the maxima of some groups of columns is a cheap floor for a row's best.
    n_rows, width = scores.shape
    n_groups = min(width, _GROUPS_PER_RANK * k)
    maxima = (
        scores[:, : width - width % n_groups].reshape(n_rows, -1, n_groups).max(axis=1)
    )
    place = max(n_groups - k, 0)
    floor = np.maximum(
        np.partition(maxima, place, axis=1)[:, place, None], np.finfo(float).min
    )
    rows, columns = np.divmod(np.flatnonzero(scores >= floor), width)
    order = np.lexsort((-columns, -scores[rows, columns], rows))
    rows, columns = rows[order], columns[order]
    within_k = np.arange(len(rows)) - rows.searchsorted(rows) < k
    return rows[within_k], columns[within_k]


def to_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """A non-empty column of equally long arrays as a matrix with one row for each."""
    if isinstance(vectors, pa.ChunkedArray):
        vectors = vectors.combine_chunks()
    return vectors.flatten().to_numpy().reshape(len(vectors), -1)


def to_list_array(matrix: np.ndarray) -> pa.ListArray:
    """The rows of a matrix as a column of arrays."""
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
    return pa.ListArray.from_arrays(offsets, matrix.ravel())


def moment_sums(
    owners: np.ndarray, vectors: np.ndarray, ratings: np.ndarray, n_owners: int
) -> np.ndarray:
    """Per sorted owner: a count, then the upper triangle of `[vector, rating]` squared."""
    first, second = np.triu_indices(vectors.shape[1] + 1)
    sums = np.zeros((n_owners, 1 + len(first)))
    sums[:, 0] = np.bincount(owners, minlength=n_owners)
    for start in range(0, len(owners), _ROWS_PER_CHUNK):
        rows = slice(start, start + _ROWS_PER_CHUNK)
        present, starts = np.unique(owners[rows], return_index=True)
        points = np.vstack([vectors[rows].T, ratings[rows]]).copy("C")
        sums[present, 1:] += np.add.reduceat(
            points[first] * points[second], starts, axis=1
        ).T
    return sums


def least_squares(sums: np.ndarray, rank: int, regularization: float) -> np.ndarray:
    """Solve the regularised normal equations of many ids, from their `moment_sums`."""
    first, second = np.triu_indices(rank + 1)
    places = np.empty((rank + 1, rank + 1), np.intp)
    places[first, second] = places[second, first] = 1 + np.arange(len(first))
    factors = np.empty((len(sums), rank))
    for start in range(0, len(sums), _ROWS_PER_CHUNK):
        rows = slice(start, start + _ROWS_PER_CHUNK)
        squares = sums[rows].take(places[:rank], axis=1)
        ridge = regularization * sums[rows, 0, None, None] * np.eye(rank)
        factors[rows] = np.linalg.solve(
            squares[..., :rank] + ridge, squares[..., rank:]
        )[..., 0]
    return factors


def residual_sums(
    owners: np.ndarray, offsets: np.ndarray, ratings: np.ndarray, n_owners: int
) -> np.ndarray:
    """Per owner: a count, then the sum of what one column of `offsets` leaves of the ratings."""
    terms = (np.ones(len(owners)), ratings - offsets[:, 0])
    return np.column_stack(
        [np.bincount(owners, term, n_owners) for term in terms]
    ).astype(float)


def damped_means(sums: np.ndarray, regularization: float) -> np.ndarray:
    """One column of offsets, from their `residual_sums`."""
    return sums[:, 1:] / sums[:, :1] / (1 + regularization)


def build_factor_batch(
    ids: np.ndarray, counts: np.ndarray, factors: np.ndarray
) -> pa.RecordBatch:
    """Rows of `id, n_ratings, factors`."""
    return pa.record_batch(
        {"id": ids, "n_ratings": counts, "factors": to_list_array(factors)}
    )
