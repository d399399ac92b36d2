"""Per-partition item operations on a block of user histories. The module is pickled by value."""

from __future__ import annotations

import sys
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle

from tastemesh.functions import packing
from tastemesh.operators.meetings import (
    BlockHistories,
    ItemPlacement,
    expand_ranges,
    compute_moments,
    iter_pass_slices,
)

cloudpickle.register_pickle_by_value(sys.modules[__name__])

Batches = Iterable[pa.RecordBatch]


def list_homes(batches: Batches, venues: ItemPlacement) -> Iterator[pa.RecordBatch]:
    """Yield `item_id, block` rows for rated items assigned to this block, excluding hot items."""
    unpacked = list(packing.unpack_block_batches(batches))
    if unpacked:
        histories = BlockHistories(packing.concat(columns for _, columns in unpacked))
        ids = np.setdiff1d(
            histories.item_ids[np.diff(histories.hosts()[1]) > 0], venues.crowded
        )
        yield pa.record_batch(
            {"item_id": ids, "block": np.full(len(ids), unpacked[0][0], np.int32)}
        )


def address_links(batches: Batches) -> Iterator[pa.RecordBatch]:
    """Pack `item_id, neighbor_id, similarity, block` rows by block into `packing.SCHEMA` rows."""
    for similarities in packing.iter_column_chunks(batches):
        order = np.lexsort(
            (
                similarities["item_id"],
                similarities["neighbor_id"],
                similarities["block"],
            )
        )
        ordered = packing.take(similarities, order)
        for block, rows in packing.iter_key_runs(ordered.pop("block")):
            yield packing.pack_block_batch(block, packing.take(ordered, rows))


def match_links(batches: Batches) -> Iterator[pa.RecordBatch]:
    """Join each similarity in a block to the users who request its item and rated its neighbor."""
    tables = [columns for _, columns in packing.unpack_block_batches(batches)]
    history_tables = [table for table in tables if "similarity" not in table]
    similarities = packing.concat(table for table in tables if "similarity" in table)
    if not similarities:
        return
    histories = BlockHistories(packing.concat(history_tables))
    similarities = packing.take(
        similarities, np.isin(similarities["item_id"], histories.item_ids)
    )
    n_items = len(histories.item_ids)
    items, neighbors = (
        histories.item_ids.searchsorted(similarities[name])
        for name in ("item_id", "neighbor_id")
    )
    keys = items * n_items + neighbors
    order = np.argsort(keys)
    keys, starts, counts = np.unique(keys[order], return_index=True, return_counts=True)
    requests = np.flatnonzero(np.isin(histories.asked, items))
    requests = requests[np.argsort(histories.asked[requests])]
    request_users = histories.askers[requests]
    request_items = histories.asked[requests]
    for chunk in iter_pass_slices(histories.lengths[request_users]):
        request_idx, entries = expand_ranges(
            histories.starts[request_users[chunk]],
            histories.lengths[request_users[chunk]],
        )
        probe_keys = (
            request_items[chunk][request_idx] * n_items + histories.items[entries]
        )
        positions = keys.searchsorted(probe_keys)
        is_match = keys.take(positions, mode="clip") == probe_keys
        match_idx, similarity_idx = expand_ranges(
            starts[positions[is_match]], counts[positions[is_match]]
        )
        entries = entries[is_match][match_idx]
        yield pa.record_batch(
            {
                "user_id": histories.user_ids[histories.users[entries]],
                **packing.take(similarities, order[similarity_idx]),
                "rating": histories.ratings[entries],
            }
        )


def sum_co_ratings(batches: Batches, venues: ItemPlacement) -> Iterator[pa.RecordBatch]:
    """Yield `compute_moments` sums for this block's item pairs with at least two common raters."""
    for histories, keys, left_entries, right_entries in _iter_co_ratings(
        batches, venues
    ):
        order = np.argsort(keys, kind="stable")
        starts = np.flatnonzero(packing.run_start_mask(keys[order]))
        n_common = np.diff(np.r_[starts, len(keys)])
        starts = starts[n_common >= 2]
        n_common = n_common[n_common >= 2]
        if not len(starts):
            continue
        pairs, rows = expand_ranges(starts, n_common)
        rows, first_rows = order[rows], order[starts]
        # Shift each item's ratings by its rating from the pair's first common rater.
        x, y = (
            histories.ratings[idx[rows]] - histories.ratings[idx[first_rows]][pairs]
            for idx in (left_entries, right_entries)
        )
        ids = _build_pair_id_columns(
            histories,
            histories.items[left_entries[first_rows]],
            histories.items[right_entries[first_rows]],
        )
        yield pa.record_batch(
            {**ids, "n_common": n_common, **compute_moments(pairs, x, y)}
        )


def count_overlaps(
    batches: Batches, venues: ItemPlacement, threshold: float
) -> Iterator[pa.RecordBatch]:
    """Count common raters for this block's item pairs whose Jaccard may reach `threshold`.

    Some raters of the second item may be in other blocks, so the local Jaccard is an upper bound.
    """
    sizes = None
    for histories, keys, _, _ in _iter_co_ratings(batches, venues):
        sizes = np.bincount(histories.items) if sizes is None else sizes
        unique_keys, n_common = np.unique(keys, return_counts=True)
        left_items, right_items = np.divmod(unique_keys, len(histories.item_ids))
        is_candidate = (
            n_common / (sizes[left_items] + sizes[right_items] - n_common) >= threshold
        )
        ids = _build_pair_id_columns(
            histories, left_items[is_candidate], right_items[is_candidate]
        )
        yield pa.record_batch({**ids, "n_common": n_common[is_candidate]})


def _iter_co_ratings(batches: Batches, venues: ItemPlacement) -> Iterator[tuple]:
    """Yield the histories, plus a pair key and two rating indices per co-rating, in chunks.

    An item pair is never split across chunks. It belongs to the block of its lower item id or, if
    one item is hot, to the block of the other. Pairs of two hot items are skipped.
    """
    block_columns = packing.concat(
        columns for _, columns in packing.unpack_block_batches(batches)
    )
    if not block_columns:
        return
    histories = BlockHistories(block_columns)
    is_hot = np.isin(histories.item_ids, venues.crowded)
    local_entries = histories.hosts()[0]
    local_entries = local_entries[~is_hot[histories.items[local_entries]]]
    bounds = np.r_[
        np.flatnonzero(packing.run_start_mask(histories.items[local_entries])),
        len(local_entries),
    ]
    cumulative_fanout = np.r_[
        0, histories.lengths[histories.users[local_entries]].cumsum()
    ]
    for chunk in iter_pass_slices(np.diff(cumulative_fanout[bounds])):
        left_entries = local_entries[bounds[chunk.start] : bounds[chunk.stop]]
        left_idx, right_entries = expand_ranges(
            histories.starts[histories.users[left_entries]],
            histories.lengths[histories.users[left_entries]],
        )
        left_items = histories.items[left_entries][left_idx]
        right_items = histories.items[right_entries]
        local_pairs = np.flatnonzero((left_items < right_items) | is_hot[right_items])
        keys = (
            left_items[local_pairs] * np.int64(len(histories.item_ids))
            + right_items[local_pairs]
        )
        yield histories, keys, left_entries[left_idx[local_pairs]], right_entries[
            local_pairs
        ]


def _build_pair_id_columns(
    histories: BlockHistories, left_items: np.ndarray, right_items: np.ndarray
) -> packing.Columns:
    lower = np.minimum(left_items, right_items)
    higher = np.maximum(left_items, right_items)
    return {"item_a": histories.item_ids[lower], "item_b": histories.item_ids[higher]}
