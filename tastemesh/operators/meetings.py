"""Per-partition operations on user histories. The module is pickled by value, like `packing`."""

from __future__ import annotations

import sys
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle

from tastemesh.functions import packing

cloudpickle.register_pickle_by_value(sys.modules[__name__])

_ROWS_PER_PASS = 2**18

# Bit flags for the role of a history entry in its destination block:
#   _HOST: a rating of an item assigned to the block.
#   _GUEST: a prediction request for an item assigned to the block.
#   _ROVER: a request for an unassigned item, one too popular to be assigned to any block.
#   _STOP: a rating whose item is used to look up neighbors for the user's _ROVER requests.
#   _PASSING: any other request.
_HOST = 1
_GUEST = 2
_ROVER = 4
_STOP = 8
_PASSING = 16


class ItemPlacement(NamedTuple):
    """Assignment of items to blocks: by community, or by item id if the community is `oversized`.

    `crowded` holds the sorted ids of hot items, and `n_tiles` the number of tiles that each one's
    raters are split into. An item with 0 tiles is not assigned to any block.
    """

    n_blocks: int
    oversized: list[int]
    crowded: np.ndarray
    n_tiles: np.ndarray

    def tiles_of(self, items: np.ndarray) -> np.ndarray:
        n_tiles = np.ones(len(items), np.int32)
        is_hot = np.isin(items, self.crowded)
        n_tiles[is_hot] = self.n_tiles[self.crowded.searchsorted(items[is_hot])]
        return np.minimum(n_tiles, self.n_blocks)


def carry(
    batches: Iterable[pa.RecordBatch], venues: ItemPlacement
) -> Iterator[pa.RecordBatch]:
    """Replicate each user's history once to every block where they have a rating or a request.

    The input is community-labeled ratings, with no user split across packed batches. A NaN rating
    marks a prediction request. An infinite rating marks a request for an item with no ratings,
    which is sent only to blocks that already receive the history.
    """
    for _, columns in packing.unpack_block_batches(batches):
        user_ids, items, ratings = (
            columns[name] for name in ("user_id", "item_id", "rating")
        )
        users = packing.run_start_mask(user_ids).cumsum() - 1
        n_users = users[-1] + 1
        n_tiles = venues.tiles_of(items)
        is_request = ~np.isfinite(ratings)
        is_unassigned_request = is_request & (n_tiles == 0)
        n_tiles[np.isinf(ratings)] = 0
        is_lookup = ~is_request & np.isin(users, users[is_unassigned_request])
        labels = columns["item_community"]
        partition_by_item = np.isin(labels, [0, *venues.oversized])
        base_blocks = packing.hash_partition(
            np.where(partition_by_item, items, labels), venues.n_blocks
        )

        # A hot item's tiles occupy consecutive blocks, and requests are replicated to all of them.
        user_tiles = packing.hash_partition(user_ids, 2**31) % np.maximum(n_tiles, 1)
        needs_all_tiles = is_request | is_lookup
        entries, tiles = expand_ranges(
            np.where(needs_all_tiles, 0, user_tiles),
            np.where(needs_all_tiles, n_tiles, n_tiles > 0),
        )
        roles = np.where(
            is_request[entries], _GUEST, _HOST * (tiles == user_tiles[entries])
        )
        roles = (roles + _STOP * is_lookup[entries]).astype(np.uint8)
        target_blocks = (base_blocks[entries] + tiles) % venues.n_blocks
        order = np.argsort(target_blocks, kind="stable")

        bounds = users.searchsorted(np.arange(n_users + 1))
        for block, block_slice in packing.iter_key_runs(target_blocks[order]):
            block_entries = entries[order[block_slice]]
            block_users = users[block_entries][
                packing.run_start_mask(users[block_entries])
            ]
            lengths = bounds[block_users + 1] - bounds[block_users]
            rows = expand_ranges(bounds[block_users], lengths)[1]
            block_roles = np.where(
                is_unassigned_request[rows], _ROVER, _PASSING * is_request[rows]
            ).astype(np.uint8)
            block_roles[rows.searchsorted(block_entries)] = roles[order[block_slice]]
            header = {
                "user_id": user_ids[bounds[block_users]],
                "length": lengths.astype(np.int32),
            }
            values = np.where(is_request[rows], 0, ratings[rows])
            yield packing.pack_block_batch(
                block,
                {
                    **header,
                    "item_id": items[rows],
                    "rating": values,
                    "role": block_roles,
                },
            )


def meet(
    batches: Iterable[pa.RecordBatch], venues: ItemPlacement, wild_rating: float
) -> Iterator[pa.RecordBatch]:
    """Yield the neighbors for each request in a block, with their rating and correlation sums.

    A neighbor has rated the requested item and shares at least two items with the requesting user.
    """
    block_columns = packing.concat(
        columns for _, columns in packing.unpack_block_batches(batches)
    )
    if not block_columns:
        return
    histories = BlockHistories(block_columns)
    is_assigned = venues.tiles_of(histories.item_ids) > 0
    outliers = np.where(np.abs(histories.ratings) > wild_rating, histories.ratings, 0)
    totals = {
        "n_others": histories.lengths - 1,
        "ordinary_total": np.bincount(
            histories.users, histories.ratings - outliers, len(histories.lengths)
        ),
        "wild_total": np.bincount(histories.users, outliers, len(histories.lengths)),
    }
    request_users, request_items, lookup_items = histories.visits()
    local_entries, item_offsets = histories.hosts()
    n_raters = np.diff(item_offsets)[lookup_items]
    for chunk in iter_pass_slices(n_raters):
        lookup_idx, positions = expand_ranges(
            item_offsets[lookup_items[chunk]], n_raters[chunk]
        )
        users, items, join_items = (
            values[chunk][lookup_idx]
            for values in (request_users, request_items, lookup_items)
        )
        entries = local_entries[positions]
        neighbors = histories.users[entries]
        is_indirect = items != join_items
        entries[is_indirect] = histories.find(
            neighbors[is_indirect], items[is_indirect]
        )
        candidates = np.flatnonzero((entries >= 0) & (users != neighbors))
        for candidate_chunk in iter_pass_slices(
            np.minimum(
                histories.lengths[users[candidates]],
                histories.lengths[neighbors[candidates]],
            )
        ):
            rows = candidates[candidate_chunk]
            pairs, user_entries, neighbor_entries = histories.shared(
                users[rows], neighbors[rows]
            )
            # Shift each user's ratings by their rating of the pair's first common assigned item.
            first_common = np.flatnonzero(is_assigned[histories.items[user_entries]])
            first_common = first_common[packing.run_start_mask(pairs[first_common])]
            reference_idx = np.zeros(len(rows), np.intp)
            reference_idx[pairs[first_common]] = first_common
            n_common = np.bincount(pairs, minlength=len(rows))
            valid_pairs = np.flatnonzero(n_common >= 2)
            is_first_match = (
                histories.items[user_entries[reference_idx[valid_pairs]]]
                == join_items[rows[valid_pairs]]
            )
            valid_pairs = valid_pairs[~is_indirect[rows[valid_pairs]] | is_first_match]
            if not len(valid_pairs):
                continue
            x, y = (
                histories.ratings[idx] - histories.ratings[idx[reference_idx[pairs]]]
                for idx in (user_entries, neighbor_entries)
            )
            valid_rows = rows[valid_pairs]
            yield pa.record_batch(
                {
                    "user_id": histories.user_ids[users[valid_rows]],
                    "item_id": histories.item_ids[items[valid_rows]],
                    "neighbor_id": histories.user_ids[neighbors[valid_rows]],
                    "rating": histories.ratings[entries[valid_rows]],
                    **packing.take(totals, neighbors[valid_rows]),
                    "n_common": n_common[valid_pairs],
                    **packing.take(compute_moments(pairs, x, y), valid_pairs),
                }
            )


def merge_best(
    batches: Iterable[pa.RecordBatch], venues: ItemPlacement, k: int
) -> Iterator[pa.RecordBatch]:
    """Keep each request's top `k` of the positively correlated neighbors found in one block.

    Unless the item is hot, all its neighbors are in this block, so they are aggregated into one row
    with the count `n`, the mean `similarity` and a `deviation` that preserves their weighted sum.
    """
    neighbors = packing.concat(packing.iter_column_chunks(batches))
    if not neighbors:
        return
    sort_keys = ("neighbor_id", "similarity", "item_id", "user_id")
    neighbors = packing.take(
        neighbors, np.lexsort([neighbors[key] for key in sort_keys])[::-1]
    )
    is_first = packing.run_start_mask(neighbors["user_id"], neighbors["item_id"])
    is_top_k = (
        np.arange(len(is_first)) - np.flatnonzero(is_first)[is_first.cumsum() - 1] < k
    )
    top_neighbors = packing.take(neighbors, is_top_k)
    is_hot = np.isin(top_neighbors["item_id"], venues.crowded)
    starts = np.flatnonzero(is_first[is_top_k] | is_hot)
    n = np.diff(np.r_[starts, len(is_hot)])
    similarity = np.add.reduceat(top_neighbors["similarity"], starts) / n
    weighted = top_neighbors["deviation"] * (
        top_neighbors["similarity"] / np.repeat(similarity, n)
    )
    yield pa.record_batch(
        {
            "user_id": top_neighbors["user_id"][starts],
            "item_id": top_neighbors["item_id"][starts],
            "neighbor_id": np.where(is_hot, top_neighbors["neighbor_id"], 0)[starts],
            "similarity": similarity,
            "deviation": np.add.reduceat(weighted, starts),
            "n": n,
        }
    )


class BlockHistories:
    """The ratings and prediction requests in one block, with zero-based user and item indices."""

    def __init__(self, columns: packing.Columns) -> None:
        self.user_ids = columns["user_id"]
        roles = columns["role"]
        self.item_ids, items = np.unique(columns.pop("item_id"), return_inverse=True)
        users = np.repeat(
            np.arange(len(self.user_ids), dtype=np.int32), columns["length"]
        )
        keys = self._key(users, items)
        self._guests, self._rovers = (
            np.unique(keys[roles == role]) for role in (_GUEST, _ROVER)
        )
        is_rating = roles & (_GUEST | _ROVER | _PASSING) == 0
        self.askers = users[~is_rating]
        self.asked = items[~is_rating]
        self.users = users[is_rating]
        self.items = items.astype(np.int32)[is_rating]
        self.ratings = columns.pop("rating")[is_rating]
        self._roles = roles[is_rating]
        self._keys = keys[is_rating]
        self.lengths = np.bincount(self.users, minlength=len(self.user_ids))
        self.starts = self.lengths.cumsum() - self.lengths

    def find(self, users: np.ndarray, items: np.ndarray) -> np.ndarray:
        """Return the rating index for each user-item pair, or -1 if there is no rating."""
        keys = self._key(users, items)
        entries = self._keys.searchsorted(keys)
        return np.where(self._keys.take(entries, mode="clip") == keys, entries, -1)

    def hosts(self) -> tuple[np.ndarray, np.ndarray]:
        """Return rating indices for the block's assigned items, sorted by item, and item offsets."""
        entries = np.flatnonzero(self._roles & _HOST)
        entries = entries[np.argsort(self.items[entries], kind="stable")]
        return entries, self.items[entries].searchsorted(
            np.arange(len(self.item_ids) + 1)
        )

    def visits(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the user, requested item and lookup item for each neighbor lookup in the block."""
        direct_users, direct_items = np.divmod(self._guests, len(self.item_ids))
        indirect_users, unassigned_items = np.divmod(self._rovers, len(self.item_ids))
        requests, entries = expand_ranges(
            self.starts[indirect_users], self.lengths[indirect_users]
        )
        is_lookup = self._roles[entries] & _STOP > 0
        requests = requests[is_lookup]
        lookup_items = self.items[entries[is_lookup]]
        users = np.r_[direct_users, indirect_users[requests]]
        items = np.r_[direct_items, unassigned_items[requests]]
        return users, items, np.r_[direct_items, lookup_items]

    def shared(self, left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, ...]:
        """Return the pair index and both rating indices for each item co-rated by a user pair."""
        scan_left = self.lengths[left] <= self.lengths[right]
        shorter = np.where(scan_left, left, right)
        longer = np.where(scan_left, right, left)
        pairs, scanned = expand_ranges(self.starts[shorter], self.lengths[shorter])
        probed = self.find(longer[pairs], self.items[scanned])
        matches = np.flatnonzero(probed >= 0)
        pairs = pairs[matches]
        scanned = scanned[matches]
        probed = probed[matches]
        scan_left = scan_left[pairs]
        return (
            pairs,
            np.where(scan_left, scanned, probed),
            np.where(scan_left, probed, scanned),
        )

    def _key(self, users: np.ndarray, items: np.ndarray) -> np.ndarray:
        return users * np.int64(len(self.item_ids)) + items


def compute_moments(
    groups: np.ndarray, x: np.ndarray, y: np.ndarray
) -> packing.Columns:
    """Compute the per-group sums needed for the Pearson correlation of `x` and `y`."""
    terms = {"sum_x": x, "sum_y": y, "sum_xx": x * x, "sum_yy": y * y, "sum_xy": x * y}
    return {name: np.bincount(groups, term) for name, term in terms.items()}


def expand_ranges(
    starts: np.ndarray, lengths: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Expand integer ranges into parallel arrays of range indices and values."""
    range_idx = np.repeat(np.arange(len(starts)), lengths)
    return (
        range_idx,
        np.arange(len(range_idx)) + (starts - lengths.cumsum() + lengths)[range_idx],
    )


def iter_pass_slices(sizes: np.ndarray) -> Iterator[slice]:
    """Yield consecutive slices whose `sizes` sum to roughly `_ROWS_PER_PASS`."""
    return (
        rows
        for _, rows in packing.iter_key_runs((sizes.cumsum() - sizes) // _ROWS_PER_PASS)
    )
