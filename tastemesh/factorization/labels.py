"""Per-partition label propagation logic. The module is pickled by value, like `kernels`."""

from __future__ import annotations

import sys
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle

from tastemesh.factorization.blocks import (
    FACTORS,
    OTHER_KIND,
    Block,
    BlockMessage,
    UpdateRule,
)
from tastemesh.factorization.kernels import Batches
from tastemesh.functions import packing

cloudpickle.register_pickle_by_value(sys.modules[__name__])

_N_LABELS = 2**28


def start(rows: Iterable[BlockMessage]) -> Iterator[BlockMessage]:
    """Initialize each user's label from a hash of their id. Heavy users get 0 (unlabeled)."""
    block = Block(rows)
    if users := block.read("user_ids"):
        labels = np.where(
            users["heavy"], 0.0, 1 + packing.hash_partition(users["id"], _N_LABELS - 1)
        )
        yield block.number, (
            FACTORS,
            block.number,
            packing.pack({"factors": labels[:, None]}),
        )


def vote(
    owners: np.ndarray, labels: np.ndarray, _: np.ndarray, n_owners: int
) -> np.ndarray:
    """Return each owner's rating count and most frequent nonzero label."""
    vote_keys = owners.astype(np.int64) * _N_LABELS + labels[:, 0].astype(np.int64)
    vote_keys, counts = np.unique(vote_keys[labels[:, 0] > 0], return_counts=True)
    top_votes = np.zeros(n_owners, np.int64)
    np.maximum.at(
        top_votes, vote_keys // _N_LABELS, counts * _N_LABELS + vote_keys % _N_LABELS
    )
    return np.column_stack(
        [np.bincount(owners, minlength=n_owners), top_votes % _N_LABELS]
    )


def adopt(votes: np.ndarray, max_degree: int) -> np.ndarray:
    """Return the label selected by `vote`, or 0 for ids with more than `max_degree` ratings.

    Votes for a heavy id are summed across blocks, so the label they produce is arbitrary.
    """
    return np.where(votes[:, :1] > max_degree, 0, votes[:, 1:] % _N_LABELS)


def label_ratings(
    rows: Iterable[BlockMessage], rule: UpdateRule
) -> Iterator[tuple[int, bytes]]:
    """Derive user labels from item labels, and pack every rating with both.

    Only heavy users have their ratings split across packed rows.
    """
    block = Block(rows)
    if users := block.read("user_ids"):
        items = block.read("user_others")
        rating_columns = block.read("user_ratings")
        user_labels = block.solve("user", rule)["factors"][:, 0].astype(np.int32)
        item_labels = block.incoming("user", rule)[0][:, 0].astype(np.int32)
        for chunk in packing.iter_key_aligned_slices(
            rating_columns["owner"], packing.ROWS_PER_PACK
        ):
            owners, item_indices, ratings = packing.take(rating_columns, chunk).values()
            columns = {
                **_build_side_columns(
                    "user",
                    users["id"][owners],
                    users["heavy"][owners],
                    user_labels[owners],
                ),
                **_build_side_columns(
                    "item",
                    items["id"][item_indices],
                    items["heavy"][item_indices],
                    item_labels[item_indices],
                ),
            }
            yield block.number, packing.pack({**columns, "rating": ratings})
    delegated = block.read("item_lent")
    if delegated and len(owners := delegated["owner"]):
        ids = block.read("item_ids")["id"]
        labels = block.read(FACTORS)["factors"][:, 0]
        is_heavy = np.ones(len(owners), bool)
        columns = {
            **_build_side_columns(
                "user", delegated["other"], is_heavy, np.zeros_like(owners)
            ),
            **_build_side_columns(
                "item", ids[owners], ~is_heavy, labels[owners].astype(np.int32)
            ),
        }
        yield block.number, packing.pack({**columns, "rating": delegated["rating"]})


def count_ratings(batches: Batches) -> Iterator[pa.RecordBatch]:
    """Emit partial rating counts per community as `is_user, label, n` rows."""
    for _, ratings in packing.unpack_block_batches(batches):
        for kind in OTHER_KIND:
            labels, counts = np.unique(ratings[f"{kind}_community"], return_counts=True)
            is_user = np.full(len(labels), kind == "user")
            yield pa.record_batch({"is_user": is_user, "label": labels, "n": counts})


def _build_side_columns(
    kind: str, ids: np.ndarray, is_heavy: np.ndarray, labels: np.ndarray
) -> packing.Columns:
    return {f"{kind}_id": ids, f"heavy_{kind}": is_heavy, f"{kind}_community": labels}
