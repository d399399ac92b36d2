"""Per-partition ALS logic, where each task processes one block of users and items.

All data that a block stores or sends is a `BlockMessage` of the form
`(target block, (part name, sender block, packed columns))`. The module is pickled by value, like
`kernels`.
"""

from __future__ import annotations

import sys
from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle

from tastemesh.factorization import kernels
from tastemesh.factorization.kernels import Batches
from tastemesh.functions import packing
from tastemesh.functions.packing import Columns

cloudpickle.register_pickle_by_value(sys.modules[__name__])

BlockMessage = tuple[int, tuple[str, int, bytes]]

OTHER_KIND = {"user": "item", "item": "user"}

# Part name for a block's user or item vectors and their rating counts, sorted by id.
FACTORS = "factors"

# Part names for the messages sent to the blocks that solve the opposite side.
_VECTORS, _SUMS = "vectors", "sums"

_RATINGS_PER_CHUNK = 2**16


class UpdateRule(NamedTuple):
    """Rule for fitting vectors of length `rank`: aggregate ratings per id, then solve each id."""

    rank: int
    summarize: Callable[[np.ndarray, np.ndarray, np.ndarray, int], np.ndarray]
    solve: Callable[[np.ndarray], np.ndarray]


class Block:
    """The messages received by one block, grouped by part name.

    For each kind (user or item), a block stores its `ids`, the `ratings` used to solve them, the
    opposite-side ids those ratings reference (`others`), a routing table for its vectors
    (`routes`), and the ratings it pre-aggregates for heavy ids on the opposite side (`lent`).
    """

    def __init__(self, rows: Iterable[BlockMessage]) -> None:
        self.number = None
        self._parts = defaultdict(list)
        for self.number, (part, sender, packed) in rows:
            self._parts[part].append((sender, packed))

    def read(self, part: str, local_columns: Columns | None = None) -> Columns:
        """Concatenate a part's rows in sender order, treating `local_columns` as this block's."""
        tables = [
            (sender, packing.unpack(packed)) for sender, packed in self._parts[part]
        ]
        tables += [(self.number, local_columns)] if local_columns else []
        return packing.concat(
            table for _, table in sorted(tables, key=lambda entry: entry[0])
        )

    def outgoing(
        self, kind: str, rule: UpdateRule, local: bool
    ) -> Iterator[tuple[int, str, Columns]]:
        """Yield `kind` vectors and partial sums for this block if `local`, else for the others."""
        factors = self.read(FACTORS).get("factors")
        if factors is None:
            return
        routes = self.read(f"{kind}_routes")
        delegated = self.read(f"{kind}_lent")
        for target, rows in packing.iter_key_runs(routes["target"]):
            if (target == self.number) == local:
                yield target, _VECTORS, {"factors": factors[routes["owner"][rows]]}
        for target, rows in packing.iter_key_runs(delegated["target"]):
            if (target == self.number) == local:
                ids, id_indices = np.unique(
                    delegated["other"][rows], return_inverse=True
                )
                vectors = factors[delegated["owner"][rows]]
                ratings = delegated["rating"][rows]
                sums = rule.summarize(id_indices, vectors, ratings, len(ids))
                yield target, _SUMS, {"id": ids, "sums": sums}

    def incoming(self, kind: str, rule: UpdateRule) -> tuple[np.ndarray, Columns]:
        """Return the opposite-side vectors that `kind` needs, and its heavy ids' partial sums."""
        local_parts = {
            part: table
            for _, part, table in self.outgoing(OTHER_KIND[kind], rule, True)
        }
        vectors = self.read(_VECTORS, local_parts.get(_VECTORS))
        return vectors.get("factors", np.empty((0, rule.rank))), self.read(
            _SUMS, local_parts.get(_SUMS)
        )

    def solve(self, kind: str, rule: UpdateRule) -> Columns:
        """Solve the `kind` factors with the opposite side fixed; return `{}` if it has no ids."""
        ids = self.read(f"{kind}_ids").get("id")
        if ids is None:
            return {}
        vectors, partial_sums = self.incoming(kind, rule)
        rating_columns = self.read(f"{kind}_ratings")
        heavy_indices = ids.searchsorted(partial_sums["id"]) if partial_sums else None
        factors = np.empty((len(ids), rule.rank))
        counts = np.empty(len(ids), np.int64)
        bounds = np.unique(
            np.r_[0, rating_columns["owner"][::_RATINGS_PER_CHUNK], len(ids)]
        )
        offsets = rating_columns["owner"].searchsorted(bounds.astype(np.int32))
        for lo, hi, start, end in zip(
            bounds, bounds[1:], offsets, offsets[1:], strict=False
        ):
            owners, other_indices, ratings = packing.take(
                rating_columns, slice(start, end)
            ).values()
            sums = rule.summarize(owners - lo, vectors[other_indices], ratings, hi - lo)
            if partial_sums:
                in_chunk = (lo <= heavy_indices) & (heavy_indices < hi)
                np.add.at(
                    sums, heavy_indices[in_chunk] - lo, partial_sums["sums"][in_chunk]
                )
            factors[lo:hi], counts[lo:hi] = rule.solve(sums), sums[:, 0]
        return {"factors": factors, "n_ratings": counts}


def deal(
    packed: bytes, n_blocks: int, oversized: Sequence[int]
) -> Iterator[BlockMessage]:
    """Route each rating to its user block and its item block.

    The partition key is the community label, or the id if the label is missing, 0 or `oversized`.
    For ratings that are pre-aggregated on the opposite side, a heavy id retains only one per target
    block, to record where its vector must be sent.
    """
    ratings = packing.unpack(packed)
    for kind in OTHER_KIND:
        partition_keys = ratings[f"{kind}_id"]
        if (labels := ratings.get(f"{kind}_community")) is not None:
            partition_keys = np.where(
                np.isin(labels, [0, *oversized]), partition_keys, labels
            )
        ratings[f"{kind}_block"] = packing.hash_partition(partition_keys, n_blocks)
    for kind, other in OTHER_KIND.items():
        column_map = {"id": f"{kind}_id", "heavy": f"heavy_{kind}", "rating": "rating"}
        column_map |= {"other": f"{other}_id", "other_heavy": f"heavy_{other}"}
        column_map |= {"block": f"{kind}_block", "target": f"{other}_block"}
        side = {name: ratings[source] for name, source in column_map.items()}
        side = packing.take(
            side, np.lexsort((side["target"], side["id"], side["block"]))
        )
        is_needed = (
            ~side["heavy"]
            | side["other_heavy"]
            | packing.run_start_mask(side["id"], side["target"])
        )
        side = packing.take(side, is_needed)
        for block, rows in packing.iter_key_runs(side.pop("block")):
            yield block, (kind, 0, packing.pack(packing.take(side, rows)))


def lay_out(rows: Iterable[BlockMessage]) -> Iterator[BlockMessage]:
    """Build a block's stored parts from the ratings in its partition."""
    block = Block(rows)
    for kind in OTHER_KIND:
        for part, columns in _iter_retained_parts(block.read(kind)):
            yield block.number, (f"{kind}_{part}", block.number, packing.pack(columns))


def send(
    rows: Iterable[BlockMessage], kind: str, rule: UpdateRule
) -> Iterator[BlockMessage]:
    """Emit the `kind` vectors and partial sums that other blocks need from this block."""
    block = Block(rows)
    for target, part, columns in block.outgoing(kind, rule, local=False):
        yield target, (part, block.number, packing.pack(columns))


def half_step(
    rows: Iterable[BlockMessage], kind: str, rule: UpdateRule
) -> Iterator[BlockMessage]:
    """Solve one block's factors for the given `kind`."""
    block = Block(rows)
    if factors := block.solve(kind, rule):
        yield block.number, (FACTORS, block.number, packing.pack(factors))


def start(rows: Iterable[BlockMessage], kind: str) -> Iterator[BlockMessage]:
    """Align the initial `kind` factors, which are keyed by id, with the block's id order."""
    block = Block(rows)
    if initial := block.read(FACTORS):
        order = np.argsort(initial["id"])
        indices = order[
            initial["id"][order].searchsorted(block.read(f"{kind}_ids")["id"])
        ]
        factors = packing.pack({"factors": initial["factors"][indices]})
        yield block.number, (FACTORS, block.number, factors)


def report(rows: Iterable[BlockMessage], kind: str) -> Iterator[tuple[int, bytes]]:
    """Emit a block's `kind` ids, with their `FACTORS` if present, as `packing.SCHEMA` rows."""
    block = Block(rows)
    if ids := block.read(f"{kind}_ids"):
        columns = {"id": ids["id"], **block.read(FACTORS)}
        for chunk in packing.iter_key_aligned_slices(
            ids["id"], _RATINGS_PER_CHUNK // 16
        ):
            yield block.number, packing.pack(packing.take(columns, chunk))


def list_owners(batches: Batches) -> Iterator[pa.RecordBatch]:
    """Unpack the output of `report` into `block, id` rows."""
    for block, columns in packing.unpack_block_batches(batches):
        ids = columns["id"]
        yield pa.record_batch({"block": np.full(len(ids), block, np.int32), "id": ids})


def pack(batches: Batches) -> Iterator[pa.RecordBatch]:
    """Pack `block, id, factors` rows into `packing.SCHEMA` rows."""
    for batch in (batch.sort_by("block") for batch in batches if batch.num_rows):
        columns = {
            "id": batch["id"].to_numpy(),
            "factors": kernels.to_matrix(batch["factors"]),
        }
        for block, rows in packing.iter_key_runs(batch["block"].to_numpy()):
            yield packing.pack_block_batch(block, packing.take(columns, rows))


def unpack(batches: Batches) -> Iterator[pa.RecordBatch]:
    """Unpack the output of `report` into `id, n_ratings, factors` rows."""
    for _, columns in packing.unpack_block_batches(batches):
        yield kernels.build_factor_batch(
            columns["id"], columns["n_ratings"], columns["factors"]
        )


def _iter_retained_parts(side: Columns) -> Iterator[tuple[str, Columns]]:
    if not side:
        return
    order = np.lexsort((side["other"], side["id"]))
    side = {name: side.pop(name)[order] for name in list(side)}
    is_run_start = packing.run_start_mask(side["id"])
    yield "ids", {
        "id": side.pop("id")[is_run_start],
        "heavy": side["heavy"][is_run_start],
    }
    owners = is_run_start.cumsum(dtype=np.int32) - 1
    n_ids = is_run_start.sum()

    is_delegated = side["other_heavy"] & ~side["heavy"]
    route_keys = np.sort((side["target"] * n_ids + owners)[~is_delegated])
    targets, source_indices = np.divmod(
        route_keys[packing.run_start_mask(route_keys)], n_ids
    )
    yield "routes", {
        "target": targets.astype(np.int32),
        "owner": source_indices.astype(np.int32),
    }
    del route_keys

    # Vectors arrive in this order, so their messages can omit the ids.
    order = np.lexsort((side["other"], side["target"]))
    delegated = {
        "owner": owners,
        **{name: side[name] for name in ("target", "other", "rating")},
    }
    yield "lent", packing.take(delegated, order[is_delegated[order]])
    is_retained = ~side["heavy"] | side["other_heavy"]
    order = order[is_retained[order]]
    is_run_start = packing.run_start_mask(side["other"][order])
    other_columns = {"id": side["other"], "heavy": side["other_heavy"]}
    yield "others", packing.take(other_columns, order[is_run_start])
    other_indices = np.zeros(len(owners), np.int32)
    other_indices[order] = is_run_start.cumsum(dtype=np.int32) - 1
    rating_columns = {"owner": owners, "place": other_indices, "rating": side["rating"]}
    yield "ratings", packing.take(rating_columns, is_retained)
