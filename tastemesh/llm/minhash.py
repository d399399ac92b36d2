"""Shingling, MinHash signatures, and near-duplicate clustering within a tile of documents."""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from tastemesh.llm.batches import (
    sizes_to_offsets,
    offsets_to_segment_ids,
    matrix_to_list_array,
    to_list_array,
)
from tastemesh.llm.words import (
    WHITESPACE,
    distinct_per_segment,
    concat_utf8,
    split_words,
)

# Prune a pair only if its signature agreement is this many standard deviations below the threshold.
SIGNATURE_SLACK = 5.5

_EDGE_SCHEMA = pa.schema([("node", pa.int64()), ("root", pa.int64())])


@dataclass(frozen=True)
class MinHasher:
    """Detects near-duplicate texts using MinHash LSH.

    Two texts are near-duplicates if their word shingles' Jaccard similarity is at least `min_percent`.
    A lower threshold needs more bands for the same `miss_rate`, which by default is one in 100,000.
    """

    min_percent: int = 80
    shingle_words: int = 5
    n_bands: int = 49
    band_size: int = 7
    seed: int = 0

    def __post_init__(self) -> None:
        if (
            not 0 < self.min_percent <= 100
            or min(self.shingle_words, self.n_hashes) < 1
        ):
            raise ValueError(
                f"the threshold must be from 1 to 100 and the sizes positive: {self}"
            )

    @property
    def n_hashes(self) -> int:
        return self.n_bands * self.band_size

    @property
    def miss_rate(self) -> float:
        """The probability that a pair exactly at the threshold shares no LSH bucket."""
        return (1 - (self.min_percent / 100) ** self.band_size) ** self.n_bands

    def sketch(self, texts: pa.Array) -> list:
        """Return each text's shingle set size, both halves of the set's digest, and LSH buckets."""
        shingles, offsets = self.shingle_sets(texts)
        prefix_sums = (
            np.cumsum(np.append(np.uint64(0), _splitmix64(values)))
            for values in (shingles, ~shingles)
        )
        high, low = (
            np.diff(prefix_sum[offsets]).view(np.int64) for prefix_sum in prefix_sums
        )
        bands = self.signatures(shingles, offsets).reshape(
            -1, self.n_bands, self.band_size
        )
        buckets = _splitmix64(np.arange(self.n_bands, dtype=np.uint64))
        for row in range(self.band_size):
            buckets = _splitmix64(buckets + bands[:, :, row])
        return [
            np.diff(offsets),
            high,
            low,
            matrix_to_list_array(buckets.view(np.int64)),
        ]

    def describe(self, texts: pa.Array) -> list:
        """Return each text's signature, truncated to the low byte per value, and full shingle set."""
        shingles, offsets = self.shingle_sets(texts)
        low_bytes = self.signatures(shingles, offsets).astype(np.uint8)
        return [
            [row.tobytes() for row in low_bytes],
            to_list_array(shingles.view(np.int64), offsets),
        ]

    def shingle_sets(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the distinct shingles of each text as 64-bit hashes, and the offsets of each set."""
        words = split_words(texts, WHITESPACE)
        pad_width = self.shingle_words - 1
        n_words = np.diff(words.bounds)
        # Zero-pad each text so that one with too few words still produces a single shingle.
        padded = np.insert(words.hashes(), np.repeat(words.bounds[1:], pad_width), 0)
        hashes = np.zeros(len(padded) - pad_width, np.uint64)
        for shift in range(self.shingle_words):
            hashes = _splitmix64(hashes + padded[shift : shift + len(hashes)])
        offsets = sizes_to_offsets(np.maximum(n_words - pad_width, n_words > 0))
        n_skipped = words.bounds[:-1] + pad_width * np.arange(len(texts)) - offsets[:-1]
        return distinct_per_segment(
            hashes[np.arange(offsets[-1]) + n_skipped[offsets_to_segment_ids(offsets)]],
            offsets,
        )

    def signatures(self, shingles: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Compute each set's MinHash signature using hashes `(a * x + b) mod 2**32`, with `a` odd."""
        rng = np.random.default_rng(self.seed)
        multipliers, increments = rng.integers(
            2**32, size=(2, self.n_hashes), dtype=np.uint32
        )
        keys = shingles.astype(np.uint32)
        non_empty = np.flatnonzero(np.diff(offsets))
        min_hashes = np.zeros((len(offsets) - 1, self.n_hashes), np.uint32)
        hashed = np.empty_like(keys)
        for column, (multiplier, increment) in enumerate(
            zip(multipliers | 1, increments, strict=True)
        ):
            np.multiply(keys, multiplier, out=hashed)
            hashed += increment
            min_hashes[non_empty, column] = np.minimum.reduceat(
                hashed, offsets[non_empty]
            )
        return min_hashes

    def link_tile(self, tile: pa.Table) -> pa.Table:
        """Link query rows (`seeking`) to their near-duplicates among candidate rows (`sought`).

        Rows that are already connected are skipped. Signatures prune most other pairs, and the rest
        are verified by exact Jaccard similarity. Returns connected components rather than pairs:
        one row per non-root `node`, with the smallest node in its component as `root`.
        """
        nodes = tile["node"].to_numpy()
        roots = tile["node"].to_numpy().copy()
        signatures = np.frombuffer(
            concat_utf8(tile["signature"].combine_chunks())[0], np.uint8
        )
        signatures = signatures.reshape(len(nodes), self.n_hashes)
        sets = tile["shingles"].combine_chunks()
        sizes = sets.value_lengths().to_numpy().astype(np.int64)
        bitsets = _build_shared_shingle_bitsets(sets)
        threshold = self.min_percent / 100
        std_dev = math.sqrt(self.n_hashes * threshold * (1 - threshold))
        min_agreement = self.n_hashes * threshold - SIGNATURE_SLACK * std_dev
        is_candidate = tile["sought"].to_numpy().copy()
        for row in np.flatnonzero(tile["seeking"].to_numpy()):
            is_candidate[row] = False
            candidates = np.flatnonzero(is_candidate & (roots != roots[row]))
            agreement = np.count_nonzero(
                signatures[candidates] == signatures[row], axis=1
            )
            candidates = candidates[agreement >= min_agreement]
            n_shared = np.bitwise_count(bitsets[candidates] & bitsets[row]).sum(
                axis=1, dtype=np.int64
            )
            is_match = 100 * n_shared >= self.min_percent * (
                sizes[candidates] + sizes[row] - n_shared
            )
            if is_match.any():
                roots_to_merge = np.append(roots[candidates[is_match]], roots[row])
                roots[np.isin(roots, roots_to_merge)] = roots_to_merge.min()
        return pa.table(
            [nodes[nodes != roots], roots[nodes != roots]], schema=_EDGE_SCHEMA
        )


def _build_shared_shingle_bitsets(sets: pa.ListArray) -> np.ndarray:
    """Encode each set as a bitset, with one bit per shingle that occurs in at least two sets."""
    codes = sets.flatten().dictionary_encode().indices.to_numpy()
    is_shared = np.bincount(codes) > 1
    width = int(is_shared.sum()) // 64 + 1
    rows = offsets_to_segment_ids(sizes_to_offsets(sets.value_lengths().to_numpy()))
    bit_indices = (64 * width * rows + (np.cumsum(is_shared) - 1)[codes])[
        is_shared[codes]
    ]
    bitsets = np.zeros(len(sets) * width, np.uint64)
    np.add.at(
        bitsets, bit_indices >> 6, np.uint64(1) << (bit_indices & 63).astype(np.uint64)
    )
    return bitsets.reshape(len(sets), width)


def _splitmix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective 64-bit mixer with full avalanche."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> 27
    values *= np.uint64(0x94D049BB133111EB)
    values ^= values >> 31
    return values
