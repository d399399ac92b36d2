"""Cross-polytope LSH (Andoni et al., 2015): hash a rotated vector to its nearest signed axis."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

_SIGN_FLIPS = 3
_BLOCK_VALUES = 1_000_000


@dataclass(frozen=True)
class CrossPolytopeHash:
    """LSH with `n_tables` hash tables, each keyed by the nearest axes under `depth` rotations."""

    dimensions: int
    n_tables: int = 16
    depth: int = 1
    seed: int = 0

    @property
    def width(self) -> int:
        """The power of two that vectors are padded to."""
        return 1 << (self.dimensions - 1).bit_length()

    @property
    def buckets_per_table(self) -> int:
        return (2 * self.width) ** self.depth

    def probes(self, vectors: np.ndarray, n_probes: int = 1) -> np.ndarray:
        """Return the `n_probes` nearest buckets per vector and table, the vector's own bucket first.

        Buckets are ranked by the sum of the rotated vector's coordinates along their axes. Bucket
        IDs are unique across tables.
        """
        n_values = len(vectors) * self.n_tables * 2 * self.width * n_probes
        blocks = np.array_split(
            vectors, min(n_values // _BLOCK_VALUES + 1, len(vectors))
        )
        return np.concatenate([self._probe_block(block, n_probes) for block in blocks])

    def rotations(self, vectors: np.ndarray) -> Iterator[np.ndarray]:
        """For each depth, yield the normalized vectors under every table's pseudo-random rotation."""
        scaled = vectors / np.abs(vectors).max(axis=1, keepdims=True)
        unit_vectors = np.zeros((self.width, 1, len(vectors)), np.float32)
        unit_vectors[: self.dimensions, 0] = (
            scaled / np.linalg.norm(scaled, axis=1, keepdims=True)
        ).T
        shape = self.depth, _SIGN_FLIPS, self.width, self.n_tables, 1
        for sign_flips in np.random.default_rng(self.seed).choice(
            np.float32([-1, 1]), shape
        ):
            rotated = unit_vectors
            for signs in sign_flips:
                rotated = hadamard_transform(rotated * signs)
            yield rotated.T

    def _probe_block(self, vectors: np.ndarray, n_probes: int) -> np.ndarray:
        shape = len(vectors), self.n_tables, -1
        buckets = np.tile(np.arange(self.n_tables), len(vectors)).reshape(shape)
        scores = np.zeros(buckets.shape, np.float32)
        for rotated in self.rotations(vectors):
            projections = np.concatenate([rotated, -rotated], axis=2)
            candidate_scores = (scores[..., None] + projections[:, :, None]).reshape(
                shape
            )
            top_indices = _top_n_indices(candidate_scores, n_probes)
            prefix_indices, axes = np.divmod(top_indices, 2 * self.width)
            buckets = (
                np.take_along_axis(buckets, prefix_indices, 2) * 2 * self.width + axes
            )
            scores = np.take_along_axis(candidate_scores, top_indices, 2)
        return buckets


def hadamard_transform(values: np.ndarray) -> np.ndarray:
    """Apply the orthonormal fast Walsh-Hadamard transform along axis 0 (of power-of-two length)."""
    values = np.ascontiguousarray(values * len(values) ** -0.5)
    stride = 1
    while stride < len(values):
        pairs = values.reshape(len(values) // (2 * stride), 2, -1)
        pairs[:, 0], pairs[:, 1] = pairs[:, 0] + pairs[:, 1], pairs[:, 0] - pairs[:, 1]
        stride *= 2
    return values


def _top_n_indices(values: np.ndarray, n: int) -> np.ndarray:
    """Return the top `n` indices along the last axis, ordered by descending value, then by index."""
    if n == 1:
        return values.argmax(axis=-1, keepdims=True)
    return np.argsort(-values, axis=-1, kind="stable")[..., :n]
