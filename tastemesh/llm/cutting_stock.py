"""Cutting stock by column generation (Gilmore and Gomory, 1961), on a histogram of lengths.

A pattern specifies how many items of each length are packed into one sequence. Runtime depends on
the number of distinct lengths and on the capacity, not on the number of items.
"""

from __future__ import annotations

from collections.abc import Mapping

import numpy as np

from tastemesh.llm.batches import sizes_to_offsets

# The linear program (LP) has one constraint per length class.
MAX_LENGTH_CLASSES = 512

# Column generation stops once the LP is provably within this relative gap of its optimum. Late
# convergence is slow, so the number of rounds is also capped; any basis yields a complete packing.
OPTIMALITY_GAP = 2e-4
MAX_PRICING_ROUNDS = 50

_EPSILON = 1e-9


class PackingPlan:
    """Maps each item to a sequence, given its position among all items in ascending length order."""

    def __init__(self, histogram: Mapping[int, int], capacity: int) -> None:
        sizes, demand = build_length_classes(histogram, MAX_LENGTH_CLASSES)
        lp_solution = solve_relaxation(sizes, demand, capacity)
        patterns, repeats = round_patterns(*lp_solution, sizes, demand, capacity)
        self.n_sequences = int(repeats.sum())
        # A run consists of the items of one length class assigned to the sequences of one pattern.
        class_ids, pattern_ids = np.nonzero(patterns.T)
        self._per_sequence = patterns[pattern_ids, class_ids]
        self._first_sequence = sizes_to_offsets(repeats)[pattern_ids]
        self._first_position = sizes_to_offsets(
            self._per_sequence * repeats[pattern_ids]
        )

    def sequence_of(self, positions: np.ndarray) -> np.ndarray:
        runs = self._first_position.searchsorted(positions, side="right") - 1
        positions_in_run = positions - self._first_position[runs]
        return self._first_sequence[runs] + positions_in_run // self._per_sequence[runs]


def build_length_classes(
    histogram: Mapping[int, int], n_classes: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return ascending class sizes and their demand, rounding lengths up where it wastes least."""
    sizes = np.array(sorted(histogram), np.int64)
    demand = np.array([histogram[size] for size in sizes], np.int64)
    while len(sizes) > n_classes:
        merge_index = np.argmin(demand[:-1] * np.diff(sizes))
        demand[merge_index + 1] += demand[merge_index]
        sizes, demand = np.delete(sizes, merge_index), np.delete(demand, merge_index)
    return sizes, demand


def solve_relaxation(
    sizes: np.ndarray, demand: np.ndarray, capacity: int
) -> tuple[np.ndarray, np.ndarray]:
    """Solve for the patterns and fractional counts that meet demand with the fewest sequences.

    Runs the revised simplex method from a greedy basis. The dual prices define a knapsack pricing
    subproblem, and patterns with negative reduced cost enter the basis.
    """
    basis, counts = build_greedy_basis(sizes, demand, capacity)
    inverse = _invert_matrix(basis.T)
    lower_bound = sizes @ demand / capacity
    for _ in range(MAX_PRICING_ROUNDS if len(sizes) else 0):
        prices = inverse.sum(axis=0)
        columns = price_patterns(sizes, prices, capacity)
        gains = columns @ prices - 1
        lower_bound = max(lower_bound, counts.sum() / (1 + gains.max()))
        for _ in sizes:
            if gains.max() <= _EPSILON:
                break
            entering = columns[gains.argmax()]
            used = np.flatnonzero(entering)
            direction = inverse[:, used] @ entering[used]
            candidate_rows = np.flatnonzero(direction > _EPSILON * direction.max())
            leaving = candidate_rows[
                np.argmin(
                    (counts[candidate_rows] + _EPSILON) / direction[candidate_rows]
                )
            ]
            pivot_row = inverse[leaving] / direction[leaving]
            step = counts[leaving] / direction[leaving]
            inverse -= np.outer(direction, pivot_row)
            counts = np.maximum(counts - step * direction, 0)
            basis[leaving], inverse[leaving], counts[leaving] = (
                entering,
                pivot_row,
                step,
            )
            gains -= gains.max() * (columns @ pivot_row)
        if counts.sum() <= lower_bound * (1 + OPTIMALITY_GAP):
            break
    return basis, counts


def build_greedy_basis(
    sizes: np.ndarray, demand: np.ndarray, capacity: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return an initial basis and its pattern counts. Each pattern exhausts one class's demand."""
    basis = np.zeros((len(sizes), len(sizes)), np.int64)
    counts = np.zeros(len(sizes))
    remaining = demand.astype(float)
    is_active = np.ones(len(sizes), bool)
    for index in range(len(sizes)):
        basis[index] = _build_greedy_pattern(
            sizes, np.maximum(remaining.astype(np.int64), 1) * is_active, capacity
        )
        used = np.flatnonzero(basis[index])
        max_repeats = remaining[used] / basis[index, used]
        counts[index], is_active[used[max_repeats.argmin()]] = max_repeats.min(), False
        remaining = np.maximum(remaining - counts[index] * basis[index], 0)
    return basis, counts


def price_patterns(sizes: np.ndarray, prices: np.ndarray, capacity: int) -> np.ndarray:
    """Solve an unbounded knapsack to find, for each class, the highest-value pattern containing it."""
    best_values = np.zeros(capacity + 1)
    last_added = np.full(capacity + 1, -1)
    for index in np.flatnonzero(prices > 0):
        size, price = sizes[index], prices[index]
        while size <= capacity:
            candidates = best_values[:-size] + price
            improved = np.flatnonzero(candidates > best_values[size:])
            best_values[improved + size], last_added[improved + size] = (
                candidates[improved],
                index,
            )
            size, price = 2 * size, 2 * price
    patterns = np.eye(len(sizes))
    free_capacity = capacity - sizes
    while len(unfilled := np.flatnonzero(last_added[free_capacity] >= 0)):
        added = last_added[free_capacity[unfilled]]
        patterns[unfilled, added] += 1
        free_capacity[unfilled] -= sizes[added]
    return patterns


def round_patterns(
    patterns: np.ndarray,
    counts: np.ndarray,
    sizes: np.ndarray,
    demand: np.ndarray,
    capacity: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Round the LP solution to patterns and integer counts that meet demand exactly.

    Counts are rounded down, then up by descending fractional part while demand remains. Leftover
    items fill fewer sequences than there are classes, and are packed longest first.
    """
    remaining = demand.copy()
    repeats = np.zeros(len(patterns), np.int64)
    for targets in (np.floor(counts), np.ceil(counts - _EPSILON)):
        for index in np.argsort(-(counts % 1), kind="stable"):
            increment = min(
                int(targets[index]) - repeats[index],
                _max_pattern_repeats(patterns[index], remaining),
            )
            repeats[index] += increment
            remaining -= increment * patterns[index]
    selected = [*zip(patterns[repeats > 0], repeats[repeats > 0], strict=True)]
    while remaining.any():
        pattern = _build_greedy_pattern(sizes, remaining, capacity)
        selected.append((pattern, _max_pattern_repeats(pattern, remaining)))
        remaining -= selected[-1][1] * pattern
    stacked = np.array([pattern for pattern, _ in selected], np.int64)
    return stacked.reshape(len(selected), len(sizes)), np.array(
        [n for _, n in selected], np.int64
    )


def _build_greedy_pattern(
    sizes: np.ndarray, supply: np.ndarray, capacity: int
) -> np.ndarray:
    """Build a pattern by repeatedly adding the longest available item that fits."""
    pattern = np.zeros_like(supply)
    free_capacity = capacity
    while len(
        candidates := np.flatnonzero((supply > pattern) & (sizes <= free_capacity))
    ):
        longest = candidates[-1]
        pattern[longest] = min(supply[longest], free_capacity // sizes[longest])
        free_capacity -= pattern[longest] * sizes[longest]
    return pattern


def _max_pattern_repeats(pattern: np.ndarray, supply: np.ndarray) -> int:
    """Return how many times a pattern can be filled from the available items."""
    used = pattern > 0
    return int((supply[used] // pattern[used]).min())


def _invert_matrix(matrix: np.ndarray) -> np.ndarray:
    """Invert a matrix using Gauss-Jordan elimination with partial pivoting.

    OpenBLAS's multithreaded inverse can deadlock after a fork, which happens when Spark starts.
    """
    size = len(matrix)
    augmented = np.hstack([matrix, np.eye(size)])
    for column in range(size):
        pivot = column + np.abs(augmented[column:, column]).argmax()
        pivot_row = augmented[pivot] / augmented[pivot, column]
        augmented[pivot] = augmented[column]
        rows = np.flatnonzero(augmented[:, column])
        augmented[rows] -= np.outer(augmented[rows, column], pivot_row)
        augmented[column] = pivot_row
    return augmented[:, size:].copy()
