"""Cross-parsing (Ziv and Merhav, 1993): greedily split a text into its longest matches in a sample.

Texts are lowercased, and each run of non-letter characters is collapsed into one gap symbol.
"""

from __future__ import annotations

import sys
from collections.abc import Sequence
from itertools import chain

import numpy as np

from tastemesh.llm.batches import sizes_to_offsets, offsets_to_segment_ids
from tastemesh.llm.suffix_automaton import ROOT, SuffixAutomaton

# Texts are split into blocks of this size for vectorized parsing. Each block starts a new phrase.
BLOCK_SYMBOLS = 256

_NO_EDGE, _GAP, _OTHER_LETTER, _FIRST_LETTER = range(4)


class Alphabet:
    """Maps the letters in the sample texts to symbol IDs. All unseen letters share one ID."""

    def __init__(self, samples: Sequence[str]) -> None:
        characters = np.arange(sys.maxunicode + 1, dtype=np.uint32).view("U1")
        letters = np.flatnonzero(np.strings.isalpha(characters))
        lowercase = np.zeros(len(characters), np.uint32)
        lowercase[letters] = [
            ord(chr(letter).lower()[0]) for letter in letters.tolist()
        ]
        seen = np.setdiff1d(lowercase[_to_code_points("".join(samples))], [0])
        self.size = _FIRST_LETTER + len(seen)
        symbol_ids = np.full(
            len(characters), _OTHER_LETTER, np.min_scalar_type(self.size)
        )
        symbol_ids[0], symbol_ids[seen] = _GAP, np.arange(_FIRST_LETTER, self.size)
        self._symbols = symbol_ids[lowercase]

    def encode(self, texts: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated symbols of all texts and the offsets of each text.

        Each text begins and ends with a gap, so a text without letters encodes to a single symbol.
        """
        symbols = self._symbols.take(
            _to_code_points("".join(f" {text} " for text in texts))
        )
        starts = sizes_to_offsets([len(text) + 2 for text in texts])[:-1]
        keep_mask = symbols != _GAP
        keep_mask[1:] |= symbols[:-1] != _GAP
        keep_mask[starts] = True
        return symbols[keep_mask], sizes_to_offsets(
            np.add.reduceat(keep_mask, starts, dtype=np.int64)
        )


class EncodedBlocks:
    """Encoded texts split into blocks. `steps[t]` holds symbol `t` of each block longer than `t`."""

    def __init__(self, symbols: np.ndarray, offsets: np.ndarray) -> None:
        block_offsets = sizes_to_offsets(-(-np.diff(offsets) // BLOCK_SYMBOLS))
        text_ids = offsets_to_segment_ids(block_offsets)
        starts = (
            offsets[text_ids]
            + (np.arange(len(text_ids)) - block_offsets[text_ids]) * BLOCK_SYMBOLS
        )
        sizes = np.minimum(offsets[text_ids + 1] - starts, BLOCK_SYMBOLS)
        longest_first = np.argsort(-sizes, kind="stable")
        starts, self.texts = starts[longest_first], text_ids[longest_first]
        n_active_blocks = (-sizes[longest_first]).searchsorted(
            -np.arange(sizes.max(initial=0))
        )
        self.steps = [
            symbols.take(starts[:n] + t) for t, n in enumerate(n_active_blocks)
        ]


class PhraseParser:
    """The suffix automaton of one sample, flattened for vectorized traversal of many blocks.

    The transition table uses row displacement compression: each state is identified by a unique
    offset, its edge for a symbol is stored at `offset + symbol`, and different states interleave.
    """

    def __init__(self, sample: Sequence[str], alphabet: Alphabet) -> None:
        symbols, text_offsets = alphabet.encode(sample)
        self.sample_size = len(symbols)
        automaton = SuffixAutomaton(
            part.tolist() for part in np.split(symbols, text_offsets[1:-1])
        )
        # Append a dead state with no edges, so any symbol after it starts a new phrase.
        states = [*automaton.edges, {}]
        edge_offsets = sizes_to_offsets([len(edges) for edges in states])
        labels = np.fromiter(chain.from_iterable(states), np.int64)
        targets = np.fromiter(chain.from_iterable(map(dict.values, states)), np.int64)
        state_offsets = _assign_state_offsets(labels, edge_offsets, alphabet.size)
        slots = state_offsets[offsets_to_segment_ids(edge_offsets)] + labels
        self._labels = np.full(
            state_offsets.max() + alphabet.size, _NO_EDGE, symbols.dtype
        )
        self._labels[slots] = labels
        # An extra restart row maps every symbol to the state reached when it starts a new phrase.
        self._stuck, self._restart = state_offsets[-1], len(self._labels)
        self._targets = np.full(self._restart + alphabet.size, self._stuck, np.int32)
        self._targets[slots] = state_offsets[targets]
        for symbol, target in states[ROOT].items():
            self._targets[self._restart + symbol] = state_offsets[target]

    def count_phrases(self, blocks: EncodedBlocks) -> np.ndarray:
        """Count the longest-match phrases in each text. An unknown symbol counts as one phrase."""
        states = np.full(len(blocks.texts), self._stuck, np.int32)
        phrase_counts = np.zeros(len(blocks.texts), np.int16)
        for symbols in blocks.steps:
            states = states[: len(symbols)]
            ends_phrase = self._labels.take(states + symbols) != symbols
            phrase_counts[: len(symbols)] += ends_phrase
            row_offsets = np.maximum(states, ends_phrase * np.int32(self._restart))
            states = self._targets.take(row_offsets + symbols)
        return np.bincount(blocks.texts, phrase_counts)


def _to_code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le"), "<u4")


def _assign_state_offsets(
    labels: np.ndarray, edge_offsets: np.ndarray, n_symbols: int
) -> np.ndarray:
    """Assign each state a unique table offset such that no two edges collide.

    Offsets are sampled randomly, highest out-degree first. The table grows if a round places no state.
    """
    degrees = np.diff(edge_offsets)
    state_offsets = np.zeros(len(degrees), np.int64)
    rng = np.random.default_rng(0)
    offset_limit = 2 * len(labels) + 2
    # Index `2s` records the state that owns slot `s`, and `2s + 1` the state that owns offset `s`.
    owners = np.full(2 * (offset_limit + n_symbols), -1)
    for degree in np.unique(degrees)[::-1]:
        pending = np.flatnonzero(degrees == degree)
        while len(pending):
            candidates = rng.integers(offset_limit, size=(len(pending), 1))
            slots = candidates + labels[edge_offsets[pending, None] + np.arange(degree)]
            indices = np.hstack([2 * slots, 2 * candidates + 1])
            is_free = (owners[indices] < 0).all(axis=1)
            owners[indices[is_free]] = pending[is_free, None]
            is_assigned = (owners[indices] == pending[:, None]).all(axis=1)
            owners[indices[is_free & ~is_assigned]] = -1
            owners[indices[is_assigned]] = pending[is_assigned, None]
            state_offsets[pending[is_assigned]], pending = (
                candidates[is_assigned, 0],
                pending[~is_assigned],
            )
            if not is_assigned.any():
                offset_limit = offset_limit + n_symbols
                owners = np.append(owners, np.full(2 * n_symbols, -1))
    return state_offsets
