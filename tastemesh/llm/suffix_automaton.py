"""A generalised suffix automaton (Blumer et al., 1987) over integer sequences."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

ROOT = 0


class SuffixAutomaton:
    """An automaton whose paths from `ROOT` are exactly the substrings of the input sequences.

    Each state represents the substrings that share a set of end positions. `lengths` holds the
    length of each state's longest substring, and `links` holds its suffix link: the state of the
    longest suffix that also ends elsewhere. There are at most two states and three edges per
    input symbol.
    """

    def __init__(self, sequences: Iterable[Iterable[int]]) -> None:
        self.edges: list[dict[int, int]] = [{}]
        self.links = [-1]
        self.lengths = [0]
        for sequence in sequences:
            state = ROOT
            for symbol in sequence:
                state = self._extend(state, symbol)

    def longest_matches(self, symbols: Iterable[int]) -> Iterator[tuple[int, int]]:
        """Yield the state and length of the longest match ending at each symbol."""
        edges = self.edges
        links = self.links
        lengths = self.lengths
        state, length = ROOT, 0
        for symbol in symbols:
            while state != ROOT and symbol not in edges[state]:
                state = links[state]
                length = lengths[state]
            if symbol in edges[state]:
                state, length = edges[state][symbol], length + 1
            yield state, length

    def _extend(self, last: int, symbol: int) -> int:
        if symbol in self.edges[last]:
            return self._exact_successor(last, symbol)
        new_state = self._new_state({}, ROOT, self.lengths[last] + 1)
        state = last
        while state >= 0 and symbol not in self.edges[state]:
            self.edges[state][symbol] = new_state
            state = self.links[state]
        if state >= 0:
            self.links[new_state] = self._exact_successor(state, symbol)
        return new_state

    def _exact_successor(self, state: int, symbol: int) -> int:
        """Return the state whose longest string is that of `state` plus `symbol`.

        Clones the transition's target if no such state exists yet.
        """
        target = self.edges[state][symbol]
        length = self.lengths[state] + 1
        if self.lengths[target] == length:
            return target
        clone = self._new_state(dict(self.edges[target]), self.links[target], length)
        self.links[target] = clone
        while state >= 0 and self.edges[state].get(symbol) == target:
            self.edges[state][symbol] = clone
            state = self.links[state]
        return clone

    def _new_state(self, edges: dict[int, int], link: int, length: int) -> int:
        self.edges.append(edges)
        self.links.append(link)
        self.lengths.append(length)
        return len(self.edges) - 1
