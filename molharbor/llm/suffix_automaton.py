"""A generalised suffix automaton, which recognises every substring of several sequences.

The construction follows Blumer et al., "The Smallest Automaton Recognizing the Subwords of a
Text" (1985). The automaton has at most two states per input symbol.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence

ROOT = 0


class SuffixAutomaton:
    """A substring index in which each state represents substrings with the same end positions."""

    def __init__(self, sequences: Iterable[Sequence[int]]) -> None:
        self._moves: list[dict[int, int]] = [{}]
        self._links, self._longest = [-1], [0]
        prefixes = []
        for seq_index, sequence in enumerate(sequences):
            state = ROOT
            for end, symbol in enumerate(sequence, 1):
                state = self._extend(state, symbol)
                prefixes.append((state, seq_index, end))

        self._places: list[list[tuple[int, int]]] = [[] for _ in self._moves]
        for state, seq_index, end in prefixes:
            while state != ROOT:
                self._places[state].append((seq_index, end))
                state = self._links[state]

    def matching_statistics(self, symbols: Iterable[int]) -> Iterator[tuple[int, int]]:
        """Yield the state and length of the longest indexed substring ending at each symbol."""
        transitions = self._moves
        suffix_links = self._links
        max_lengths = self._longest
        state, length = ROOT, 0
        for symbol in symbols:
            while state != ROOT and symbol not in transitions[state]:
                state = suffix_links[state]
                length = max_lengths[state]
            if symbol in transitions[state]:
                state = transitions[state][symbol]
                length = length + 1
            yield state, length

    def matches(
        self, state: int, length: int, min_length: int
    ) -> dict[tuple[int, int], int]:
        """Map each (sequence index, end) to the length of the match's longest suffix ending there.

        Suffixes shorter than ``min_length`` are omitted.
        """
        match_lengths: dict[tuple[int, int], int] = {}
        while length >= min_length and state != ROOT:
            for position in self._places[state]:
                match_lengths.setdefault(position, length)
            state = self._links[state]
            length = self._longest[state]
        return match_lengths

    def _extend(self, last: int, symbol: int) -> int:
        if symbol in self._moves[last]:
            return self._exact_successor(last, symbol)
        state = self._add(self._longest[last] + 1, ROOT, {})
        while last >= 0 and symbol not in self._moves[last]:
            self._moves[last][symbol] = state
            last = self._links[last]
        if last >= 0:
            self._links[state] = self._exact_successor(last, symbol)
        return state

    def _exact_successor(self, state: int, symbol: int) -> int:
        """Return the successor exactly one symbol longer than ``state``, cloning if necessary."""
        successor = self._moves[state][symbol]
        if self._longest[successor] == self._longest[state] + 1:
            return successor
        transitions = dict(self._moves[successor])
        clone = self._add(self._longest[state] + 1, self._links[successor], transitions)
        self._links[successor] = clone
        while state >= 0 and self._moves[state].get(symbol) == successor:
            self._moves[state][symbol] = clone
            state = self._links[state]
        return clone

    def _add(
        self, max_length: int, suffix_link: int, transitions: dict[int, int]
    ) -> int:
        self._moves.append(transitions)
        self._links.append(suffix_link)
        self._longest.append(max_length)
        return len(self._moves) - 1
