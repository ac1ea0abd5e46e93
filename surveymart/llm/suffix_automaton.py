"""A generalised suffix automaton that accepts every substring of its input token sequences."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence

ROOT = 0


class SuffixAutomaton:
    """A suffix automaton built in linear time, with at most two states per token.

    A state represents the substrings that share the same end positions. The longest has ``length[state]`` tokens, and
    the others are its suffixes down to, but excluding, the longest substring of the suffix link ``link[state]``.
    """

    def __init__(self, sequences: Iterable[Sequence[int]]) -> None:
        self.moves: list[dict[int, int]] = [{}]
        self.link = [-1]
        self.length = [0]
        for sequence in sequences:
            state = ROOT
            for token in sequence:
                state = self._extend(state, token)

    def matches(self, tokens: Iterable[int]) -> Iterator[tuple[int, int]]:
        """Yield the state and length of the longest match ending at each token."""
        transitions = self.moves
        suffix_links = self.link
        lengths = self.length
        state, length = ROOT, 0
        for token in tokens:
            while state != ROOT and token not in transitions[state]:
                state = suffix_links[state]
                length = lengths[state]
            if token in transitions[state]:
                state = transitions[state][token]
                length = length + 1
            yield state, length

    def windows(self, sequence: Sequence[int], size: int) -> Iterator[int]:
        """Yield the state of each sliding window of ``size`` tokens in one of the automaton's input sequences."""
        state = ROOT
        for n_consumed, token in enumerate(sequence, 1):
            state = self.moves[state][token]
            while self.length[self.link[state]] >= size:
                state = self.link[state]
            if n_consumed >= size:
                yield state

    def shortest_first(self) -> list[int]:
        """Return all non-root states sorted by length, so each comes after its suffix link."""
        return sorted(range(1, len(self.length)), key=self.length.__getitem__)

    def _extend(self, last: int, token: int) -> int:
        if token in self.moves[last]:
            return self._direct_successor(last, token)
        new_state = self._add_state(self.length[last] + 1, ROOT, {})
        while last != -1 and token not in self.moves[last]:
            self.moves[last][token] = new_state
            last = self.link[last]
        if last != -1:
            self.link[new_state] = self._direct_successor(last, token)
        return new_state

    def _direct_successor(self, state: int, token: int) -> int:
        """Return the state whose longest substring is that of ``state`` plus ``token``, cloning a state if needed."""
        target = self.moves[state][token]
        if self.length[target] == self.length[state] + 1:
            return target
        clone = self._add_state(
            self.length[state] + 1, self.link[target], dict(self.moves[target])
        )
        self.link[target] = clone
        while state != -1 and self.moves[state].get(token) == target:
            self.moves[state][token] = clone
            state = self.link[state]
        return clone

    def _add_state(
        self, length: int, suffix_link: int, transitions: dict[int, int]
    ) -> int:
        self.length.append(length)
        self.link.append(suffix_link)
        self.moves.append(transitions)
        return len(self.length) - 1
