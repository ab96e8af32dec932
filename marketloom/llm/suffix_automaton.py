"""A generalised suffix automaton that recognises every substring of multiple sequences in linear space."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

ROOT_STATE = 0


class SuffixAutomaton:
    """An automaton whose states each represent substrings with the same end positions. These are the suffixes of the
    state's longest substring, with lengths from ``lengths[links[state]] + 1`` to ``lengths[state]`` tokens.
    """

    def __init__(self, sequences: Iterable[Iterable[int]]) -> None:
        self.moves: list[dict[int, int]] = [{}]
        self.links = [-1]
        self.lengths = [0]
        for sequence in sequences:
            state = ROOT_STATE
            for token in sequence:
                state = self._extend(state, token)

    def longest_matches(self, tokens: Iterable[int]) -> Iterator[tuple[int, int]]:
        """Yield the state and length of the longest indexed substring ending at each token."""
        transitions = self.moves
        suffix_links = self.links
        lengths = self.lengths
        state, length = ROOT_STATE, 0
        for token in tokens:
            while state != ROOT_STATE and token not in transitions[state]:
                state = suffix_links[state]
                length = lengths[state]
            if token in transitions[state]:
                state = transitions[state][token]
                length = length + 1
            yield state, length

    def windows(self, sequence: list[int], window_size: int) -> Iterator[int]:
        """Yield the state of each sliding window of ``window_size`` tokens. ``sequence`` must already be indexed."""
        state = ROOT_STATE
        for tokens_read, token in enumerate(sequence, 1):
            state = self.moves[state][token]
            while self.lengths[self.links[state]] >= window_size:
                state = self.links[state]
            if tokens_read >= window_size:
                yield state

    def _extend(self, last_state: int, token: int) -> int:
        if token in self.moves[last_state]:
            return self._follow_exactly(last_state, token)
        new_state = self._add_state({}, ROOT_STATE, self.lengths[last_state] + 1)
        state = last_state
        while state >= ROOT_STATE and token not in self.moves[state]:
            self.moves[state][token] = new_state
            state = self.links[state]
        if state >= ROOT_STATE:
            self.links[new_state] = self._follow_exactly(state, token)
        return new_state

    def _follow_exactly(self, state: int, token: int) -> int:
        """Return the state whose longest string is that of ``state`` plus ``token``, cloning the target if needed."""
        target = self.moves[state][token]
        length = self.lengths[state] + 1
        if self.lengths[target] == length:
            return target
        self.links[target] = clone = self._add_state(
            dict(self.moves[target]), self.links[target], length
        )
        while state >= ROOT_STATE and self.moves[state].get(token) == target:
            self.moves[state][token] = clone
            state = self.links[state]
        return clone

    def _add_state(
        self, transitions: dict[int, int], suffix_link: int, length: int
    ) -> int:
        self.moves.append(transitions)
        self.links.append(suffix_link)
        self.lengths.append(length)
        return len(self.moves) - 1
