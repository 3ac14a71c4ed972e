"""Minimal automaton that recognises every substring of a set of token sequences.

See Blumer et al. (1987). It has fewer than two states per input token.
"""

from collections.abc import Iterable, Iterator, Sequence


class SuffixAutomaton:
    """A generalised suffix automaton.

    Each state represents substrings with the same end positions, the longest of which has
    `lengths[state]` tokens. `ends[state]` lists those positions as (sequence index, exclusive end
    offset), and `wholes[state]` lists the sequences that may be fully matched at that state.
    """

    def __init__(self, sequences: Sequence[Sequence[int]]) -> None:
        self.moves: list[dict[int, int]] = [{}]
        self.links, self.lengths = [-1], [0]
        for sequence in sequences:
            state = 0
            for token in sequence:
                state = self._extend(state, token)

        self.ends: list[list[tuple[int, int]]] = [[] for _ in self.moves]
        self.wholes: list[list[int]] = [[] for _ in self.moves]
        for sequence_id, sequence in enumerate(sequences):
            for state, end in self.matches(sequence):
                self.ends[state].append((sequence_id, end))
                if end == len(sequence):
                    self.wholes[state].append(sequence_id)
        states_by_length = sorted(
            range(1, len(self.moves)), key=self.lengths.__getitem__
        )
        for state in states_by_length:
            self.wholes[state] += self.wholes[self.links[state]]
        for state in reversed(states_by_length):
            self.ends[self.links[state]] += self.ends[state]

    def matches(self, tokens: Iterable[int]) -> Iterator[tuple[int, int]]:
        """Yield matching statistics: (state, length) of the longest match ending at each token."""
        transitions, state, length = self.moves, 0, 0
        for token in tokens:
            while state and token not in transitions[state]:
                state = self.links[state]
                length = self.lengths[state]
            if token in transitions[state]:
                state = transitions[state][token]
                length = length + 1
            yield state, length

    def _extend(self, last_state: int, token: int) -> int:
        """Extend the longest substring of `last_state` by `token` and return its state."""
        if token in self.moves[last_state]:
            return self._exact_target(last_state, token)
        new_state = self._add({}, 0, self.lengths[last_state] + 1)
        state = last_state
        while state >= 0 and token not in self.moves[state]:
            self.moves[state][token] = new_state
            state = self.links[state]
        if state >= 0:
            self.links[new_state] = self._exact_target(state, token)
        return new_state

    def _exact_target(self, state: int, token: int) -> int:
        """Return the target state for `token`, cloning it if it also covers longer substrings."""
        target = self.moves[state][token]
        length = self.lengths[state] + 1
        if self.lengths[target] == length:
            return target
        clone = self._add(dict(self.moves[target]), self.links[target], length)
        self.links[target] = clone
        while state >= 0 and self.moves[state].get(token) == target:
            self.moves[state][token] = clone
            state = self.links[state]
        return clone

    def _add(self, transitions: dict[int, int], suffix_link: int, length: int) -> int:
        self.moves.append(transitions)
        self.links.append(suffix_link)
        self.lengths.append(length)
        return len(self.moves) - 1
