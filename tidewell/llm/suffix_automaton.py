"""A generalised suffix automaton: the minimal state machine that recognises every substring of a set of sequences.

See Blumer et al., "The smallest automaton recognizing the subwords of a text", 1985. A state represents substrings with
the same end positions. They are suffixes of one another, and its suffix link points to the next shorter suffix's state.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

ROOT = 0


@dataclass(frozen=True)
class SuffixAutomaton:
    """Stores each state's transitions (``moves``), suffix link (``links``) and longest substring length (``lengths``).

    ``windows[state][size]`` holds the indices of the sequences that have the state's substring of length ``size`` as a
    window. ``nearest[state]`` is the first state with windows on the suffix link path, including the state itself.
    """

    moves: list[dict[int, int]]
    links: list[int]
    lengths: list[int]
    windows: dict[int, dict[int, set[int]]]
    nearest: list[int]

    @classmethod
    def of(
        cls, sequences: Sequence[Sequence[int]], window_sizes: Sequence[int]
    ) -> "SuffixAutomaton":
        """Build the automaton and index each sequence's sliding windows, using its entry in ``window_sizes``."""
        automaton = cls([{}], [-1], [0], {}, [])
        for sequence in sequences:
            state = ROOT
            for symbol in sequence:
                state = automaton._extend(state, symbol)
        automaton._mark(sequences, window_sizes)
        return automaton

    def scan(self, symbols: Sequence[int]) -> Iterator[tuple[int, int, int, int]]:
        """Yield (end position, longest match length at that position, state, window size) for each window match."""
        moves = self.moves
        links = self.links
        lengths = self.lengths
        nearest = self.nearest
        state = match_length = 0
        for end, symbol in enumerate(symbols, 1):
            while state != ROOT and symbol not in moves[state]:
                state = links[state]
                match_length = lengths[state]
            if symbol in moves[state]:
                state, match_length = moves[state][symbol], match_length + 1
            output_state = nearest[state]
            while output_state != ROOT:
                yield from (
                    (end, match_length, output_state, size)
                    for size in self.windows[output_state]
                    if size <= match_length
                )
                output_state = nearest[links[output_state]]

    def _add(self, moves: dict[int, int], link: int, length: int) -> int:
        self.moves.append(moves)
        self.links.append(link)
        self.lengths.append(length)
        return len(self.moves) - 1

    def _extend(self, state: int, symbol: int) -> int:
        """Extend the longest substring of ``state`` with ``symbol`` and return the resulting state."""
        if symbol in self.moves[state]:
            return self._solid_move(state, symbol)
        new_state = self._add({}, ROOT, self.lengths[state] + 1)
        while state >= 0 and symbol not in self.moves[state]:
            self.moves[state][symbol] = new_state
            state = self.links[state]
        if state >= 0:
            self.links[new_state] = self._solid_move(state, symbol)
        return new_state

    def _solid_move(self, state: int, symbol: int) -> int:
        """Follow a transition, first cloning the target state if it also represents longer substrings."""
        target = self.moves[state][symbol]
        if self.lengths[target] == self.lengths[state] + 1:
            return target
        clone = self._add(
            dict(self.moves[target]), self.links[target], self.lengths[state] + 1
        )
        self.links[target] = clone
        while state >= 0 and self.moves[state].get(symbol) == target:
            self.moves[state][symbol] = clone
            state = self.links[state]
        return clone

    def _mark(
        self, sequences: Sequence[Sequence[int]], window_sizes: Sequence[int]
    ) -> None:
        for sequence_index, (sequence, size) in enumerate(zip(sequences, window_sizes)):
            state = ROOT
            for end, symbol in enumerate(sequence, 1):
                state = self.moves[state][symbol]
                while self.lengths[self.links[state]] >= size:
                    state = self.links[state]
                if end >= size:
                    self.windows.setdefault(state, {}).setdefault(size, set()).add(
                        sequence_index
                    )
        self.nearest.extend([ROOT] * len(self.moves))
        for state in sorted(range(1, len(self.moves)), key=self.lengths.__getitem__):
            self.nearest[state] = (
                state if state in self.windows else self.nearest[self.links[state]]
            )
