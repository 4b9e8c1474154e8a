"""A word-level generalised suffix automaton that matches n-grams from many items in a single pass over a text."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from typing import NamedTuple


class SuffixAutomaton(NamedTuple):
    """Each state represents the word sequences with the same end positions in the items. State 0 is the empty root.

    ``longest`` is the length of a state's longest sequence, and ``link`` is its suffix link. ``windows`` maps each
    state that matches an n-gram to the n-gram size and item ids. ``report`` is the output link: the first such state
    on a state's suffix-link chain, including the state itself, or 0 if there is none.
    """

    edges: list[dict[bytes, int]]
    link: list[int]
    longest: list[int]
    windows: dict[int, tuple[int, set]]
    report: list[int]

    @classmethod
    def of(
        cls, items: Sequence[tuple[object, Sequence[bytes]]], ngram_size: int
    ) -> SuffixAutomaton:
        """Build an automaton from (item id, words) pairs. An item shorter than ``ngram_size`` is a single n-gram."""
        automaton = cls([{}], [0], [0], {}, [])
        for _, words in items:
            state = 0
            for word in words:
                state = automaton._extend(state, word)
        for item_id, words in items:
            automaton._mark_windows(item_id, words, min(ngram_size, len(words)))
        automaton.report.extend([0] * len(automaton.link))
        for state in sorted(
            range(len(automaton.link)), key=automaton.longest.__getitem__
        ):
            automaton.report[state] = (
                state
                if state in automaton.windows
                else automaton.report[automaton.link[state]]
            )
        return automaton

    def scan(self, words: Iterable[bytes]) -> tuple[list[tuple[int, int]], set, int]:
        """Return the word ranges of matched n-grams, their item ids, and the longest match length against any item."""
        edges, link, longest, windows, report = self
        ranges, matched_states = [], set()
        state = length = max_length = 0
        for end, word in enumerate(words, 1):
            while state and word not in edges[state]:
                state = link[state]
                length = longest[state]
            state = edges[state].get(word, 0)
            if not state:
                continue
            length += 1
            if length > max_length:
                max_length = length
            output_state = report[state]
            while output_state:
                ngram_size = windows[output_state][0]
                if ngram_size <= length:
                    ranges.append((end - ngram_size, end))
                    matched_states.add(output_state)
                output_state = report[link[output_state]]
        return (
            ranges,
            set().union(*(windows[output_state][1] for output_state in matched_states)),
            max_length,
        )

    def _extend(self, last: int, word: bytes) -> int:
        """Extend the automaton with ``word`` from state ``last`` and return the resulting state."""
        if word in self.edges[last]:
            return self._exact_successor(last, word)
        new_state = self._add_state({}, 0, self.longest[last] + 1)
        while word not in self.edges[last]:
            self.edges[last][word] = new_state
            if not last:
                return new_state
            last = self.link[last]
        self.link[new_state] = self._exact_successor(last, word)
        return new_state

    def _exact_successor(self, state: int, word: bytes) -> int:
        """Return the state whose longest sequence is that of ``state`` plus ``word``, cloning the target if needed."""
        target = self.edges[state][word]
        if self.longest[target] == self.longest[state] + 1:
            return target
        clone = self._add_state(
            dict(self.edges[target]), self.link[target], self.longest[state] + 1
        )
        self.link[target] = clone
        while self.edges[state].get(word) == target:
            self.edges[state][word] = clone
            state = self.link[state]
        return clone

    def _add_state(self, edges: dict[bytes, int], link: int, longest: int) -> int:
        self.edges.append(edges)
        self.link.append(link)
        self.longest.append(longest)
        return len(self.edges) - 1

    def _mark_windows(
        self, item_id: object, words: Sequence[bytes], ngram_size: int
    ) -> None:
        """Register an item's n-grams. A short item is its state's longest sequence, so no state mixes n-gram sizes."""
        state = 0
        for end, word in enumerate(words, 1):
            state = self.edges[state][word]
            while self.longest[self.link[state]] >= ngram_size:
                state = self.link[state]
            if end >= ngram_size:
                self.windows.setdefault(state, (ngram_size, set()))[1].add(item_id)
