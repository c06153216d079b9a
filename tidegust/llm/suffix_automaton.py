"""A generalized suffix automaton that matches any word n-gram from a set of benchmark items."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence

_ROOT = 0


class SuffixAutomaton:
    """Finds the items' *windows* in a stream of word ids in a single pass.

    A window is ``window`` consecutive words of an item, or the entire item if it is shorter. Each
    state represents the n-grams that share the same end positions in the items, and has a suffix
    link to the state of their next shorter suffix. There are at most two states per item word.
    """

    def __init__(self, items: Iterable[tuple[str, Sequence[int]]], window: int):
        items = [(item_id, words) for item_id, words in items if words]
        self.shortest_window = min([window, *(len(words) for _, words in items)])
        self._edges: list[dict[int, int]] = [{}]
        self._link, self._length = [-1], [0]
        for _, words in items:
            state = _ROOT
            for word in words:
                state = self._extend(state, word)

        # State -> window length -> ids of the items that contain that window.
        self._windows: dict[int, dict[int, set[str]]] = {}
        for item_id, words in items:
            self._mark_windows(item_id, words, min(window, len(words)))
        # State -> nearest state with windows along its suffix links, including itself.
        self._nearest = [_ROOT] * len(self._link)
        for state in sorted(range(1, len(self._link)), key=self._length.__getitem__):
            inherited = self._nearest[self._link[state]]
            self._nearest[state] = state if state in self._windows else inherited

    def scan(self, words: Iterable[int]) -> Iterator[tuple[int, int, int, set[str]]]:
        """Yield (start, end, length of the longest match ending there, item ids) per window match."""
        edges = self._edges
        link = self._link
        nearest = self._nearest
        state, match_length = _ROOT, 0
        for end, word in enumerate(words, 1):
            while state != _ROOT and word not in edges[state]:
                state = link[state]
                match_length = self._length[state]
            state = edges[state].get(word, _ROOT)
            match_length = 0 if state == _ROOT else match_length + 1
            output_state = nearest[state]
            while output_state != _ROOT:
                for length, item_ids in self._windows[output_state].items():
                    if length <= match_length:
                        yield end - length, end, match_length, item_ids
                output_state = nearest[link[output_state]]

    def _extend(self, last: int, word: int) -> int:
        """Extend the prefix at state ``last`` by one word and return the resulting state."""
        if word in self._edges[last]:
            return self._solid_target(last, word)
        new_state = self._add_state({}, _ROOT, self._length[last] + 1)
        while last >= 0 and word not in self._edges[last]:
            self._edges[last][word] = new_state
            last = self._link[last]
        if last >= 0:
            self._link[new_state] = self._solid_target(last, word)
        return new_state

    def _solid_target(self, source: int, word: int) -> int:
        """Return a transition's target state, cloning it if it also represents longer n-grams."""
        target = self._edges[source][word]
        length = self._length[source] + 1
        if self._length[target] == length:
            return target
        clone = self._add_state(dict(self._edges[target]), self._link[target], length)
        self._link[target] = clone
        while source >= 0 and self._edges[source].get(word) == target:
            self._edges[source][word] = clone
            source = self._link[source]
        return clone

    def _add_state(self, edges: dict[int, int], link: int, length: int) -> int:
        self._edges.append(edges)
        self._link.append(link)
        self._length.append(length)
        return len(self._link) - 1

    def _mark_windows(self, item_id: str, words: Sequence[int], length: int) -> None:
        state = _ROOT
        for end, word in enumerate(words, 1):
            state = self._edges[state][word]
            while self._length[self._link[state]] >= length:
                state = self._link[state]
            if end >= length:
                self._windows.setdefault(state, {}).setdefault(length, set()).add(
                    item_id
                )
