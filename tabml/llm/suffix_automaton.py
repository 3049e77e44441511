"""A generalised suffix automaton over multiple word sequences."""

from collections.abc import Hashable, Iterable, Iterator, Sequence

_ROOT = 0


class SuffixAutomaton:
    """Accepts every word n-gram of any item, using at most two states per word.

    A state represents the n-grams that share the same end positions: its longest n-gram and all suffixes of it that are
    longer than the longest n-gram of its suffix link. An n-gram is therefore identified by its state and length.
    """

    def __init__(self, items: Iterable[tuple[Hashable, Sequence[bytes], int]]):
        """Index `(item_id, words, ngram_size)` tuples, where a match requires `ngram_size` consecutive words."""
        self._moves: list[dict[bytes, int]] = [{}]
        self._link, self._longest = [-1], [0]
        items = list(items)
        for _, words, _ in items:
            state = _ROOT
            for word in words:
                state = self._extend(state, word)

        self._names: dict[int, dict[int, set]] = {}
        for item_id, words, ngram_size in items:
            for state in self._states_of_runs(words, ngram_size):
                self._names.setdefault(state, {}).setdefault(ngram_size, set()).add(
                    item_id
                )
        self._nearest_named = [_ROOT] * len(self._link)
        for state in sorted(range(1, len(self._link)), key=self._longest.__getitem__):
            self._nearest_named[state] = (
                state
                if state in self._names
                else self._nearest_named[self._link[state]]
            )

    def hits(self, words: Iterable[bytes]) -> Iterator[tuple[int, int, int, set]]:
        """Stream words through the automaton, tracking the longest match ending at each position.

        Yields `(end, ngram_size, longest_match, item_ids)` for each hit, where `end` is the number of words read.
        """
        transitions = self._moves
        links = self._link
        max_lengths = self._longest
        output_links = self._nearest_named
        state = longest_match = 0
        for end, word in enumerate(words, 1):
            while state and word not in transitions[state]:
                state = links[state]
                longest_match = max_lengths[state]
            state = transitions[state].get(word, _ROOT)
            longest_match = longest_match + 1 if state else 0
            output_state = output_links[state]
            while output_state:
                for ngram_size, item_ids in self._names[output_state].items():
                    if ngram_size <= longest_match:
                        yield end, ngram_size, longest_match, item_ids
                output_state = output_links[links[output_state]]

    def _states_of_runs(self, words: Sequence[bytes], ngram_size: int) -> Iterator[int]:
        state = _ROOT
        for end, word in enumerate(words, 1):
            state = self._moves[state][word]
            while self._longest[self._link[state]] >= ngram_size:
                state = self._link[state]
            if end >= ngram_size:
                yield state

    def _extend(self, last_state: int, word: bytes) -> int:
        if word in self._moves[last_state]:
            return self._exact_target(last_state, word)
        new_state = self._add_state({}, _ROOT, self._longest[last_state] + 1)
        state = last_state
        while state >= 0 and word not in self._moves[state]:
            self._moves[state][word] = new_state
            state = self._link[state]
        if state >= 0:
            self._link[new_state] = self._exact_target(state, word)
        return new_state

    def _exact_target(self, state: int, word: bytes) -> int:
        """Return the state whose longest n-gram is that of `state` plus `word`, cloning the target if needed."""
        target = self._moves[state][word]
        if self._longest[target] == self._longest[state] + 1:
            return target
        clone = self._add_state(
            dict(self._moves[target]), self._link[target], self._longest[state] + 1
        )
        self._link[target] = clone
        while state >= 0 and self._moves[state].get(word) == target:
            self._moves[state][word] = clone
            state = self._link[state]
        return clone

    def _add_state(
        self, transitions: dict[bytes, int], suffix_link: int, max_length: int
    ) -> int:
        self._moves.append(transitions)
        self._link.append(suffix_link)
        self._longest.append(max_length)
        return len(self._link) - 1
