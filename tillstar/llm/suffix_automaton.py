"""A word-level suffix automaton that tracks the earliest document containing each substring."""

from collections.abc import Hashable, Iterable, Iterator, Sequence


class SuffixAutomaton:
    """Accepts every contiguous word sequence in the given passages, using at most two states per word."""

    def __init__(self, passages: Iterable[tuple[int, Sequence[Hashable]]]):
        """Build the automaton from ``(doc_id, words)`` pairs, which must be sorted by ascending id."""
        transitions = [{}]
        suffix_links = [-1]
        lengths = [0]
        first_doc_ids = [0]
        last = 0
        for doc_id, words in passages:
            # None is a sentinel that occurs in no text, so matches cannot cross passage boundaries.
            for word in (*words, None):
                state, last = last, len(transitions)
                transitions.append({})
                suffix_links.append(0)
                lengths.append(lengths[state] + 1)
                first_doc_ids.append(doc_id)
                while (
                    state >= 0
                    and (target := transitions[state].setdefault(word, last)) == last
                ):
                    state = suffix_links[state]
                if state < 0:
                    continue
                if lengths[target] == lengths[state] + 1:
                    suffix_links[last] = target
                    continue
                clone = len(transitions)
                transitions.append(transitions[target].copy())
                suffix_links.append(suffix_links[target])
                lengths.append(lengths[state] + 1)
                first_doc_ids.append(first_doc_ids[target])
                suffix_links[target] = suffix_links[last] = clone
                while state >= 0 and transitions[state][word] == target:
                    transitions[state][word] = clone
                    state = suffix_links[state]
        self._states = transitions, suffix_links, lengths, first_doc_ids

    def matching_statistics(self, words: Iterable[Hashable], doc_id: int) -> list[int]:
        """Return the length of the longest match ending at each word, among documents with a smaller id."""
        transitions, suffix_links, lengths, first_doc_ids = self._states
        state = length = 0
        match_lengths = []
        for word in words:
            while True:
                target = transitions[state].get(word)
                if target and first_doc_ids[target] < doc_id:
                    state, length = target, length + 1
                    break
                if not state:
                    break
                state = suffix_links[state]
                length = lengths[state]
            match_lengths.append(length)
        return match_lengths

    def maximal_spans(
        self, words: Sequence[Hashable], doc_id: int, min_words: int
    ) -> Iterator[tuple[int, int]]:
        """Yield ``(start, end)`` for each match of at least ``min_words`` that cannot be extended left or right."""
        match_lengths = self.matching_statistics(words, doc_id)
        for end, length in enumerate(match_lengths, 1):
            if length >= min_words and (
                end == len(match_lengths) or match_lengths[end] <= length
            ):
                yield end - length, end
