"""A word-level suffix automaton (Blumer et al., 1985) for finding repeated substrings."""

from collections.abc import Hashable, Iterable, Sequence
from typing import NamedTuple


class SuffixAutomaton(NamedTuple):
    """Each state's transitions (``moves``), suffix link and longest substring length.

    ``lone`` holds the states whose substrings occur exactly once in the passages.
    """

    moves: list[dict]
    links: list[int]
    lengths: list[int]
    lone: set[int]

    @classmethod
    def of(
        cls, passages: Iterable[tuple[Sequence[Hashable], int]]
    ) -> "SuffixAutomaton":
        """Build the automaton in linear time from ``(words, occurrence count)`` pairs."""
        transitions = [{}]
        links = [-1]
        lengths = [0]
        unique_states = set()
        last = 0
        for passage_id, (words, count) in enumerate(passages):
            # The passage id is a sentinel found in no text, so matches cannot span two passages.
            for word in (*words, passage_id):
                state, last = last, len(transitions)
                transitions.append({})
                links.append(0)
                lengths.append(lengths[state] + 1)
                if count == 1:
                    unique_states.add(last)
                while (
                    state >= 0
                    and (target := transitions[state].setdefault(word, last)) == last
                ):
                    state = links[state]
                if state < 0:
                    continue
                if lengths[target] == lengths[state] + 1:
                    links[last] = target
                    continue
                clone = len(transitions)
                transitions.append(transitions[target].copy())
                links.append(links[target])
                lengths.append(lengths[state] + 1)
                links[target] = links[last] = clone
                while state >= 0 and transitions[state][word] == target:
                    transitions[state][word] = clone
                    state = links[state]
        # A suffix link's target also has the end positions of its source, so it is not unique.
        return cls(transitions, links, lengths, unique_states.difference(links))

    def repeated_spans(
        self, words: Iterable[Hashable], min_words: int
    ) -> list[list[int]]:
        """Return the maximal ``[start, end]`` spans covered by repeats of ``min_words`` or more.

        Scans ``words`` to compute matching statistics: at each position, the length of the
        longest substring ending there that occurs more than once in the passages.
        """
        transitions, links, lengths, unique_states = self
        spans, state, match_length = [], 0, 0
        for end, word in enumerate(words, 1):
            while state and word not in transitions[state]:
                state = links[state]
                match_length = lengths[state]
            state = transitions[state].get(word, 0)
            match_length += state > 0
            if match_length < min_words:
                continue
            repeat_length = (
                lengths[links[state]] if state in unique_states else match_length
            )
            if repeat_length < min_words:
                continue
            if spans and end - repeat_length <= spans[-1][1]:
                spans[-1][1] = end
            else:
                spans.append([end - repeat_length, end])
        return spans
