"""Word-level suffix automaton (Blumer et al., 1985) that tracks each substring's first document."""

from collections.abc import Iterable, Iterator, Sequence
from typing import NamedTuple, Self


class SuffixAutomaton(NamedTuple):
    """Accepts all word-level substrings of the indexed passages. Fields are indexed by state."""

    moves: list[dict[bytes | None, int]]
    link: list[
        int
    ]  # suffix link: state of the longest suffix that also ends at other positions
    length: list[int]  # length of the longest substring that reaches this state
    first: list[
        int | None
    ]  # smallest id of a document containing this state's substrings

    @classmethod
    def of(cls, passages: Iterable[tuple[int, Sequence[bytes]]]) -> Self:
        """Build an automaton from ``(doc_id, words)`` pairs."""
        automaton, last = cls([{}], [-1], [0], [None]), 0
        # Insert in id order so each state is created by the first document with its substrings.
        for doc_id, words in sorted(passages, key=lambda passage: passage[0]):
            # The None sentinel never equals a word, so matches cannot cross passage boundaries.
            last = automaton._extend(last, [*words, None], doc_id)
        return automaton

    def matching_statistics(self, words: Iterable[bytes], doc_id: int) -> Iterator[int]:
        """Yield the longest match length ending at each word, among documents with a smaller id."""
        transitions, link, length, first_doc_id = self
        state = match_length = 0
        for word in words:
            while (target := transitions[state].get(word)) is None or first_doc_id[
                target
            ] >= doc_id:
                if not state:
                    break
                state = link[state]
                match_length = length[state]
            else:
                state, match_length = target, match_length + 1
            yield match_length

    def repeated_spans(
        self, words: Iterable[bytes], doc_id: int, min_length: int
    ) -> list[list[int]]:
        """Return the maximal word spans covered by matches of at least ``min_length`` words."""
        spans: list[list[int]] = []
        for end, match_length in enumerate(
            self.matching_statistics(words, doc_id), start=1
        ):
            if match_length < min_length:
                continue
            if spans and end - match_length <= spans[-1][1]:
                spans[-1][1] = end
            else:
                spans.append([end - match_length, end])
        return spans

    def _extend(self, last: int, words: Iterable[bytes | None], doc_id: int) -> int:
        transitions, link, length, first_doc_id = self
        for word in words:
            state, last = last, len(transitions)
            transitions.append({})
            link.append(0)
            length.append(length[state] + 1)
            first_doc_id.append(doc_id)
            while (
                state >= 0
                and (target := transitions[state].setdefault(word, last)) == last
            ):
                state = link[state]
            if state < 0:
                continue
            if length[target] == length[state] + 1:
                link[last] = target
                continue
            # Clone the target state, as it also represents longer substrings that do not end here.
            clone = len(transitions)
            transitions.append(transitions[target].copy())
            link.append(link[target])
            length.append(length[state] + 1)
            first_doc_id.append(first_doc_id[target])
            link[target] = link[last] = clone
            while state >= 0 and transitions[state][word] == target:
                transitions[state][word] = clone
                state = link[state]
        return last
