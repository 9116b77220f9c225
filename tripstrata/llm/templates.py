"""Text templates with optional and replaceable regions, compiled into a single word-level automaton.

Templates use the SPDX license template markup:

* ``<<beginOptional>> ... <<endOptional>>`` encloses optional text and may be nested.
* ``<<var;name="...";original="...";match="...">>`` is a replaceable region. If ``match`` lists plain phrases separated
  by ``|``, one of them must match. Otherwise it is a wildcard for up to ``MAX_REPLACED_WORDS`` words, or as many as
  fit in the ``.{m,n}`` character range of ``match``. The wildcard may be empty if ``match`` is ``.*`` or ``m`` is 0.

All other text is required and must match word for word, ignoring case, whitespace and punctuation.
"""

import re
from collections import defaultdict
from collections.abc import Iterator, Mapping
from typing import NamedTuple

import numpy as np

from tripstrata.llm.arrays import GOLDEN_RATIO
from tripstrata.llm.words import PUNCTUATION_SPLIT_TABLE, Words

MAX_REPLACED_WORDS = 30
MARKUP = re.compile(r"<<(beginOptional|endOptional|var)\b((?:\"[^\"]*\"|[^\">])*)>>")
PHRASE_LIST = re.compile(r"\(?([\w ,|-]+)\)?")
CHARACTER_RANGE = re.compile(r"\.\{(\d+),(\d+)\}")
ANY_WORD = None
START = 0


class Match(NamedTuple):
    """A template match covering the word range ``[start, stop)`` of a text."""

    label: str
    start: int
    stop: int


class TemplateAutomaton:
    """An epsilon-free nondeterministic finite automaton (NFA) that matches any of the given templates."""

    def __init__(self, templates: Mapping[str, str]) -> None:
        self._moves: list[dict[bytes | None, set[int]]] = [defaultdict(set)]
        self._labels: dict[int, str] = {}
        for label, template in templates.items():
            accepting_states = self._compile(template)
            if START in accepting_states:
                raise ValueError(f"the template {label!r} has no mandatory wording")
            self._labels |= dict.fromkeys(accepting_states, label)

    def _compile(self, template: str) -> set[int]:
        """Add a template to the NFA, tracking the end states of each prefix, and return its accepting states."""
        end_states = {START}
        optional_stack = []
        parts = MARKUP.split(template)
        for literal, tag, attributes in zip(parts[0::3], parts[1::3], parts[2::3]):
            end_states = self._add_phrase(end_states, literal)
            if tag == "var":
                pattern = re.search(r'match="([^"]*)"', attributes)
                end_states = self._add_replaceable(
                    end_states, pattern[1] if pattern else ".+"
                )
            elif tag == "beginOptional":
                optional_stack.append(end_states)
            elif optional_stack:
                end_states = end_states | optional_stack.pop()
            else:
                raise ValueError(
                    "a template closes an optional region that it did not open"
                )
        if optional_stack:
            raise ValueError("a template leaves an optional region open")
        return self._add_phrase(end_states, parts[-1])

    def _add_word(self, end_states: set[int], word: bytes | None) -> set[int]:
        for state in end_states:
            self._moves[state][word].add(len(self._moves))
        self._moves.append(defaultdict(set))
        return {len(self._moves) - 1}

    def _add_phrase(self, end_states: set[int], phrase: str) -> set[int]:
        for word in phrase.encode().translate(PUNCTUATION_SPLIT_TABLE).split():
            end_states = self._add_word(end_states, word)
        return end_states

    def _add_replaceable(self, end_states: set[int], pattern: str) -> set[int]:
        if phrases := PHRASE_LIST.fullmatch(pattern):
            return set().union(
                *(
                    self._add_phrase(end_states, phrase)
                    for phrase in phrases[1].split("|")
                )
            )
        char_range = CHARACTER_RANGE.fullmatch(pattern)
        may_be_empty = pattern == ".*" or (
            char_range is not None and int(char_range[1]) == 0
        )
        # Skip leading wildcards: words before the first literal are context, not part of the match.
        reachable = set(end_states) if may_be_empty else end_states & {START}
        frontier = end_states - {START}
        for _ in range(
            (int(char_range[2]) + 1) // 2 if char_range else MAX_REPLACED_WORDS
        ):
            frontier = self._add_word(frontier, ANY_WORD)
            reachable |= frontier
        return reachable

    def find(self, words: Words) -> list[list[Match]]:
        """Return each text's matches in order, keeping the longest match per template and start position."""
        matches = [[] for _ in words.counts]
        starts = self._possible_starts(words)
        for start, text_idx in zip(
            starts.tolist(), np.searchsorted(words.bounds, starts, "right") - 1
        ):
            offset, text_end = words.bounds[text_idx : text_idx + 2].tolist()
            stops = dict(self._run(words, start, text_end))
            matches[text_idx] += [
                Match(label, start - offset, stop - offset)
                for label, stop in sorted(stops.items())
            ]
        return matches

    def _run(self, words: Words, position: int, end: int) -> Iterator[tuple[str, int]]:
        states = {START}
        while states and position < end:
            word, position = words[position], position + 1
            transitions = [self._moves[state] for state in states]
            states = {
                state
                for edges in transitions
                for symbol in (word, ANY_WORD)
                for state in edges.get(symbol, ())
            }
            yield from (
                (self._labels[state], position)
                for state in states
                if state in self._labels
            )

    def _possible_starts(self, words: Words) -> np.ndarray:
        """Find positions from which the NFA accepts or makes two transitions, using a vectorized hash prefilter."""
        unigrams, bigrams = [], []
        for first_word, states in self._moves[START].items():
            next_words = {
                next_word for state in states for next_word in self._moves[state]
            }
            if ANY_WORD in next_words or states & self._labels.keys():
                unigrams.append(first_word)
            else:
                bigrams += [
                    word for next_word in next_words for word in (first_word, next_word)
                ]
        unigram_hashes, pair_hashes = (
            Words(terms, PUNCTUATION_SPLIT_TABLE).hashes()
            for terms in (unigrams, bigrams)
        )
        hashes = words.hashes()
        bigram_keys = pair_hashes[0::2] * GOLDEN_RATIO + pair_hashes[1::2]
        prefilter = np.zeros(1 << 16, bool)
        prefilter[np.append(unigram_hashes, pair_hashes[0::2]).astype(np.uint16)] = True
        starts = np.flatnonzero(prefilter[hashes.astype(np.uint16)])
        candidate_keys = hashes[starts] * GOLDEN_RATIO + hashes.take(
            starts + 1, mode="clip"
        )
        return starts[
            np.isin(hashes[starts], unigram_hashes)
            | np.isin(candidate_keys, bigram_keys)
        ]
