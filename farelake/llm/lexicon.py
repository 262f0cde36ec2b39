"""Fuzzy matching of possibly misspelled words against a lexicon."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from farelake.llm.batches import sizes_to_offsets, to_raw_bytes

MAX_EDITS = 2
_DEAD, _START, _UNKNOWN = 0, 1, -1
_MAX_TRANSITIONS = 2**22


def max_edit_distance(term: str) -> int:
    """Return the allowed edit distance: one for terms of 4-7 characters, two for longer terms.

    Shorter terms must match exactly, because fuzzy matching would give too many false positives.
    """
    return min(len(term) // 4, MAX_EDITS)


class LexiconMatcher:
    """Fuzzy matcher that intersects the terms' Levenshtein automata with the lexicon trie.

    A state is the set of trie nodes reachable from the input so far, each with its minimum edit
    distance. States and transitions are computed lazily and cached in a table, after which each
    character costs one lookup regardless of lexicon size. Matching is vectorized across words.
    """

    def __init__(self, terms: Sequence[str]) -> None:
        alphabet = sorted({ord(char) for term in terms for char in term})
        # Symbol 0 represents any character that does not occur in the lexicon.
        self._symbols = np.zeros(max(alphabet, default=0) + 2, np.int32)
        self._symbols[alphabet] = np.arange(1, len(alphabet) + 1)
        self._width = len(alphabet) + 1

        self._children: list[dict[int, int]] = [{}]
        self._budget = [MAX_EDITS]
        self._terms: dict[int, tuple[int, int]] = {}
        for term_id, term in enumerate(terms):
            self._terms[self._add_to_trie(term)] = term_id, max_edit_distance(term)
        self._forget_states()

    def match(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the index and edit distance of the closest term for each word.

        Ties resolve to the lowest index. The index is -1 if no term matches.
        """
        if self._table.size > _MAX_TRANSITIONS:
            self._forget_states()
        code_points = np.frombuffer(
            to_raw_bytes(words)[1].tobytes().decode().encode("utf-32-le"), "<u4"
        )
        symbols = self._symbols[np.minimum(code_points, len(self._symbols) - 1)]
        offsets = sizes_to_offsets(pc.utf8_length(words).to_numpy())

        states = np.full(len(words), _START, np.int64)
        active = np.flatnonzero(np.diff(offsets))
        position = 0
        while len(active):
            states[active] = self._advance(
                states[active], symbols[offsets[active] + position]
            )
            position += 1
            active = active[
                (states[active] != _DEAD)
                & (offsets[active] + position < offsets[active + 1])
            ]
        edits, term_ids = np.array(self._verdicts)[states].T
        return term_ids, edits

    def _add_to_trie(self, term: str) -> int:
        node = 0
        for char in term:
            node = self._children[node].setdefault(
                int(self._symbols[ord(char)]), len(self._children)
            )
            if node == len(self._children):
                self._children.append({})
                self._budget.append(0)
            self._budget[node] = max(self._budget[node], max_edit_distance(term))
        return node

    def _forget_states(self) -> None:
        self._states: list[frozenset[tuple[int, int]]] = []
        self._numbers: dict[frozenset[tuple[int, int]], int] = {}
        self._verdicts: list[tuple[int, int]] = []
        self._table = np.full((64, self._width), _UNKNOWN, np.int32)
        self._state([])
        self._state([(0, 0)])

    def _advance(self, states: np.ndarray, symbols: np.ndarray) -> np.ndarray:
        uncached = self._table[states, symbols] == _UNKNOWN
        for key in np.unique(
            states[uncached] * self._width + symbols[uncached]
        ).tolist():
            state, symbol = divmod(key, self._width)
            frontier = []
            for node, edits in self._states[state]:
                children = self._children[node]
                if symbol in children:
                    frontier.append((children[symbol], edits))
                if edits < self._budget[node]:
                    frontier += (
                        (inserted_or_substituted, edits + 1)
                        for inserted_or_substituted in (node, *children.values())
                    )
            next_state = self._state(frontier)
            self._table[state, symbol] = next_state
        return self._table[states, symbols]

    def _state(self, frontier: list[tuple[int, int]]) -> int:
        """Get or create the state id for these (node, edits) pairs plus all those reachable by deletions."""
        min_edits: dict[int, int] = {}
        while frontier:
            node, edits = frontier.pop()
            if edits < min_edits.get(node, self._budget[node] + 1):
                min_edits[node] = edits
                if edits < self._budget[node]:
                    frontier += (
                        (child, edits + 1) for child in self._children[node].values()
                    )

        state = frozenset(min_edits.items())
        if state not in self._numbers:
            self._numbers[state] = len(self._states)
            self._states.append(state)
            terminals = (
                (edits, *self._terms[node])
                for node, edits in state
                if node in self._terms
            )
            matches = (
                (edits, term_id)
                for edits, term_id, max_edits in terminals
                if edits <= max_edits
            )
            self._verdicts.append(min(matches, default=(0, -1)))
            if len(self._states) > len(self._table):
                self._table = np.vstack(
                    [self._table, np.full_like(self._table, _UNKNOWN)]
                )
        return self._numbers[state]
