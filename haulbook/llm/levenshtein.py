"""Fuzzy lexicon lookup by intersecting each word's Levenshtein automaton with the lexicon's trie.

A word's automaton has one state per (letters consumed, edits used) pair. The states for each edit count are stored as
a bitmask, so a transition takes a few shifts, vectorized across all words. The trie is traversed depth-first, and a
word is pruned from a branch as soon as its automaton has no active states.
"""

from collections.abc import Iterable
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

MAX_EDITS = 2
MAX_TERM_LETTERS = 28

# Longer words are more than MAX_EDITS away from every term, so only stems can match them and truncation is safe.
_MAX_SCANNED_LETTERS = MAX_TERM_LETTERS + MAX_EDITS + 1


@dataclass(frozen=True)
class Term:
    text: str
    max_edits: int = 0
    is_stem: bool = False  # matches any word that has this text as an exact prefix

    def __post_init__(self):
        if not (
            0 < len(self.text) <= MAX_TERM_LETTERS and 0 <= self.max_edits <= MAX_EDITS
        ):
            raise ValueError(
                f"a term has 1 to {MAX_TERM_LETTERS} letters and allows at most {MAX_EDITS} edits"
            )


@dataclass
class _Node:
    children: dict[str, "_Node"] = field(default_factory=dict)
    terms: list[int] = field(
        default_factory=list
    )  # indices of the terms that end at this node
    max_edits: int = 0  # maximum edit distance allowed by any term in this subtree


class LexiconTrie:
    def __init__(self, terms: Iterable[Term]):
        self.terms = tuple(terms)
        self._root = _Node()
        for term_index, term in enumerate(self.terms):
            node = self._root
            for letter in term.text:
                node = node.children.setdefault(letter, _Node())
                node.max_edits = max(node.max_edits, term.max_edits)
            node.terms.append(term_index)

    def closest(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each word's closest term index (lowest on a tie, -1 if nothing matches) and its edit distance."""
        lengths = np.minimum(
            pc.utf8_length(words).to_numpy(), _MAX_SCANNED_LETTERS
        ).astype(np.uint32)
        match_masks = self._letter_places(words)
        valid_mask = (np.uint64(2) << lengths).astype(np.uint32) - np.uint32(1)
        radix = len(self.terms) + 1
        best_matches = np.full(len(words), (MAX_EDITS + 1) * radix)

        initial_states = [
            valid_mask & np.uint32(2 ** (edits + 1) - 1)
            for edits in range(MAX_EDITS + 1)
        ]
        stack = [(self._root, np.arange(len(words)), initial_states)]
        while stack:
            node, word_indices, states = stack.pop()
            for term_index in node.terms:
                term = self.terms[term_index]
                for edits in range(1 if term.is_stem else term.max_edits + 1):
                    accepted = word_indices[
                        (
                            states[0]
                            if term.is_stem
                            else states[edits] >> lengths[word_indices]
                        )
                        != 0
                    ]
                    best_matches[accepted] = np.minimum(
                        best_matches[accepted], edits * radix + term_index + 1
                    )
            for letter, child in node.children.items():
                next_states = _advance_states(
                    states[: child.max_edits + 1],
                    match_masks[letter][word_indices],
                    valid_mask[word_indices],
                )
                if len(active := np.flatnonzero(next_states[-1])):
                    stack.append(
                        (
                            child,
                            word_indices[active],
                            [state[active] for state in next_states],
                        )
                    )
        edits, term_ordinals = np.divmod(best_matches, radix)
        return term_ordinals - 1, edits

    def _letter_places(self, words: pa.Array) -> dict[str, np.ndarray]:
        """Map each letter of the lexicon to per-word bitmasks of the states reachable by matching that letter."""
        alphabet = sorted({letter for term in self.terms for letter in term.text})
        code_points = (
            np.array(words.to_pylist(), f"U{_MAX_SCANNED_LETTERS}")
            .view(np.uint32)
            .reshape(-1, _MAX_SCANNED_LETTERS)
        )
        row_by_code_point = np.zeros(
            max([code_points.max(initial=0), *map(ord, alphabet)]) + 1, np.int32
        )
        row_by_code_point[[ord(letter) for letter in alphabet]] = np.arange(
            1, len(alphabet) + 1
        )
        masks = np.zeros((len(alphabet) + 1, len(words)), np.uint32)
        for position in range(_MAX_SCANNED_LETTERS):
            word_indices = np.flatnonzero(code_points[:, position])
            masks[
                row_by_code_point[code_points[word_indices, position]], word_indices
            ] |= np.uint32(2 << position)
        return dict(zip(alphabet, masks[1:]))


def _advance_states(
    states: list[np.ndarray], match_mask: np.ndarray, valid_mask: np.ndarray
) -> list[np.ndarray]:
    """Advance the automata by one term letter, applying match, insertion, substitution and deletion transitions."""
    next_states = [states[0] << 1 & match_mask]
    for lower_edit_state, state in zip(states, states[1:]):
        next_states.append(
            (
                state << 1 & match_mask
                | lower_edit_state
                | (lower_edit_state | next_states[-1]) << 1
            )
            & valid_mask
        )
    return next_states
