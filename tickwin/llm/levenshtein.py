"""Fuzzy-match words to lexicon terms by edit distance.

Each word is a Levenshtein automaton, simulated with one bitmask per edit distance (Wu and Manber,
"Fast text searching allowing errors", CACM 1992): bit ``i`` of mask ``k`` is set if the input so
far is within ``k`` edits of the word's first ``i`` letters. The automata traverse the lexicon trie
in batches, and each prunes a branch as soon as no term in it can match.
"""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa

from tickwin.llm import arrays
from tickwin.llm.words import to_code_points

MAX_EDIT_DISTANCE = 2

# Ensures that a matching word, including edits, fits in a 64-bit mask.
MAX_TERM_LENGTH = 60

_STATE_BATCH_SIZE = 1 << 16


def allowed_edits(term: str) -> int:
    """Return the edit limit for ``term``. Short terms get 0, as they resemble ordinary words."""
    return min(max(len(term) - 1, 0) // 4, MAX_EDIT_DISTANCE)


class LexiconTrie:
    """Trie of terms, with nodes ordered by depth, then lexicographically, so siblings are adjacent."""

    def __init__(self, terms: Sequence[str]):
        if not all(0 < len(term) <= MAX_TERM_LENGTH for term in terms):
            raise ValueError(f"a term has 1 to {MAX_TERM_LENGTH} characters")
        prefixes = {""} | {
            term[: size + 1] for term in terms for size in range(len(term))
        }
        prefixes = sorted(prefixes, key=lambda prefix: (len(prefix), prefix))
        node_by_prefix = {prefix: node for node, prefix in enumerate(prefixes)}
        parents = [node_by_prefix[prefix[:-1]] for prefix in prefixes[1:]]
        self._children = np.bincount(
            np.array(parents, np.int64), minlength=len(prefixes)
        )
        self._first_child = 1 + arrays.lengths_to_offsets(self._children)[:-1]
        last_letters = [0, *(ord(prefix[-1]) for prefix in prefixes[1:])]
        self._alphabet, self._letter = np.unique(last_letters, return_inverse=True)

        # Per-subtree pruning bounds: the maximum edits and a bitmask of matchable word lengths.
        self._edits = np.zeros(len(prefixes), np.int64)
        self._lengths = np.zeros(len(prefixes), np.uint64)
        self._term = np.full(len(prefixes), -1)
        self._allowed = np.array(list(map(allowed_edits, terms)), np.int64)
        for term_id, (term, edits) in enumerate(zip(terms, self._allowed.tolist())):
            path = [node_by_prefix[term[:size]] for size in range(len(term) + 1)]
            self._edits[path] = np.maximum(self._edits[path], edits)
            self._lengths[path] |= ((2 << 2 * edits) - 1) << (len(term) - edits)
            self._term[path[-1]] = term_id

    def closest(self, words: pa.Array) -> pa.StructArray:
        """Return each word's closest ``term`` (-1 if none) and ``edits``; earlier terms win ties."""
        radix = len(self._allowed) + 1
        best = np.full(len(words), (MAX_EDIT_DISTANCE + 1) * radix)
        batch_size = max(1, 8 * _STATE_BATCH_SIZE // len(self._alphabet))
        for start in range(0, len(words), batch_size):
            for word_ids, term_ids, edits in self._matches(
                words[start : start + batch_size]
            ):
                np.minimum.at(best, start + word_ids, edits * radix + term_ids + 1)
        columns = (best % radix - 1).astype(np.int32), (best // radix).astype(np.int8)
        return pa.StructArray.from_arrays(columns, ["term", "edits"])

    def _matches(
        self, words: pa.Array
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield batches of word indices, term indices and edit distances for all matches."""
        letter_masks, accept_bits = self._automata(words)
        word_ids = np.flatnonzero(accept_bits & self._lengths[0])
        initial_state = np.array(
            [(2 << edits) - 1 for edits in range(MAX_EDIT_DISTANCE + 1)], np.uint64
        )
        stack = [
            (
                word_ids,
                np.zeros_like(word_ids),
                np.repeat(initial_state[:, None], len(word_ids), axis=1),
            )
        ]
        while stack:
            word_ids, nodes, states = stack.pop()
            parents = arrays.parent_indices(self._children[nodes])
            word_ids = word_ids[parents]
            nodes = arrays.concat_ranges(
                self._first_child[nodes], self._children[nodes]
            )
            states = _read(
                states.take(parents, axis=1),
                letter_masks[word_ids, self._letter[nodes]],
            )
            max_edit_states = states[self._edits[nodes], np.arange(len(nodes))] & (
                2 * accept_bits[word_ids] - 1
            )
            active = np.flatnonzero(
                (max_edit_states != 0)
                & (accept_bits[word_ids] & self._lengths[nodes] != 0)
            )
            word_ids = word_ids[active]
            nodes = nodes[active]
            states = states.take(active, axis=1)

            terminals = np.flatnonzero(self._term[nodes] >= 0)
            term_ids = self._term[nodes[terminals]]
            edits = (states[:, terminals] & accept_bits[word_ids[terminals]] == 0).sum(
                axis=0
            )
            is_match = edits <= self._allowed[term_ids]
            yield word_ids[terminals[is_match]], term_ids[is_match], edits[is_match]
            for batch_slice in arrays.slice_by_size(
                self._children[nodes], _STATE_BATCH_SIZE
            ):
                stack.append(
                    (word_ids[batch_slice], nodes[batch_slice], states[:, batch_slice])
                )

    def _automata(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each word's letter position masks and accept bit (0 if the word is too long)."""
        code_points, lengths = to_code_points(words)
        word_ids = arrays.parent_indices(lengths)
        positions = arrays.concat_ranges(1, lengths).astype(np.uint64)
        letter_ids = np.searchsorted(self._alphabet, code_points).clip(
            max=len(self._alphabet) - 1
        )
        is_valid = (self._alphabet[letter_ids] == code_points) & (positions < 63)
        masks = np.zeros((len(words), len(self._alphabet)), np.uint64)
        np.add.at(
            masks.ravel(),
            (word_ids * masks.shape[1] + letter_ids)[is_valid],
            1 << positions[is_valid],
        )
        return masks, np.where(lengths < 63, 1 << lengths.clip(max=62), 0).astype(
            np.uint64
        )


def _read(states: np.ndarray, letter_mask: np.ndarray) -> np.ndarray:
    """Advance the states by one letter, allowing a match, insertion, substitution or deletion."""
    next_states = (states << 1) & letter_mask
    for edits in range(1, len(states)):
        next_states[edits] |= states[edits - 1] | (
            (states[edits - 1] | next_states[edits - 1]) << 1
        )
    return next_states
