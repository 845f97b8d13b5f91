"""An Elias-Fano n-gram trie, based on Pibiri and Venturini, "Handling Massive N-Gram Datasets Efficiently" (2019).

An n-gram is a column of word ids, last word first, so a single traversal from the root finds a word's longest known
history. Each level stores monotone parent-to-child pointers and the children's labels. Labels are offset by the last
label of the previous sibling group, so all labels in a level form one increasing sequence.
"""

from collections.abc import Callable
from itertools import batched
from typing import NamedTuple

import numpy as np

from porchlight.llm.elias_fano import EliasFano, PackedIntegers
from porchlight.llm.texts import sizes_to_offsets

_SEARCHES_PER_STEP = 16_384


class TrieLevel(NamedTuple):
    """All n-grams of one order. ``labels`` starts with a sentinel 0."""

    pointers: EliasFano
    labels: EliasFano
    values: PackedIntegers

    def children(self, parents: np.ndarray, words: np.ndarray) -> np.ndarray:
        """Return the child position for each (parent, word) pair, or -1 if there is no such child."""
        start = self.pointers[parents]
        end = self.pointers[parents + 1]
        positions, is_match = self.labels.successor(self.labels[start] + words + 1)
        return np.where(is_match & (positions <= end), positions - 1, -1)


class NgramTrie(NamedTuple):
    """An n-gram trie. Word ids below ``listed`` are their own root positions; ``rare`` ids follow in sorted order."""

    listed: int
    rare: np.ndarray
    rare_counts: PackedIntegers
    levels: list[TrieLevel]

    def positions(self, ids: np.ndarray) -> np.ndarray:
        """Map word ids to root positions, using -1 for rare words that are not in the trie."""
        positions = ids.copy()
        is_rare = ids >= self.listed
        rare_ids, inverse = np.unique(ids[is_rare], return_inverse=True)
        indices = np.searchsorted(self.rare, rare_ids)
        is_present = np.searchsorted(self.rare, rare_ids, "right") > indices
        positions[is_rare] = np.where(is_present, self.listed + indices, -1)[inverse]
        return positions

    def longest_matches(self, ngrams: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Find the longest stored suffix of each n-gram, given as a column of root positions.

        Return the indices of the n-grams that match at least two words, and the value of each longest match.
        """
        values = np.zeros(ngrams.shape[1], np.int64)
        is_matched = np.zeros(ngrams.shape[1], bool)
        active_indices = np.flatnonzero(ngrams[0] >= 0)
        parents = ngrams[0][active_indices]
        for level, context_words in zip(self.levels, ngrams[1:]):
            is_known = context_words[active_indices] >= 0
            active_indices = active_indices[is_known]
            # Deduplicate and sort the (parent, word) keys so each is searched once and the level is read sequentially.
            lookup_keys, inverse = np.unique(
                parents[is_known] << 32 | context_words[active_indices],
                return_inverse=True,
            )
            key_batches = np.split(
                lookup_keys,
                range(_SEARCHES_PER_STEP, len(lookup_keys), _SEARCHES_PER_STEP),
            )
            children = np.concatenate(
                [
                    level.children(batch >> 32, batch & 0xFFFFFFFF)
                    for batch in key_batches
                ]
            )
            has_child = children[inverse] >= 0
            active_indices = active_indices[has_child]
            inverse = inverse[has_child]
            parents = children[inverse]
            values[active_indices], is_matched[active_indices] = (
                level.values[np.maximum(children, 0)][inverse],
                True,
            )
        return np.flatnonzero(is_matched), values[is_matched]

    def to_words(self) -> np.ndarray:
        """Serialize the trie to one uint64 array: ``listed``, the section count, section lengths, then the sections."""
        sections = [self.rare.view(np.uint64), self.rare_counts.words]
        for level in self.levels:
            sections += [
                *level.pointers.arrays,
                *level.labels.arrays,
                level.values.words,
            ]
        return np.concatenate(
            [
                np.array([self.listed, len(sections), *map(len, sections)], np.uint64),
                *sections,
            ]
        )

    @classmethod
    def from_words(cls, words: np.ndarray) -> "NgramTrie":
        """Return a zero-copy view of a trie serialized by ``to_words``, without decoding it."""
        lexicon_size, num_sections = words[:2].tolist()
        rare_ids, rare_counts, *level_sections = np.split(
            words[2 + num_sections :],
            sizes_to_offsets(words[2 : 2 + num_sections])[1:-1],
        )
        levels = [
            TrieLevel(
                EliasFano(*sections[:2]),
                EliasFano(*sections[2:4]),
                PackedIntegers(sections[4]),
            )
            for sections in batched(level_sections, 5)
        ]
        return cls(
            lexicon_size, rare_ids.view(np.int64), PackedIntegers(rare_counts), levels
        )


def build_trie(
    ngrams: np.ndarray,
    counts: np.ndarray,
    lexicon_size: int,
    build_root_states: Callable[[np.ndarray], np.ndarray],
    extend: Callable[
        [np.ndarray, np.ndarray, np.ndarray], tuple[np.ndarray, np.ndarray]
    ],
) -> NgramTrie:
    """Build a trie that indexes the given n-grams and all their suffixes.

    Callbacks compute the values level by level. ``build_root_states(rare_counts)`` returns a state column for each
    root position, and ``extend(parent_states, ngrams, counts)`` returns the next level's states and integer values.
    """
    positions = ngrams.astype(np.int32)
    is_rare = ngrams >= lexicon_size
    rare_ids, inverse = np.unique(ngrams[is_rare], return_inverse=True)
    positions[is_rare] = lexicon_size + inverse
    parents = positions[0].astype(np.int64)
    rare_counts = np.bincount(parents, counts, lexicon_size + len(rare_ids))[
        lexicon_size:
    ].astype(np.int64)
    states = build_root_states(rare_counts)
    levels = []
    for order, context_words in enumerate(positions[1:], 2):
        nodes, parents = np.unique(parents << 32 | context_words, return_inverse=True)
        node_parents = nodes >> 32
        labels = (nodes & 0xFFFFFFFF) + 1
        pointers = sizes_to_offsets(
            np.bincount(node_parents, minlength=states.shape[1])
        )
        is_last_sibling = np.diff(node_parents, append=-1) != 0
        labels += sizes_to_offsets(labels * is_last_sibling)[:-1]
        representative_indices = np.empty(len(nodes), np.int64)
        representative_indices[parents] = np.arange(len(parents))
        node_counts = np.bincount(parents, counts)
        states, values = extend(
            states.take(node_parents, axis=1),
            positions[:order].take(representative_indices, axis=1),
            node_counts,
        )
        levels.append(
            TrieLevel(
                EliasFano.of(pointers),
                EliasFano.of(np.append(0, labels)),
                PackedIntegers.of(values),
            )
        )
    return NgramTrie(lexicon_size, rare_ids, PackedIntegers.of(rare_counts), levels)
