"""Lowest-cost path search over the lattice of a word's subword segmentations.

Nodes are byte offsets and edges are pieces. Costs are integers, so that sums and ties are exact.
"""

from collections.abc import Mapping
from functools import cached_property
from itertools import chain

import numpy as np
import pyarrow as pa

from porchlight.llm.texts import sizes_to_offsets, raw_bytes, slice_by_budget

NO_PATH_COST = 1 << 60

# This byte never occurs in UTF-8, so it terminates every trie traversal.
_SEPARATOR = 0xFF
_MAX_BATCHED_WORD_BYTES = 256
_BYTES_PER_BATCH = 1 << 18


class Lattice:
    """Segments words using a ``piece bytes -> (id, cost)`` vocabulary, which must have an entry for every byte."""

    def __init__(self, pieces: Mapping[bytes, tuple[int, int]]):
        self._pieces = pieces

    def forward(self, word: bytes) -> list[int]:
        """Return the Viterbi cost of each prefix of the word."""
        prefix_costs = [0]
        for end in range(1, len(word) + 1):
            prefix_costs.append(
                min(
                    [
                        prefix_costs[start] + cost
                        for start, _, cost in self._edges_into(word, end)
                    ]
                )
            )
        return prefix_costs

    def cheapest_paths(self, word: bytes, count: int) -> list[tuple[int, list[int]]]:
        """Return the cost and ids of the ``count`` lowest-cost segmentations, using backward A* search.

        The forward costs are an exact heuristic, so each agenda entry's priority is the cost of a complete path, and
        the agenda can be pruned to the number of paths still needed. Ties go to the entry nearest the start.
        """
        prefix_costs = self.forward(word)
        agenda = [(prefix_costs[-1], len(word), None)]
        paths = []
        while agenda and len(paths) < count:
            total_cost, end, tail = agenda.pop(0)
            if end == 0:
                paths.append((total_cost, _linked_list_to_ids(tail)))
                continue
            suffix_cost = total_cost - prefix_costs[end]
            edges = self._edges_into(word, end)
            agenda += [
                (prefix_costs[start] + cost + suffix_cost, start, (piece_id, tail))
                for start, piece_id, cost in edges
            ]
            agenda.sort(key=lambda entry: entry[:2])
            del agenda[count - len(paths) :]
        return paths

    def viterbi(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the flattened best-path ids, per-word offsets, and each word's cost margin to its second-best path."""
        data, offsets = raw_bytes(words)
        sizes = np.diff(offsets)
        short_indices = np.flatnonzero(sizes <= _MAX_BATCHED_WORD_BYTES)
        long_indices = np.flatnonzero(sizes > _MAX_BATCHED_WORD_BYTES)
        batches = (
            words.take(short_indices[chunk])
            for chunk in slice_by_budget(sizes[short_indices], _BYTES_PER_BATCH)
        )
        results = [self._viterbi_side_by_side(batch) for batch in batches]
        long_word_paths = [
            self.cheapest_paths(data[offsets[i] : offsets[i + 1]].tobytes(), 2)
            for i in long_indices
        ]
        results.append(
            (
                np.fromiter(
                    chain.from_iterable(paths[0][1] for paths in long_word_paths),
                    np.int32,
                ),
                np.array([len(paths[0][1]) for paths in long_word_paths], np.int64),
                np.array(
                    [
                        paths[1][0] - paths[0][0] if paths[1:] else NO_PATH_COST
                        for paths in long_word_paths
                    ],
                    np.int64,
                ),
            )
        )
        ids, counts, margins = map(np.concatenate, zip(*results))
        order = np.argsort(np.concatenate([short_indices, long_indices]), kind="stable")
        ordered_ids = pa.LargeListArray.from_arrays(sizes_to_offsets(counts), ids).take(
            order
        )
        return (
            ordered_ids.values.to_numpy(),
            ordered_ids.offsets.to_numpy(),
            margins[order],
        )

    def _viterbi_side_by_side(
        self, words: pa.Array
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Run Viterbi vectorized across words, one byte position per step. Return ids, per-word counts and margins."""
        children, node_ids, node_costs, node_sizes = self._trie
        data, offsets = raw_bytes(words)
        symbols = np.insert(data, offsets, _SEPARATOR)
        sizes = np.diff(offsets)
        word_starts = offsets[:-1] + np.arange(len(words))
        best_costs, second_costs = np.full((2, len(symbols)), NO_PATH_COST)
        best_costs[word_starts], backpointers = 0, np.zeros(len(symbols), np.int64)
        for position in range(sizes.max()):
            ends = word_starts[sizes > position] + position
            prefix_costs = best_costs[ends]
            nodes = np.zeros(len(ends), np.int64)
            while len(ends):
                nodes = children.take(nodes * 256 + symbols.take(ends + 1))
                matched = np.flatnonzero(nodes)
                ends = ends[matched] + 1
                prefix_costs = prefix_costs[matched]
                nodes = nodes[matched].astype(np.int64)
                new_costs = prefix_costs + node_costs[nodes]
                old_costs = best_costs[ends]
                second_costs[ends] = np.minimum(
                    second_costs[ends], np.maximum(new_costs, old_costs)
                )
                improved = np.flatnonzero(new_costs < old_costs)
                best_costs[ends[improved]], backpointers[ends[improved]] = (
                    new_costs[improved],
                    nodes[improved],
                )
        on_path = np.zeros(len(symbols), bool)
        margins = np.full(len(words), NO_PATH_COST)
        active_words = np.arange(len(words))
        ends = word_starts + sizes
        while len(active_words):
            on_path[ends] = True
            margins[active_words] = np.minimum(
                margins[active_words], second_costs[ends] - best_costs[ends]
            )
            ends = ends - node_sizes[backpointers[ends]]
            unfinished = ends > word_starts[active_words]
            active_words = active_words[unfinished]
            ends = ends[unfinished]
        return (
            node_ids[backpointers[on_path]],
            np.add.reduceat(on_path, word_starts, dtype=np.int64),
            margins,
        )

    def _edges_into(self, word: bytes, end: int) -> list[tuple[int, int, int]]:
        """Return the start, id and cost of each piece that ends at offset ``end``."""
        edges, suffixes = [], self._endings
        for start in range(end - 1, -1, -1):
            piece = suffixes.get(word[start:end])
            if piece is None:
                break
            if piece:
                edges.append((start, *piece))
        return edges

    @cached_property
    def _endings(self) -> dict[bytes, tuple[int, ...]]:
        """The vocabulary, plus an empty entry for every piece suffix that is not itself a piece."""
        return {
            piece[start:]: ()
            for piece in self._pieces
            for start in range(1, len(piece))
        } | self._pieces

    @cached_property
    def _trie(self) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """The trie's transition table by node and byte (0 if no child), and each node's piece id, cost and depth."""
        prefixes = sorted(
            {piece[:size] for piece in self._pieces for size in range(len(piece) + 1)}
        )
        nodes = {prefix: node for node, prefix in enumerate(prefixes)}
        children = np.zeros(256 * len(nodes), np.min_scalar_type(len(nodes)))
        children[[256 * nodes[prefix[:-1]] + prefix[-1] for prefix in prefixes[1:]]] = (
            np.arange(1, len(nodes))
        )
        children[_SEPARATOR] = 0
        ids, costs = np.array(
            [self._pieces.get(prefix, (0, NO_PATH_COST)) for prefix in prefixes]
        ).T
        return (
            children,
            ids.astype(np.int32),
            costs.copy(),
            np.array([len(prefix) for prefix in prefixes]),
        )


def _linked_list_to_ids(tail: tuple | None) -> list[int]:
    ids = []
    while tail is not None:
        piece_id, tail = tail
        ids.append(piece_id)
    return ids
