"""Exact nearest-neighbor search over sparse vectors using a block-max inverted index.

Based on Ding and Suel, "Faster Top-k Document Retrieval Using Block-Max Indexes" (2011). Blocks cover the same
examples in every posting list, so one matrix product gives upper bounds for all of them. Lists too short to cover half
of the blocks store no block maxima and are always scanned in full, so the index size scales with the number of
postings regardless of vocabulary size. Long lists are ordered by block, then by example.
"""

from collections.abc import Callable

import numpy as np

from porchlight.llm.texts import sizes_to_offsets, concat_ranges

WeightFn = Callable[[slice], np.ndarray]
BLOCK_SIZE = 64

_INITIAL_BLOCKS = 16
_DECIMALS = 9


class BlockMaxIndex:
    """Inverted index of ``(example, term, weight)`` postings. Input must be sorted by example, with positive weights."""

    def __init__(
        self,
        examples: np.ndarray,
        terms: np.ndarray,
        weights: np.ndarray,
        term_count: int,
    ):
        sizes = count_occurrences(examples, int(examples.max(initial=0)) + 1)
        self._build(sizes, terms, weights.__getitem__, term_count, weights.dtype)

    @classmethod
    def weighed_singly(
        cls, sizes: np.ndarray, terms: np.ndarray, weight_fn: WeightFn, term_count: int
    ) -> "BlockMaxIndex":
        """Build an index of examples with ``sizes`` postings each, without materializing a second copy of the weights.

        ``weight_fn`` returns the float32 weights of one example, given its slice of ``terms``.
        """
        index = cls.__new__(cls)
        index._build(sizes, terms, weight_fn, term_count, np.dtype(np.float32))
        return index

    def _build(
        self,
        sizes: np.ndarray,
        terms: np.ndarray,
        weight_fn: WeightFn,
        term_count: int,
        dtype: np.dtype,
    ) -> None:
        list_lengths = count_occurrences(terms, term_count)
        example_ids = np.flatnonzero(sizes)
        starts = sizes_to_offsets(sizes)[example_ids]
        sizes = sizes[example_ids]
        self._blocks = -(-len(example_ids) // BLOCK_SIZE)
        is_long = 2 * list_lengths > self._blocks
        layout = _compute_block_layout(terms, weight_fn, is_long, starts, sizes)
        self._examples = example_ids[layout]
        self._rows = np.where(is_long, np.cumsum(is_long) - 1, -1).astype(np.int32)
        self._maxima = np.zeros((is_long.sum(), self._blocks), dtype)
        self._lists = sizes_to_offsets(list_lengths * ~is_long)
        self._short_slots = np.empty(
            self._lists[-1], np.min_scalar_type(len(example_ids))
        )
        self._short_weights = np.empty(self._lists[-1], dtype)
        self._long_rows = np.empty(
            list_lengths[is_long].sum(), np.min_scalar_type(is_long.sum())
        )
        self._long_weights = np.empty(len(self._long_rows), dtype)
        long_sizes = np.zeros((self._blocks, BLOCK_SIZE), np.int64)
        list_ends = self._lists.copy()
        write_offset = 0
        for block in range(self._blocks):
            members = layout[block * BLOCK_SIZE : (block + 1) * BLOCK_SIZE]
            postings = concat_ranges(starts[members], sizes[members])
            lanes = np.repeat(np.arange(len(members)), sizes[members])
            spans = map(slice, starts[members], starts[members] + sizes[members])
            block_terms = terms[postings]
            block_weights = np.concatenate([weight_fn(span) for span in spans])
            rows = self._rows[block_terms]
            long_idx = np.flatnonzero(rows >= 0)
            short_idx = np.flatnonzero(rows < 0)
            span, write_offset = slice(
                write_offset, write_offset + len(long_idx)
            ), write_offset + len(long_idx)
            self._long_rows[span], self._long_weights[span] = (
                rows[long_idx],
                block_weights[long_idx],
            )
            long_sizes[block] = np.bincount(lanes[long_idx], minlength=BLOCK_SIZE)
            np.maximum.at(
                self._maxima[:, block], rows[long_idx], block_weights[long_idx]
            )
            short_idx = short_idx[np.argsort(block_terms[short_idx])]
            unique_terms, counts = np.unique(block_terms[short_idx], return_counts=True)
            positions = concat_ranges(list_ends[unique_terms], counts)
            self._short_slots[positions], self._short_weights[positions] = (
                block * BLOCK_SIZE + lanes[short_idx],
                block_weights[short_idx],
            )
            list_ends[unique_terms] += counts
        self._long_starts = sizes_to_offsets(long_sizes.ravel())

    def nearest(
        self, terms: np.ndarray, weights: np.ndarray, count: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the top ``count`` examples by positive dot product, and their scores. Ties go to the lower index.

        Blocks are scanned in descending order of upper bound until no remaining block can affect the result.
        """
        rows = self._rows[terms]
        query = np.zeros(len(self._maxima))
        partial_scores = self._short_products(
            terms[rows < 0], weights[rows < 0].astype(np.float64)
        )
        rows, weights = rows[rows >= 0], weights[rows >= 0]
        query[rows] = weights
        # Inflate by the worst-case rounding error so that these remain valid upper bounds.
        long_bounds = (weights @ self._maxima[rows]) * (
            1 + (len(rows) + 1) * np.finfo(self._maxima.dtype).eps
        )
        max_partial = partial_scores.max(axis=1)
        bounds = max_partial + long_bounds
        threshold = (
            np.partition(max_partial, -count)[-count] if self._blocks >= count else 0
        )
        pending = np.argsort(-bounds)[: np.count_nonzero(bounds)]
        examples = np.empty(0, np.int64)
        scores = np.empty(0)
        batch_size = _INITIAL_BLOCKS
        while len(pending := pending[bounds[pending] >= threshold - 10**-_DECIMALS]):
            blocks = pending[:batch_size]
            pending = pending[batch_size:]
            batch_size = 2 * batch_size
            candidates = self.score_blocks(
                query,
                partial_scores,
                blocks,
                threshold - 10**-_DECIMALS - long_bounds[blocks].astype(np.float64),
            )
            examples, scores = map(np.concatenate, zip((examples, scores), candidates))
            if len(scores) >= count:
                threshold = max(threshold, np.partition(scores, -count)[-count])
        top_k = np.lexsort((examples, -scores))[:count]
        return examples[top_k], scores[top_k]

    def score_blocks(
        self,
        query: np.ndarray,
        partial_scores: np.ndarray,
        blocks: np.ndarray,
        min_scores: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the top-k candidates in the given blocks and their exact dot products.

        ``query`` has one weight per long list. ``partial_scores`` holds each example's score from the short lists.
        Examples whose partial score is below their block's entry in ``min_scores`` are pruned.
        """
        block_idx, lanes = np.nonzero(partial_scores[blocks] >= min_scores[:, None])
        slots = blocks[block_idx] * BLOCK_SIZE + lanes
        starts = self._long_starts[slots]
        sizes = self._long_starts[slots + 1] - starts
        postings = concat_ranges(starts, sizes)
        scores = partial_scores.take(slots).astype(np.float64)
        products = query.take(self._long_rows.take(postings)) * self._long_weights.take(
            postings
        )
        scores[sizes > 0] += np.add.reduceat(
            products, sizes_to_offsets(sizes)[:-1][sizes > 0]
        )
        return self._examples[slots[scores > 0]], scores[scores > 0].round(_DECIMALS)

    def _short_products(self, terms: np.ndarray, weights: np.ndarray) -> np.ndarray:
        """Return each example's partial dot product over the given short lists, with one row per block."""
        starts = self._lists[terms]
        sizes = self._lists[terms + 1] - starts
        postings = concat_ranges(starts, sizes)
        products = np.repeat(weights, sizes) * self._short_weights.take(postings)
        return np.bincount(
            self._short_slots.take(postings), products, self._blocks * BLOCK_SIZE
        ).reshape(-1, BLOCK_SIZE)


def count_occurrences(values: np.ndarray, size: int) -> np.ndarray:
    """Count occurrences like ``np.bincount``, but without making a 64-bit copy of the values."""
    counts = np.zeros(size, np.int64)
    np.add.at(counts, values, 1)
    return counts


def _compute_block_layout(
    terms: np.ndarray,
    weight_fn: WeightFn,
    is_long: np.ndarray,
    starts: np.ndarray,
    sizes: np.ndarray,
) -> np.ndarray:
    """Order examples so that those with similar top-weighted long-list postings share blocks, tightening the bounds."""
    top_postings = np.empty(len(starts), np.int64)
    max_weights = []
    for example, span in enumerate(map(slice, starts, starts + sizes)):
        weights = weight_fn(span) * is_long[terms[span]]
        max_idx = weights.argmax()
        top_postings[example] = span.start + max_idx
        max_weights.append(weights[max_idx])
    max_weights = np.array(max_weights)
    return np.lexsort(
        (
            -max_weights,
            terms[top_postings],
            np.ceil(np.log2(np.maximum(max_weights, 10**-_DECIMALS))),
        )
    )
