"""Bit-sliced Hamming distance search: each machine word holds one bit position for a block of 64 fingerprints."""

import numpy as np

from porchlight.llm.texts import concat_ranges, slice_by_budget

BITS = LANES = 64

_ALL_LANES = np.uint64(2**LANES - 1)
_PLANES_BETWEEN_CHECKS = 8
_BLOCKS_PER_STEP = 16_384


def to_bit_planes(fingerprints: np.ndarray) -> np.ndarray:
    """Transpose into bit planes: bit ``lane`` of ``planes[bit, block]`` is that ``bit`` of fingerprint ``64 * block + lane``."""
    bits = _unpack_bits(np.pad(fingerprints, (0, -len(fingerprints) % LANES)))
    return np.packbits(np.ascontiguousarray(bits.T), axis=1, bitorder="little").view(
        "<u8"
    )


def find_within_radius(
    planes: np.ndarray,
    probes: np.ndarray,
    blocks: np.ndarray,
    lane_masks: np.ndarray,
    radius: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Compare each probe with the selected lanes of its block. Return the matching probes' indices and lane masks.

    The 64 distances of a comparison accumulate in parallel in bit-sliced counters, one word per counter bit. Counters
    are biased to overflow when the distance exceeds the radius, and a comparison exits early once all lanes overflow.
    """
    counter_width = max(1, radius.bit_length())
    bias = 2**counter_width - 1 - radius
    counter_bits = [
        np.full(len(probes), _ALL_LANES * (bias >> i & 1)) for i in range(counter_width)
    ]
    probe_indices = np.arange(len(probes))
    for bit in range(0, BITS, 2):
        diff_a, diff_b = (
            planes[plane].take(blocks) ^ -(probes >> plane & 1)
            for plane in (bit, bit + 1)
        )
        # A carry-save adder adds two planes to the least significant counter bit, so only one carry propagates.
        partial_sum = diff_a ^ diff_b
        carry = diff_a & diff_b | partial_sum & counter_bits[0]
        counter_bits[0] ^= partial_sum
        for i in range(1, counter_width):
            counter_bits[i], carry = counter_bits[i] ^ carry, counter_bits[i] & carry
        lane_masks = lane_masks & ~carry
        if (bit + 2) % _PLANES_BETWEEN_CHECKS == 0:
            active = np.flatnonzero(lane_masks)
            probe_indices, probes, blocks, lane_masks, *counter_bits = (
                arr[active]
                for arr in (probe_indices, probes, blocks, lane_masks, *counter_bits)
            )
            if not len(active):
                break
    return probe_indices, lane_masks


def cluster_fingerprints(
    fingerprints: np.ndarray, starts: np.ndarray, stops: np.ndarray, radius: int
) -> np.ndarray:
    """Link each fingerprint to those within ``radius`` in its index range. Return the lowest index in its connected component.

    Edges are merged into a union-find forest in batches of blocks, so memory does not grow with the number of matching pairs.
    """
    planes = to_bit_planes(fingerprints)
    roots = np.arange(len(fingerprints))
    block_counts = np.where(
        starts < stops, (stops - 1) // LANES - starts // LANES + 1, 0
    )
    for batch in slice_by_budget(block_counts, _BLOCKS_PER_STEP):
        probe_indices = np.repeat(
            np.arange(batch.start, batch.stop), block_counts[batch]
        )
        blocks = concat_ranges(starts[batch] // LANES, block_counts[batch])
        lanes_before_start = np.maximum(
            starts[probe_indices] - blocks * LANES, 0
        ).astype(np.uint64)
        lanes_after_stop = np.maximum(
            (blocks + 1) * LANES - stops[probe_indices], 0
        ).astype(np.uint64)
        range_masks = (_ALL_LANES << lanes_before_start) & (
            _ALL_LANES >> lanes_after_stop
        )
        matches, match_masks = find_within_radius(
            planes, fingerprints[probe_indices], blocks, range_masks, radius
        )
        rows, lanes = np.nonzero(_unpack_bits(match_masks))
        roots = _merge(
            roots, probe_indices[matches][rows], blocks[matches][rows] * LANES + lanes
        )
    return roots


def _unpack_bits(words: np.ndarray) -> np.ndarray:
    return np.unpackbits(
        words.astype("<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little"
    )


def _merge(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    while (roots_differ := roots[left] != roots[right]).any():
        left = roots[left[roots_differ]]
        right = roots[right[roots_differ]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while (roots[roots] != roots).any():
            roots = roots[roots]
    return roots
