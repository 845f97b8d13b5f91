"""Compressed integer sequences, searchable without decompression and stored as memory-mappable 64-bit word arrays."""

from functools import cached_property

import numpy as np

# Lookup table of the set-bit positions in each byte value, in ascending order.
_SET_BITS = (
    np.argsort(1 - (np.arange(256)[:, None] >> np.arange(8) & 1), axis=1, kind="stable")
    .astype(np.int8)
    .ravel()
)


class PackedIntegers:
    """Fixed-width bit-packed integers, stored as the bit width, the minimum, then each value's delta from the minimum."""

    def __init__(self, words: np.ndarray):
        self.words = words
        self._width, self._least = words[:2].view(np.int64).tolist()

    @classmethod
    def of(cls, values: np.ndarray) -> "PackedIntegers":
        """Pack values using the smallest bit width that covers their range."""
        min_value = int(values.min()) if len(values) else 0
        deltas = (values - min_value).astype(np.uint64)
        width = int(deltas.max(initial=0)).bit_length()
        words = np.zeros(4 + len(values) * width // 64, np.uint64)
        words[:2].view(np.int64)[:] = width, min_value
        word_idx, shift = _bit_offsets(np.arange(len(values)), width)
        np.add.at(words, word_idx, deltas << shift)
        np.add.at(words, word_idx + 1, deltas >> 1 >> 63 - shift)
        return cls(words)

    def __getitem__(self, positions: np.ndarray) -> np.ndarray:
        word_idx, shift = _bit_offsets(positions, self._width)
        bits = (
            self.words.take(word_idx) >> shift
            | self.words.take(word_idx + 1) << 1 << 63 - shift
        )
        return (bits & 2**self._width - 1).view(np.int64) + self._least


class EliasFano:
    """Elias-Fano encoding of a non-decreasing sequence, using about ``2 + log2(max_value / length)`` bits per value.

    The low bits of each value are bit-packed. The high bits are unary-coded: value ``i`` sets bit ``high + i``.
    """

    def __init__(self, upper: np.ndarray, lower: np.ndarray):
        self.arrays = upper, lower
        self._low_bits = int(upper[0])
        self._unary = upper[1:].view(np.uint8)
        self._low = PackedIntegers(lower)

    @classmethod
    def of(cls, values: np.ndarray) -> "EliasFano":
        """Encode a non-decreasing sequence of non-negative values."""
        low_bits = max(
            0, (int(values.max(initial=0)) // max(1, len(values))).bit_length() - 1
        )
        bit_positions = (values >> low_bits) + np.arange(len(values))
        unary = np.zeros(64 * (int(bit_positions.max(initial=0)) // 64 + 2), bool)
        unary[bit_positions] = True
        upper = np.concatenate(
            [
                [np.uint64(low_bits)],
                np.packbits(unary, bitorder="little").view(np.uint64),
            ]
        )
        return cls(upper, PackedIntegers.of(values & 2**low_bits - 1).words)

    def __len__(self) -> int:
        return int(self._ones_before[-1])

    def __getitem__(self, positions: np.ndarray) -> np.ndarray:
        high = _select(self._unary, self._ones_before, positions) - positions
        return high << self._low_bits | self._low[positions]

    def successor(self, targets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """For each target, return the first position with a value >= the target, and whether it is an exact match."""
        max_high = int(self._zeros_before[-1]) - 1
        high = np.minimum(targets >> self._low_bits, max_high)
        low = targets & 2**self._low_bits - 1
        # The h-th zero terminates the bucket of values with high bits h, so only the low bits need a binary search.
        start = np.where(high > 0, self._count_through(np.maximum(high - 1, 0)), 0)
        end = self._count_through(high)
        is_match = np.zeros(len(targets), bool)
        active = np.flatnonzero(start < end)
        while len(active):
            left, right = start[active], end[active]
            middle = left + right >> 1
            difference = self._low[middle] - low[active]
            is_match[active[difference == 0]] = True
            start[active] = left = np.where(difference < 0, middle + 1, left)
            end[active] = right = np.where(difference < 0, right, middle)
            active = active[left < right]
        return start, is_match

    def _count_through(self, high: np.ndarray) -> np.ndarray:
        return _select(self._unary, self._zeros_before, high, flip=0xFF) - high

    @cached_property
    def _ones_before(self) -> np.ndarray:
        return np.cumulative_sum(
            np.bitwise_count(self._unary), dtype=np.int64, include_initial=True
        )

    @cached_property
    def _zeros_before(self) -> np.ndarray:
        return 8 * np.arange(len(self._ones_before)) - self._ones_before


def _bit_offsets(positions: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    bits = positions * width + 128
    return bits >> 6, (bits & 63).view(np.uint64)


def _select(
    data: np.ndarray, prefix_counts: np.ndarray, ranks: np.ndarray, flip: int = 0
) -> np.ndarray:
    """Return the position of the set bit with each rank, after XORing each byte of ``data`` with ``flip``."""
    byte_idx = np.searchsorted(prefix_counts, ranks, "right") - 1
    byte_values = (data.take(byte_idx) ^ flip).astype(np.int64)
    return 8 * byte_idx + _SET_BITS.take(
        8 * byte_values + ranks - prefix_counts.take(byte_idx)
    )
