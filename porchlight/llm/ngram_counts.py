"""Executor-side tokenization, n-gram counting and smoothing for the language model."""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from xxhash import xxh3_64_intdigest

from porchlight.llm.texts import sizes_to_offsets, dictionary_encode_words

# A word's key is a 63-bit hash greater than any lexicon rank. The end token has the smallest key and always id 0.
END_KEY = 2**32
END = 0

_UNSEEN_COUNT = 0.1
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_ESCAPE = np.iinfo(np.int32).min


def tokenize(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the distinct token keys, each token's index into those keys, and the token offsets of each text."""
    words = dictionary_encode_words(pc.ascii_lower(texts))
    vocabulary = words.distinct.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    hashes = np.fromiter(map(xxh3_64_intdigest, vocabulary), np.uint64, len(vocabulary))
    keys = np.append(np.maximum(hashes >> 1, END_KEY + 1).view(np.int64), END_KEY)
    codes = np.insert(words.codes, words.bounds[1:], len(vocabulary))
    return keys, codes, words.bounds + np.arange(len(words.bounds))


def ngrams_at(ids: np.ndarray, positions: np.ndarray, order: int) -> np.ndarray:
    """Return the n-gram ending at each position as a column, last token first. Texts are left-padded with ``END``."""
    ngrams = np.stack([ids.take(positions - lag, mode="wrap") for lag in range(order)])
    for lag in range(2, order):
        ngrams[lag] *= ngrams[lag - 1] != END
    return ngrams


def mixed(*columns: np.ndarray) -> np.ndarray:
    """Combine several 64-bit columns into a non-negative hash."""
    state = np.zeros(len(columns[0]), np.uint64)
    for column in columns:
        state += column.view(np.uint64)
        state *= _HASH_MULTIPLIER
        state ^= state >> 29
    state >>= 1
    return state.view(np.int64)


def sum_ngram_counts(matrix: np.ndarray) -> np.ndarray:
    """Sum the counts of duplicate n-grams. Each column holds an n-gram followed by its count."""
    matrix = matrix.take(np.argsort(mixed(*matrix[:-1])), axis=1)
    group_starts = np.flatnonzero(
        np.append(True, (matrix[:-1, 1:] != matrix[:-1, :-1]).any(axis=0))
    )
    counts = np.diff(
        sizes_to_offsets(matrix[-1])[np.append(group_starts, matrix.shape[1])]
    )
    matrix = matrix.take(group_starts, axis=1)
    matrix[-1] = counts
    return matrix


def group_by_shard(shards: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each distinct shard with the indices at which it occurs, in ascending order."""
    indices = np.argsort(shards, kind="stable")
    boundaries = np.flatnonzero(np.diff(shards[indices])) + 1
    for start, stop in pairwise([0, *boundaries.tolist(), len(indices)]):
        yield int(shards[indices[start]]), indices[start:stop]


def pack_matrix(matrix: np.ndarray) -> bytes:
    """Serialize an int64 matrix as four compressed byte planes of int32 values, followed by any that overflow."""
    int32_values = matrix.astype("<i4")
    is_escaped = (int32_values != matrix) | (int32_values == _ESCAPE)
    int32_values[is_escaped] = _ESCAPE
    planes = int32_values.view(np.uint8).reshape(len(matrix), -1, 4).transpose(0, 2, 1)
    compressor = zstandard.ZstdCompressor(1).compressobj(planes.size)
    # Flush each plane as a separate zstd block so it gets its own entropy coding.
    flush_mode = zstandard.COMPRESSOBJ_FLUSH_BLOCK
    blocks = [
        compressor.compress(plane.tobytes()) + compressor.flush(flush_mode)
        for row in planes
        for plane in row
    ]
    return b"".join(
        [*blocks, compressor.flush(), matrix[is_escaped].astype("<i8").tobytes()]
    )


def unpack_matrix(packed: bytes, num_rows: int) -> np.ndarray:
    """Deserialize a matrix of ``num_rows`` rows produced by ``pack_matrix``."""
    decompressor = zstandard.ZstdDecompressor().decompressobj()
    planes = np.frombuffer(decompressor.decompress(packed), np.uint8).reshape(
        num_rows, 4, -1
    )
    int32_bytes = np.empty((num_rows, planes.shape[2], 4), np.uint8)
    for byte_index in range(4):
        int32_bytes[:, :, byte_index] = planes[:, byte_index]
    matrix = int32_bytes.view("<i4")[:, :, 0].astype(np.int64)
    matrix[matrix == _ESCAPE] = np.frombuffer(decompressor.unused_data, "<i8")
    return matrix


@dataclass(frozen=True)
class Lexicon:
    """Keys and counts of the most frequent tokens. Their ids are their ranks; any other token's id is its key."""

    keys: np.ndarray
    counts: np.ndarray
    tokens: int
    distinct: int

    def ids(self, keys: np.ndarray) -> np.ndarray:
        """Map token keys to token ids."""
        ranks, sorted_keys = self._by_key
        order = np.argsort(keys)
        indices = np.empty(len(keys), np.int64)
        indices[order] = np.minimum(
            np.searchsorted(sorted_keys, keys[order]), len(sorted_keys) - 1
        )
        return np.where(sorted_keys[indices] == keys, ranks[indices], keys)

    def probabilities(self, counts: np.ndarray) -> np.ndarray:
        """Return additively smoothed unigram probabilities, treating all unseen tokens as one unknown word."""
        return (counts + _UNSEEN_COUNT) / (
            self.tokens + _UNSEEN_COUNT * (self.distinct + 1)
        )

    @cached_property
    def _by_key(self) -> tuple[np.ndarray, np.ndarray]:
        ranks = np.argsort(self.keys)
        return ranks, self.keys[ranks]


@dataclass(frozen=True)
class Smoothing:
    """Count merging: ``P(w | h) = (P(w) + sum a(g) c(g w)) / (1 + sum a(g) c(g))`` over the suffixes ``g`` of ``h``.

    A context with expected count ``e``, estimated from its word frequencies, can be followed by about ``e ** growth``
    distinct words, so it needs proportionally more evidence: ``a = 1 / (strength * (1 + e) ** growth)``. Frequencies
    are floored at ``min_frequency``.

    A token's denominator depends only on the longest known n-gram that ends just before it. Each n-gram therefore
    stores a single value: its log numerator minus the next token's log denominator. These values sum to a text's
    log probability (as in Heafield et al., "Language Model Rest Costs and Space-Efficient Storage", 2012).
    Values are quantized to multiples of ``step``.
    """

    order: int = 3
    strength: float = 8.0
    growth: float = 0.8
    min_frequency: float = 1e-6
    step: float = 1 / 64

    def unigram_states(
        self, lexicon: Lexicon, counts: np.ndarray, is_end: np.ndarray | bool = False
    ) -> np.ndarray:
        """Return unigram numerators and denominators. The end token's denominator covers start-of-text contexts."""
        frequency = self._frequencies(lexicon, counts)
        weight = self._weights(lexicon, frequency) * np.where(is_end, self.order - 1, 1)
        return np.stack([lexicon.probabilities(counts), 1 + weight * counts])

    def extend(
        self,
        lexicon: Lexicon,
        states: np.ndarray,
        ngrams: np.ndarray,
        counts: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the states and quantized values of n-grams, given the states of their (n-1)-gram suffixes."""
        frequencies = np.append(
            self._frequencies(lexicon, lexicon.counts), self.min_frequency
        )
        context_frequency = frequencies.take(ngrams[1], mode="clip")
        for words, previous_words in pairwise(ngrams[1:]):
            context_frequency *= np.where(
                words == END, 1, frequencies.take(previous_words, mode="clip")
            )
        states[0] += self._weights(lexicon, context_frequency) * counts
        if len(ngrams) < self.order:
            context_frequency *= frequencies.take(ngrams[0], mode="clip")
            states[1] += (
                self._weights(lexicon, context_frequency) * counts * (ngrams[0] != END)
            )
        return states, self.quantize(states)

    def quantize(self, states: np.ndarray) -> np.ndarray:
        """Return each state's log10 ratio, rounded to an integer number of quantization steps."""
        return np.rint(np.log10(states[0] / states[1]) / self.step).astype(np.int64)

    def _frequencies(self, lexicon: Lexicon, counts: np.ndarray) -> np.ndarray:
        return np.maximum(counts / max(lexicon.tokens, 1), self.min_frequency)

    def _weights(self, lexicon: Lexicon, frequency: np.ndarray) -> np.ndarray:
        return (1 + lexicon.tokens * frequency) ** -self.growth / self.strength
