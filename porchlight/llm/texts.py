"""Texts inside a task: chunks of bounded size, and their words as arrays."""

from collections.abc import Callable, Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

CHUNK_BYTES = 4 << 20

_SPLIT_BYTES = 1 << 20


class EncodedWords(NamedTuple):
    """The words of some texts. Text ``i`` is ``distinct[codes[bounds[i]:bounds[i + 1]]]``."""

    distinct: pa.Array
    codes: np.ndarray
    bounds: np.ndarray


def null_to_empty(text: Column | str) -> Column:
    """The text, with null read as empty."""
    return F.coalesce(text, F.lit(""))


def select_id_and_text(docs: DataFrame) -> DataFrame:
    """Only ``doc_id``, as a long, and ``text``, which is never null."""
    return docs.select(
        F.col("doc_id").cast("long").alias("doc_id"),
        null_to_empty("text").alias("text"),
    )


def apply_text_udf(
    describe: Callable[[pa.Array], pa.Array],
    result_type: str,
    text: Column | str,
    chunk_bytes: int = CHUNK_BYTES,
) -> Column:
    """A column that ``describe`` computes from chunks of whole texts. It gets null texts as empty ones."""

    @F.arrow_udf(result_type)
    def describe_texts(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            for part in slice_by_budget(
                pc.binary_length(texts).to_numpy(), chunk_bytes
            ):
                yield describe(texts[part])
            release_memory()

    return describe_texts(null_to_empty(text))


def iter_chunks(
    batches: Iterable[pa.RecordBatch], column: str, chunk_bytes: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """The rows in runs whose ``column`` holds at most ``chunk_bytes``. A larger row comes alone."""
    for batch in batches:
        for part in slice_by_budget(
            pc.binary_length(batch[column]).fill_null(0).to_numpy(), chunk_bytes
        ):
            yield batch[part]
        release_memory()


def release_memory() -> None:
    """Hand back what Arrow has freed. Its allocator would keep it, and NumPy's cannot reuse it."""
    pa.default_memory_pool().release_unused()


def slice_by_budget(sizes: np.ndarray, budget: int) -> Iterator[slice]:
    """Consecutive runs of items whose sizes add up to at most ``budget``, or of one larger item."""
    bounds = sizes_to_offsets(sizes)
    start = 0
    while start < len(sizes):
        stop = max(
            start + 1, int(np.searchsorted(bounds, bounds[start] + budget, "right")) - 1
        )
        yield slice(start, stop)
        start = stop


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Where each of some consecutive runs starts, and where the last one ends."""
    return np.cumulative_sum(sizes, dtype=np.int64, include_initial=True)


def offsets_to_segment_ids(bounds: np.ndarray) -> np.ndarray:
    """For each item of some consecutive runs, the number of its run."""
    return np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The ranges ``start, ..., start + size - 1``, one after the other."""
    bounds = sizes_to_offsets(sizes)
    return np.repeat(starts - bounds[:-1], sizes) + np.arange(bounds[-1])


def raw_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of some strings end to end, without a copy, and the bounds of each string in them."""
    values = values.cast(pa.large_binary())
    _, offsets, data = values.buffers()
    bounds = np.frombuffer(offsets, np.int64, len(values) + 1, 8 * values.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]],
        bounds - bounds[0],
    )


def to_binary_array(data: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """The runs of an array as binary values, without a copy."""
    offsets = pa.py_buffer(bounds.astype(np.int64) * data.itemsize)
    return pa.Array.from_buffers(
        pa.large_binary(), len(bounds) - 1, [None, offsets, pa.py_buffer(data)]
    )


def split_on_whitespace(texts: pa.Array) -> pa.Array:
    """Each text's runs of anything but ASCII white space; null where there are none."""
    trimmed = pc.ascii_trim_whitespace(texts)
    return pc.ascii_split_whitespace(pc.if_else(pc.equal(trimmed, ""), None, trimmed))


def dictionary_encode_words(texts: pa.Array) -> EncodedWords:
    """The same words, with each spelling stored once so that costly steps run once for it.

    Small parts are split first and their spellings merged, which needs less memory and suits the processor's cache.
    """
    spellings, codes, counts = [], [], []
    for part in slice_by_budget(pc.binary_length(texts).to_numpy(), _SPLIT_BYTES):
        lists = split_on_whitespace(texts[part])
        encoded = lists.flatten().dictionary_encode()
        spellings.append(encoded.dictionary)
        codes.append(encoded.indices.to_numpy())
        counts.append(np.diff(lists.offsets))
    merged = pa.concat_arrays(spellings).dictionary_encode()
    release_memory()
    renumbered = np.split(
        merged.indices.to_numpy(), np.cumsum([len(part) for part in spellings])
    )
    codes = np.concatenate([new.take(old) for new, old in zip(renumbered, codes)])
    return EncodedWords(
        merged.dictionary, codes, sizes_to_offsets(np.concatenate(counts))
    )


def expand_word_values(
    words: EncodedWords, values: np.ndarray, bounds: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Replace every word by its spelling's run of ``values``. Also gives the bounds of each word's run."""
    data, byte_bounds = raw_bytes(to_binary_array(values, bounds).take(words.codes))
    return data.view(values.dtype), byte_bounds // values.itemsize
