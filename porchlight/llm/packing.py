"""Pack tokenized documents into training sequences, splitting only documents that exceed the sequence length.

Bin packing follows Csirik et al., "On the Sum-of-Squares Algorithm for Bin Packing" (2006). Token ids are stored in
binary columns as little-endian unsigned 32-bit integers, the format that a data loader memory-maps.
"""

import math
from collections.abc import Iterable, Iterator, Sequence
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from porchlight.llm.staging import stored
from porchlight.llm.texts import (
    sizes_to_offsets,
    to_binary_array,
    iter_chunks,
    select_id_and_text,
    concat_ranges,
)
from porchlight.llm.token_ids import TokenEncoder

SEQUENCE_LENGTH = 2048
PIECES_PER_GROUP = 16_384

_PIECES_SCHEMA = "doc_id long, piece int, start long, length long, ids binary"
_CHUNK_BYTES = 32 << 20
_NO_BIN = 1 << 40
_LAST_RESORT_COST = _NO_BIN // 2


def split_into_pieces(
    docs: DataFrame,
    tokenizer_path: str,
    *,
    length: int = SEQUENCE_LENGTH,
    end_id: int = 0,
) -> DataFrame:
    """Tokenize each document, append ``end_id`` and split the ids into pieces of ``length`` tokens.

    Only a document's last piece may be shorter. The result has ``doc_id``, ``piece`` (zero-based), ``start``,
    ``length`` and ``ids``. A null or empty text yields only the end id. Rows are processed independently, so null
    doc ids pass through and duplicate rows produce duplicate pieces.
    """
    if length < 1:
        raise ValueError("a sequence must have room for a token")
    definition = Path(tokenizer_path).read_text(encoding="utf-8")
    return select_id_and_text(docs).mapInArrow(
        partial(_tokenize_and_split, definition, length, end_id), _PIECES_SCHEMA
    )


def pack_pieces(
    pieces_df: DataFrame,
    *,
    length: int = SEQUENCE_LENGTH,
    pieces_per_group: int = PIECES_PER_GROUP,
) -> DataFrame:
    """Assign each piece a ``sequence_id`` and a contiguous ``offset``, replacing any columns with those names.

    Pieces are distributed evenly into groups of about ``pieces_per_group``, regardless of their ids and lengths. Each
    group is packed independently, ordered by descending length, then ``doc_id`` and ``piece``. Other columns are
    preserved, so drop ``ids`` first if only the layout is needed. Empty input produces an empty result.
    """
    rows_df = stored(
        pieces_df.drop("sequence_id", "offset").select(F.struct("*").alias("row"))
    )
    num_groups = max(1, -(-rows_df.count() // pieces_per_group))
    bucketed_df = rows_df.withColumn(
        "group", F.pmod(F.xxhash64(F.monotonically_increasing_id()), num_groups)
    )
    output_schema = (
        StructType([rows_df.schema["row"]])
        .add("sequence_id", "long")
        .add("offset", "long")
    )
    packed_df = bucketed_df.groupBy("group").applyInArrow(
        lambda group: _pack_group(group, length), output_schema
    )
    return packed_df.select("row.*", "sequence_id", "offset")


def assemble_sequences(packed_df: DataFrame) -> DataFrame:
    """Return one row per ``sequence_id`` with the concatenated ``ids`` and the start ``offsets`` of its pieces."""
    grouped_df = packed_df.groupBy("sequence_id").agg(
        F.sort_array(F.collect_list(F.struct("offset", "ids"))).alias("parts")
    )
    ids = F.aggregate(
        "parts.ids", F.lit(b""), lambda acc, piece_ids: F.concat(acc, piece_ids)
    )
    return grouped_df.select(
        "sequence_id", ids.alias("ids"), F.col("parts.offset").alias("offsets")
    )


def pack_bins_offline(
    sizes: Sequence[int], capacity: int
) -> tuple[list[int], list[int]]:
    """Run ``pack_sum_of_squares`` for the offline case, where all items are known up front.

    The online algorithm opens bins to keep a variety of gaps for future items, which wastes space if none arrive.
    This tries two values of ``free_bins``, the lower bound implied by the total size and zero, and returns the
    packing that uses fewer bins.
    """
    packings = (
        pack_sum_of_squares(sizes, capacity, free_bins)
        for free_bins in (math.ceil(sum(sizes) / capacity), 0)
    )
    return min(packings, key=lambda packing: max(packing[0], default=0))


def pack_sum_of_squares(
    sizes: Sequence[int], capacity: int, free_bins: float = math.inf
) -> tuple[list[int], list[int]]:
    """Return each item's bin and offset, placing items in order to greedily minimize the sum of ``open(gap) ** 2``.

    ``open(gap)`` is the number of partially filled bins with that much remaining capacity. Ties go to the tightest
    fit. Once ``free_bins`` bins are in use, a new one is opened only for an item that fits in no existing bin.
    """
    bins_by_gap = [[] for _ in range(capacity)]
    # Change in the objective when a bin is removed from or added to a gap size. New and full bins are not counted.
    remove_cost = np.full(capacity + 1, _NO_BIN)
    add_cost = np.ones(capacity + 1, np.int64)
    add_cost[0] = 0
    bins, offsets, num_bins = [], [], 0
    for size in sizes:
        if not 0 < size <= capacity:
            raise ValueError(
                f"a piece of {size} tokens cannot go into a sequence of {capacity}"
            )
        remove_cost[capacity] = 0 if num_bins < free_bins else _LAST_RESORT_COST
        new_gap = int((remove_cost[size:] + add_cost[:-size]).argmin())
        gap = new_gap + size
        bins.append(num_bins if gap == capacity else bins_by_gap[gap].pop())
        offsets.append(capacity - gap)
        num_bins += gap == capacity
        bins_by_gap[new_gap].append(bins[-1])
        for changed_gap in {gap, new_gap} - {0, capacity}:
            count = len(bins_by_gap[changed_gap])
            remove_cost[changed_gap], add_cost[changed_gap] = (
                1 - 2 * count if count else _NO_BIN
            ), 1 + 2 * count
    return bins, offsets


def _pack_group(group: pa.Table, length: int) -> pa.Table:
    rows = group["row"].combine_chunks()
    rows = rows.take(
        pc.sort_indices(
            rows,
            [("length", "descending"), ("doc_id", "ascending"), ("piece", "ascending")],
        )
    )
    bins, offsets = pack_bins_offline(rows.field("length").to_pylist(), length)
    first_sequence_id = group["group"][0].as_py() << 32
    return pa.table(
        {
            "row": rows,
            "sequence_id": first_sequence_id + np.array(bins),
            "offset": np.array(offsets),
        }
    )


def _tokenize_and_split(
    definition: str, length: int, end_id: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    encoder = TokenEncoder(definition)
    for chunk in iter_chunks(batches, "text", _CHUNK_BYTES):
        for row_slice, ids, offsets in encoder.encode(chunk["text"]):
            yield _pieces(
                chunk["doc_id"][row_slice],
                np.insert(ids, offsets[1:], end_id),
                np.diff(offsets) + 1,
                length,
            )


def _pieces(
    doc_ids: pa.Array, ids: np.ndarray, doc_lengths: np.ndarray, length: int
) -> pa.RecordBatch:
    piece_counts = -(-doc_lengths // length)
    doc_indices = np.repeat(np.arange(len(doc_lengths)), piece_counts)
    piece_indices = concat_ranges(np.zeros_like(piece_counts), piece_counts)
    piece_lengths = np.minimum(
        length, doc_lengths[doc_indices] - piece_indices * length
    )
    return pa.record_batch(
        {
            "doc_id": doc_ids.take(doc_indices),
            "piece": piece_indices.astype(np.int32),
            "start": piece_indices * length,
            "length": piece_lengths,
            "ids": to_binary_array(ids, sizes_to_offsets(piece_lengths)).cast(
                pa.binary()
            ),
        }
    )
