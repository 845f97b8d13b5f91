"""Near-duplicate detection with SimHash: documents are linked if their fingerprints are within a Hamming radius.

The search is exact. The bits are split into bands, and two close fingerprints must agree on all but ``radius`` of
them, so they land in the same bucket, keyed by their shared bands (Manku et al., "Detecting Near-Duplicates for Web
Crawling", 2007). Fingerprints are deduplicated before the search, large buckets are split into tiles of bounded size,
and tasks compare bit planes and return a spanning forest rather than all matching pairs.
"""

from collections.abc import Iterable, Iterator
from functools import partial
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from porchlight.functions import ids
from porchlight.llm.bit_planes import BITS, cluster_fingerprints
from porchlight.llm.staging import stored, join_lookup
from porchlight.llm.texts import (
    concat_ranges,
    raw_bytes,
    apply_text_udf,
    split_on_whitespace,
)
from porchlight.operators.identity import connected_components
from porchlight.operators.keyed import first_per_key

SHINGLE_WORDS = 4
HAMMING_RADIUS = 4
TILE_SIZE = 32_768

_SEED = 42
_CHUNK_BYTES = 1 << 20
_SHINGLES_PER_STEP = 1 << 18
_MEAN_BUCKET_SIZE = 2048
_BITS_OF_BYTE = (np.arange(256)[:, None] >> np.arange(8) & 1).astype(float)
# A fingerprint's role in a tile pair: probe side, target side, or both when the tile is compared with itself.
_PROBE, _BOTH, _TARGET = range(3)


def simhash(text: Column | str, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Return the 64-bit SimHash as a long. A bit is set if it is set in over half of the shingles' XXH64 hashes.

    Only ASCII letters are lowercased, and every occurrence of a shingle counts. Text shorter than ``shingle_words``
    words is a single shingle. Null or blank text has fingerprint zero.
    """
    return apply_text_udf(
        partial(_compute_simhashes, shingle_words), "long", text, _CHUNK_BYTES
    )


def find_near_duplicate_groups(
    docs_df: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    radius: int = HAMMING_RADIUS,
    tile: int = TILE_SIZE,
) -> DataFrame:
    """Return each row's ``doc_id``, ``fingerprint`` and ``component_id``, the smallest id in its connected component.

    Blank texts are linked like any others. Rows with a null id are linked too, and a group with only such rows has a
    null ``component_id``. Duplicate rows are preserved. ``tile`` does not affect the result.
    """
    fingerprints_df = stored(
        docs_df.select("doc_id", simhash("text", shingle_words).alias("fingerprint"))
    )
    grouped_df = join_lookup(
        fingerprints_df,
        _find_duplicate_components(fingerprints_df, radius, tile),
        ["fingerprint"],
    )
    return grouped_df.select(
        "doc_id",
        "fingerprint",
        F.coalesce("component_id", "doc_id").alias("component_id"),
    )


def drop_near_duplicates(
    docs_df: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    radius: int = HAMMING_RADIUS,
    tile: int = TILE_SIZE,
) -> DataFrame:
    """Keep exactly one row per group, the one with the smallest id (nulls last), with all columns unchanged."""
    # A single plain join key lets the join reuse the deduplication shuffle, so the texts are shuffled only once.
    row_key = ids.fingerprint("doc_id", "text").alias("identity")
    fingerprints_df = stored(
        docs_df.select(
            "doc_id", row_key, simhash("text", shingle_words).alias("fingerprint")
        )
    )
    grouped_df = join_lookup(
        fingerprints_df,
        _find_duplicate_components(fingerprints_df, radius, tile),
        ["fingerprint"],
    )
    group_key = F.coalesce("component", "fingerprint")
    canonical_df = first_per_key(
        grouped_df, [group_key], [F.asc_nulls_last("doc_id"), "identity"], 1, "place"
    )
    deduped_df = first_per_key(
        docs_df.select(F.struct("*").alias("row"), row_key),
        ["identity"],
        ["identity"],
        1,
        "place",
    )
    return deduped_df.join(canonical_df, "identity", "left_semi").select("row.*")


def build_lsh_masks(num_fingerprints: int, radius: int) -> list[int]:
    """Return bit masks such that any two fingerprints within the radius are equal under at least one mask.

    Larger inputs get more and wider masks, which keeps the buckets small without changing which links are found.
    """
    if not 0 <= radius < BITS // 4:
        raise ValueError(f"the radius must be from 0 to {BITS // 4 - 1}")
    num_bands = radius + 1
    while num_fingerprints > _MEAN_BUCKET_SIZE * 2 ** (
        BITS * (num_bands - radius) / num_bands
    ):
        num_bands += 1
    band_combinations = combinations(range(num_bands), num_bands - radius)
    return [
        sum(1 << bit for bit in range(BITS) if bit % num_bands in bands)
        for bands in band_combinations
    ]


def find_near_duplicate_edges(
    fingerprints_df: DataFrame, radius: int = HAMMING_RADIUS, tile: int = TILE_SIZE
) -> DataFrame:
    """Return ``(node, other)`` edges over distinct fingerprints, with the same components as all in-radius pairs."""
    masks = (
        np.array(build_lsh_masks(fingerprints_df.count(), radius), np.uint64)
        .view(np.int64)
        .tolist()
    )
    bucket_keys = F.array(
        *(
            F.xxhash64(F.lit(mask), F.col("fingerprint").bitwiseAND(mask))
            for mask in masks
        )
    )
    bucketed_df = fingerprints_df.select(
        "fingerprint", F.explode(bucket_keys).alias("bucket")
    )
    large_buckets_df = stored(
        bucketed_df.groupBy("bucket")
        .agg(F.count("*").alias("copies"))
        .filter(F.col("copies") > tile)
    )
    num_tiles = F.coalesce(F.ceil(F.col("copies") / tile), F.lit(1))
    tile_pairs_df = join_lookup(bucketed_df, large_buckets_df, ["bucket"]).select(
        "fingerprint",
        "bucket",
        F.pmod(F.xxhash64("fingerprint"), num_tiles).alias("own"),
        F.explode(F.sequence(F.lit(0), num_tiles - 1)).alias("other"),
    )
    cells_df = tile_pairs_df.select(
        "fingerprint",
        F.xxhash64("bucket", F.least("own", "other"), F.greatest("own", "other")).alias(
            "cell"
        ),
        (F.sign(F.col("own") - F.col("other")) + _BOTH).cast("byte").alias("role"),
    )
    sorted_df = cells_df.repartition("cell").sortWithinPartitions(
        "cell", "role", "fingerprint"
    )
    return sorted_df.mapInArrow(partial(_link_cells, radius), "node long, other long")


def _find_duplicate_components(
    fingerprints_df: DataFrame, radius: int, tile: int
) -> DataFrame:
    """Return ``component`` and ``component_id`` for the fingerprints whose group has more than one row."""
    distinct_df = stored(
        fingerprints_df.groupBy("fingerprint").agg(
            F.min("doc_id").alias("doc_id"), F.count("*").alias("copies")
        )
    )
    components_df = connected_components(
        find_near_duplicate_edges(distinct_df, radius, tile)
    ).withColumnRenamed("node", "fingerprint")
    duplicates_df = stored(
        distinct_df.join(components_df, "fingerprint", "left").filter(
            F.col("component").isNotNull() | (F.col("copies") > 1)
        )
    )
    linked_df = duplicates_df.filter(F.col("component").isNotNull())
    unlinked_df = duplicates_df.filter(F.col("component").isNull())
    component_ids_df = linked_df.groupBy("component").agg(
        F.min("doc_id").alias("component_id"), F.count("*").alias("copies")
    )
    labeled_df = join_lookup(
        linked_df.withColumnRenamed("copies", "rows"),
        stored(component_ids_df),
        ["component"],
    )
    return stored(
        unlinked_df.select(
            "fingerprint", "component", F.col("doc_id").alias("component_id"), "copies"
        ).union(labeled_df.select("fingerprint", "component", "component_id", "rows"))
    )


def _link_cells(
    radius: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in _rebatch_by_cell(batches):
        fingerprints, cells, roles = (column.to_numpy() for column in batch.columns)
        stops = np.searchsorted(cells, cells, "right")
        targets = np.append(np.flatnonzero(roles != _PROBE), len(batch))
        next_target = targets[np.searchsorted(targets, np.arange(len(batch)), "right")]
        starts = np.where(roles == _TARGET, stops, next_target)
        roots = cluster_fingerprints(
            fingerprints.view(np.uint64), starts, stops, radius
        )
        is_linked = roots != np.arange(len(batch))
        yield pa.record_batch(
            {"node": fingerprints[is_linked], "other": fingerprints[roots[is_linked]]}
        )


def _rebatch_by_cell(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rebatch sorted rows so that no cell is split across batches."""
    pending = []
    for batch in batches:
        combined = pa.concat_batches([*pending, batch])
        cells = combined["cell"].to_numpy()
        last_cell_start = int(np.searchsorted(cells, cells[-1]))
        if last_cell_start:
            yield combined[:last_cell_start]
        pending = [combined[last_cell_start:]]
    yield from pending


def _compute_simhashes(shingle_words: int, texts: pa.Array) -> pa.Array:
    word_lists = split_on_whitespace(pc.ascii_lower(texts))
    doc_offsets = word_lists.offsets.to_numpy()[:-1]
    word_counts = np.diff(word_lists.offsets)
    # Append a space to every word so that each shingle is a contiguous slice of one buffer.
    words = word_lists.flatten().cast(pa.string())
    data, word_offsets = raw_bytes(pc.binary_join_element_wise(words, "", " "))
    shingle_counts = np.maximum(word_counts - shingle_words + 1, word_counts > 0)
    doc_indices = np.repeat(np.arange(len(texts)), shingle_counts)
    first_words = concat_ranges(doc_offsets, shingle_counts)
    starts = word_offsets[first_words]
    ends = (
        word_offsets[first_words + np.minimum(word_counts, shingle_words)[doc_indices]]
        - 1
    )
    buffer = data.tobytes()
    bit_counts = np.zeros((len(texts), BITS // 8, 8))
    for chunk_start in range(0, len(starts), _SHINGLES_PER_STEP):
        chunk = slice(chunk_start, chunk_start + _SHINGLES_PER_STEP)
        shingles = [
            buffer[start:end]
            for start, end in zip(starts[chunk].tolist(), ends[chunk].tolist())
        ]
        hashes = np.fromiter(
            map(xxh64_intdigest, shingles, repeat(_SEED)), "<u8", len(shingles)
        )
        for byte_index, byte_values in enumerate(
            hashes.view(np.uint8).reshape(-1, 8).T
        ):
            histogram = np.bincount(
                doc_indices[chunk] * 256 + byte_values, minlength=len(texts) * 256
            )
            bit_counts[:, byte_index] += histogram.reshape(-1, 256) @ _BITS_OF_BYTE
    majority = 2 * bit_counts.reshape(-1, BITS) > shingle_counts[:, None]
    return pa.array(
        np.packbits(majority, axis=1, bitorder="little").view("<i8").ravel()
    )
