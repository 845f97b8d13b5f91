"""Join probe and target vectors by space, using broadcast or tiled joins to bound the size of each task.

Both sides have a ``space`` (the join key) and a valid ``embedding``. Probes have a ``key`` and targets
have a ``position``, each unique within its space. A *reducer* aggregates a probe block and a target
block into a few rows per probe, so individual pairs never leave the task. Blocks with a ``position``
column reach the reducer sorted by it.
"""

import math
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import cache, partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from porchlight.sources.workspace import materialize
from porchlight.vectors.options import JoinOptions
from porchlight.vectors.scoring import Block, iter_cell_batches, iter_probe_chunks

MAX_BROADCAST_BYTES = 256 * 1024 * 1024
BLOCK_BYTES = 20 * 1024 * 1024
# Each Python worker loads its own copy of a broadcast, so split it into roughly tile-sized parts.
_BROADCAST_PART_BYTES = 2 * BLOCK_BYTES
_BLOCKS_PER_PARTITION = 4
_MIN_TILE_ROWS = 5_000
# Blocks are sent to Python as rows of this size. With one row per block, each Arrow batch would hold several tiles.
_SLICE_BYTES = 1_024


@dataclass(frozen=True)
class Reducer:
    """A reduce function over ``(probes, targets)`` and its output schema.

    With ``by_cell``, the function compares a probe only with targets whose ``cell`` is in the probe's ``visits``.
    It receives whole blocks and does its own batching. With ``looks_back``, it ignores targets after the probe's
    ``position``, so tiles that contain only such targets are pruned.

    Two optional hooks speed up tiled self-joins: ``prepare`` transforms each block once before it is materialized,
    and ``reduce_both`` reduces two whole blocks in both directions.
    """

    reduce: Callable[[Block, Block], pa.Table]
    schema: StructType
    by_cell: bool = False
    looks_back: bool = False
    prepare: Callable[[pa.Table], pa.Table] | None = None
    reduce_both: Callable[[Block, Block], pa.Table] | None = None

    def run(self, probes: Block, targets: Block) -> pa.Table:
        """Reduce the probes in chunks to bound the size of the score matrix."""
        chunks = (
            [(probes.sketched(), targets.sketched())]
            if self.by_cell
            else iter_probe_chunks(probes, targets)
        )
        return pa.concat_tables(
            self.reduce(*blocks) for blocks in chunks
        ).combine_chunks()

    def run_both_ways(self, left: Block, right: Block) -> pa.Table:
        """Reduce each block against the other."""
        if self.reduce_both:
            return self.reduce_both(left, right)
        return pa.concat_tables([self.run(left, right), self.run(right, left)])

    def in_each_cell(self) -> "Reducer":
        """Return a reducer that applies this one to each cell's targets and the probes that search that cell."""
        empty_table = to_arrow_schema(self.schema).empty_table()

        def reduce_cells(probes: Block, targets: Block) -> pa.Table:
            results = [
                self.reduce(probes[probe_idx], targets[target_idx])
                for probe_idx, target_idx in iter_cell_batches(probes, targets)
            ]
            return pa.concat_tables(results or [empty_table])

        return Reducer(reduce_cells, self.schema, by_cell=True)


@dataclass(frozen=True)
class _Side:
    """One materialized side of the join, with its row count and estimated size in bytes."""

    vectors: DataFrame
    rows: int
    size: int

    @classmethod
    def of(cls, vectors: DataFrame, stored: bool) -> "_Side":
        vectors = vectors if stored else materialize(vectors)
        payload = F.to_json(F.struct(*vectors.drop("embedding").columns))
        num_rows, size_bytes = vectors.agg(
            F.count("*"), F.sum(4 * F.size("embedding") + F.octet_length(payload))
        ).first()
        return cls(vectors, num_rows, size_bytes or 0)

    def fits_broadcast(self, options: JoinOptions) -> bool:
        return self.rows <= options.broadcast_rows and self.size <= MAX_BROADCAST_BYTES


def score_spaces(
    probes: DataFrame,
    targets: DataFrame,
    reducer: Reducer,
    options: JoinOptions,
    *,
    few_probes: bool = False,
    stored: bool = False,
) -> DataFrame:
    """Run the reducer so that each probe is compared once with each target in its space.

    Each side in turn is materialized, sized and broadcast if it fits; if neither fits, a tiled join is used. Either
    way, each side is computed once. Set ``few_probes`` to try broadcasting the probes first, and ``stored`` if both
    sides are already cheap to re-read. Pass the same DataFrame twice for a self-join: it is then materialized and
    sized once, and each pair of blocks is scored in one tile instead of two.
    """
    if probes is targets and not reducer.by_cell:
        return _score_self_join(_Side.of(probes, stored), reducer, options)
    sides = {}
    for is_probes in (few_probes, not few_probes):
        candidate_df, other_df = (probes, targets) if is_probes else (targets, probes)
        side = _Side.of(candidate_df, stored)
        if side.fits_broadcast(options):
            streamed_df = sides[not is_probes].vectors if sides else other_df
            return _score_by_broadcast(
                streamed_df,
                side.vectors.toArrow(),
                reducer,
                is_probes,
                stored or bool(sides),
            )
        sides[is_probes] = side
    probe_blocks = _pack_blocks(
        sides[True], "key", "visits" if reducer.by_cell else None, reducer, options
    )
    target_blocks = _pack_blocks(
        sides[False], "position", "cell" if reducer.by_cell else None, reducer, options
    )
    return _score_by_tiles(probe_blocks, target_blocks, reducer)


def _score_self_join(side: _Side, reducer: Reducer, options: JoinOptions) -> DataFrame:
    if side.fits_broadcast(options):
        return _score_by_broadcast(
            side.vectors,
            side.vectors.toArrow(),
            reducer,
            small_is_probes=False,
            stored=True,
        )
    blocks = _pack_blocks(
        side,
        "position",
        "cell" if "cell" in side.vectors.columns else None,
        reducer,
        options,
    )
    return _score_by_tiles(blocks, blocks, reducer)


def _pack_blocks(
    side: _Side, id_col: str, cells: str | None, reducer: Reducer, options: JoinOptions
) -> DataFrame:
    """Materialize a side as one row per single-space block, capped at ``tile_rows`` and about ``BLOCK_BYTES``.

    ``cells`` names the column holding each vector's cell or the cells it searches. If set, each block groups nearby
    vectors and lists all their cells. For a ``looks_back`` reducer, each block instead covers a contiguous range of
    positions, recorded in ``first`` and ``last``.
    """
    edge = max(1, min(options.tile_rows, side.rows * BLOCK_BYTES // side.size))
    parallelism = side.vectors.sparkSession.sparkContext.defaultParallelism
    min_partitions = min(parallelism, math.ceil(side.rows / min(edge, _MIN_TILE_ROWS)))
    num_partitions = max(
        min_partitions, math.ceil(side.rows / (edge * _BLOCKS_PER_PARTITION))
    )
    cell_keys = {None: [], "cell": ["cell"], "visits": [F.get("visits", 0)]}[cells]
    sort_keys = ["space", *cell_keys, F.xxhash64(id_col)]
    schema = StructType.fromDDL("space string, cells array<int>, block array<binary>")
    if reducer.looks_back:
        sort_keys = ["space", "position"]
        position_type = side.vectors.schema["position"].dataType
        schema.add("first", position_type).add("last", position_type)
    sorted_df = side.vectors.repartitionByRange(
        num_partitions, *sort_keys
    ).sortWithinPartitions(*sort_keys)
    blocks = sorted_df.mapInArrow(
        partial(_pack_partition, edge, cells, reducer), schema
    )
    return materialize(blocks.withColumn("number", F.monotonically_increasing_id()))


def _pack_partition(
    edge: int, cells: str | None, reducer: Reducer, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    # Unlike a loop variable, map() releases each intermediate copy of a block as soon as the next is built.
    return map(
        partial(_build_block_row, cells, reducer),
        map(_sort_by_position, _chunk_by_space(batches, edge)),
    )


def _sort_by_position(table: pa.Table) -> pa.Table:
    return table.sort_by("position") if "position" in table.column_names else table


def _build_block_row(
    cells: str | None, reducer: Reducer, table: pa.Table
) -> pa.RecordBatch:
    pa.default_memory_pool().release_unused()
    if reducer.prepare:
        table = reducer.prepare(table)
    space, cell_ids = table["space"][0].as_py(), []
    if cells:
        cell_ids = pc.unique(
            pc.list_flatten(table[cells]) if cells == "visits" else table[cells]
        ).to_pylist()
    metadata = {
        "space": pa.array([space], pa.string()),
        "cells": pa.array([cell_ids], pa.list_(pa.int32())),
    }
    boundary_rows = {"first": 0, "last": len(table) - 1} if reducer.looks_back else {}
    position_range = {
        name: table["position"].take([row]).combine_chunks()
        for name, row in boundary_rows.items()
    }
    return pa.record_batch(
        {**metadata, "block": _serialize_to_slices(table), **position_range}
    )


def _serialize_to_slices(table: pa.Table) -> pa.Array:
    """Serialize a table as an Arrow IPC stream, padded and split into a single list of fixed-size slices."""

    def write_to(sink: pa.NativeFile) -> int:
        with pa.ipc.new_stream(sink, table.schema) as writer:
            writer.write_table(table)
        return sink.tell()

    num_slices = math.ceil(write_to(pa.MockOutputStream()) / _SLICE_BYTES)
    data = pa.py_buffer(np.zeros(num_slices * _SLICE_BYTES, np.uint8))
    write_to(pa.FixedSizeBufferWriter(data))
    offsets = pa.py_buffer(np.arange(num_slices + 1, dtype=np.int32) * _SLICE_BYTES)
    return pa.ListArray.from_arrays(
        [0, num_slices],
        pa.Array.from_buffers(pa.binary(), num_slices, [None, offsets, data]),
    )


def _chunk_by_space(
    batches: Iterable[pa.RecordBatch], max_rows: int
) -> Iterator[pa.Table]:
    """Regroup batches sorted by space into single-space tables of at most ``max_rows`` rows."""
    buffered, remaining = [], max_rows
    for batch in batches:
        start = 0
        for stop in pc.run_end_encode(batch["space"]).run_ends.to_pylist():
            while start < stop:
                if buffered and (
                    not remaining or buffered[0]["space"][0] != batch["space"][start]
                ):
                    yield _drain_batches(buffered)
                    remaining = max_rows
                buffered.append(batch[start : min(stop, start + remaining)])
                start = start + len(buffered[-1])
                remaining = remaining - len(buffered[-1])
    if buffered:
        yield _drain_batches(buffered)


def _drain_batches(batches: list[pa.RecordBatch]) -> pa.Table:
    """Combine the batches into one contiguous table and clear the list."""
    table = pa.Table.from_batches(batches).combine_chunks()
    batches.clear()
    return table


def _score_by_tiles(
    probe_blocks: DataFrame, target_blocks: DataFrame, reducer: Reducer
) -> DataFrame:
    """Score each materialized probe block (``lane``) against each target block (``shard``) in the same space.

    The join is a Cartesian product of partitions, so tasks read the blocks in place. A shuffle would write each vector
    once per tile that contains it. In a symmetric self-join, each tile also covers its transpose.
    """
    is_symmetric = probe_blocks is target_blocks and not reducer.looks_back
    # Each task buffers a few probe blocks and streams target blocks, so tasks per probe do not grow with the data.
    target_blocks = target_blocks.coalesce(
        target_blocks.sparkSession.sparkContext.defaultParallelism
    )
    target_blocks = target_blocks.toDF(
        *(f"shard_{name}" for name in target_blocks.columns)
    )
    join_condition = F.col("space") == F.col("shard_space")
    if is_symmetric:
        join_condition &= F.col("number") <= F.col("shard_number")
    if reducer.looks_back:
        join_condition &= F.col("shard_first") <= F.col("last")
    if reducer.by_cell:
        join_condition &= F.arrays_overlap("cells", "shard_cells")
    is_bidirectional = F.lit(is_symmetric) & (F.col("number") != F.col("shard_number"))
    tiles = target_blocks.join(
        probe_blocks.hint("shuffle_replicate_nl"), join_condition
    )
    slices = tiles.select(
        F.size("block").alias("lane_slices"),
        F.size("shard_block").alias("shard_slices"),
        is_bidirectional.alias("both_ways"),
        F.explode(F.concat("block", "shard_block")).alias("slice"),
    )
    return slices.mapInArrow(partial(_score_slices, reducer), reducer.schema)


def _score_slices(
    reducer: Reducer, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Reassemble each tile from its consecutive slices and score it before reading the next."""
    tile = None
    for batch in batches:
        while len(batch):
            if tile is None:
                header, offset = batch[:1].to_pylist()[0], 0
                tile = np.empty(
                    (header["lane_slices"] + header["shard_slices"], _SLICE_BYTES),
                    np.uint8,
                )
            num_slices = min(len(batch), len(tile) - offset)
            tile[offset : offset + num_slices] = _slices_to_bytes(
                batch["slice"][:num_slices]
            )
            batch = batch[num_slices:]
            offset = offset + num_slices
            if offset == len(tile):
                run_reducer = (
                    reducer.run_both_ways if header["both_ways"] else reducer.run
                )
                yield from run_reducer(
                    *map(_deserialize_block, np.split(tile, [header["lane_slices"]]))
                ).to_batches()
                tile = None
                pa.default_memory_pool().release_unused()


def _slices_to_bytes(slices: pa.Array) -> np.ndarray:
    return np.ndarray(
        (len(slices), _SLICE_BYTES),
        np.uint8,
        slices.buffers()[2],
        slices.offset * _SLICE_BYTES,
    )


def _deserialize_block(slices: np.ndarray) -> Block:
    return Block.of(pa.ipc.open_stream(pa.py_buffer(slices)).read_all())


def largest_space(vectors: DataFrame) -> int:
    """Return the row count of the largest space, or 0 if there are no rows."""
    largest = vectors.groupBy("space").count().orderBy(F.desc("count")).first()
    return largest["count"] if largest else 0


def _score_by_broadcast(
    streamed_df: DataFrame,
    small_table: pa.Table,
    reducer: Reducer,
    small_is_probes: bool,
    stored: bool,
) -> DataFrame:
    """Broadcast the small side in parts. Each task scores one part against the streamed rows in that part's spaces."""
    num_parts = min(
        len(small_table), math.ceil(small_table.nbytes / _BROADCAST_PART_BYTES)
    )
    if num_parts <= 1:
        return _score_broadcast_part(streamed_df, small_table, reducer, small_is_probes)
    streamed_df = streamed_df if stored else materialize(streamed_df)
    scored_dfs = []
    for part in map(
        small_table.take, np.array_split(_argsort_by_space(small_table), num_parts)
    ):
        filtered_df = streamed_df.where(
            F.col("space").isin(pc.unique(part["space"]).to_pylist())
        )
        scored_dfs.append(
            _score_broadcast_part(filtered_df, part, reducer, small_is_probes)
        )
    return reduce(DataFrame.union, scored_dfs)


def _score_broadcast_part(
    streamed_df: DataFrame,
    small_table: pa.Table,
    reducer: Reducer,
    small_is_probes: bool,
) -> DataFrame:
    broadcast_tables = streamed_df.sparkSession.sparkContext.broadcast(
        dict(_split_by_space(small_table))
    )

    def score_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        get_block = cache(lambda space: Block.of(broadcast_tables.value[space]))
        for batch in batches:
            for space, table in _split_by_space(pa.table(batch)):
                if space in broadcast_tables.value:
                    blocks = (
                        (get_block(space), Block.of(table))
                        if small_is_probes
                        else (Block.of(table), get_block(space))
                    )
                    yield from reducer.run(*blocks).to_batches()
            pa.default_memory_pool().release_unused()

    scored_df = streamed_df.mapInArrow(score_batches, reducer.schema)
    return scored_df if len(small_table) else scored_df.limit(0)


def _argsort_by_space(table: pa.Table) -> np.ndarray:
    """Return the row indexes sorted by space, then by position if that column exists."""
    sort_keys = ["space", "position"] if "position" in table.column_names else ["space"]
    return np.asarray(
        pc.sort_indices(table, [(name, "ascending") for name in sort_keys])
    )


def _split_by_space(table: pa.Table) -> Iterator[tuple[str, pa.Table]]:
    """Yield ``(space, rows)`` for each space, copying the rows lazily."""
    table = table.combine_chunks()
    order = _argsort_by_space(table)
    spaces, counts = pc.value_counts(table["space"].take(order)).flatten()
    group_indexes = np.split(order, np.cumsum(counts))
    return zip(spaces.to_pylist(), map(table.take, group_indexes))
