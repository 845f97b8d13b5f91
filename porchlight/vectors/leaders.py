"""Parallel leader clustering that gives the same result as processing vectors sequentially.

In position order, a vector becomes a *leader* if no earlier leader in its space meets its similarity
threshold. In a semantic cache, the leaders are the misses. Similarity is not transitive, so leaders are
the lexicographically first maximal independent set of the similarity graph, which is never materialized.

*Rows* have ``space``, ``position``, ``threshold`` and a ``key`` that is shared by all rows in a space
with the same vector. A *point* is the first row for a key, with its ``embedding``.

Points returned by ``with_cells`` are compared only with leaders in their probed cells, which yields slightly
more leaders. Every step applies this restriction, so the result does not depend on how the work is partitioned.
"""

from collections.abc import Callable, Iterator
from dataclasses import replace
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from porchlight.operators.keyed import broadcast_if_small, salted_join
from porchlight.operators.sequences import with_row_number
from porchlight.sources.workspace import as_written_table, materialize
from porchlight.vectors.cells import partition_into_cells
from porchlight.vectors.joins import PROBE_COLUMNS, make_pair_reducer
from porchlight.vectors.options import EXACT, JoinOptions
from porchlight.vectors.scoring import (
    Block,
    Pairs,
    score_matrix,
    close_pairs,
    first_pairs,
    iter_probe_chunks,
)
from porchlight.vectors.tiles import Reducer, largest_space, score_spaces

_CELL_COLUMNS = ("cell", "visits")
# Within a task, points are split recursively until at most this many remain, then processed sequentially.
_SEQUENTIAL_BLOCK_SIZE = 128
# Each pass is expected to resolve this fraction of its window, and of all pending points.
_MIN_PROGRESS_RATIO = 0.3
_WINDOW_GROWTH_FACTOR = 8

_CellProbePredicate = Callable[[np.ndarray, np.ndarray], np.ndarray]


def get_first_row_per_key(rows: DataFrame, *carried: str) -> DataFrame:
    """Return each key's first row with its ``carried`` columns, plus its row count (``copies``) and ``last_position``."""
    return (
        rows.groupBy("key", "space", "threshold")
        .agg(
            F.min_by(F.struct("position", *carried), "position").alias("first"),
            F.max("position").alias("last_position"),
            F.count("*").alias("copies"),
        )
        .select("key", "space", "threshold", "first.*", "last_position", "copies")
    )


def with_cells(points: DataFrame, options: JoinOptions) -> DataFrame:
    """Add the assigned ``cell`` and the probed cells (``visits``) to materialized points. No-op for an exact search."""
    if not options.search:
        return points
    cells, assigned_points = partition_into_cells(points, options.search)
    return cells.route(assigned_points, options.search)


def find_leaders(points: DataFrame, options: JoinOptions = EXACT) -> DataFrame:
    """Filter materialized points down to the leaders, keeping all columns.

    Each pass finds leaders in a *window*, the earliest pending points of every space, and resolves all points
    that they cover. A window of ``head_rows`` points is fully resolved by one task per space. A larger window
    is distributed across the cluster and yields the points with no earlier pending neighbor. This follows
    Blelloch, Fineman and Shun, "Greedy Sequential Maximal Independent Set and Matching are Parallel on
    Average" (2012). Passes repeat until no point is pending, and keep only the columns the search needs.
    """
    pending = points.select(*PROBE_COLUMNS, "position", *_cell_columns(points))
    leader_key_dfs = []
    window_size = options.head_rows
    num_pending = largest_space(pending)
    while num_pending > options.head_rows:
        window_points = (
            _take_earliest_points(pending, window_size)
            if window_size < num_pending
            else pending
        )
        if window_size == options.head_rows:
            leaders = materialize(
                window_points.join(
                    _select_window_leaders(window_points), "key", "left_semi"
                )
            )
        else:
            leaders = materialize(
                window_points.join(
                    _find_keys_with_prior_match(window_points, window_points, options),
                    "key",
                    "left_anti",
                )
            )
        leader_key_dfs.append(leaders.select("key"))
        resolved_keys = leader_key_dfs[-1].union(
            _find_keys_with_prior_match(pending, leaders, options)
        )
        pending = as_written_table(
            pending.join(broadcast_if_small(resolved_keys), "key", "left_anti")
        )
        num_pending_before = num_pending
        num_pending = largest_space(pending)
        window_size = _next_window_size(
            window_size, num_pending_before, num_pending_before - num_pending, options
        )
    return points.join(
        reduce(DataFrame.union, leader_key_dfs, _select_window_leaders(pending)),
        "key",
        "left_semi",
    )


def with_best_prior_leader(
    rows: DataFrame, points: DataFrame, leaders: DataFrame, options: JoinOptions = EXACT
) -> DataFrame:
    """Add ``source``: the ``position``, ``score`` and ``match`` of the best leader at or before each row, if any.

    Each distinct vector is scored once, keeping the leaders that outscore all earlier ones. Its rows then select
    among those candidates by position, so a repeated vector switches to a closer leader once one exists. Points
    may have an existing ``source`` that predates these leaders, which is kept until one of them outscores it.
    """
    position_range = F.col("position").alias("first_position"), F.col(
        "last_position"
    ).alias("position")
    probes = points.select(*PROBE_COLUMNS, *position_range, *_cell_columns(points))
    if _cell_columns(points):
        leaders = materialize(
            leaders.join(
                points.select("space", "position", "cell"), ["space", "position"]
            )
        )
    candidates = _score_against_prior_targets(
        probes,
        leaders,
        make_pair_reducer(probes, leaders, _find_running_best_pairs),
        options,
    )
    if "source" in points.columns:
        candidates = candidates.unionByName(
            points.filter(F.col("source").isNotNull()).select("key", "source.*")
        )
    candidate_struct = F.struct((-F.col("score")).alias("rank"), match_as_source())
    # Leaders are dissimilar to each other, so few meet any one vector's threshold and the collected lists stay small.
    candidates_by_key = candidates.groupBy("key").agg(
        F.collect_list(candidate_struct).alias("_steps")
    )
    best_candidate = F.array_min(
        F.filter(
            "_steps",
            lambda candidate: candidate["source"]["position"] <= F.col("position"),
        )
    )
    joined = salted_join(rows, candidates_by_key, ["key"], "left", sizes=points)
    return joined.withColumn("source", best_candidate["source"]).drop("_steps")


def match_as_source() -> Column:
    """Pack a match row's position, score and match into a ``source`` struct column."""
    return F.struct("position", "score", "match").alias("source")


def replay_from_empty(
    rows: DataFrame, points: DataFrame, options: JoinOptions = EXACT
) -> DataFrame:
    """Find the leaders and apply ``with_best_prior_leader``, starting from an empty state.

    Each point must include the ``match`` payload that it would have as a leader.
    """
    points = with_cells(points, options)
    leaders = find_leaders(points, options).select(
        "space", "position", "embedding", "match"
    )
    return with_best_prior_leader(rows, points, materialize(leaders), options)


def _next_window_size(
    window_size: int, num_pending_before: int, num_resolved: int, options: JoinOptions
) -> int:
    """Grow the window if it is too small to make progress, or reset it if its points mostly depend on each other."""
    if num_resolved < min(window_size, num_pending_before) * _MIN_PROGRESS_RATIO:
        return options.head_rows
    return (
        window_size * _WINDOW_GROWTH_FACTOR
        if num_resolved < num_pending_before * _MIN_PROGRESS_RATIO
        else window_size
    )


def _cell_columns(points: DataFrame) -> list[str]:
    return [name for name in _CELL_COLUMNS if name in points.columns]


def _score_against_prior_targets(
    probes: DataFrame, targets: DataFrame, reducer: Reducer, options: JoinOptions
) -> DataFrame:
    """Score each probe against the targets at or before its position."""
    reducer = (
        reducer.in_each_cell()
        if _cell_columns(probes)
        else replace(reducer, looks_back=True)
    )
    return score_spaces(probes, targets, reducer, options, stored=True)


def _take_earliest_points(points: DataFrame, count: int) -> DataFrame:
    """Return the first ``count`` points of each space. Only the positions are sorted to find the cutoff."""
    numbered_positions = with_row_number(
        points.select("space", "position"), ["space"], ["position"], "_place"
    )
    cutoffs = broadcast_if_small(
        numbered_positions.filter(F.col("_place") == count).select(
            "space", F.col("position").alias("_end")
        )
    )
    is_before_cutoff = F.col("_end").isNull() | (F.col("position") < F.col("_end"))
    return points.join(cutoffs, "space", "left").filter(is_before_cutoff).drop("_end")


def _find_keys_with_prior_match(
    points: DataFrame, others: DataFrame, options: JoinOptions
) -> DataFrame:
    """Return the keys of the points whose threshold is met by an earlier point in ``others``."""
    return _score_against_prior_targets(
        points,
        others,
        Reducer(_select_keys_with_earlier_neighbor, _key_schema(points)),
        options,
    ).distinct()


def _select_window_leaders(window_points: DataFrame) -> DataFrame:
    """Return the leader keys in a window of at most ``head_rows`` points per space.

    All points before the window must already be resolved.
    """
    return window_points.groupBy("space").applyInArrow(
        _select_leaders_from_batches, _key_schema(window_points)
    )


def _key_schema(points: DataFrame) -> StructType:
    return StructType([points.schema["key"]]).toNullable()


def _select_leaders_from_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Concatenate a window's batches and yield its leader keys.

    Taking an iterator lets the batches be freed. A table argument would stay in memory alongside its matrix.
    """
    yield from _select_leaders_in_order(
        pa.Table.from_batches(batches).combine_chunks()
    ).to_batches()
    pa.default_memory_pool().release_unused()


def _select_leaders_in_order(points: pa.Table) -> pa.Table:
    sorted_indices = pc.sort_indices(points["position"]).to_numpy().astype(np.int64)
    block = Block.of(points.select(["threshold", "embedding"]))
    return points.select(["key"]).take(
        _leaders_among(block, _make_cell_probe_predicate(points), sorted_indices)
    )


def _leaders_among(
    block: Block, sees: _CellProbePredicate, waiting: np.ndarray
) -> np.ndarray:
    """Return the leader indices in ``waiting``, recursing on the first half and then the uncovered part of the second."""
    if len(waiting) > _SEQUENTIAL_BLOCK_SIZE:
        first_half, second_half = np.array_split(waiting, 2)
        first_half_leaders = _leaders_among(block, sees, first_half)
        uncovered = _filter_uncovered(block, sees, second_half, first_half_leaders)
        return (
            np.append(first_half_leaders, _leaders_among(block, sees, uncovered))
            if len(uncovered)
            else first_half_leaders
        )
    sub_block = block[waiting]
    is_neighbor = (
        score_matrix(sub_block, sub_block) >= sub_block.column("threshold")[:, None]
    ) & sees(waiting[:, None], waiting)
    is_leader = np.zeros(len(sub_block), bool)
    for i in range(len(sub_block)):
        is_leader[i] = not (is_neighbor[i] & is_leader).any()
    return waiting[is_leader]


def _filter_uncovered(
    block: Block, sees: _CellProbePredicate, candidates: np.ndarray, leaders: np.ndarray
) -> np.ndarray:
    def select_first_probed_pairs(pairs: Pairs) -> Pairs:
        return pairs.pick(
            sees(candidates[offset + pairs.probe], leaders[pairs.target])
        ).first(1)

    is_uncovered, offset = np.ones(len(candidates), bool), 0
    for chunk, targets in iter_probe_chunks(block[candidates], block[leaders]):
        is_uncovered[
            offset + close_pairs(chunk, targets, select_first_probed_pairs).probe
        ] = False
        offset += len(chunk)
    return candidates[is_uncovered]


def _make_cell_probe_predicate(points: pa.Table) -> _CellProbePredicate:
    """Build a predicate over two arrays of row indices that tests whether the first point probes the second's cell."""
    if "visits" not in points.column_names:
        return lambda probe_indices, target_indices: np.ones(
            np.broadcast(probe_indices, target_indices).shape, bool
        )
    probed_cells = points["visits"].combine_chunks()
    assigned_cells = points["cell"].to_numpy()
    row_cell_keys = np.sort(
        probed_cells.value_parent_indices().to_numpy().astype(np.int64) << 32
        | probed_cells.flatten().to_numpy()
    )

    def is_cell_probed(
        probe_indices: np.ndarray, target_indices: np.ndarray
    ) -> np.ndarray:
        lookup_keys = probe_indices << 32 | assigned_cells[target_indices]
        return (
            row_cell_keys.take(np.searchsorted(row_cell_keys, lookup_keys), mode="clip")
            == lookup_keys
        )

    return is_cell_probed


def _select_keys_with_earlier_neighbor(points: Block, others: Block) -> pa.Table:
    pairs = first_pairs(points, others.up_to(points.rows["position"]))
    is_earlier = pc.less(
        others.rows["position"].take(pairs.target),
        points.rows["position"].take(pairs.probe),
    )
    return points.rows.select(["key"]).take(pairs.probe).filter(is_earlier)


def _find_running_best_pairs(points: Block, leaders: Block) -> Pairs:
    """Pair each point with the leaders that are its running best match for at least part of its position range."""
    pairs = close_pairs(points, leaders.up_to(points.rows["position"]), Pairs.records)
    leader_positions = leaders.rows["position"].take(pairs.target)
    at_or_before_first, at_or_before_last = (
        pc.less_equal(leader_positions, points.rows[name].take(pairs.probe)).to_numpy()
        for name in ("first_position", "position")
    )
    is_superseded = np.zeros(len(at_or_before_first), bool)
    is_superseded[:-1] = at_or_before_first[1:] & (pairs.probe[1:] == pairs.probe[:-1])
    return pairs.pick(at_or_before_last & ~is_superseded)
