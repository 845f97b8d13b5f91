"""Score one bounded block of vectors against another inside a task.

A score is a cosine rounded to nine decimals. A cheap single-precision product gives an upper bound for
every pair, and only the pairs that it cannot rule out are scored in double precision.
"""

from bisect import bisect_left
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass, replace
from functools import cached_property
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SCORE_SCALE = 10**9
# More than a single-precision product of unit vectors can be off by.
SCORE_MARGIN = 2e-4
_MAX_SCORES_PER_CHUNK = 4_000_000
# A pair that is not ruled out takes some twenty times the memory of its bound.
_RESCORE_BATCH_SIZE = 500_000
# Past this share of those pairs, one product in double precision is cheaper than picking them out.
_DENSE_FRACTION = 0.03
_UPCAST_BATCH_SIZE = 1_024
# Shortening pays once both blocks have this many rows. It keeps at most this share of their squared length.
_MIN_ROWS_FOR_REDUCTION = 4_000
_RETAINED_ENERGY = 0.98
# More targets than this are shortened even for a few probes, as their unit vectors would be a large copy.
_MAX_COPIED_ROWS = 10_000
# Scoring one pair in double precision costs about as much as this many terms of a product of sketches.
_RESCORE_COST_IN_TERMS = 20_000
_CANDIDATE_DIMENSIONS = (15, 23, 31, 39, 47, 63, 79, 95)
# A vector whose length has a larger binary exponent, of either sign, is scaled before a single-precision product.
_SAFE_EXPONENT = 50


def to_matrix(embeddings: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """A non-empty column of equally long vectors as a matrix."""
    return np.asarray(pc.list_flatten(embeddings)).reshape(len(embeddings), -1)


def to_column(matrix: np.ndarray) -> pa.Array:
    """A matrix as a column with one vector per row."""
    rows, width = matrix.shape
    return pa.ListArray.from_arrays(
        np.arange(rows + 1, dtype=np.int32) * width, matrix.ravel()
    )


def row_norms(matrix: np.ndarray) -> np.ndarray:
    """The length of each row, in double precision."""
    return np.sqrt(np.einsum("ij,ij->i", matrix, matrix, dtype=np.float64))


def normalize_rows(matrix: np.ndarray, dtype: type = np.float32) -> np.ndarray:
    """The rows scaled to length one. A row of zeros stays as it is."""
    lengths = row_norms(matrix)
    lengths[lengths == 0] = 1
    return np.divide(matrix, lengths[:, None], out=np.empty(matrix.shape, dtype))


@dataclass(frozen=True)
class Block:
    """Rows with usable embeddings, held as the matrix ``raw``; the other columns are in ``rows``.

    The product of two rows' ``sketch`` is never below their cosine. Unless a sketch is given, it is the unit
    vectors, which take as much memory as ``raw`` and are therefore made only on demand.
    """

    rows: pa.Table
    raw: np.ndarray
    norm: np.ndarray
    given_sketch: np.ndarray | None = None

    @classmethod
    def of(cls, table: pa.Table) -> "Block":
        """The block of a non-empty table with an ``embedding`` column."""
        raw = to_matrix(table["embedding"])
        return cls(
            table.drop_columns("embedding").combine_chunks(), raw, row_norms(raw)
        )

    @cached_property
    def sketch(self) -> np.ndarray:
        return (
            normalize_rows(self.raw) if self.given_sketch is None else self.given_sketch
        )

    def sketched(self) -> "Block":
        """The same rows, with a sketch that all their parts share."""
        return replace(self, given_sketch=self.sketch)

    def __len__(self) -> int:
        return len(self.norm)

    def __getitem__(self, chosen: slice | np.ndarray) -> "Block":
        rows = (
            self.rows[chosen] if isinstance(chosen, slice) else self.rows.take(chosen)
        )
        sketch = None if self.given_sketch is None else self.given_sketch[chosen]
        return Block(rows, self.raw[chosen], self.norm[chosen], sketch)

    def column(self, name: str) -> np.ndarray:
        """A numeric column."""
        return self.rows[name].to_numpy()

    def count_before(self, position: object) -> int:
        """In a block sorted by position, the number of rows before that one."""
        return bisect_left(
            self.rows["position"], position, key=lambda value: value.as_py()
        )

    def up_to(self, positions: pa.ChunkedArray) -> "Block":
        """The start of a block sorted by position, far enough to reach the last of ``positions``."""
        return self[: self.count_before(pc.max(positions).as_py()) + 1]


class Pairs(NamedTuple):
    """Scored pairs of row indexes, sorted by probe."""

    probe: np.ndarray
    target: np.ndarray
    score: np.ndarray

    @classmethod
    def joined(cls, parts: Iterable["Pairs"]) -> "Pairs":
        """The pairs of any number of parts, one part after the other."""
        nothing = np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0)
        return cls(*map(np.concatenate, zip(nothing, *parts)))

    def pick(self, selection: np.ndarray) -> "Pairs":
        """The pairs chosen by a mask or by indexes."""
        return Pairs(
            self.probe[selection], self.target[selection], self.score[selection]
        )

    def first(self, count: int) -> "Pairs":
        """The first ``count`` pairs of each probe."""
        return self.pick(
            np.arange(len(self.probe)) - np.searchsorted(self.probe, self.probe) < count
        )

    def best(self, count: int) -> "Pairs":
        """The ``count`` highest-scoring pairs of each probe; the earlier pair wins a tie."""
        return self.pick(np.lexsort((-self.score, self.probe))).first(count)

    def records(self) -> "Pairs":
        """The pairs that score more than all earlier ones of their probe."""
        # Offsetting each probe's scores above the previous probe's lets one running maximum serve them all.
        level = self.probe * (3 * SCORE_SCALE) + np.rint(
            self.score * SCORE_SCALE
        ).astype(np.int64)
        return self.pick(np.unique(np.maximum.accumulate(level), return_index=True)[1])


def iter_probe_chunks(probes: Block, targets: Block) -> Iterator[tuple[Block, Block]]:
    """The targets with consecutive pieces of the probes, each small enough to score at once."""
    if (
        min(len(probes), len(targets)) >= _MIN_ROWS_FOR_REDUCTION
        or len(targets) > _MAX_COPIED_ROWS
    ):
        probes, targets = _reduce_dimensions(probes, targets)
    else:
        targets = targets.sketched()
    step = max(1, _MAX_SCORES_PER_CHUNK // len(targets))
    return (
        (probes[start : start + step], targets) for start in range(0, len(probes), step)
    )


def iter_cell_batches(
    probes: Block, targets: Block
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Ascending row numbers of a cell's visitors, few enough to score at once, and of all its members."""
    lists = probes.rows["visits"].combine_chunks()
    homes = targets.column("cell")
    visited = lists.flatten().to_numpy()
    here = np.isin(visited, homes)
    members = _group_by_cell(np.arange(len(targets)), homes)
    for cell, visitors in _group_by_cell(
        lists.value_parent_indices().to_numpy()[here], visited[here]
    ).items():
        step = max(
            1, min(_UPCAST_BATCH_SIZE, _MAX_SCORES_PER_CHUNK // len(members[cell]))
        )
        for start in range(0, len(visitors), step):
            yield visitors[start : start + step], members[cell]


def _group_by_cell(rows: np.ndarray, cells: np.ndarray) -> dict[int, np.ndarray]:
    order = cells.argsort(kind="stable")
    distinct, starts = np.unique(cells[order], return_index=True)
    return dict(zip(distinct.tolist(), np.split(rows[order], starts[1:])))


def score_matrix(probes: Block, targets: Block) -> np.ndarray:
    """The matrix of scores."""
    wide = probes.raw.astype(np.float64)
    scores = np.empty((len(probes), len(targets)))
    for start in range(0, len(targets), _UPCAST_BATCH_SIZE):
        span = slice(start, start + _UPCAST_BATCH_SIZE)
        dots = wide @ targets.raw[span].astype(np.float64).T
        scores[:, span] = _round_scores(
            dots / np.outer(probes.norm, targets.norm[span])
        )
    return scores


def close_pairs(
    probes: Block, targets: Block, keep: Callable[[Pairs], Pairs] = lambda pairs: pairs
) -> Pairs:
    """The pairs that reach their probe's ``threshold``, in target order for each probe.

    ``keep`` thins them out as they are found. It gets all pairs of a few probes at a time.
    """
    return _rescore_candidates(
        probes,
        targets,
        probes.sketch @ targets.sketch.T,
        probes.column("threshold"),
        keep,
    )


def first_pairs(probes: Block, targets: Block) -> Pairs:
    """Each probe's first pair that reaches its ``threshold``."""
    bounds = probes.sketch @ targets.sketch.T
    threshold = probes.column("threshold")
    # Mostly the first candidate is a match, and then the later ones need no scoring.
    first = (bounds >= threshold.astype(np.float32)[:, None]).argmax(axis=1)
    for i in np.flatnonzero(
        _score_pairs(probes, slice(None), targets, first) >= threshold
    ):
        bounds[i, first[i] + 1 :] = -np.inf
    return _rescore_candidates(
        probes, targets, bounds, threshold, lambda pairs: pairs.first(1)
    )


def best_pairs(probes: Block, targets: Block, count: int) -> Pairs:
    """Each probe's ``count`` best pairs that reach its ``threshold``; the earlier target wins a tie."""
    bounds = probes.sketch @ targets.sketch.T
    floor = probes.column("threshold")
    if count < len(targets):
        # The best pairs score at least as much as the worst of any ``count`` promising ones.
        reached = [
            _score_pairs(probes, slice(None), targets, target)
            for target in _select_candidate_columns(bounds, count).T
        ]
        floor = np.maximum(floor, np.min(reached, axis=0))
    return _rescore_candidates(
        probes, targets, bounds, floor, lambda pairs: pairs.best(count)
    )


def best_pairs_bidirectional(
    left: Block, right: Block, count: int
) -> tuple[Pairs, Pairs]:
    """``best_pairs`` of each block among the other, from one product. It is fast if few pairs reach a threshold."""

    def best_of(probes: Block, targets: Block, bounds: np.ndarray) -> Pairs:
        return _rescore_candidates(
            probes,
            targets,
            bounds,
            probes.column("threshold"),
            lambda pairs: pairs.best(count),
        )

    forward, backward, start = [], Pairs.joined([]), 0
    for piece, others in iter_probe_chunks(left, right):
        bounds = piece.sketch @ others.sketch.T
        there = best_of(piece, others, bounds)
        back = best_of(others, piece, bounds.T)
        forward.append(there._replace(probe=start + there.probe))
        backward = Pairs.joined(
            [backward, back._replace(target=start + back.target)]
        ).best(count)
        start += len(piece)
    return Pairs.joined(forward), backward


def kth_best_scores_within(block: Block, count: int) -> np.ndarray:
    """Each row's ``count``-th best score within its own block, or its ``threshold`` if fewer rows reach that."""
    reached = block.column("threshold").astype(np.float64)
    start = 0
    for piece, targets in iter_probe_chunks(block, block):
        pairs = best_pairs(piece, targets, count)
        last = pairs.pick(
            np.arange(len(pairs.probe)) - np.searchsorted(pairs.probe, pairs.probe)
            == count - 1
        )
        reached[start + last.probe] = last.score
        start += len(piece)
    return reached


def best_visited_pairs(probes: Block, targets: Block, count: int) -> Pairs:
    """``best_pairs`` among the targets in the cells that each probe visits. The blocks must not be shortened."""
    floor = probes.column("threshold").astype(np.float64)
    found = []
    for visitors, members in iter_cell_batches(probes, targets):
        cosines = probes.sketch[visitors] @ targets.sketch[members].T
        hopeful = cosines.max(axis=1) >= floor[visitors] - SCORE_MARGIN
        if not hopeful.any():
            continue
        visitors = visitors[hopeful]
        cosines = cosines[hopeful]
        if count <= len(members):
            # What a probe has reached in one cell rules out most pairs in the others.
            floor[visitors] = np.maximum(
                floor[visitors],
                np.partition(cosines, -count, axis=1)[:, -count] - SCORE_MARGIN,
            )
        pairs = _rescore_candidates(
            probes[visitors],
            targets[members],
            cosines,
            floor[visitors],
            lambda some: some.best(count),
        )
        found.append(Pairs(visitors[pairs.probe], members[pairs.target], pairs.score))
    pairs = Pairs.joined(found)
    return pairs.pick(np.lexsort((pairs.target, -pairs.score, pairs.probe))).first(
        count
    )


def _select_candidate_columns(bounds: np.ndarray, count: int) -> np.ndarray:
    """``count`` columns with high values for each row. Taking the maxima of stripes is faster than selecting."""
    stripes = min(count * count, bounds.shape[1])
    edges = np.arange(stripes + 1) * bounds.shape[1] // stripes
    maxima = np.stack(
        [
            start + bounds[:, start:stop].argmax(axis=1)
            for start, stop in pairwise(edges)
        ],
        axis=1,
    )
    highest = np.take_along_axis(bounds, maxima, axis=1).argsort(axis=1)[:, -count:]
    return np.take_along_axis(maxima, highest, axis=1)


def _reduce_dimensions(probes: Block, targets: Block) -> list[Block]:
    """Cut the unit vectors down to their main directions, plus one value for the length of the rest.

    By the Cauchy-Schwarz inequality the product is still an upper bound. Texts about one subject span
    few directions, so it is several times cheaper.
    """
    samples = [
        block[:: max(1, 4 * len(block) // _MIN_ROWS_FOR_REDUCTION)]
        for block in (probes, targets)
    ]
    sample = np.concatenate([block.sketch for block in samples])
    energies, directions = np.linalg.eigh(sample.T @ sample)
    main = directions[:, energies.cumsum() > (1 - _RETAINED_ENERGY) * energies.sum()]
    main = main[:, -_choose_num_dimensions(*samples, main) :]
    return [
        replace(block, given_sketch=_append_residual_norm(_project(block, main)))
        for block in (probes, targets)
    ]


def _choose_num_dimensions(probes: Block, targets: Block, main: np.ndarray) -> int:
    """How many of the last of the ``main`` directions to keep, judged on samples. This never changes a result.

    The higher the thresholds, the fewer directions it takes to rule out nearly all pairs.
    """
    probes, full = probes[::8], main.shape[1]
    own = _project(probes, main)
    others = _project(targets, main)
    threshold = probes.column("threshold")[:, None]

    def share_left(width: int) -> float:
        return np.mean(
            _append_residual_norm(own[:, -width:])
            @ _append_residual_norm(others[:, -width:]).T
            >= threshold
        )

    if share_left(full) > _DENSE_FRACTION:
        return full
    widths = [width for width in _CANDIDATE_DIMENSIONS if width < full] + [full]
    return min(
        widths, key=lambda width: width + _RESCORE_COST_IN_TERMS * share_left(width)
    )


def _project(block: Block, directions: np.ndarray) -> np.ndarray:
    """The coordinates of a block's unit vectors along some directions, without a copy of the whole block."""
    found = np.empty((len(block), directions.shape[1]), np.float32)
    for start in range(0, len(block), _UPCAST_BATCH_SIZE):
        span = slice(start, start + _UPCAST_BATCH_SIZE)
        raw = block.raw[span]
        norm = block.norm[span, None]
        is_safe = np.abs(np.log2(norm)).max() < _SAFE_EXPONENT
        found[span] = (
            raw @ directions / norm if is_safe else normalize_rows(raw) @ directions
        )
    return found


def _append_residual_norm(kept: np.ndarray) -> np.ndarray:
    rest = np.sqrt(np.maximum(1 - row_norms(kept) ** 2, 0) + SCORE_MARGIN)
    return np.hstack([kept, rest[:, None]], dtype=np.float32)


def _rescore_candidates(
    probes: Block,
    targets: Block,
    bounds: np.ndarray,
    floor: np.ndarray,
    keep: Callable[[Pairs], Pairs],
) -> Pairs:
    """Score the pairs whose bound reaches the floor, a few probes at a time, and ``keep`` some of the close ones."""
    is_candidate = bounds >= (floor - SCORE_MARGIN).astype(np.float32)[:, None]
    hopeful = np.flatnonzero(is_candidate.any(axis=1))
    threshold = probes.column("threshold")
    too_many = np.count_nonzero(is_candidate) > _RESCORE_BATCH_SIZE
    found = []
    step = max(1, _RESCORE_BATCH_SIZE // len(targets) if too_many else len(hopeful))
    for start in range(0, len(hopeful), step):
        few = hopeful[start : start + step]
        place, target = np.divmod(np.flatnonzero(is_candidate[few]), len(targets))
        probe = few[place]
        if len(probe) > len(few) * len(targets) * _DENSE_FRACTION:
            score = score_matrix(probes[few], targets)[place, target]
        else:
            score = _score_pairs(probes, probe, targets, target)
        found.append(keep(Pairs(probe, target, score).pick(score >= threshold[probe])))
    return Pairs.joined(found)


def _score_pairs(
    probes: Block, probe: slice | np.ndarray, targets: Block, target: np.ndarray
) -> np.ndarray:
    """The scores of some pairs. Each pair needs a copy of both vectors, so only a few are taken at a time."""
    probe = np.arange(len(probes))[probe]
    dots = np.empty(len(target))
    for start in range(0, len(target), _UPCAST_BATCH_SIZE):
        span = slice(start, start + _UPCAST_BATCH_SIZE)
        dots[span] = np.einsum(
            "ij,ij->i",
            probes.raw[probe[span]],
            targets.raw[target[span]],
            dtype=np.float64,
        )
    return _round_scores(dots / (probes.norm[probe] * targets.norm[target]))


def _round_scores(cosines: np.ndarray) -> np.ndarray:
    """Halves go away from zero, as in SQL."""
    return np.trunc(cosines * SCORE_SCALE + np.copysign(0.5, cosines)) / SCORE_SCALE
