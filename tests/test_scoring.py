"""In-task scoring matches brute force on blocks large enough to trigger dimensionality reduction and chunking."""

import gc
import tracemalloc
from functools import partial

import numpy as np
import pyarrow as pa
import pytest

from porchlight.vectors import leaders, scoring
from porchlight.vectors.scoring import (
    Block,
    best_pairs,
    close_pairs,
    first_pairs,
    iter_probe_chunks,
    to_column,
)
from tests import brute_force

SELECTIONS = {
    "close": (close_pairs, lambda row, matches: matches),
    "first": (first_pairs, lambda row, matches: matches[:1]),
    "best": (
        partial(best_pairs, count=3),
        lambda row, matches: matches[np.argsort(-row[matches], kind="stable")][:3],
    ),
}


@pytest.fixture(scope="module")
def vectors():
    """Return mostly low-rank vectors with duplicates, extreme norms and a few close pairs off the principal subspace."""
    rng = np.random.default_rng(0)
    low_rank = rng.normal(size=(8_200, 6)) @ rng.normal(
        size=(6, 384)
    ) + 0.1 * rng.normal(size=(8_200, 384))
    outliers = np.repeat(rng.normal(size=(10, 384)), 4, axis=0) + 0.1 * rng.normal(
        size=(40, 384)
    )
    return rng.permutation(
        np.vstack(
            [
                low_rank,
                outliers,
                low_rank[:50],
                low_rank[:5] * 1e30,
                low_rank[:5] * 1e-30,
            ]
        )
    ).astype("f4")


@pytest.mark.parametrize("threshold", [0.7, 0.97, 1.0])
@pytest.mark.parametrize("selection", SELECTIONS)
def test_selected_pairs_match_brute_force(vectors, selection, threshold):
    select, expected_targets = SELECTIONS[selection]
    block = Block.of(
        pa.table(
            {
                "threshold": np.full(len(vectors), threshold),
                "embedding": to_column(vectors),
            }
        )
    )
    actual, offset = [], 0
    for chunk, targets in iter_probe_chunks(block[:4_100], block[4_100:]):
        assert chunk.sketch.shape[1] < 30
        pairs = select(chunk, targets)
        actual += zip(pairs.probe + offset, pairs.target, pairs.score)
        offset += len(chunk)
    matrix = brute_force.cosine_scores(vectors[:4_100], vectors[4_100:])
    matches = [np.flatnonzero(row >= threshold) for row in matrix]
    assert actual == [
        (i, j, row[j])
        for i, row in enumerate(matrix)
        for j in expected_targets(row, matches[i])
    ]


def test_every_vector_matches_itself_despite_single_precision(vectors):
    block = Block.of(
        pa.table({"threshold": np.ones(300), "embedding": to_column(vectors[:300])})
    )
    pairs = close_pairs(block, block)
    assert (pairs.probe == pairs.target).sum() == 300


def test_scoring_many_close_pairs_uses_bounded_memory():
    duplicates = np.repeat(
        np.random.default_rng(0).normal(size=(40, 384)), 50, axis=0
    ).astype("f4")
    block = Block.of(
        pa.table(
            {
                "threshold": np.full(len(duplicates), 0.9),
                "embedding": to_column(duplicates),
            }
        )
    )
    tracemalloc.start()
    pairs = close_pairs(block, block)
    peak_bytes = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert len(pairs.score) == 40 * 50 * 50 and peak_bytes < 40 << 20


def make_block(vectors, threshold):
    return Block.of(
        pa.table(
            {
                "threshold": np.full(len(vectors), threshold),
                "embedding": to_column(vectors),
            }
        )
    )


def trace_memory(func):
    """Call ``func`` and return its result, the bytes still allocated and the peak bytes allocated."""
    tracemalloc.start()
    try:
        return func(), *tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()


def test_large_blocks_are_prepared_without_copying_vectors(vectors):
    tiled = np.tile(vectors, (4, 1))
    _, _, peak_bytes = trace_memory(
        lambda: list(
            iter_probe_chunks(make_block(vectors, 0.9), make_block(tiled, 0.9))
        )
    )
    assert peak_bytes < tiled.nbytes / 2


def test_scoring_uses_bounded_memory_when_all_pairs_match():
    block = make_block(np.ones((2_000, 16), "f4"), 0.8)
    pairs, _, peak_bytes = trace_memory(lambda: best_pairs(block, block, 1))
    assert pairs.target.tolist() == [0] * 2_000 and peak_bytes < 80 << 20


def test_leader_selection_frees_memory_between_windows(vectors):
    indices = np.arange(2_000)
    columns = {"key": indices, "position": indices, "threshold": np.full(2_000, 0.8)}
    window = pa.table({**columns, "embedding": to_column(vectors[:2_000])})
    gc.disable()
    try:
        _, retained_bytes, _ = trace_memory(
            lambda: [leaders._select_leaders_in_order(window) for _ in range(5)]
        )
    finally:
        gc.enable()
    assert retained_bytes < window.nbytes


def test_bidirectional_best_pairs_match_brute_force(vectors):
    left, right = vectors[:4_100], vectors[4_100:]
    matrix = brute_force.cosine_scores(left, right)
    actual = scoring.best_pairs_bidirectional(
        make_block(left, 0.95), make_block(right, 0.95), 3
    )
    for pairs, scores in zip(actual, (matrix, matrix.T)):
        best_targets = (
            SELECTIONS["best"][1](row, np.flatnonzero(row >= 0.95)) for row in scores
        )
        assert list(zip(*pairs)) == [
            (i, j, scores[i, j])
            for i, targets in enumerate(best_targets)
            for j in targets
        ]


def test_high_threshold_uses_few_sketch_dimensions_without_missing_pairs():
    rng = np.random.default_rng(0)
    vectors = (rng.normal(size=(4_000, 384)) / np.arange(1, 385) ** 0.6).astype("f4")
    perturbed = (vectors + 0.03 * rng.normal(size=vectors.shape)).astype("f4")
    chunks = list(
        iter_probe_chunks(make_block(vectors, 0.95), make_block(perturbed, 0.95))
    )
    actual = np.concatenate([close_pairs(*blocks).target for blocks in chunks])
    assert (
        len(actual) > 1_000
        and actual.tolist()
        == np.nonzero(brute_force.cosine_scores(vectors, perturbed) >= 0.95)[1].tolist()
    )
    assert all(chunk.sketch.shape[1] <= 64 for chunk, _ in chunks)
