"""Brute-force reference implementations of the vector operators."""

import numpy as np


def cosine_scores(left, right):
    """Return the pairwise cosine similarity matrix, rounded to nine decimals."""
    left, right = (
        np.array(side, np.float32).astype(np.float64) for side in (left, right)
    )
    return np.round(
        left
        @ right.T
        / np.outer(np.linalg.norm(left, axis=1), np.linalg.norm(right, axis=1)),
        9,
    )


def replay_sequentially(vectors, threshold, num_cached=0):
    """Preload the cache with the first ``num_cached`` vectors and return ``(source index, score)`` for the rest."""
    scores = cosine_scores(vectors, vectors)
    cache_entries = list(range(num_cached))
    results = []
    for i in range(num_cached, len(vectors)):
        nearest = (
            cache_entries[int(scores[i, cache_entries].argmax())]
            if cache_entries
            else None
        )
        if nearest is not None and scores[i, nearest] >= threshold:
            results.append((nearest, scores[i, nearest]))
        else:
            cache_entries.append(i)
            results.append((i, 1.0))
    return results


def top(scores, count, threshold=-1.0, without=None):
    """Return ``(rank, index, score)`` for the top ``count`` scores, breaking ties by lowest index."""
    ranked = [
        i
        for i in np.argsort(-scores, kind="stable")
        if scores[i] >= threshold and i != without
    ]
    return [(rank, i, scores[i]) for rank, i in enumerate(ranked[:count], 1)]


def assert_valid_decisions(decisions, requests, thresholds):
    """Assert that misses are their own source and hits have a same-flag miss's answer and exact, passing score."""
    decisions_by_id = {row.request_id: row for row in decisions}
    assert (
        len(decisions_by_id) == len(decisions)
        and decisions_by_id.keys() == requests.keys()
    )
    for row in decisions:
        source = decisions_by_id[row.source_request_id]
        score = cosine_scores(
            [requests[row.request_id]["embedding"]],
            [requests[source.request_id]["embedding"]],
        )[0, 0]
        assert (
            row.is_cache_hit == (source is not row)
            and not source.is_cache_hit
            and source.flag == row.flag
        )
        assert row.feature_value == requests[source.request_id]["answer"]
        assert row.similarity_score == score >= thresholds[row.flag]
