import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from xxhash import xxh64_intdigest

from porchlight.llm import plans
from porchlight.llm.bit_planes import (
    cluster_fingerprints,
    to_bit_planes,
    find_within_radius,
)
from porchlight.llm.simhash import (
    find_near_duplicate_edges,
    drop_near_duplicates,
    build_lsh_masks,
    find_near_duplicate_groups,
)
from tests.helpers import assert_same_rows
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    random_text,
    with_clashing_columns,
)

ROWS = [
    *EDGE_CASE_ROWS,
    *((50 + n, f"{random_text(1, 3000)} ending{n}") for n in range(5)),
    (None, f"{random_text(1, 3000)} END"),
]


def fingerprint(text):
    words = re.findall(rb"[^\x20\x09-\x0d]+", (text or "").encode().lower())
    shingles = [
        words[start : start + 4] for start in range(max(len(words) - 3, bool(words)))
    ]
    hashes = np.array(
        [xxh64_intdigest(b" ".join(shingle), 42) for shingle in shingles], np.uint64
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def connected_components(adjacency):
    """Label each node of an adjacency matrix with the smallest index in its connected component."""
    labels = np.arange(len(adjacency))
    while (
        labels
        != (
            min_labels := np.where(adjacency, labels, labels[:, None])
            .min(axis=1)
            .clip(max=labels)
        )
    ).any():
        labels = min_labels
    return labels.tolist()


def brute_force_groups(fingerprints, radius=4):
    values = np.array(fingerprints, np.uint64)
    return connected_components(np.bitwise_count(values[:, None] ^ values) <= radius)


def expected_rows(rows):
    rows = sorted(rows, key=lambda row: (row[0] is None, row[0] or 0))
    fingerprints = [fingerprint(text) for _, text in rows]
    groups = brute_force_groups(fingerprints)
    return [
        (row[0], value, rows[root][0], root)
        for row, value, root in zip(rows, fingerprints, groups)
    ]


def make_chained_fingerprints(count, seed):
    """Generate distinct fingerprints, each 1-7 bits from an earlier one, so only some are within radius 4."""
    rng = np.random.default_rng(seed)
    values = [int(rng.integers(2**64, dtype=np.uint64))]
    while len(values) < count:
        flip_mask = sum(
            1 << int(bit) for bit in rng.choice(64, rng.integers(1, 8), replace=False)
        )
        values = list(
            dict.fromkeys([*values, values[rng.integers(len(values))] ^ flip_mask])
        )
    return np.array(values, np.uint64)


@pytest.mark.parametrize("radius", [0, 1, 3, 4, 8])
def test_bit_plane_clustering_matches_brute_force(radius):
    values = make_chained_fingerprints(333, radius)
    roots = cluster_fingerprints(values, np.arange(333) + 1, np.full(333, 333), radius)
    assert roots.tolist() == brute_force_groups(values, radius)


def test_block_scan_exits_early_when_all_lanes_exceed_radius():
    truncated_planes = to_bit_planes(np.full(64, 0xFF, np.uint64))[:8]
    probe = np.zeros(1, np.uint64)
    all_lanes = ~np.zeros(1, np.uint64)
    assert not len(
        find_within_radius(truncated_planes, probe, np.zeros(1, int), all_lanes, 4)[0]
    )


@settings(deadline=None, max_examples=60)
@given(st.sets(st.integers(0, 63), max_size=4), st.sampled_from([0, 10**8, 10**11]))
def test_near_duplicates_share_an_lsh_bucket_at_any_corpus_size(differing_bits, count):
    assert any(
        not mask & sum(1 << bit for bit in differing_bits)
        for mask in build_lsh_masks(count, 4)
    )


def test_tiling_a_hot_bucket_preserves_connected_components(spark):
    values = make_chained_fingerprints(300, 9)
    index_by_value = {
        value: index for index, value in enumerate(values.view(np.int64).tolist())
    }
    edges = find_near_duplicate_edges(
        spark.createDataFrame(
            [(value,) for value in index_by_value], "fingerprint long"
        ),
        tile=16,
    ).collect()
    adjacency = np.zeros((300, 300), bool)
    adjacency[
        [index_by_value[edge.node] for edge in edges],
        [index_by_value[edge.other] for edge in edges],
    ] = True
    assert connected_components(adjacency | adjacency.T) == brute_force_groups(values)


def test_plan_matches_brute_force(spark, data_dir, duck):
    expected = expected_rows(duck.sql("SELECT doc_id, text FROM documents").fetchall())
    actual = plans.near_duplicates(spark, data_dir).collect()
    assert_same_rows(
        actual,
        [
            (doc_id, f"{value:016x}", component_id)
            for doc_id, value, component_id, _ in expected
        ],
    )


def test_edge_case_rows(spark):
    actual = find_near_duplicate_groups(
        with_clashing_columns(documents(spark, ROWS))
    ).collect()
    unsigned_rows = [
        (row.doc_id, row.fingerprint % 2**64, row.component_id) for row in actual
    ]
    assert_same_rows(unsigned_rows, [row[:3] for row in expected_rows(ROWS)])


def test_deduplication_keeps_one_unchanged_row_per_group(spark):
    docs = with_clashing_columns(documents(spark, ROWS))
    deduplicated = drop_near_duplicates(docs).collect()
    representatives = {
        group: [component_id] for _, _, component_id, group in expected_rows(ROWS)
    }
    assert_same_rows([[row.doc_id] for row in deduplicated], representatives.values())
    assert set(deduplicated) <= set(docs.collect())


def test_empty_input(spark):
    assert find_near_duplicate_groups(documents(spark, [])).collect() == []
