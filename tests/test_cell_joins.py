"""Tests that approximate joins shuffle each vector once, regardless of how many cells it probes or tiles it is in."""

from dataclasses import replace
from unittest.mock import patch

import numpy as np

from porchlight.cache.lookup import look_up
from porchlight.vectors import joins, leaders
from porchlight.vectors.index import SearchIndex
from porchlight.vectors.neighbors import find_nearest_neighbors
from porchlight.vectors.options import APPROXIMATE
from porchlight.vectors.scoring import close_pairs
from porchlight.vectors.tiles import score_spaces
from tests.builders import (
    DOORMAN_FLAG,
    ENTRY_SCHEMA,
    PETS_FLAG,
    vector_at_angle,
    make_df,
)
from tests.helpers import assert_same_rows, column
from tests.test_vector_joins import ENTRIES, SEARCH_SCHEMA, make_vectors_df

TILED_OPTIONS = replace(APPROXIMATE, broadcast_rows=10, tile_rows=40)
VECTORS = np.random.default_rng(0).normal(size=(120, 4)).tolist()


def test_tiles_are_read_from_stored_blocks_without_a_shuffle(spark, capsys):
    probes = make_vectors_df(spark, VECTORS)
    targets = make_vectors_df(spark, VECTORS)
    pairs = score_spaces(
        probes,
        targets,
        joins.make_pair_reducer(probes, targets, close_pairs),
        TILED_OPTIONS,
    )
    pairs.explain()
    assert "Exchange" not in capsys.readouterr().out
    assert pairs.count() == len(VECTORS) ** 2


def test_replay_shuffles_each_point_once(spark):
    points = make_vectors_df(spark, VECTORS, 0.9)
    first_rows = leaders.get_first_row_per_key(points, "match", "embedding")
    with patch.object(leaders, "score_spaces", wraps=score_spaces) as score_spy:
        actual = leaders.replay_from_empty(points, first_rows, TILED_OPTIONS).collect()
    assert score_spy.call_args.args[0].count() == len(VECTORS)
    assert_same_rows(
        actual, leaders.replay_from_empty(points, first_rows, APPROXIMATE).collect()
    )


def test_neighbor_search_shuffles_each_entry_once(spark):
    entries = make_vectors_df(spark, VECTORS)
    with patch.object(joins, "score_spaces", wraps=score_spaces) as score_spy:
        actual = find_nearest_neighbors(
            entries, "position", options=TILED_OPTIONS
        ).collect()
    assert score_spy.call_args.args[0].count() == len(VECTORS)
    assert_same_rows(
        actual,
        find_nearest_neighbors(entries, "position", options=APPROXIMATE).collect(),
    )


def test_lookup_shuffles_each_request_once_and_matches_within_flag(spark):
    rows = [
        (i, (DOORMAN_FLAG, PETS_FLAG)[i % 2].name, vector_at_angle(3 * (i // 2)))
        for i in range(120)
    ]
    requests = make_df(
        spark, "request_id long, flag string, embedding array<float>", rows
    )
    entries = make_df(
        spark,
        ENTRY_SCHEMA,
        [(str(i), flag, "", True, 0.0, vector) for i, flag, vector in rows],
    )
    with patch.object(joins, "score_spaces", wraps=score_spaces) as score_spy:
        actual = (
            look_up(requests, entries, [DOORMAN_FLAG, PETS_FLAG], TILED_OPTIONS)
            .select("request_id", "entry_id")
            .collect()
        )
    assert score_spy.call_args.args[0].count() == len(rows)
    assert_same_rows(actual, [(i, str(i)) for i in range(120)])


def test_index_search_shuffles_each_query_once(spark, tmp_path):
    index = SearchIndex(spark, str(tmp_path))
    index.build(
        make_df(
            spark, ENTRIES, [(f"L{i:02d}", vector_at_angle(9 * i)) for i in range(40)]
        )
    )
    with patch.object(joins, "score_spaces", wraps=score_spaces) as score_spy:
        actual = index.search(make_df(spark, SEARCH_SCHEMA, [(1, vector_at_angle(90))]))
    assert score_spy.call_args.args[0].count() == 1
    assert column(actual, "lp_listing_id") == ["L08", "L09", "L10", "L11", "L12"]


def test_lookup_checkpoints_request_embeddings_once(spark):
    rows = [(i, DOORMAN_FLAG.name, vector_at_angle(9 * i)) for i in range(20)]
    requests = make_df(
        spark, "request_id long, flag string, embedding array<float>", rows
    )
    entries = make_df(
        spark,
        ENTRY_SCHEMA,
        [(str(i), flag, "", True, 0.0, vector) for i, flag, vector in rows],
    )
    with patch.object(
        type(requests),
        "checkpoint",
        autospec=True,
        side_effect=type(requests).checkpoint,
    ) as checkpoint_spy:
        assert (
            column(look_up(requests, entries, [DOORMAN_FLAG], APPROXIMATE), "outcome")
            == ["hit"] * 20
        )
    assert (
        sum(
            {"key", "embedding"} <= set(call.args[0].columns)
            for call in checkpoint_spy.call_args_list
        )
        == 1
    )
