"""Compare each similarity join strategy with brute force. Low row limits force the large-data code paths."""

from dataclasses import replace
from unittest.mock import patch

import numpy as np
import pyarrow as pa
import pytest
from pyspark import TaskContext
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from porchlight.vectors import joins, leaders
from porchlight.vectors.index import SearchIndex
from porchlight.vectors.joins import NO_THRESHOLD, find_top_matches
from porchlight.vectors.leaders import (
    find_leaders,
    get_first_row_per_key,
    replay_from_empty,
    with_cells,
)
from porchlight.vectors.neighbors import (
    search_with_filters,
    find_nearest_neighbors,
    search,
)
from porchlight.vectors.options import (
    APPROXIMATE,
    EXACT,
    CellSearchOptions,
    JoinOptions,
)
from porchlight.vectors.tiles import Reducer, score_spaces
from tests import brute_force
from tests.builders import vector_at_angle, clustered_vectors, make_df
from tests.helpers import assert_same_rows, column

JOIN_STRATEGIES = {
    "broadcast targets": EXACT,
    "broadcast probes": JoinOptions(broadcast_rows=135),
    "tiles": JoinOptions(broadcast_rows=10, tile_rows=80),
    "many tiles": JoinOptions(broadcast_rows=10, tile_rows=25),
}
ENTRIES = "lp_listing_id string, embedding array<float>"
SEARCH_SCHEMA = (
    "query_id long, embedding array<float>, lp_provider_id string, required_tag string"
)


def make_vectors_df(spark, vectors, threshold=NO_THRESHOLD):
    df = make_df(spark, "key long, embedding array<float>", list(enumerate(vectors)))
    return df.withColumns(
        {
            "space": F.lit("s"),
            "threshold": F.lit(threshold),
            "position": F.col("key"),
            "match": F.col("key"),
        }
    )


def collect_replay_decisions(spark, vectors, threshold, options):
    df = make_vectors_df(spark, vectors, threshold).withColumn(
        "key", F.xxhash64("embedding")
    )
    decisions_df = replay_from_empty(
        df, get_first_row_per_key(df, "match", "embedding"), options
    )
    return [
        tuple(row)
        for row in decisions_df.orderBy("position")
        .select("source.match", "source.score")
        .collect()
    ]


@pytest.mark.parametrize("count, threshold", [(1, 0.97), (4, NO_THRESHOLD)])
@pytest.mark.parametrize("options", JOIN_STRATEGIES.values(), ids=JOIN_STRATEGIES)
def test_top_matches_equal_brute_force(spark, options, count, threshold):
    vectors = clustered_vectors(1, 420, dimensions=16)
    probes, targets = vectors[:120], vectors[120:]
    result_df = find_top_matches(
        make_vectors_df(spark, probes, threshold),
        make_vectors_df(spark, targets),
        count,
        options,
    )
    scores = brute_force.cosine_scores(probes, targets)
    expected = [
        (key, *match)
        for key, row in enumerate(scores)
        for match in brute_force.top(row, count, threshold)
    ]
    assert_same_rows(
        result_df.select("key", "result_rank", "match", "score").collect(), expected
    )


def test_distinguishes_scores_beyond_float32_precision(spark):
    probes = [[1.0, 0.0]]
    targets = [[1.0, 2e-4], [1.0, 1e-4], [3e30, 3e26], [1.0, 3e-4]]
    result_df = find_top_matches(
        make_vectors_df(spark, probes, 0.99999998), make_vectors_df(spark, targets), 5
    ).orderBy("result_rank")
    assert [(row.match, row.score) for row in result_df.collect()] == [
        (1, 0.999999995),
        (2, 0.999999995),
        (0, 0.99999998),
    ]


@pytest.mark.parametrize("options", [EXACT, APPROXIMATE], ids=["exact", "approximate"])
def test_empty_input_or_different_space_returns_no_matches(spark, options):
    df = make_vectors_df(spark, clustered_vectors(2, 20, dimensions=16))
    for probes_df, targets_df in (
        (df, df.limit(0)),
        (df.limit(0), df),
        (df.withColumn("space", F.lit("t")), df),
    ):
        assert find_top_matches(probes_df, targets_df, options=options).collect() == []


@pytest.mark.parametrize("sides", [1, 2])
def test_large_inputs_are_computed_once_and_never_collected(spark, sides):
    rows_computed = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_computed.add(len(batch))
            yield batch

    vectors_df = make_vectors_df(spark, clustered_vectors(3, 100, dimensions=16))
    counted_df = vectors_df.mapInArrow(count_rows, vectors_df.schema)
    targets_df = counted_df if sides == 1 else counted_df.select("*")
    fail_on_call = {"side_effect": AssertionError("gathered in one place")}
    with patch.object(type(counted_df), "toArrow", **fail_on_call), patch.object(
        type(counted_df), "limit", **fail_on_call
    ):
        with patch.object(type(counted_df), "first", lambda df: df.collect()[0]):
            assert (
                len(
                    find_top_matches(
                        counted_df, targets_df, options=JOIN_STRATEGIES["tiles"]
                    ).collect()
                )
                == 100
            )
    assert rows_computed.value == 100 * sides


def test_self_join_scores_each_pair_once_with_both_directions_in_same_task(spark):
    def emit_pairs(probes, targets):
        left, right = (
            grid.ravel()
            for grid in np.meshgrid(probes.column("key"), targets.column("key"))
        )
        return pa.table(
            {
                "left": left,
                "right": right,
                "task": np.full(len(left), TaskContext.get().partitionId()),
            }
        )

    vectors_df = make_vectors_df(spark, clustered_vectors(7, 100, dimensions=16))
    reducer = Reducer(
        emit_pairs, StructType.fromDDL("left long, right long, task long")
    )
    pairs = score_spaces(
        vectors_df, vectors_df, reducer, JOIN_STRATEGIES["many tiles"]
    ).collect()
    task_by_pair = {(row.left, row.right): row.task for row in pairs}
    assert (
        len(pairs) == len(task_by_pair) == 100 * 100
        and len(set(task_by_pair.values())) > 4
    )
    assert all(
        task == task_by_pair[right, left]
        for (left, right), task in task_by_pair.items()
    )


def test_tile_byte_size_is_bounded_for_wide_rows(spark):
    def measure_tile(probes, targets):
        return pa.table(
            {"size": [targets.rows.nbytes], "pairs": [len(probes) * len(targets)]}
        )

    vectors_df = make_vectors_df(spark, clustered_vectors(8, 600, dimensions=16))
    wide_df = vectors_df.withColumn(
        "match", F.rpad(F.col("key").cast("string"), 100_000, "x")
    )
    reducer = Reducer(measure_tile, StructType.fromDDL("size long, pairs long"))
    tiles = score_spaces(
        vectors_df, wide_df, reducer, JoinOptions(broadcast_rows=10)
    ).collect()
    assert (
        sum(tile.pairs for tile in tiles) == 600 * 600
        and max(tile.size for tile in tiles) < 24 << 20
    )


def test_approximate_join_prunes_cells_even_for_small_inputs(spark):
    vectors_df = make_vectors_df(
        spark, np.random.default_rng(0).normal(size=(100, 16)).tolist()
    )
    low_recall_options = JoinOptions(CellSearchOptions(visit_factor=0.1))
    total_scores = [
        sum(column(find_top_matches(vectors_df, vectors_df, 3, options), "score"))
        for options in (low_recall_options, EXACT)
    ]
    assert total_scores[0] < total_scores[1] - 1


def test_approximate_leaders_are_plan_independent_and_intermediate_tables_omit_text(
    spark,
):
    vectors = np.random.default_rng(1).normal(size=(150, 4)).tolist()
    low_recall_options = JoinOptions(CellSearchOptions(visit_factor=0.1))
    points_df = with_cells(
        make_vectors_df(spark, vectors, 0.9).withColumn("prompt", F.lit("long text")),
        low_recall_options,
    )
    single_task_df = find_leaders(points_df, low_recall_options)
    with patch.object(
        leaders, "as_written_table", wraps=leaders.as_written_table
    ) as write_spy:
        assert column(
            find_leaders(points_df, replace(low_recall_options, head_rows=12)), "key"
        ) == column(single_task_df, "key")
    assert write_spy.called and not any(
        "prompt" in call.args[0].columns for call in write_spy.call_args_list
    )
    assert len(column(single_task_df, "prompt")) > len(
        {source for source, _ in brute_force.replay_sequentially(vectors, 0.9)}
    )


@pytest.mark.parametrize(
    "options, threshold",
    [
        (EXACT, 0.97),
        (JoinOptions(head_rows=60), 0.9),
        (JoinOptions(head_rows=30), 0.98),
        (JoinOptions(head_rows=40, broadcast_rows=100, tile_rows=50), 0.985),
    ],
    ids=["one head", "several heads", "unpreceded points", "tiles"],
)
def test_leaders_match_sequential_replay(spark, options, threshold):
    vectors = clustered_vectors(4, 700, dimensions=16)
    assert collect_replay_decisions(
        spark, vectors, threshold, options
    ) == brute_force.replay_sequentially(vectors, threshold)


def test_leaders_match_sequential_replay_for_dependency_chain(spark):
    vectors = [vector_at_angle(degrees)[:2] for degrees in range(0, 300, 10)]
    assert collect_replay_decisions(
        spark, vectors, 0.97, JoinOptions(head_rows=3)
    ) == brute_force.replay_sequentially(vectors, 0.97)


def test_consecutive_clusters_converge_in_few_passes(spark):
    rng = np.random.default_rng(0)
    vectors = (
        np.repeat(rng.normal(size=(100, 32)), 8, axis=0)
        + 0.05 * rng.normal(size=(800, 32))
    ).tolist()
    with patch.object(
        leaders, "largest_space", wraps=leaders.largest_space
    ) as pass_spy:
        assert collect_replay_decisions(
            spark, vectors, 0.95, JoinOptions(head_rows=12)
        ) == brute_force.replay_sequentially(vectors, 0.95)
    assert pass_spy.call_count <= 4


@pytest.mark.parametrize("options", JOIN_STRATEGIES.values(), ids=JOIN_STRATEGIES)
def test_neighbors_match_brute_force_with_many_duplicates(spark, options):
    vectors = clustered_vectors(5, 200, dimensions=16)
    scores = brute_force.cosine_scores(vectors, vectors)
    expected = [
        (i, *match)
        for i, row in enumerate(scores)
        for match in brute_force.top(row, 5, without=i)
    ]
    assert_same_rows(
        find_nearest_neighbors(
            make_vectors_df(spark, vectors), "position", options=options
        ).collect(),
        expected,
    )


@pytest.mark.parametrize("options", [EXACT, APPROXIMATE], ids=["exact", "approximate"])
@pytest.mark.parametrize("size", [1, 3])
def test_small_inputs_return_fewer_neighbors(spark, options, size):
    entries_df = make_vectors_df(spark, [vector_at_angle(120 * i) for i in range(size)])
    assert find_nearest_neighbors(
        entries_df, "position", options=options
    ).count() == size * (size - 1)


def test_approximate_tiled_join_meets_recall_target(spark):
    vectors = clustered_vectors(6, 3_000, dimensions=16)
    options = replace(APPROXIMATE, broadcast_rows=100, tile_rows=400)
    neighbors = find_nearest_neighbors(
        make_vectors_df(spark, vectors), "position", options=options
    ).collect()
    scores = brute_force.cosine_scores(vectors, vectors)
    fifth_best = np.sort(scores, axis=1)[:, -6]
    assert len(neighbors) == 5 * len(vectors) and all(
        row.score == scores[row.position, row.neighbor_id] for row in neighbors
    )
    assert np.mean([row.score >= fifth_best[row.position] for row in neighbors]) > 0.94


def test_filters_must_match_same_row_and_apply_before_ranking(spark):
    entries_df = make_df(
        spark,
        ENTRIES,
        [
            ("A", vector_at_angle(0)),
            ("B", vector_at_angle(50)),
            ("C", vector_at_angle(1)),
        ],
    )
    listing_tags = [
        ("f", "A", None),
        ("g", "A", ["pool"]),
        ("f", "B", ["pool"]),
        ("f", "B", ["pool", "gym"]),
    ]
    listing_tags = make_df(
        spark,
        "lp_provider_id string, lp_listing_id string, lp_custom_filter_tags array<string>",
        listing_tags,
    )
    filters = [(None, None), ("f", "pool"), (None, "spa"), ("pool", None)]
    queries_df = make_df(
        spark,
        SEARCH_SCHEMA,
        [
            (i, vector_at_angle(1), *filter_values)
            for i, filter_values in enumerate(filters)
        ],
    )
    result_df = search_with_filters(queries_df, entries_df, listing_tags).select(
        "query_id", "result_rank", "lp_listing_id"
    )
    assert sorted(result_df.collect()) == [(0, 1, "A"), (0, 2, "B"), (1, 1, "B")]


@pytest.mark.parametrize("size", [0, 3, 40])
def test_persisted_index_matches_direct_search(spark, tmp_path, size):
    entries_df = make_df(
        spark, ENTRIES, [(f"L{i:02d}", vector_at_angle(9 * i)) for i in range(size)]
    )
    SearchIndex(spark, str(tmp_path)).build(entries_df)
    queries_df = make_df(
        spark,
        SEARCH_SCHEMA,
        [(1, vector_at_angle(100, length=3)), (2, None), (3, [0.0] * 384)],
    )
    result_df = SearchIndex(spark, str(tmp_path)).search(queries_df)
    assert column(result_df, "query_id") == [1] * min(size, 5)
    assert_same_rows(result_df.collect(), search(queries_df, entries_df).collect())


def test_exact_neighbors_prune_tile_candidates_before_ranking(spark):
    vectors = np.random.default_rng(0).normal(size=(600, 4)).astype("f4").tolist()
    with patch.object(joins, "first_per_key", wraps=joins.first_per_key) as rank_spy:
        neighbors = find_nearest_neighbors(
            make_vectors_df(spark, vectors),
            "position",
            options=JOIN_STRATEGIES["many tiles"],
        ).collect()
    scores = brute_force.cosine_scores(vectors, vectors)
    assert_same_rows(
        neighbors,
        [
            (i, *match)
            for i, row in enumerate(scores)
            for match in brute_force.top(row, 5, without=i)
        ],
    )
    assert rank_spy.call_args.args[0].count() < 600 * 6 * (600 // 25) / 3


def test_scoring_skips_tiles_with_only_later_targets(spark):
    def count_prior_pairs(probes, targets):
        return pa.table(
            {
                "pairs": [
                    (
                        probes.column("position")[:, None] >= targets.column("position")
                    ).sum()
                ]
            }
        )

    points_df = make_vectors_df(spark, clustered_vectors(9, 60, dimensions=16))
    reducer = Reducer(count_prior_pairs, StructType.fromDDL("pairs long"))
    for targets_df in points_df, points_df.select("*"):
        pair_counts = column(
            leaders._score_against_prior_targets(
                points_df,
                targets_df,
                reducer,
                JoinOptions(broadcast_rows=10, tile_rows=2),
            ),
            "pairs",
        )
        assert sum(pair_counts) == 60 * 61 // 2 and min(pair_counts) > 0
