"""The generic operators stay correct and distribute work across tasks when the data is skewed by a hot key."""

from itertools import groupby
from unittest.mock import patch

import numpy as np
import pytest
from pyspark.sql import functions as F

from porchlight.operators import keyed
from porchlight.operators.identity import connected_components
from porchlight.operators.keyed import (
    keep_last,
    deduplicate_by_key,
    repeat_rows,
    filter_by_keys,
    salted_join,
)
from porchlight.operators.sequences import (
    with_row_number,
    with_exclusive_prefix_sum,
    find_value_runs,
)
from porchlight.operators.snapshot import SnapshotRule, get_current_listings
from porchlight.session import session_settings
from porchlight.sources.inputs import load_history
from tests.builders import make_df, make_history_df, make_version
from tests.helpers import assert_same_rows, column


@pytest.fixture(autouse=True)
def like_large_data(spark):
    """Disable partition coalescing and automatic broadcast joins so small inputs are planned like large ones."""
    settings = {
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    with session_settings(spark, settings):
        yield


def get_query_plan(df, capsys):
    df.explain("formatted")
    return capsys.readouterr().out


def max_partition_size(df):
    return max(
        row["count"] for row in df.groupBy(F.spark_partition_id()).count().collect()
    )


def test_salted_join_distributes_identical_rows(spark):
    skewed_key = F.when(F.col("id") % 10 > 0, 0).otherwise(F.col("id"))
    df = spark.range(0, 4_000, numPartitions=16).select(skewed_key.alias("k"))
    lookup_df = df.groupBy("k").agg(F.count("*").alias("copies")).filter("k < 2000")
    joined_df = salted_join(df, lookup_df, ["k"], "left", rows_per_shard=100)
    assert_same_rows(joined_df.collect(), df.join(lookup_df, "k", "left").collect())
    assert max_partition_size(joined_df) < 1_800


@pytest.mark.parametrize("max_broadcast", [0, 10])
def test_filter_by_keys_is_the_same_with_and_without_broadcast(spark, max_broadcast):
    df = make_df(spark, "k int", [(1,), (1,), (2,), (None,)])
    keys_df = make_df(spark, "k int", [(1,), (1,), (3,), (None,)])
    assert column(filter_by_keys(df, keys_df, ["k"], max_broadcast), "k") == [1, 1]


def test_rows_are_repeated_in_chunks(spark):
    repeated_df = repeat_rows(
        make_df(spark, "n long", [(0,), (1,), (3,), (7,)]), "n", chunk=3
    )
    assert column(repeated_df, "n") == [1] + [3] * 3 + [7] * 7


def test_repeat_rows_distributes_copies_across_partitions(spark):
    assert (
        max_partition_size(
            repeat_rows(make_df(spark, "n long", [(800,)]), "n", chunk=10)
        )
        <= 200
    )


def test_keep_last_reduces_before_the_shuffle(spark, capsys):
    plan = get_query_plan(
        keep_last(spark.range(100).withColumn("k", F.col("id") % 2), ["k"], ["id"]),
        capsys,
    )
    assert "row_number(), 1, Partial" in plan


def test_snapshot_of_few_listings_shuffles_only_their_latest_rows(
    spark, data_dir, capsys
):
    plan = get_query_plan(get_current_listings(load_history(spark, data_dir)), capsys)
    assert "BroadcastHashJoin LeftSemi" in plan and plan.count("hashpartitioning") == 1


def test_snapshot_pushes_down_filters_and_prunes_columns(
    spark, data_dir, capsys, monkeypatch
):
    # Skip the intermediate checkpoint so both scans appear in one query plan.
    monkeypatch.setattr(keyed, "materialize", lambda df: df)
    plan = get_query_plan(
        get_current_listings(load_history(spark, data_dir), SnapshotRule("f")).select(
            "event_id"
        ),
        capsys,
    )
    assert (
        plan.count("EqualTo(lp_provider_id,f)")
        == plan.count("GreaterThan(event_modification_timestamp")
        == 2
    )
    assert "public_remarks" not in plan


def test_snapshot_uses_skew_join_for_hot_listing_with_tied_versions(
    spark, capsys, monkeypatch
):
    monkeypatch.setattr(keyed, "MAX_BROADCAST_KEYS", 0)
    versions = [make_version(i, "HOT" if i % 10 else f"L{i}") for i in range(5_000)]
    skew_join_settings = {
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1KB",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1KB",
    }
    with session_settings(spark, skew_join_settings):
        listings_df = get_current_listings(make_history_df(spark, versions))
        assert len(listings_df.collect()) == 501
    assert "skew=true" in get_query_plan(listings_df, capsys)


def test_row_numbers_are_correct_across_partitions(spark):
    rows = [
        (None if i % 9 == 0 else "hot" if i % 3 else f"k{i % 4}", i) for i in range(900)
    ]
    numbered_df = with_row_number(
        make_df(spark, "k string, i int", rows), ["k"], [F.desc("i")], "place"
    )
    expected = [
        (k, i, sum(k == other_key and j > i for other_key, j in rows)) for k, i in rows
    ]
    assert_same_rows(numbered_df.collect(), expected)
    assert max_partition_size(numbered_df) < 600


def test_prefix_sums_are_correct_across_partitions(spark):
    rows = [("hot" if i % 4 else None, i, i % 7) for i in range(300)]
    totals_df = with_exclusive_prefix_sum(
        make_df(spark, "k string, i int, n int", rows), ["k"], ["i"], "n", "total"
    )
    expected = [
        (k, i, n, sum(m for other_key, j, m in rows if other_key == k and j < i))
        for k, i, n in rows
    ]
    assert_same_rows(totals_df.collect(), expected)


@pytest.mark.parametrize("flip_chance", [0, 0.02, 0.5])
def test_value_runs_are_merged_across_partitions(spark, flip_chance):
    rng = np.random.default_rng(1)
    values = (rng.random((400, 2)) < flip_chance).cumsum(axis=0) % 3
    rows = [
        ("hot" if i % 8 else f"k{i % 5}", i, {"a": int(a), "b": int(b) or None})
        for i, (a, b) in enumerate(values)
    ]
    expected = []
    for key in {row[0] for row in rows}:
        for series in "ab":
            points = [(i, value[series]) for k, i, value in rows if k == key]
            runs = [list(run) for _, run in groupby(points, lambda point: point[1])]
            next_starts = [(run[0][0],) for run in runs[1:]] + [None]
            expected += [
                (key, series, run[0][1], len(run), (run[0][0],), end)
                for run, end in zip(runs, next_starts)
            ]
    runs_df = find_value_runs(
        make_df(spark, "k string, i int, v map<string, int>", rows), ["k"], ["i"], "v"
    )
    assert_same_rows(
        runs_df.select(
            "k", "series", "value", "length", "start", "next_start"
        ).collect(),
        expected,
    )


def test_connected_components_of_chain_star_and_ring_graphs(spark):
    chain = np.random.default_rng(2).permutation(np.arange(1_000, 3_000)).tolist()
    star = list(range(100, 300))
    ring = list(range(400, 410))
    edges = [
        *zip(chain, chain[1:]),
        *[(star[-1], node) for node in star],
        *zip(ring, ring[1:] + ring[:1]),
    ]
    expected = [
        (node, min(component), len(component))
        for component in (chain, star, ring)
        for node in component
    ]
    edges_df = make_df(spark, "node int, other int", edges).repartition(8)
    with session_settings(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "50"}
    ):
        assert_same_rows(connected_components(edges_df).collect(), expected)


@pytest.mark.parametrize("max_broadcast, sorted_rows", [(2, 6), (1, 104)])
def test_deduplication_skips_unique_keys_when_duplicate_keys_fit_broadcast_limit(
    spark, max_broadcast, sorted_rows
):
    distinct_rows = [(key, [str(key)]) for key in (None, *range(99))]
    df = make_df(
        spark, "key long, items array<string>", distinct_rows + 2 * distinct_rows[:2]
    )
    with patch.object(
        type(df), "dropDuplicates", autospec=True, side_effect=type(df).dropDuplicates
    ) as dedup_spy:
        assert_same_rows(
            deduplicate_by_key(df, ["key"], max_broadcast).collect(), distinct_rows
        )
    assert dedup_spy.call_args.args[0].count() == sorted_rows
