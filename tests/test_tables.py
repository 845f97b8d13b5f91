from dataclasses import replace
from pathlib import Path
from unittest.mock import patch

import pyarrow.parquet as pq
import pytest
from pyspark.errors import ParseException
from pyspark.sql import functions as F

from porchlight.columns import VERSION_COLUMNS
from porchlight.jobs.collection import TextCollection, VectorCollection
from porchlight.jobs.table_upkeep import LatestListingTable
from porchlight.models.encoders import WordCountEncoder
from porchlight.sources import batches
from porchlight.sources.batches import CompactingDataset, MergeOnReadTable
from porchlight.sources.sql import run_query
from tests.builders import (
    april,
    vector_at_angle,
    make_df,
    make_history_df,
    make_version,
)
from tests.helpers import assert_same_rows, column, stopping_at

SPECIAL_CHARS_FEED = "a b/c'%41={x}"


def make_feed_df(spark, *rows):
    return make_df(spark, "n int, feed string", rows)


def assert_table_rows(spark, table, *rows):
    """Assert that both the catalog table and the Parquet files at its location contain exactly ``rows``."""
    table_df = spark.table(table.name)
    assert_same_rows(table_df.collect(), rows)
    assert_same_rows(
        spark.read.schema(table_df.schema).parquet(table.location).collect(), rows
    )
    assert sum(
        pq.read_metadata(path).num_rows
        for path in Path(table.location).rglob("*.parquet")
    ) == len(rows)


def list_partition_files(spark, table, feed):
    return sorted(
        path
        for path in spark.table(table.name).inputFiles()
        if f"/feed={feed}/" in path
    )


def test_merges_are_idempotent_and_compacted(spark, tmp_path):
    table = MergeOnReadTable(
        spark,
        str(tmp_path),
        lambda df: df.groupBy("feed").agg(F.sum("n").alias("n")),
        2,
    )
    for batch_name in "abacdb":
        table.merge(make_df(spark, "feed string, n long", [("f", 1)]), batch_name)
    assert table.read().collect() == [("f", 4)]
    assert table.read_uncombined().count() <= 2


def test_compaction_bounds_batch_count_and_directory_listings(spark, tmp_path):
    dataset = CompactingDataset(spark, str(tmp_path), max_batches=2)
    for batch_number in [*range(1, 24), 3]:
        assert (
            dataset.add(
                spark.range(batch_number, batch_number + 1, numPartitions=1),
                f"batch_{batch_number}",
            ).number
            == batch_number
        )
        assert len(dataset.batches()) <= 4
    with patch.object(
        batches, "find_paths", wraps=batches.find_paths
    ) as find_paths_spy:
        assert column(dataset.read(), "id") == list(range(1, 24))
    listed_dirs = {call.args[1] for call in find_paths_spy.call_args_list}
    assert len(listed_dirs) <= 8 and all(
        len(list(Path(path).glob("*"))) <= 3 for path in listed_dirs
    )
    assert column(dataset.read([dataset.find("batch_5")]), "id") == [5]


def test_merge_tolerates_late_rows_and_interrupted_writes(spark, tmp_path):
    table = LatestListingTable(spark, str(tmp_path / "rows"))

    def merge_and_read(batch_number, *versions):
        table.merge(
            make_history_df(spark, versions).select(*VERSION_COLUMNS), batch_number
        )
        return sorted(
            table.read().select("event_id", "first_batch", "last_batch").collect()
        )

    assert merge_and_read(
        1, make_version(1, "A", 15), make_version(2, None, feed=None)
    ) == [(1, 1, 1), (2, 1, 1)]
    second_batch = (
        make_version(3, "A", 11),
        make_version(1, "A", 15),
        make_version(4, None, None, feed=None),
    )
    with stopping_at("rows"):
        merge_and_read(2, *second_batch)
    assert column(table.read(), "event_id") == [1, 2]
    assert (
        merge_and_read(2, *second_batch)
        == merge_and_read(2, *second_batch)
        == [(1, 1, 1), (4, 1, 2)]
    )


def test_invalid_and_stale_writes_do_not_overwrite_entries(spark, tmp_path):
    collection = VectorCollection(spark, str(tmp_path))
    first_batch = [
        (1, "A", april(5), vector_at_angle(0)),
        (2, "B", april(5), vector_at_angle(0)),
        (3, "C", april(5), vector_at_angle(0)),
    ]
    second_batch = [
        (4, "A", april(4), vector_at_angle(9)),
        (5, "B", april(6), []),
        (6, "C", april(5), vector_at_angle(9)),
    ]
    collection.load(make_df(spark, "listing_vectors", first_batch))
    for _ in range(2):
        collection.load(
            make_df(
                spark,
                "listing_vectors",
                [*second_batch, (7, None, april(6), vector_at_angle(9))],
            ),
            "second",
        )
    assert column(collection.entries(), "write_id") == [1, 2, 6]
    assert column(collection.rejected(), "reason") == ["no_listing", "wrong_size"]


def test_index_upserts_by_id(spark, tmp_path):
    collection = TextCollection(spark, str(tmp_path))
    collection.index(
        make_history_df(spark, [make_version(1, "LP-0000001"), make_version(2, "B")])
    )
    for _ in range(2):
        collection.index(
            make_history_df(
                spark,
                [
                    make_version(
                        3, "LP-0000001", 13, feed="g", pool_features=["In-Ground"]
                    )
                ],
            )
        )
    results = (
        collection.search(make_df(spark, "query_text string", [("ground",), ("?",)]))
        .orderBy("result_rank")
        .collect()
    )
    assert (
        len(results) == 2
        and results[0].id == "ba07bfd5-74cc-562b-b07d-d5eff9f5c52e"
        and results[0].score > 0
    )
    with pytest.raises(ValueError, match="was created with"):
        TextCollection(spark, str(tmp_path), WordCountEncoder(dimensions=8))


def test_sync_deletes_missing_listings_and_writes_only_changes(spark, tmp_path):
    collection = TextCollection(spark, str(tmp_path))
    collection.sync(
        make_history_df(
            spark,
            [
                make_version(1, "KEPT"),
                make_version(2, "CHANGED"),
                make_version(3, "GONE"),
            ],
        )
    )
    updated_df = make_history_df(
        spark,
        [
            make_version(4, "KEPT", feed="g"),
            make_version(5, "CHANGED", pool_features=["Spa"]),
        ],
    )
    assert column(collection.sync(updated_df), "change_kind") == [
        "kept",
        "reencoded",
        "removed",
    ]
    assert column(collection.sync(updated_df), "change_kind") == ["kept", "kept"]
    assert (
        sum(
            len(pq.ParquetFile(path).read()["embedding"].drop_null())
            for path in tmp_path.rglob("*.parquet")
        )
        == 4
    )
    assert column(collection.sync(updated_df.limit(0)), "change_kind") == [
        "removed",
        "removed",
    ]
    assert collection.search(make_df(spark, "query_text string", [("spa",)])).isEmpty()


def test_run_query_binds_parameters_and_rejects_non_queries(spark, tmp_path):
    # Synthetic SQL injection payload.
    payload = "x'; DROP TABLE listings; --"
    result_df = run_query(
        spark,
        "WITH t AS (SELECT :v AS v) SELECT * FROM t; -- note",
        str(tmp_path),
        {"v": payload},
    )
    assert result_df.first().v == payload
    malformed = [
        "SELECT * FROM listings WHERE (",
        "SELECT 1 AS a) UNION ALL (SELECT 2",
        "SELECT 1; DROP TABLE t",
    ]
    for statement in (
        *malformed,
        "DROP TABLE IF EXISTS listings",
        "WITH t AS (SELECT 1) INSERT INTO u FROM t",
    ):
        with pytest.raises(ParseException):
            run_query(spark, statement, str(tmp_path))
