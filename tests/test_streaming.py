import re
from pathlib import Path

import pytest

from porchlight.columns import TAGS, VERSION_COLUMNS
from porchlight.operators.snapshot import get_current_listings
from porchlight.session import session_settings
from porchlight.sources.batches import CompactingDataset
from porchlight.streaming import listings
from porchlight.streaming.arrivals import read_file_stream
from porchlight.streaming.listings import CurrentListings, TaggedListings, VersionIngest
from porchlight.streaming.requests import DailyHitRate, RequestServing
from porchlight.streaming.storage import DirectorySizes, VectorUpserts
from tests.builders import (
    DOORMAN_FLAG,
    ENTRY_SCHEMA,
    RecordingClient,
    april,
    vector_at_angle,
    make_df,
    make_history_df,
    random_versions,
    make_request,
    make_version,
)
from tests.helpers import assert_same_rows, column, stopping_at


@pytest.fixture
def location(tmp_path):
    return str(tmp_path / "job")


@pytest.fixture
def deliver(spark, tmp_path, monkeypatch):
    """Return a function that appends rows to the landing directory and runs the job until it has caught up.

    With ``replay``, the job first crashes after applying the batch but before committing its checkpoint.
    """
    landing_dir = str(tmp_path / "landing")

    def run(job, table, rows, replay=False):
        make_df(spark, table, rows).coalesce(1).write.mode("append").parquet(
            landing_dir
        )
        original_apply = job.apply

        def apply_and_crash(batch_df, batch_name):
            original_apply(batch_df, batch_name)
            raise InterruptedError("stopped before progress was saved")

        if replay:
            with monkeypatch.context() as patch, pytest.raises(
                Exception, match="before progress was saved"
            ):
                patch.setattr(job, "apply", apply_and_crash)
                job.start(
                    read_file_stream(spark, landing_dir, table)
                ).awaitTermination()
        job.start(read_file_stream(spark, landing_dir, table)).awaitTermination()

    return run


def test_versions_are_ingested_exactly_once_across_restarts(spark, location, deliver):
    job = VersionIngest(spark, location)
    first_batch = [
        make_version(1, "A", feed="0042"),
        make_version(1, "A", feed="0042"),
        make_version(2, None, None),
    ]
    deliver(job, "listing_versions", first_batch)
    deliver(
        job,
        "listing_versions",
        [*first_batch, make_version(3, "A", feed=None), make_version(4, "B", 1)],
        replay=True,
    )
    assert sorted(job.history().select("event_id", "lp_provider_id").collect()) == [
        (1, "0042"),
        (4, "f"),
    ]
    assert column(job.quarantine(), "null_column") == [
        "lp_listing_id",
        "lp_provider_id",
    ]


def test_current_listings_handle_late_versions_ties_and_id_changes(spark, location):
    job = CurrentListings(spark, location)
    steps = [
        (
            [
                make_version(1, "A", 15, listing_id="x"),
                make_version(2, "B", 14, listing_id="x"),
            ],
            [1],
        ),
        ([make_version(3, "A", 16, "CLOSED", listing_id="y", loaded=20)], [2]),
        ([make_version(4, "A", 13, listing_id="z")], [2]),
        ([make_version(5, "A", 16, listing_id="y")], [2, 3]),
        ([make_version(6, "B", 14, listing_id="x", loaded=30, security=[])], [2, 3]),
        ([make_version(7, "C"), make_version(8, "C", security=[])], [2, 3, 7]),
    ]
    for batch_number, (versions, expected) in enumerate(steps):
        if batch_number == 1:
            with stopping_at("heads"):
                job.apply(make_history_df(spark, versions), f"batch_{batch_number}")
        job.apply(make_history_df(spark, versions), f"batch_{batch_number}")
        assert column(job.read(), "event_id") == expected


def test_current_listings_match_full_rebuild_after_every_batch(spark, location):
    job = CurrentListings(spark, location)
    versions = random_versions(3)
    for end in range(90, len(versions) + 90, 90):
        job.apply(make_history_df(spark, versions[end - 90 : end]), f"batch_{end}")
        rebuilt_df = get_current_listings(make_history_df(spark, versions[:end]))
        assert_same_rows(
            job.read().select(*VERSION_COLUMNS).collect(),
            rebuilt_df.select(*VERSION_COLUMNS).collect(),
        )


def test_single_row_batch_reads_only_affected_buckets(spark, location):
    job = CurrentListings(spark, location, buckets=4)
    job.apply(make_history_df(spark, [make_version(0, "MINE")]), "mine")
    affected_buckets = {
        (path.parts[-4], path.name) for path in Path(location).glob("*/*/*/_bucket=*")
    }
    job.apply(
        make_history_df(spark, [make_version(i, f"L{i}") for i in range(1, 40)]),
        "others",
    )
    other_files = [
        path
        for path in Path(location).glob("*/*/*/_bucket=*/*")
        if (path.parts[-5], path.parts[-2]) not in affected_buckets
    ]
    for path in other_files:
        # Corrupt the file so the batch fails if it reads this bucket.
        path.write_bytes(b"not Parquet")
    job.apply(make_history_df(spark, [make_version(40, "MINE", 13)]), "update")
    assert other_files and column(job.read(), "event_id") == list(range(1, 41))


def test_tags_update_with_new_versions_and_prompts_are_sent_once(
    spark, tmp_path, location, deliver
):
    client = RecordingClient(tmp_path)
    job = TaggedListings(spark, location, [DOORMAN_FLAG], client.model())
    deliver(
        job,
        "listing_versions",
        [make_version(1, "A", security=["24/7"]), make_version(2, "B")],
    )
    second_batch = [
        make_version(3, "A", 13),
        make_version(4, "B", 13, "CLOSED"),
        make_version(5, "C", security=["24/7"]),
    ]
    deliver(job, "listing_versions", second_batch, replay=True)
    assert sorted(job.read().select("event_id", TAGS).collect()) == [
        (3, None),
        (5, [DOORMAN_FLAG.name]),
    ]
    assert len(client.calls()) == 2


def test_batch_shuffles_full_rows_four_times(spark, location, monkeypatch, capsys):
    def wrap_with_explain(func, arg_index):
        def explain_and_call(*args):
            args[arg_index].explain("formatted")
            return func(*args)

        return explain_and_call

    job = TaggedListings(spark, location, [DOORMAN_FLAG])
    monkeypatch.setattr(
        listings, "materialize", wrap_with_explain(listings.materialize, 0)
    )
    monkeypatch.setattr(
        CompactingDataset, "add", wrap_with_explain(CompactingDataset.add, 1)
    )
    for day in 12, 13:
        with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
            job.apply(
                make_history_df(
                    spark, [make_version(day, "A", day, public_remarks="Sunny")] * 2
                ),
                f"batch_{day}",
            )
        plans = capsys.readouterr().out
        assert len(re.findall(r"\) Exchange\nInput .*public_remarks", plans)) == 4
        # Hot keys (a frequently resent listing or a heavily reused ID) still get a map-side reduction before each shuffle.
        assert (
            len(re.findall(r"row_number\(\), 1, Partial\n\n\(\d+\) Exchange", plans))
            == 2
        )
    assert job.read().select("event_id", "listing_id", "public_remarks").collect() == [
        (13, "a", "Sunny")
    ]


def test_stale_version_writes_no_rows(spark, location):
    job = CurrentListings(spark, location)
    job.apply(make_history_df(spark, [make_version(1, "A", 15)]), "new")
    job.apply(make_history_df(spark, [make_version(2, "A", 13, listing_id="z")]), "old")
    row_counts = [
        CompactingDataset(spark, f"{location}/{table}").read().count()
        for table in ("heads", "claims", "current")
    ]
    assert row_counts == [1, 1, 1] and column(job.read(), "event_id") == [1]


def test_tagging_handles_null_ids_duplicates_and_empty_batches(spark, location):
    job = TaggedListings(spark, location, [DOORMAN_FLAG])
    tags = [DOORMAN_FLAG.name]
    with_doorman = make_version(1, "A", security=["24/7"], listing_id=None)
    without_doorman = make_version(2, "B", 13, listing_id=None)
    null_key_versions = [
        make_version(3, None),
        make_version(4, "C", None),
        make_version(5, "C", feed=None),
    ]
    steps = [
        ([], []),
        (
            [with_doorman, with_doorman, without_doorman, *null_key_versions],
            [(2, None, None)],
        ),
        (
            [
                without_doorman,
                make_version(6, "B", 14, None),
                make_version(7, "D", security=[None]),
            ],
            [(1, None, tags), (7, "d", None)],
        ),
        ([with_doorman, make_version(8, "A", 13, "CLOSED")], [(7, "d", None)]),
    ]
    for batch_number, (versions, expected) in enumerate(steps):
        job.apply(make_history_df(spark, versions), f"batch_{batch_number}")
        assert_same_rows(
            job.read().select("event_id", "listing_id", TAGS).collect(), expected
        )


def test_requests_are_served_exactly_once_from_incremental_cache(
    spark, location, deliver
):
    job = RequestServing(spark, location, [DOORMAN_FLAG])
    first_batch = [
        make_request(5, vector_at_angle(0), "24/7 doorman", day=9),
        make_request(6, None),
    ]
    deliver(job, "flag_requests", first_batch)
    deliver(
        job,
        "flag_requests",
        [
            *first_batch,
            make_request(1, vector_at_angle(5)),
            make_request(2, vector_at_angle(90)),
        ],
        replay=True,
    )
    decisions_df = job.cache.decisions().select(
        "request_id", "source_request_id", "feature_value"
    )
    assert sorted(decisions_df.collect()) == [(1, 5, True), (2, 2, False), (5, 5, True)]
    assert (job.cache.entries().count(), job.cache.rejected().count()) == (2, 1)


def test_hit_rates_count_late_requests_by_event_date(spark, location, deliver):
    entries_df = make_df(
        spark,
        ENTRY_SCHEMA,
        [("e", DOORMAN_FLAG.name, None, True, None, vector_at_angle(0))],
    )
    job = DailyHitRate(spark, location, entries_df, [DOORMAN_FLAG])
    deliver(
        job,
        "flag_requests",
        [make_request(1, vector_at_angle(1)), make_request(2, None, day=200)],
    )
    deliver(
        job,
        "flag_requests",
        [make_request(1, vector_at_angle(1)), make_request(3, vector_at_angle(90))],
        replay=True,
    )
    assert [row[2:] for row in sorted(job.read().collect())] == [
        (1, 1, 0, 0.5),
        (0, 0, 1, 0.0),
    ]


def test_vector_upserts_ignore_stale_writes(spark, location, deliver):
    job = VectorUpserts(spark, location)
    deliver(job, "listing_vectors", [(1, "A", april(9), vector_at_angle(0))])
    deliver(
        job,
        "listing_vectors",
        [(2, "A", april(1), vector_at_angle(5)), (3, "B", april(1), None)],
        replay=True,
    )
    assert (
        column(job.collection.entries(), "write_id"),
        column(job.collection.rejected(), "write_id"),
    ) == ([1], [3])


def test_directory_sizes_do_not_double_count_on_replay(spark, location, deliver):
    schema = "database_name string, table_name string, table_location string, table_type string"
    job = DirectorySizes(
        spark, location, make_df(spark, schema, [("d", "t", "b/t", None)])
    )
    deliver(job, "lake_objects", [("b", "t/p/1", 5, april(9))])
    deliver(
        job,
        "lake_objects",
        [("b", "t/p/2", 6, april(1)), ("b", "t/root", 7, april(1))],
        replay=True,
    )
    assert job.read().collect() == [("d", "t", "t/p/", 2, 11, april(9))]
