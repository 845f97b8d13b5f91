from datetime import date

import duckdb
import pytest
from pyspark.sql import functions as F

from porchlight.columns import ID_COLUMNS, VERSION_COLUMNS
from porchlight.operators import snapshot
from porchlight.operators.history import (
    get_latest_per_listing,
    get_latest_versions,
    is_loaded_before,
    project_columns,
    lookup_versions,
)
from porchlight.operators.identity import identity_groups
from porchlight.operators.snapshot import SnapshotRule, get_current_listings
from porchlight.plans import history_sql
from porchlight.plans.common import SNAPSHOT_COLUMNS
from porchlight.plans.history import BACKFILL_DAYS
from tests.builders import (
    april,
    make_df,
    make_history_df,
    random_versions,
    make_version,
)
from tests.helpers import assert_matches_sql, column

CASES = {
    "newer version wins": ([make_version(1, "A", 11), make_version(2, "A", 12)], [2]),
    "closed listing does not fall back": (
        [make_version(1, "A", 11), make_version(2, "A", 12, "CLOSED")],
        [],
    ),
    "cutoff is exclusive": ([make_version(1, "A", 10)], []),
    "status is compared exactly": (
        [make_version(1, "A", status="active"), make_version(2, "B", status="ACTIVE ")],
        [],
    ),
    "amenities are required": (
        [
            make_version(1, "A", 11),
            make_version(2, "A", security=[]),
            make_version(3, "B", security=None),
        ],
        [],
    ),
    "either list will do": (
        [make_version(1, "A", security=None, building_features=[None])],
        [1],
    ),
    "tied closed version can win": (
        [make_version(1, "A"), make_version(2, "A", status="CLOSED", loaded=13)],
        [2],
    ),
    "active version needs no amenities": (
        [make_version(1, "A", status="CLOSED"), make_version(2, "A", security=[])],
        [1],
    ),
    "unknown load time is last": (
        [make_version(1, "A", loaded=None), make_version(2, "A", loaded=13)],
        [1],
    ),
    "feed id is unique": (
        [
            make_version(2, "A", listing_id="x"),
            make_version(1, "B", 13, listing_id="x"),
        ],
        [1],
    ),
    "null feed id is one value": (
        [make_version(1, "A", listing_id=None), make_version(2, "B", listing_id=None)],
        [2],
    ),
    "null keys match nothing": (
        [
            make_version(1, None),
            make_version(2, "B", feed=None),
            make_version(3, "C", None),
        ],
        [],
    ),
    "feeds are separate": (
        [
            make_version(1, "A"),
            make_version(1, "A"),
            make_version(2, "A", 13, "CLOSED", feed="g"),
        ],
        [1],
    ),
}

OPERATORS = {
    "ACTIVE_SNAPSHOT": lambda history_df: get_current_listings(history_df).select(
        *SNAPSHOT_COLUMNS
    ),
    "LATEST_VERSIONS": lambda history_df: get_latest_versions(history_df).select(
        *VERSION_COLUMNS, "tied_rows"
    ),
    "REJOINED_VERSIONS": lambda history_df: snapshot.get_rejoined_versions(
        history_df
    ).select(*SNAPSHOT_COLUMNS),
    "LAST_ROWS": lambda history_df: get_latest_per_listing(history_df).select(
        *VERSION_COLUMNS
    ),
    "FUNNEL": snapshot.funnel,
    "PAGES": lambda history_df: snapshot.with_pagination(
        get_current_listings(history_df).select(*ID_COLUMNS)
    ),
    "MONTHLY_SNAPSHOTS": lambda history_df: snapshot.get_listings_as_of(
        history_df, BACKFILL_DAYS
    ).select("as_of", *VERSION_COLUMNS),
    "IDENTITY_GROUPS": identity_groups,
}


@pytest.mark.parametrize("case", CASES)
def test_current_listings(spark, case):
    versions, expected = CASES[case]
    assert (
        column(get_current_listings(make_history_df(spark, versions)), "event_id")
        == expected
    )


@pytest.mark.parametrize("count", [0, 120, 400])
@pytest.mark.parametrize("statement", OPERATORS)
def test_operators_match_sql_on_random_histories(spark, statement, count):
    history_df = make_history_df(spark, random_versions(count, count))
    connection = duckdb.connect().register("listing_versions", history_df.toArrow())
    assert_matches_sql(
        OPERATORS[statement](history_df.repartition(5)),
        connection,
        getattr(history_sql, statement),
    )


def test_feed_cutoff_and_status_are_configurable(spark):
    feed = "o'brien"
    history_df = make_history_df(
        spark,
        [
            make_version(1, "A", 5, "SOLD", feed=feed),
            make_version(2, "B", 5, "SOLD"),
            make_version(3, "C"),
        ],
    )
    assert column(
        get_current_listings(history_df, SnapshotRule(feed, april(4), "SOLD")),
        "event_id",
    ) == [1]


def test_as_of_snapshots_ignore_later_events(spark):
    history_df = make_history_df(
        spark, [make_version(1, "A", 11), make_version(2, "A", 20, "CLOSED")]
    )
    days = [date(2024, 4, day) for day in (11, 12, 20, 21)]
    assert column(snapshot.get_listings_as_of(history_df, days), "as_of") == days[1:3]


def test_load_time_filter_splits_history_without_dropping_rows(spark):
    history_df = make_history_df(
        spark,
        [make_version(i, "A", loaded=day) for i, day in enumerate([11, 12, None])],
    )
    assert column(history_df.filter(is_loaded_before(april(12))), "event_id") == [0]
    assert column(history_df.filter(~is_loaded_before(april(12))), "event_id") == [1, 2]


def test_pagination_fetches_and_numbers_pages(spark):
    listings_df = make_history_df(
        spark,
        [make_version(-i, f"L{i:02d}", feed=feed) for i in range(25) for feed in "fg"],
    )
    assert [
        row.lp_listing_id
        for row in snapshot.fetch_page(listings_df, "g", 22, 5).collect()
    ] == ["L22", "L23", "L24"]
    assert (
        column(snapshot.with_pagination(listings_df, 10), "page_number")
        == [0] * 20 + [1] * 20 + [2] * 10
    )


def test_lookup_requires_exact_key_match(spark):
    history_df = make_history_df(
        spark,
        [
            make_version(1, "A'"),
            make_version(1, "A'"),
            make_version(2, "B"),
            make_version(3, "C", listing_id=None),
        ],
    )
    lookup_keys = [("f", "a'"), ("f", "a'"), ("f", "b "), ("g", "b"), ("f", None)]
    lookups_df = make_df(spark, "lp_provider_id string, listing_id string", lookup_keys)
    assert column(lookup_versions(history_df, lookups_df), "event_id") == [1, 1]
    assert lookup_versions(history_df, lookups_df.limit(0)).isEmpty()


def test_projection_follows_schema_and_casts_timestamps_to_ntz(spark):
    ltz_timestamp = F.lit("2024-04-12 00:00:00").cast("timestamp")
    projected_df = project_columns(
        spark.range(1).select(
            "id", F.lit("x").alias("roof"), ltz_timestamp.alias("new.column")
        )
    )
    assert projected_df.dtypes == [("id", "bigint"), ("new.column", "timestamp_ntz")]
    assert projected_df.first()[1] == april(12)
