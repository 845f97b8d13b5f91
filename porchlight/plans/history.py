"""Plans that query the listing change history."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from porchlight.columns import (
    CUTOFF,
    EVENT_TIME,
    FEED,
    FEED_ID,
    ID_COLUMNS,
    LOAD_TIME,
    PLATFORM_ID,
    REQUIRED_AMENITIES,
    STATUS,
    VERSION_COLUMNS,
)
from porchlight.operators import history, snapshot
from porchlight.operators.identity import identity_groups
from porchlight.operators.snapshot import ALL_FEEDS_RULE, PAGE_SIZE, SnapshotRule
from porchlight.plans.common import MAIN_FEED, SNAPSHOT_COLUMNS, create_temp_table
from porchlight.sources.inputs import load_history, load_table
from porchlight.sources.sql import register_views, run_query
from porchlight.sources.tables import write_table
from porchlight.sources.workspace import new_temp_path

BACKFILL_DAYS = tuple(date(2024, month, 1) for month in range(5, 12))
LOOKUP_COLUMNS = (
    FEED,
    FEED_ID,
    PLATFORM_ID,
    STATUS,
    EVENT_TIME,
    LOAD_TIME,
    "interior_features",
    "exterior_features",
    "lot_features",
    "community_features",
    "pool_features",
    *REQUIRED_AMENITIES,
)
FEED_ACTIVITY_QUERY = """
    SELECT lp_provider_id, lp_listing_status, count(*) AS row_count,
           count(DISTINCT lp_listing_id) AS listings, max(event_modification_timestamp) AS latest_event
    FROM listing_versions
    WHERE event_modification_timestamp > CAST(:cutoff AS TIMESTAMP_NTZ)
    GROUP BY lp_provider_id, lp_listing_status
"""


def active_snapshot(
    spark: SparkSession, data_dir: str, rule: SnapshotRule = ALL_FEEDS_RULE
) -> DataFrame:
    """Return the currently active listings.

    The result has one row per feed and feed-assigned id, for listings whose latest version is active, was
    modified after the cutoff and has at least one amenity. These rows are the input to tagging and search.
    """
    return snapshot.get_current_listings(load_history(spark, data_dir), rule).select(
        *SNAPSHOT_COLUMNS
    )


def listing_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the full history of the listings that staff requested for inspection."""
    lookups_df = load_table(spark, data_dir, "listing_lookups")
    return history.lookup_versions(load_history(spark, data_dir), lookups_df).select(
        *LOOKUP_COLUMNS
    )


def sql_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize activity per feed and status since the cutoff using a parameterized SQL query."""
    register_views(spark, data_dir, ["listing_versions"])
    return run_query(
        spark,
        FEED_ACTIVITY_QUERY,
        new_temp_path(spark, "query_result"),
        {"cutoff": CUTOFF.isoformat()},
    )


def schema_projection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the history with denylisted columns dropped."""
    return history.project_columns(load_history(spark, data_dir))


def latest_event_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest event time for each listing."""
    return history.get_latest_event_times(load_history(spark, data_dir))


def latest_version_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all rows at each listing's latest event time, with the number of tied rows."""
    return history.get_latest_versions(load_history(spark, data_dir)).select(
        *VERSION_COLUMNS, "tied_rows"
    )


def feed_status_filter(
    spark: SparkSession, data_dir: str, rule: SnapshotRule = ALL_FEEDS_RULE
) -> DataFrame:
    """Filter each listing's latest rows to those with an active status and an event time after the cutoff."""
    latest_df = history.get_latest_versions(
        load_history(spark, data_dir).filter(rule.in_scope())
    )
    return latest_df.filter(rule.has_status()).select(*VERSION_COLUMNS)


def rows_with_amenities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the history rows with at least one security or building feature."""
    return (
        load_history(spark, data_dir)
        .filter(ALL_FEEDS_RULE.has_amenities())
        .select(*SNAPSHOT_COLUMNS)
    )


def version_rejoin(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest rows of active listings with amenities, before deduplication.

    Each row is repeated once per tied active row, matching the fan-out from joining the active rows back to
    the history. This shows the duplicates that ``active_snapshot`` removes.
    """
    return snapshot.get_rejoined_versions(load_history(spark, data_dir)).select(
        *SNAPSHOT_COLUMNS
    )


def dedup_keep_last(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate by feed and feed-assigned id, keeping the latest row regardless of status."""
    return history.get_latest_per_listing(load_history(spark, data_dir)).select(
        *VERSION_COLUMNS
    )


def ordered_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each current listing's row offset and page number within its feed.

    Pages split a feed into non-overlapping batches. Only the last page may be partial.
    """
    listings_df = active_snapshot(spark, data_dir).select(*ID_COLUMNS)
    return snapshot.with_pagination(listings_df)


def ordered_page(
    spark: SparkSession,
    data_dir: str,
    feed: str = MAIN_FEED,
    offset: int = 0,
    size: int = PAGE_SIZE,
) -> DataFrame:
    """Return one page of a feed's current listings."""
    return snapshot.fetch_page(
        active_snapshot(spark, data_dir, SnapshotRule(feed)), feed, offset, size
    )


def snapshot_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the versions remaining per feed after each snapshot filter.

    Use this to diagnose why a feed has fewer current listings than expected.
    """
    return snapshot.funnel(load_history(spark, data_dir))


def snapshot_backfill(
    spark: SparkSession, data_dir: str, days: Sequence[date] = BACKFILL_DAYS
) -> DataFrame:
    """Backfill listing snapshots for ``days`` (past month starts by default) into a table partitioned by date.

    Each snapshot is built from the versions with an event time before its date, regardless of load time.
    """
    table = create_temp_table(spark, "past_listings", ["as_of"])
    columns = ("as_of", *VERSION_COLUMNS)
    write_table(
        snapshot.get_listings_as_of(load_history(spark, data_dir), days).select(
            *columns
        ),
        table,
        "overwrite",
    )
    return spark.table(table.name).select(*columns)


def listing_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group the listings in each feed that refer to the same property.

    Relisting and renumbering give one property several ids. Listings connected by a shared feed-assigned id
    at any point in the history, directly or transitively, get the same ``group_id``.
    """
    return identity_groups(load_history(spark, data_dir))
