"""Select columns and versions from the listing change history."""

from collections.abc import Collection
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import TimestampType

from porchlight.columns import (
    CURRENT_KEY,
    DENIED_COLUMNS,
    EVENT_ID,
    EVENT_TIME,
    FEED,
    FEED_ID,
    LOAD_TIME,
    VERSION_KEY,
    VERSION_ORDER,
)
from porchlight.functions.ordering import timestamp_ntz_literal, number_key, time_key
from porchlight.functions.text import quoted
from porchlight.operators.keyed import keep_last, filter_by_keys, salted_join

# Identifies a listing at one event time. A version with a null in any of these columns cannot be matched to a listing.
LISTING_EVENT_KEY = (*VERSION_KEY, EVENT_TIME)


def project_columns(
    history_df: DataFrame, denied_columns: Collection[str] = DENIED_COLUMNS
) -> DataFrame:
    """Drop ``denied_columns`` and cast time-zone-aware timestamps to ``timestamp_ntz`` (wall-clock time)."""
    columns = []
    for field in history_df.schema:
        if field.name not in denied_columns:
            column = F.col(quoted(field.name))
            is_tz_aware = isinstance(field.dataType, TimestampType)
            columns.append(
                column.cast("timestamp_ntz").alias(field.name)
                if is_tz_aware
                else column
            )
    return history_df.select(*columns)


def deduplicate_versions(history_df: DataFrame, columns: Collection[str]) -> DataFrame:
    """Deduplicate redelivered versions, selecting the event ID and any of ``columns`` that exist."""
    selected_columns = [
        quoted(name)
        for name in history_df.columns
        if name == EVENT_ID or name in columns
    ]
    return history_df.select(*selected_columns).distinct()


def first_null_column() -> Column:
    """Return the name of the first null ``LISTING_EVENT_KEY`` column, or null if all are populated."""
    return F.coalesce(
        *[F.when(F.col(name).isNull(), name) for name in LISTING_EVENT_KEY]
    )


def is_matchable() -> Column:
    """Return whether a version has a non-null feed, listing ID and event time."""
    has_feed, has_listing_id, has_event_time = (
        F.col(name).isNotNull() for name in LISTING_EVENT_KEY
    )
    return has_feed & has_listing_id & has_event_time


def is_loaded_before(cutoff: datetime) -> Column:
    """Return whether a version has a non-null load time earlier than ``cutoff``."""
    return F.col(LOAD_TIME).isNotNull() & (
        F.col(LOAD_TIME) < timestamp_ntz_literal(cutoff)
    )


def version_sort_key() -> Column:
    """Return a single sort key that orders versions by ``VERSION_ORDER``."""
    return F.concat(
        time_key(F.col(EVENT_TIME)),
        time_key(F.col(LOAD_TIME)),
        number_key(F.col(EVENT_ID)),
    )


def get_latest_event_times(history_df: DataFrame) -> DataFrame:
    """Return the latest event time for each listing."""
    return (
        history_df.filter(is_matchable())
        .groupBy(*VERSION_KEY)
        .agg(F.max(EVENT_TIME).alias(EVENT_TIME))
    )


def get_rows_at_event_times(
    history_df: DataFrame, event_times_df: DataFrame
) -> DataFrame:
    """Return the rows whose listing and event time appear in ``event_times_df``, preserving column order."""
    return history_df.join(event_times_df, list(LISTING_EVENT_KEY), "left_semi").select(
        *map(quoted, history_df.columns)
    )


def get_latest_versions(history_df: DataFrame, **conditions: Column) -> DataFrame:
    """Return all rows at each listing's latest event time, with their count in ``tied_rows``.

    Each keyword argument adds a column that counts the tied rows matching its condition.
    """
    aggs = [F.count_if(condition).alias(name) for name, condition in conditions.items()]
    counts_df = (
        history_df.filter(is_matchable())
        .groupBy(*LISTING_EVENT_KEY)
        .agg(F.count("*").alias("tied_rows"), *aggs)
    )
    latest_df = counts_df.groupBy(*VERSION_KEY).agg(
        *[
            F.max_by(name, EVENT_TIME).alias(name)
            for name in (EVENT_TIME, "tied_rows", *conditions)
        ]
    )
    return salted_join(history_df, latest_df, LISTING_EVENT_KEY, weight="tied_rows")


def get_latest_per_listing(history_df: DataFrame) -> DataFrame:
    """Return the latest row by ``VERSION_ORDER`` for each feed and feed-assigned ID."""
    return keep_last(history_df, CURRENT_KEY, VERSION_ORDER)


def lookup_versions(history_df: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Return all rows, regardless of status, whose feed and feed-assigned ID appear in ``keys_df``."""
    return filter_by_keys(history_df, keys_df, CURRENT_KEY)


def lookup_feed_versions(
    history_df: DataFrame, feed: str, ids: Collection[str]
) -> DataFrame:
    """Like ``lookup_versions``, but for a list of IDs from one feed, so the filter is pushed down to the scan.

    Returns no rows if ``ids`` is empty.
    """
    return history_df.filter((F.col(FEED) == feed) & F.col(FEED_ID).isin(list(ids)))
