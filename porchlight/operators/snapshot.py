"""Build a snapshot of active listings from the change history."""

import operator
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date, datetime
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from porchlight.columns import (
    ACTIVE,
    CURRENT_KEY,
    CUTOFF,
    EVENT_ID,
    EVENT_TIME,
    FEED,
    FEED_ID,
    PLATFORM_ID,
    REQUIRED_AMENITIES,
    STATUS,
    VERSION_KEY,
    VERSION_ORDER,
)
from porchlight.functions.ordering import timestamp_ntz_literal
from porchlight.operators.history import (
    LISTING_EVENT_KEY,
    is_matchable,
    get_latest_per_listing,
    get_latest_versions,
    get_rows_at_event_times,
)
from porchlight.operators.keyed import (
    broadcast_if_small,
    keep_last,
    repeat_rows,
    salted_join,
)
from porchlight.operators.sequences import with_row_number

PAGE_SIZE = 10_000


@dataclass(frozen=True)
class SnapshotRule:
    """Filter criteria for current listings. If ``feed`` is None, all feeds are included."""

    feed: str | None = None
    cutoff: datetime = CUTOFF
    status: str = ACTIVE
    amenity_lists: tuple[str, ...] = REQUIRED_AMENITIES

    def in_scope(self) -> Column:
        """Return a predicate for the feed's matchable versions with an event time after the cutoff.

        An older version cannot be the latest version of a current listing, so this filter is applied at the scan.
        """
        is_recent = is_matchable() & (
            F.col(EVENT_TIME) > timestamp_ntz_literal(self.cutoff)
        )
        return (
            is_recent if self.feed is None else is_recent & (F.col(FEED) == self.feed)
        )

    def has_status(self) -> Column:
        """Return a predicate for versions whose status exactly matches the configured status."""
        return F.col(STATUS) == self.status

    def has_amenities(self) -> Column:
        """Return a predicate for versions with at least one non-empty amenity array."""
        return reduce(
            operator.or_, [F.size(col_name) > 0 for col_name in self.amenity_lists]
        )


ALL_FEEDS_RULE = SnapshotRule()


def get_current_listings(
    history: DataFrame, rule: SnapshotRule = ALL_FEEDS_RULE
) -> DataFrame:
    """Return one row per current listing, with all history columns.

    The latest event time is computed before filtering on status, so a closed listing never falls back
    to an older version. A listing is active if any version tied at that time is active. Tied versions
    with amenities are deduplicated by feed-assigned id, keeping the last.

    The latest event times come from a column-pruned scan. If they are too large to broadcast, joining on
    listing and event time spreads a frequently resent listing across many tasks. If its rows also share
    one event time, adaptive query execution splits the skewed partition.
    """
    scoped_df = history.filter(rule.in_scope())
    active_keys_df = broadcast_if_small(
        _summarize_latest_events(scoped_df, rule)
        .filter("is_active")
        .select(*LISTING_EVENT_KEY)
    )
    return get_latest_per_listing(
        get_rows_at_event_times(scoped_df.filter(rule.has_amenities()), active_keys_df)
    )


def get_rejoined_versions(
    history: DataFrame, rule: SnapshotRule = ALL_FEEDS_RULE
) -> DataFrame:
    """Return the latest rows with amenities before deduplication, repeated once per tied active row."""
    latest_df = get_latest_versions(
        history.filter(rule.in_scope()), active_rows=rule.has_status()
    )
    return repeat_rows(latest_df.filter(rule.has_amenities()), "active_rows").drop(
        "tied_rows", "active_rows"
    )


def get_listings_as_of(
    history: DataFrame, days: Sequence[date], rule: SnapshotRule = ALL_FEEDS_RULE
) -> DataFrame:
    """Return a point-in-time snapshot for the start of each date in ``days``, identified by the ``as_of`` column.

    The history is read once for all dates. Each version is assigned to the first snapshot date after its
    event time. Only a listing's latest versions in each period are exploded over the dates they are valid for.
    """
    days = sorted(set(days))
    period = sum(
        ((F.col(EVENT_TIME) >= timestamp_ntz_literal(day)).cast("int") for day in days),
        F.lit(0),
    )
    scoped_df = history.filter(
        rule.in_scope() & (F.col(EVENT_TIME) < timestamp_ntz_literal(days[-1]))
    )
    next_period = F.lead("period", default=len(days)).over(
        Window.partitionBy(*VERSION_KEY).orderBy("period")
    )
    valid_dates_df = broadcast_if_small(
        _summarize_latest_events(scoped_df.withColumn("period", period), rule, "period")
        .withColumn(
            "as_of",
            F.slice(F.lit(days), F.col("period") + 1, next_period - F.col("period")),
        )
        .filter("is_active")
        .select(*LISTING_EVENT_KEY, "as_of")
    )
    exploded_df = (
        scoped_df.filter(rule.has_amenities())
        .join(valid_dates_df, list(LISTING_EVENT_KEY))
        .withColumn("as_of", F.explode("as_of"))
    )
    return keep_last(exploded_df, ["as_of", *CURRENT_KEY], VERSION_ORDER)


def funnel(history: DataFrame, rule: SnapshotRule = ALL_FEEDS_RULE) -> DataFrame:
    """Count the versions remaining per feed after each filter in ``get_current_listings``."""
    versions_df = history.groupBy(
        EVENT_ID, *LISTING_EVENT_KEY, FEED_ID, rule.has_amenities().alias("amenities")
    ).count()
    latest_events_df = _summarize_latest_events(history.filter(is_matchable()), rule)
    is_latest = F.col("is_active").isNotNull()
    is_after_cutoff = is_latest & rule.in_scope()
    is_active = is_after_cutoff & F.col("is_active")
    stages = {
        "keyed": is_matchable(),
        "latest": is_latest,
        "after_cutoff": is_after_cutoff,
        "active": is_active,
        "with_amenities": is_active & F.col("amenities"),
    }
    # Unmatchable versions bypass the join because their null keys would skew into a single partition.
    joined_df = salted_join(
        versions_df.filter(is_matchable()), latest_events_df, LISTING_EVENT_KEY, "left"
    ).unionByName(versions_df.filter(~is_matchable()), allowMissingColumns=True)
    listing_counts_df = joined_df.groupBy(*CURRENT_KEY).agg(
        F.sum("count").alias("raw_rows"),
        F.count("*").alias("versions"),
        *[F.count_if(condition).alias(name) for name, condition in stages.items()],
    )
    return listing_counts_df.groupBy(FEED).agg(
        *[F.sum(name).alias(name) for name in ("raw_rows", "versions", *stages)],
        F.count_if(F.col("with_amenities") > 0).alias("kept"),
    )


def with_pagination(listings: DataFrame, page_size: int = PAGE_SIZE) -> DataFrame:
    """Add zero-based ``row_offset`` and ``page_number`` columns, ordered by platform id within each feed."""
    numbered_df = with_row_number(
        listings, [FEED], [PLATFORM_ID, EVENT_ID], "row_offset"
    )
    return numbered_df.withColumn(
        "page_number", F.floor(F.col("row_offset") / page_size)
    )


def fetch_page(
    listings: DataFrame, feed: str, offset: int = 0, size: int = PAGE_SIZE
) -> DataFrame:
    """Return up to ``size`` listings from a feed, starting at ``offset``, with their ``row_offset``.

    Unlike ``OFFSET``, this does not move the skipped rows through a single task.
    """
    numbered_df = with_pagination(listings.filter(F.col(FEED) == feed)).drop(
        "page_number"
    )
    return numbered_df.filter(
        F.col("row_offset").between(offset, offset + size - 1)
    ).orderBy("row_offset")


def _summarize_latest_events(
    versions: DataFrame, rule: SnapshotRule, *extra_group_cols: str
) -> DataFrame:
    """Return each listing's latest event time, whether any version at that time is active, and its row count."""
    latest_time = F.max(EVENT_TIME)
    latest_active_time = F.max(F.when(rule.has_status(), F.col(EVENT_TIME)))
    return versions.groupBy(*VERSION_KEY, *extra_group_cols).agg(
        latest_time.alias(EVENT_TIME),
        latest_time.eqNullSafe(latest_active_time).alias("is_active"),
        F.count("*").alias("copies"),
    )
