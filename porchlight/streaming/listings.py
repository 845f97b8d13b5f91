"""Streaming jobs that process incoming listing versions."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from porchlight.columns import (
    CURRENT_KEY,
    EVENT_ID,
    EVENT_TIME,
    FEED,
    FEED_ID,
    VERSION_KEY,
    VERSION_ORDER,
)
from porchlight.flags import Flag
from porchlight.functions.text import quoted
from porchlight.jobs.answers import AnswerBook
from porchlight.jobs.tagging import direct_answers, taggable_columns
from porchlight.models.answerers import OFFLINE_MODEL, Model
from porchlight.operators.history import (
    LISTING_EVENT_KEY,
    first_null_column,
    is_matchable,
    get_latest_event_times,
    get_rows_at_event_times,
)
from porchlight.operators.keyed import keep_last
from porchlight.operators.snapshot import (
    ALL_FEEDS_RULE,
    SnapshotRule,
    get_current_listings,
)
from porchlight.operators.tags import attach_tags
from porchlight.sources.batches import (
    NUM_BUCKETS,
    CompactingDataset,
    BucketedTable,
    UpsertTable,
)
from porchlight.sources.workspace import materialize
from porchlight.streaming.job import StreamJob


class VersionIngest(StreamJob):
    """Ingests each version exactly once into the history, or into quarantine if it cannot be matched to a listing."""

    unique_by = EVENT_ID

    def __init__(self, spark: SparkSession, location: str):
        super().__init__(spark, location)
        self._history = CompactingDataset(spark, f"{location}/history", [FEED])
        self._quarantine = CompactingDataset(spark, f"{location}/quarantine")

    def apply(self, batch_df: DataFrame, name: str) -> None:
        self._history.add(batch_df.filter(is_matchable()).hint("rebalance", FEED), name)
        unmatchable_df = batch_df.filter(~is_matchable()).withColumn(
            "null_column", first_null_column()
        )
        self._quarantine.add(unmatchable_df.hint("rebalance"), name)

    def history(self) -> DataFrame:
        """Return the ingested versions, partitioned by feed."""
        return self._history.read()

    def quarantine(self) -> DataFrame:
        """Return the quarantined versions. ``null_column`` names the first required column that is null."""
        return self._quarantine.read()


class CurrentListings(StreamJob):
    """Incrementally maintains the result of ``get_current_listings`` over all versions seen so far.

    State lives in two tables. ``heads`` holds the few candidate versions of each listing that can still affect the
    result, and ``claims`` maps each feed-assigned id to every listing that has used it. A batch recomputes only the
    ids that its listings use or previously used, and writes only upserts or tombstones for those ids. Both tables
    are hash-bucketed, and a batch reads only the buckets for its own keys. Set ``buckets`` so that each bucket
    holds a few hundred megabytes.

    Version rows are wide, so joins that filter them reuse the preceding shuffle keys to avoid another shuffle.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        rule: SnapshotRule = ALL_FEEDS_RULE,
        buckets: int = NUM_BUCKETS,
    ):
        super().__init__(spark, location)
        self._rule = rule
        self._heads = BucketedTable(
            spark, f"{location}/heads", VERSION_KEY, self._heads_of, buckets
        )
        self._claims = BucketedTable(
            spark, f"{location}/claims", ["_id"], lambda df: df.distinct(), buckets
        )
        self._current = UpsertTable(spark, f"{location}/current", ["_id"])

    def apply(self, batch_df: DataFrame, name: str) -> None:
        if self._heads.has(name):
            return
        versions_df = batch_df.filter(self._rule.in_scope())
        if self._heads.exists():
            existing_heads_df = materialize(
                self._heads.look_up(versions_df).select(
                    *LISTING_EVENT_KEY, _feed_listing_key()
                )
            )
            new_heads_df = materialize(self._heads_of(versions_df, existing_heads_df))
            previous_ids_df = existing_heads_df.join(
                new_heads_df, list(VERSION_KEY), "left_semi"
            ).select("_id")
            affected_ids_df = materialize(
                previous_ids_df.union(
                    new_heads_df.select(_feed_listing_key())
                ).distinct()
            )
            affected_listings_df = materialize(
                self._claims.look_up(affected_ids_df).select(*VERSION_KEY).distinct()
            )
            heads_df = materialize(
                new_heads_df.unionByName(self._heads.look_up(affected_listings_df))
            )
        else:
            heads_df = new_heads_df = materialize(self._heads_of(versions_df))
            affected_ids_df = new_heads_df.select(_feed_listing_key()).distinct()
        changes_df = self._complete(self._holders(affected_ids_df, heads_df))
        claims_df = new_heads_df.select(_feed_listing_key(), *VERSION_KEY).distinct()
        # Commit the heads last, so a replay after a partial failure still sees the ids that the previous heads used.
        self._current.merge(changes_df, name)
        self._claims.merge(claims_df, name)
        self._heads.merge(new_heads_df, name)

    def read(self) -> DataFrame:
        """Return the current listings."""
        return self._current.read().filter(F.col(EVENT_ID).isNotNull()).drop("_id")

    def _heads_of(
        self, versions_df: DataFrame, existing_heads_df: DataFrame | None = None
    ) -> DataFrame:
        """Return each listing's versions at its latest event time, keeping the last of any the rule treats as equal.

        A listing is omitted if ``existing_heads_df`` has a later version of it.
        """
        dedup_key = [*VERSION_KEY, "_kind"]
        classified_df = versions_df.withColumn(
            "_kind",
            F.struct(FEED_ID, self._rule.has_status(), self._rule.has_amenities()),
        )
        max_times_df = classified_df.groupBy(*dedup_key).agg(
            F.max(EVENT_TIME).alias(EVENT_TIME)
        )
        all_events_df = (
            versions_df
            if existing_heads_df is None
            else versions_df.select(*LISTING_EVENT_KEY).union(
                existing_heads_df.select(*LISTING_EVENT_KEY)
            )
        )
        latest_keys_df = get_rows_at_event_times(
            max_times_df, get_latest_event_times(all_events_df)
        ).select(*dedup_key)
        return (
            keep_last(classified_df, dedup_key, VERSION_ORDER)
            .join(latest_keys_df, dedup_key)
            .select(*map(quoted, versions_df.columns))
        )

    def _holders(self, ids: DataFrame, heads_df: DataFrame) -> DataFrame:
        """Left-join each ``_id`` to its current listing. Unused ids become tombstones with null listing and version."""
        listings_df = get_current_listings(
            heads_df.withColumn(FEED_ID, _feed_listing_key()), self._rule
        )
        keys_df = ids.withColumns({FEED: F.col("_id")[FEED], FEED_ID: F.col("_id")})
        joined_df = keys_df.join(listings_df, list(CURRENT_KEY), "left").withColumn(
            FEED_ID, F.col("_id")[FEED_ID]
        )
        return joined_df.select("_id", *map(quoted, heads_df.columns))

    def _complete(self, changes_df: DataFrame) -> DataFrame:
        """Return the upserts and tombstones to write. Subclasses override this to enrich them."""
        return changes_df


class TaggedListings(CurrentListings):
    """Maintains tagged current listings, calling the model once per distinct prompt over the stream's lifetime."""

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        flags: Sequence[Flag],
        model: Model = OFFLINE_MODEL,
        rule: SnapshotRule = ALL_FEEDS_RULE,
        buckets: int = NUM_BUCKETS,
    ):
        super().__init__(spark, location, rule, buckets)
        self._flags = flags
        self._book = AnswerBook(spark, f"{location}/answers", model)

    def apply(self, batch_df: DataFrame, name: str) -> None:
        super().apply(taggable_columns(batch_df, self._flags, self._rule), name)

    def _complete(self, changes_df: DataFrame) -> DataFrame:
        changes_df = materialize(changes_df)
        # Tombstones bypass the tag join to avoid skew: their null event ids would all hash to one partition.
        listings_df = changes_df.filter(is_matchable())
        tombstones_df = changes_df.filter(~is_matchable())
        tagged_df = attach_tags(
            listings_df,
            direct_answers(listings_df, self._flags, self._book),
            self._flags,
        )
        return tagged_df.unionByName(tombstones_df, allowMissingColumns=True)


def _feed_listing_key() -> Column:
    """Return the feed and feed-assigned listing id as a struct, which makes joins on it null-safe."""
    return F.struct(*CURRENT_KEY).alias("_id")
