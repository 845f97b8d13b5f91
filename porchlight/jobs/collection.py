"""Vector search collections: one embedding per listing, upserted by a stable id."""

from collections.abc import Mapping
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from porchlight.columns import EVENT_ID, PLATFORM_ID, SEARCH_LABELS, VERSION_ORDER
from porchlight.functions.embeddings import (
    DIMENSIONS,
    embedding_validation_error,
    is_valid_embedding,
)
from porchlight.functions.ids import stable_uuid
from porchlight.functions.text import format_labelled_values
from porchlight.models.encoders import OFFLINE_ENCODER, Encoder, embed
from porchlight.operators.keyed import keep_last
from porchlight.operators.snapshot import (
    ALL_FEEDS_RULE,
    SnapshotRule,
    get_current_listings,
)
from porchlight.sources.batches import CompactingDataset, UpsertTable, MergeOnReadTable
from porchlight.sources.files import record_or_validate_settings
from porchlight.sources.workspace import materialize
from porchlight.vectors.neighbors import (
    DEFAULT_TOP_K,
    to_probes,
    to_targets,
    get_top_results,
)

WRITE_ORDER = ("written_at", "write_id")


def entry_id() -> Column:
    """Return a listing's deterministic ``id`` in a collection."""
    return stable_uuid(F.col(PLATFORM_ID)).alias("id")


def build_search_text(listings: DataFrame) -> Column:
    """Build a listing's searchable ``text`` from its labelled amenity lists."""
    return format_labelled_values(SEARCH_LABELS, listings.schema, ";").alias("text")


def get_latest_writes(writes: DataFrame) -> DataFrame:
    """Return the latest valid vector write for each listing, as a collection entry."""
    latest = keep_last(writes.filter(_is_valid_write()), [PLATFORM_ID], WRITE_ORDER)
    return latest.select(entry_id(), PLATFORM_ID, "write_id", "written_at", "embedding")


def find_invalid_embeddings(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Report rows with an invalid embedding and the reason, using each table's first column as the row id."""
    embedding = F.col("embedding")
    reports = [
        df.filter(~is_valid_embedding(embedding)).select(
            F.lit(name).alias("source_table"),
            df[0].cast("string").alias("row_id"),
            embedding_validation_error(embedding).alias("reason"),
            F.array_size(embedding).alias("dimensions"),
        )
        for name, df in tables.items()
    ]
    return reduce(DataFrame.union, reports).distinct()


class VectorCollection:
    """A collection stored at ``location`` and loaded from writes with precomputed embeddings."""

    def __init__(self, spark: SparkSession, location: str):
        _declare_collection(spark, location, None)
        deduplicate = partial(keep_last, keys=[PLATFORM_ID], order=WRITE_ORDER)
        self._entries = MergeOnReadTable(spark, f"{location}/entries", deduplicate)
        self._rejected = CompactingDataset(spark, f"{location}/rejected")

    def load(self, writes: DataFrame, batch_name: str | None = None) -> None:
        """Upsert valid writes and quarantine invalid ones. An older write never overwrites a newer one."""
        reason = F.when(F.col(PLATFORM_ID).isNull(), "no_listing").otherwise(
            embedding_validation_error(F.col("embedding"))
        )
        invalid_writes = writes.filter(~_is_valid_write()).dropDuplicates(["write_id"])
        self._rejected.add(invalid_writes.withColumn("reason", reason), batch_name)
        self._entries.merge(get_latest_writes(writes), batch_name)

    def entries(self) -> DataFrame:
        """Return one entry per listing."""
        return self._entries.read()

    def rejected(self) -> DataFrame:
        """Return the quarantined writes with their rejection ``reason``."""
        return self._rejected.read()


class TextCollection:
    """A collection stored at ``location`` that embeds listings and queries with the same encoder."""

    def __init__(
        self, spark: SparkSession, location: str, encoder: Encoder = OFFLINE_ENCODER
    ):
        self._encoder = encoder
        _declare_collection(spark, location, encoder)
        self._entries = UpsertTable(spark, f"{location}/entries", [PLATFORM_ID])

    def index(self, history: DataFrame, rule: SnapshotRule = ALL_FEEDS_RULE) -> None:
        """Upsert the current listings. Versions that are already indexed are not re-encoded."""
        entries = _get_current_entries(history, rule)
        if self._entries.exists():
            entries = entries.join(self._entries.read(), EVENT_ID, "left_anti")
        self._entries.merge(self._encoded(entries))

    def sync(
        self, history: DataFrame, rule: SnapshotRule = ALL_FEEDS_RULE
    ) -> DataFrame:
        """Update the collection to match a full rebuild, encoding only new or changed texts.

        Returns ``id``, the listing id and ``change_kind`` (``added``, ``removed``, ``reencoded`` or ``kept``) for every
        listing present before or after the sync. All changes are written in one batch, which is skipped if an
        existing collection is already up to date.
        """
        current = _get_current_entries(history, rule)
        existing = self.entries() if self._entries.exists() else current.limit(0)
        change_kind = (
            F.when(F.col("old_text").isNull(), "added")
            .when(F.col("text").isNull(), "removed")
            .when(F.col("text") != F.col("old_text"), "reencoded")
            .otherwise("kept")
        )
        joined = current.join(
            existing.select(PLATFORM_ID, F.col("text").alias("old_text")),
            PLATFORM_ID,
            "full",
        )
        changes = materialize(
            joined.select(
                EVENT_ID,
                entry_id(),
                PLATFORM_ID,
                "text",
                change_kind.alias("change_kind"),
            )
        )
        updates = changes.filter(F.col("change_kind") != "kept").drop("change_kind")
        if not self._entries.exists() or not updates.isEmpty():
            # An entry with null text is a tombstone for a deleted listing.
            tombstones = updates.filter(F.col("text").isNull())
            upserts = updates.filter(F.col("text").isNotNull())
            self._entries.merge(
                self._encoded(upserts).unionByName(tombstones, allowMissingColumns=True)
            )
        return changes.drop(EVENT_ID, "text")

    def entries(self) -> DataFrame:
        """Return one entry per listing."""
        return self._entries.read().filter(F.col("text").isNotNull()).drop(EVENT_ID)

    def search(self, queries: DataFrame, count: int = DEFAULT_TOP_K) -> DataFrame:
        """Return the ``count`` nearest entries for each distinct ``query_text``."""
        embedding = embed(F.col("query_text"), self._encoder)
        embedded_queries = (
            queries.select("query_text").distinct().withColumn("embedding", embedding)
        )
        valid_entries = self.entries().filter(
            is_valid_embedding(F.col("embedding"), self._encoder.dimensions)
        )
        probes = to_probes(embedded_queries, "query_text", self._encoder.dimensions)
        return get_top_results(
            probes,
            to_targets(valid_entries, "id", PLATFORM_ID, "text"),
            "query_text",
            count,
        )

    def _encoded(self, entries: DataFrame) -> DataFrame:
        return entries.withColumn("embedding", embed(F.col("text"), self._encoder))


def _get_current_entries(history: DataFrame, rule: SnapshotRule) -> DataFrame:
    listings = keep_last(
        get_current_listings(history, rule), [PLATFORM_ID], VERSION_ORDER
    )
    return listings.select(
        EVENT_ID, entry_id(), PLATFORM_ID, build_search_text(listings)
    )


def _is_valid_write() -> Column:
    return F.col(PLATFORM_ID).isNotNull() & is_valid_embedding(F.col("embedding"))


def _declare_collection(
    spark: SparkSession, location: str, encoder: Encoder | None
) -> None:
    dimensions = encoder.dimensions if encoder else DIMENSIONS
    record_or_validate_settings(
        spark,
        location,
        {
            "metric": "cosine",
            "dimensions": dimensions,
            "encoder": encoder and encoder.name,
        },
    )
