"""Plans that build and search the listing collection."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from porchlight.columns import FEED, PLATFORM_ID
from porchlight.functions.ordering import timestamp_ntz_literal
from porchlight.jobs.collection import (
    TextCollection,
    VectorCollection,
    find_invalid_embeddings,
)
from porchlight.operators.history import is_loaded_before
from porchlight.operators.snapshot import get_current_listings
from porchlight.operators.tags import keyword_tags
from porchlight.plans.common import load_collection_entries
from porchlight.sources.inputs import load_flags, load_history, load_table
from porchlight.sources.workspace import new_temp_path
from porchlight.vectors import neighbors
from porchlight.vectors.index import SearchIndex
from porchlight.vectors.options import APPROXIMATE

EXAMPLE_SEARCH = "Listings with in-ground pool"
SECOND_LOAD_START = datetime(2024, 7, 1)
PREVIOUS_INDEX_TIME = datetime(2024, 10, 1)
VECTOR_TABLES = ("flag_requests", "cache_entries", "listing_vectors", "search_queries")


def index_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Index the current listings and return each entry's id, text and embedding."""
    return _build_listing_collection(spark, data_dir).entries()


def index_and_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five most similar current listings for the example query and for each saved query text."""
    example_query_df = spark.range(1, numPartitions=1).select(F.lit(EXAMPLE_SEARCH))
    queries_df = (
        _load_search_queries(spark, data_dir)
        .select("query_text")
        .union(example_query_df)
    )
    return (
        _build_listing_collection(spark, data_dir).search(queries_df).drop(PLATFORM_ID)
    )


def search_collection_sync(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sync a collection built at ``PREVIOUS_INDEX_TIME`` with the full history and return the changes.

    Off-market listings are removed from the collection and have a null text and embedding in the result.
    """
    history_df = load_history(spark, data_dir)
    collection = TextCollection(spark, new_temp_path(spark, "collection"))
    collection.index(history_df.filter(is_loaded_before(PREVIOUS_INDEX_TIME)))
    changes_df = collection.sync(history_df)
    # Force a sort-merge join: Spark estimates an array's size as one element and would broadcast far too much data.
    return changes_df.join(
        collection.entries().hint("merge"), ["id", PLATFORM_ID], "left"
    )


def vector_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the vector writes in two batches and return the resulting collection.

    The latest valid write is kept for each listing. Writes without a listing id or a valid embedding are rejected
    and never overwrite an existing entry.
    """
    writes_df = load_table(spark, data_dir, "listing_vectors")
    collection = VectorCollection(spark, new_temp_path(spark, "collection"))
    is_first_batch = F.col("written_at") < timestamp_ntz_literal(SECOND_LOAD_START)
    collection.load(writes_df.filter(is_first_batch), "first")
    collection.load(writes_df.filter(~is_first_batch), "second")
    return collection.entries()


def vector_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every invalid embedding in the input tables, with the reason it failed validation."""
    return find_invalid_embeddings(
        {name: load_table(spark, data_dir, name) for name in VECTOR_TABLES}
    )


def semantic_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five most similar listings for each saved query."""
    return neighbors.search(
        _load_search_queries(spark, data_dir), load_collection_entries(spark, data_dir)
    )


def approx_semantic_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate ``semantic_search`` using a persisted index built only from the collection."""
    index = SearchIndex(spark, new_temp_path(spark, "search_index"))
    index.build(load_collection_entries(spark, data_dir))
    return index.search(_load_search_queries(spark, data_dir))


def tag_filtered_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run ``semantic_search`` over the current listings that match each query's feed and tag filters.

    Filters apply before top-k selection, so a selective query still returns five results if enough listings match.
    """
    listings_df = get_current_listings(load_history(spark, data_dir))
    tagged_df = listings_df.select(
        FEED, PLATFORM_ID, keyword_tags(load_flags(spark, data_dir), listings_df.schema)
    )
    return neighbors.search_with_filters(
        _load_search_queries(spark, data_dir),
        load_collection_entries(spark, data_dir),
        tagged_df,
    )


def similar_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five nearest neighbors of each listing in the collection, excluding the listing itself."""
    return neighbors.find_nearest_neighbors(
        load_collection_entries(spark, data_dir), PLATFORM_ID
    )


def approx_similar_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate ``similar_listings`` by comparing each listing only with those in nearby index cells."""
    return neighbors.find_nearest_neighbors(
        load_collection_entries(spark, data_dir), PLATFORM_ID, options=APPROXIMATE
    )


def _load_search_queries(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_table(spark, data_dir, "search_queries")


def _build_listing_collection(spark: SparkSession, data_dir: str) -> TextCollection:
    collection = TextCollection(spark, new_temp_path(spark, "collection"))
    collection.index(load_history(spark, data_dir))
    return collection
