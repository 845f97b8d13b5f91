"""Plans that write the listing history to tables and read the results back."""

import logging
from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from porchlight.columns import EVENT_ID, EVENT_TIME, FEED, PLATFORM_ID, VERSION_COLUMNS
from porchlight.jobs.relocation import relocate_table
from porchlight.jobs.table_sizes import measure_tables
from porchlight.jobs.table_upkeep import (
    LatestListingTable,
    compact_table,
    compute_file_statistics,
)
from porchlight.operators.history import get_latest_per_listing, is_loaded_before
from porchlight.operators.keyed import deduplicate_by_key
from porchlight.operators.snapshot import SnapshotRule, get_current_listings
from porchlight.plans.common import MAIN_FEED, create_temp_table
from porchlight.sources.inputs import load_history
from porchlight.sources.tables import (
    SchemaChangeError,
    replace_unless_empty,
    write_table,
)
from porchlight.sources.workspace import new_temp_path

logger = logging.getLogger(__name__)

JUNE, JULY, OCTOBER = (datetime(2024, month, 1) for month in (6, 7, 10))
RETIRED_FEED = "feed-birch"


def parquet_dataset_write(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the history to a Parquet dataset in two batches and return row and file counts per feed."""
    history_df = load_history(spark, data_dir)
    table = create_temp_table(spark, "history")
    write_table(history_df.filter(is_loaded_before(JULY)), table)
    write_table(history_df.filter(~is_loaded_before(JULY)), table)
    return _summarize_feeds(spark.table(table.name)).drop("bytes")


def dataset_relocation(
    spark: SparkSession, data_dir: str, feed: str = MAIN_FEED
) -> DataFrame:
    """Rewrite, compact and relocate a dataset, then summarize it as read by ``name``, by ``path`` and from its ``copy``.

    All three summaries match for each feed because a table's location contains only that table's files.
    """
    history_df = load_history(spark, data_dir)
    table = create_temp_table(spark, "history")
    target_table = create_temp_table(spark, "relocated")
    write_table(history_df, table)
    write_table(
        deduplicate_by_key(spark.table(table.name), [EVENT_ID]),
        table,
        "overwrite",
        sort_by=[EVENT_ID],
    )
    write_table(
        get_latest_per_listing(history_df.filter(F.col(FEED) == feed)),
        table,
        "overwrite_partitions",
    )
    compact_table(spark, table)
    relocate_table(spark, table.name, target_table.name, target_table.location)
    dfs_by_source = {
        "name": spark.table(table.name),
        "path": spark.read.schema(history_df.schema).parquet(table.location),
        "copy": spark.table(target_table.name),
    }
    summaries = [
        _summarize_feeds(df).select(F.lit(source).alias("read_from"), "*")
        for source, df in dfs_by_source.items()
    ]
    return (
        reduce(DataFrame.union, summaries)
        .drop("max_file_rows")
        .withColumnRenamed("bytes", "total_size_bytes")
    )


def listed_partition_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the history to a table and measure each feed partition using the catalog and a file listing."""
    table = create_temp_table(spark, "history")
    write_table(load_history(spark, data_dir), table)
    directory = F.substring_index("prefix", "/", -2).alias("directory")
    sizes_df = measure_tables(spark, [table.name])
    return sizes_df.select(
        directory, "file_count", "total_size_bytes", "total_size_mb", "size_rank"
    )


def schema_evolving_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append two batches with explicit column types, evolving the schema when the second adds a column."""
    table = create_temp_table(spark, "bedrooms", ())
    column_types = {"bedrooms_total": "int"}
    history_df = load_history(spark, data_dir)
    columns = (EVENT_ID, PLATFORM_ID, "bedrooms_total")
    write_table(
        history_df.filter(is_loaded_before(JULY)).select(*columns).distinct(),
        table,
        types=column_types,
    )
    second_batch_df = (
        history_df.filter(~is_loaded_before(JULY))
        .select(*columns, "pool_features")
        .distinct()
    )
    try:
        write_table(second_batch_df, table, types=column_types)
    except SchemaChangeError as error:
        logger.info("%s; appending with schema evolution", error)
        write_table(second_batch_df, table, types=column_types, evolve_schema=True)
    return spark.table(table.name)


def table_overwrite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each listing's latest row, then overwrite the table with the current listings of non-retired feeds.

    A final overwrite with an empty DataFrame is skipped and leaves the table unchanged.
    """
    history_df = load_history(spark, data_dir)
    table = create_temp_table(spark, "listings")
    remaining_listings_df = get_current_listings(
        history_df.filter(F.col(FEED) != RETIRED_FEED)
    )
    for df in (
        get_latest_per_listing(history_df),
        remaining_listings_df,
        history_df.limit(0),
    ):
        # Empty and null feed names are written to the same partition, so add a column to distinguish them.
        replace_unless_empty(
            df.select(*VERSION_COLUMNS, (F.col(FEED) == "").alias("feed_is_empty")),
            table,
        )
    if not spark.catalog.tableExists(table.name):
        return history_df.limit(0).select(*VERSION_COLUMNS)
    restored_feed = F.when(F.col("feed_is_empty"), "").otherwise(F.col(FEED))
    return (
        spark.table(table.name).withColumn(FEED, restored_feed).select(*VERSION_COLUMNS)
    )


def partition_overwrite(
    spark: SparkSession, data_dir: str, feed: str = MAIN_FEED
) -> DataFrame:
    """Write the current listings as loaded before October, then overwrite one feed's partition with the latest data."""
    history_df = load_history(spark, data_dir)
    table = create_temp_table(spark, "listings")
    write_table(
        get_current_listings(history_df.filter(is_loaded_before(OCTOBER))).select(
            *VERSION_COLUMNS
        ),
        table,
        "overwrite",
    )
    write_table(
        get_current_listings(history_df, SnapshotRule(feed)).select(*VERSION_COLUMNS),
        table,
        "overwrite_partitions",
    )
    return spark.table(table.name).select(*VERSION_COLUMNS)


def current_listings_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge three load batches in order and return the latest row for each listing."""
    versions_df = load_history(spark, data_dir).select(*VERSION_COLUMNS)
    batch_col = (
        F.when(is_loaded_before(JUNE), 1)
        .when(is_loaded_before(OCTOBER), 2)
        .otherwise(3)
    )
    table = LatestListingTable(spark, new_temp_path(spark, "last_rows"))
    for batch_number in 1, 2, 3:
        table.merge(versions_df.filter(batch_col == batch_number), batch_number)
    return table.read()


def _summarize_feeds(stored: DataFrame) -> DataFrame:
    feed_stats_df = stored.groupBy(F.struct(FEED).alias("partition")).agg(
        F.count_distinct(EVENT_ID).alias("versions"),
        F.coalesce(F.sum(F.array_size("media")), F.lit(0)).alias("media_items"),
        F.max(EVENT_TIME).alias("latest_event"),
    )
    return feed_stats_df.join(
        compute_file_statistics(stored, [FEED]), "partition"
    ).select(
        "partition.*",
        "row_count",
        "versions",
        "media_items",
        "latest_event",
        "file_count",
        "max_file_rows",
        "bytes",
    )
