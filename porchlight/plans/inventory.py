"""Plans that query the object store inventory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from porchlight.functions.addresses import parse_s3_uri
from porchlight.operators import inventory
from porchlight.sources.inputs import load_history, load_table

PHOTO_BUCKET = "media.example"
PHOTO_PREFIX = "photos/"


def object_uri_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each S3 URI in the copy manifest into a bucket and an object key."""
    manifest_df = load_table(spark, data_dir, "copy_requests").select(
        "source_path", "property_id"
    )
    return manifest_df.withColumns(parse_s3_uri(F.col("source_path")))


def object_exists_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each URI in the copy manifest exists in the inventory."""
    return inventory.check_existence(
        load_table(spark, data_dir, "copy_requests"), _load_objects(spark, data_dir)
    )


def partition_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return file and byte counts for each top-level directory of each catalog table, ranked by size."""
    return inventory.rank_directories_by_size(
        _load_objects(spark, data_dir), _tables(spark, data_dir)
    )


def table_storage_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return storage totals for each catalog table, with its directories sorted by descending size."""
    return inventory.build_table_report(
        _load_objects(spark, data_dir), _tables(spark, data_dir)
    )


def table_size_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return directory, file and byte counts for each catalog table that has a location."""
    return (
        table_storage_report(spark, data_dir)
        .filter("has_location")
        .drop("has_location", "directory_info")
    )


def approx_file_size_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate file size quantiles for each catalog table, to identify tables with many small files."""
    return inventory.estimate_file_size_quantiles(
        _load_objects(spark, data_dir), _tables(spark, data_dir)
    )


def unowned_storage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find folders in table buckets that do not belong to any catalog table.

    Most are orphaned by dropped tables. They are reported with their size in bytes, but not deleted.
    """
    return inventory.find_unowned_folders(
        _load_objects(spark, data_dir), _tables(spark, data_dir)
    )


def media_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find listing photos that are missing, empty or no longer referenced."""
    history_df = load_history(spark, data_dir)
    return inventory.find_media_problems(
        history_df, _load_objects(spark, data_dir), PHOTO_BUCKET, PHOTO_PREFIX
    )


def _load_objects(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_table(spark, data_dir, "lake_objects")


def _tables(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_table(spark, data_dir, "lake_tables")
