"""Loaders for the input tables, each stored as ``<data_dir>/<name>.parquet``."""

from pyspark.sql import DataFrame, SparkSession

from porchlight.flags import Flag, read_flags


def load_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Load a table, inferring its current schema from the Parquet files."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def load_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the change history, which has one row per delivery of a listing version."""
    return load_table(spark, data_dir, "listing_versions")


def load_flags(
    spark: SparkSession, data_dir: str, *, enabled_only: bool = False
) -> list[Flag]:
    """Load the configured flags in declaration order."""
    flags = read_flags(load_table(spark, data_dir, "flag_configs"))
    return [flag for flag in flags if flag.enabled or not enabled_only]
