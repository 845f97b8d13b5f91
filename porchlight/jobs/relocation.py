"""Copy a registered table to a new location and register the copy as an independent table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from porchlight.sources.buckets import split_location_at_parent
from porchlight.sources.files import qualify_location
from porchlight.sources.objects import copy_objects, list_objects
from porchlight.sources.tables import Table, describe_table, open_table, register_table


def relocate_table(
    spark: SparkSession, name: str, new_name: str, new_location: str
) -> Table:
    """Copy every object under a Parquet table's location, and register the copy once it is complete.

    The source is not modified. The copy is idempotent and can be retried after a failure. Raises if the target
    contains objects that are not in the source, since they would be read as rows of the new table.
    """
    metadata = describe_table(spark, name)
    if metadata.get("provider", "").lower() != "parquet":
        raise ValueError(
            f"{name} is no plain Parquet table, so its files may refer to their location"
        )
    source = Table(
        name, metadata["location"], tuple(metadata.get("partition_columns", ()))
    )
    target = Table(new_name, qualify_location(spark, new_location), source.partition_by)
    shorter_path, longer_path = sorted(
        [f"{source.location}/", f"{target.location}/"], key=len
    )
    if longer_path.startswith(shorter_path):
        raise ValueError(f"{longer_path} lies in {shorter_path}")
    open_table(spark, source)
    (source_root, source_dir), (target_root, target_dir) = split_location_at_parent(
        source.location
    ), split_location_at_parent(target.location)
    source_paths = _list_relative_paths(spark, source_root, source_dir)
    if (
        unexpected := _list_relative_paths(spark, target_root, target_dir)
        .join(source_paths, "path", "left_anti")
        .first()
    ):
        raise FileExistsError(
            f"{new_location} holds {unexpected.path}, which is no part of {name}"
        )
    prefixes = {"source": source_dir, "target": target_dir}
    manifest = source_paths.select(
        *(
            F.concat(F.lit(f"{prefix}/"), "path").alias(column)
            for column, prefix in prefixes.items()
        )
    )
    copy_objects(manifest, source_root, target_root)
    register_table(spark, target, spark.table(name).schema)
    return target


def _list_relative_paths(spark: SparkSession, root: str, directory: str) -> DataFrame:
    bucket, _, prefix = f"{directory}/".partition("/")
    prefix_df = spark.range(1, numPartitions=1).select(
        F.lit(bucket).alias("bucket_name"), F.lit(prefix).alias("prefix")
    )
    return list_objects(prefix_df, root).select(
        F.substr("object_key", F.lit(len(prefix) + 1)).alias("path")
    )
