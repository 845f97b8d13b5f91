"""Measure the size of catalog tables by listing their files, for use when no storage inventory is available."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from porchlight.functions.addresses import ensure_trailing_slash, parse_s3_uri
from porchlight.operators.inventory import rank_directories_by_size
from porchlight.sources.buckets import split_location
from porchlight.sources.objects import list_objects
from porchlight.sources.tables import describe_table

_TABLES_SCHEMA = (
    "database_name string, table_name string, table_location string, table_type string"
)


def measure_tables(spark: SparkSession, table_names: Sequence[str]) -> DataFrame:
    """Return file and byte counts per top-level directory of each table. All tables must be in the same object store."""
    roots, table_rows = set(), []
    for name in table_names:
        table = spark.catalog.getTable(name)
        metadata = describe_table(spark, name)
        if "location" not in metadata:
            raise ValueError(f"{name} has no location")
        root, uri = split_location(metadata["location"])
        roots.add(root)
        table_rows.append(
            (".".join(table.namespace), table.name, uri, metadata.get("provider"))
        )
    if len(roots) != 1:
        raise ValueError(f"the tables must lie in one store, not in {sorted(roots)}")
    tables = spark.createDataFrame(table_rows, _TABLES_SCHEMA)
    locations = tables.withColumns(parse_s3_uri(F.col("table_location")))
    objects = list_objects(
        locations.withColumn("prefix", ensure_trailing_slash(F.col("object_key"))),
        roots.pop(),
    )
    # Deduplicate: when table locations are nested, the inner table's files are listed under both.
    return rank_directories_by_size(objects.drop("prefix").distinct(), tables)
