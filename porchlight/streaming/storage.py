"""Streaming jobs that keep the search collection and the storage report up to date."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from porchlight.jobs.collection import VectorCollection
from porchlight.operators.inventory import TABLE_KEY, compute_directory_usage
from porchlight.sources.batches import MergeOnReadTable
from porchlight.streaming.job import StreamJob


class VectorUpserts(StreamJob):
    """Upserts incoming vectors into ``collection``, handling late, duplicate and invalid records."""

    def __init__(self, spark: SparkSession, location: str):
        super().__init__(spark, location)
        self.collection = VectorCollection(spark, f"{location}/collection")

    def apply(self, batch: DataFrame, name: str) -> None:
        self.collection.load(batch, name)


class DirectorySizes(StreamJob):
    """Incrementally aggregates new objects into per-directory file counts and sizes for the catalog ``tables``."""

    def __init__(self, spark: SparkSession, location: str, tables: DataFrame):
        super().__init__(spark, location)
        self._tables = tables
        self._usage = MergeOnReadTable(spark, f"{location}/usage", _sum_directory_usage)

    def apply(self, batch: DataFrame, name: str) -> None:
        self._usage.merge(compute_directory_usage(batch, self._tables), name)

    def read(self) -> DataFrame:
        """Return the file count, total size and last modification time per table and directory."""
        return self._usage.read()


def _sum_directory_usage(usage: DataFrame) -> DataFrame:
    return usage.groupBy(*TABLE_KEY, "prefix").agg(
        F.sum("file_count").alias("file_count"),
        F.sum("total_size_bytes").alias("total_size_bytes"),
        F.max("last_modified").alias("last_modified"),
    )
