"""Base class for the streaming jobs."""

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from porchlight.session import session_settings
from porchlight.sources.workspace import materialize, generate_unique_name

# Duplicates can arrive at any time, so deduplication state never expires. RocksDB keeps it on disk, off the heap.
_STATE_STORE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


class StreamJob(ABC):
    """Applies each micro-batch to tables under ``location``, which also holds the streaming checkpoint.

    There is no watermark, so late rows are never dropped. Every write is keyed by its batch name, so
    replaying a batch after a failure is idempotent.
    """

    # If set, deduplicate the stream on this column, keeping the first row to arrive.
    unique_by: str | None = None

    def __init__(self, spark: SparkSession, location: str):
        self.spark = spark
        self.location = location

    @abstractmethod
    def apply(self, batch_df: DataFrame, name: str) -> None:
        """Update the job's tables with one micro-batch."""

    def start(
        self, stream_df: DataFrame, interval: str | None = None
    ) -> StreamingQuery:
        """Start or resume the query. Without a trigger ``interval`` such as ``1 minute``, stop once caught up."""
        if self.unique_by:
            stream_df = stream_df.dropDuplicates([self.unique_by])
        writer = stream_df.writeStream.foreachBatch(self._apply_stored)
        writer = (
            writer.trigger(processingTime=interval)
            if interval
            else writer.trigger(availableNow=True)
        )
        with session_settings(self.spark, _STATE_STORE_CONF):
            return writer.start(checkpointLocation=f"{self.location}/progress")

    def _apply_stored(self, batch_df: DataFrame, batch_id: int) -> None:
        # AQE is disabled in the streaming session, so pass the batch to the job's session via a global temp view.
        view_name = generate_unique_name("batch")
        materialize(batch_df).createGlobalTempView(view_name)
        try:
            database = self.spark.conf.get("spark.sql.globalTempDatabase")
            self.apply(self.spark.table(f"{database}.{view_name}"), f"batch_{batch_id}")
        finally:
            self.spark.catalog.dropGlobalTempView(view_name)
