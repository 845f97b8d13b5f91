"""Streaming jobs that process incoming flag requests."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from porchlight.cache.lookup import look_up
from porchlight.cache.store import SemanticCache
from porchlight.flags import Flag
from porchlight.models.answerers import OFFLINE_MODEL, Model
from porchlight.operators.tags import hit_rate
from porchlight.sources.batches import MergeOnReadTable
from porchlight.streaming.job import StreamJob

_OUTCOME_COUNTS = {"hits": "hit", "misses": "miss", "rejected": "rejected"}


class RequestServing(StreamJob):
    """Serves each request exactly once from a semantic ``cache``, adding each batch's misses to the cache."""

    unique_by = "request_id"

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        flags: Sequence[Flag],
        model: Model = OFFLINE_MODEL,
    ):
        super().__init__(spark, location)
        self.cache = SemanticCache(spark, f"{location}/cache", flags, model=model)

    def apply(self, batch_df: DataFrame, name: str) -> None:
        self.cache.serve(batch_df, name)


class DailyHitRate(StreamJob):
    """Counts lookup outcomes per day and flag against a fixed set of cache entries."""

    unique_by = "request_id"

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        entries_df: DataFrame,
        flags: Sequence[Flag],
    ):
        super().__init__(spark, location)
        self._entries = entries_df
        self._flags = flags
        self._counts = MergeOnReadTable(
            spark, f"{location}/counts", _sum_outcome_counts
        )

    def apply(self, batch_df: DataFrame, name: str) -> None:
        outcomes_df = look_up(batch_df, self._entries, self._flags)
        count_exprs = [
            F.count_if(F.col("outcome") == outcome).alias(column)
            for column, outcome in _OUTCOME_COUNTS.items()
        ]
        request_day = F.col("requested_at").cast("date").alias("request_day")
        self._counts.merge(
            outcomes_df.groupBy(request_day, "flag").agg(*count_exprs), name
        )

    def read(self) -> DataFrame:
        """Return hits, misses, rejected requests and hit rate per ``request_day`` and flag."""
        return self._counts.read().select("*", hit_rate())


def _sum_outcome_counts(counts: DataFrame) -> DataFrame:
    return counts.groupBy("request_day", "flag").agg(
        *[F.sum(name).alias(name) for name in _OUTCOME_COUNTS]
    )
