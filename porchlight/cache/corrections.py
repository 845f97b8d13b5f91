"""Corrections that override the answers originally stored with cache entries."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from porchlight.operators.keyed import broadcast_if_small
from porchlight.sources.batches import UpsertTable


class CorrectionStore(UpsertTable):
    """The current ``feature_value`` per corrected ``entry_id``. Embeddings, texts and ordering are never rewritten."""

    def __init__(self, spark: SparkSession, cache_location: str):
        super().__init__(spark, f"{cache_location}/corrections", ["entry_id"])

    def applied_to(self, df: DataFrame, entry_id_col: str = "entry_id") -> DataFrame:
        """Return ``df`` with ``feature_value`` overridden by any correction, joining on ``entry_id_col``."""
        if not self.exists():
            return df
        corrections = broadcast_if_small(
            self.read()
            .select("entry_id", "feature_value")
            .toDF(entry_id_col, "_present")
        )
        answer = F.coalesce("_present", "feature_value")
        return (
            df.join(corrections, entry_id_col, "left")
            .withColumn("feature_value", answer)
            .select(*df.columns)
        )
