"""Recompute cached answers after a model change and backfill the decisions already served."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from porchlight.cache.corrections import CorrectionStore
from porchlight.cache.store import read_cache_entries
from porchlight.functions.ids import fingerprint
from porchlight.models.answerers import Model, ask
from porchlight.operators.keyed import salted_join
from porchlight.sources.batches import UpsertTable
from porchlight.sources.workspace import materialize


def open_decisions_table(spark: SparkSession, location: str) -> UpsertTable:
    """Open the decisions table, keyed by ``request_id``, which holds the serving ``entry_id`` and ``feature_value``."""
    return UpsertTable(spark, location, ["request_id"])


def refresh_answers(
    spark: SparkSession, model: Model, cache_location: str, decisions_location: str
) -> DataFrame:
    """Recompute each entry's answer from its text with ``model``, then update the decisions served from it.

    Returns every entry with its ``old_value``, ``feature_value``, ``status`` (``no_text``, ``corrected`` or
    ``confirmed``) and ``corrected_decisions`` count. The model is called once per distinct flag and text, and nothing
    is stored unless all calls succeed; wrap a paid model in an ``AnswerBook`` to keep responses from a failed attempt.
    Only changed rows are written, so the refresh is idempotent and a rerun completes an interrupted one.
    """
    old_entries = read_cache_entries(spark, cache_location).withColumnRenamed(
        "feature_value", "old_value"
    )
    keyed = old_entries.filter(F.col("feature_text").isNotNull()).withColumn(
        "key", fingerprint("flag", "feature_text")
    )
    prompts = keyed.groupBy("key", F.col("feature_text").alias("prompt")).agg(
        F.count("*").alias("copies")
    )
    answers = materialize(ask(prompts, model).select("key", "copies", "feature_value"))
    refreshed = salted_join(keyed, answers, ["key"], sizes=answers)
    is_changed = ~F.col("feature_value").eqNullSafe(F.col("old_value"))
    _merge_if_not_empty(
        CorrectionStore(spark, cache_location),
        refreshed.filter(is_changed).select("entry_id", "feature_value"),
    )

    current_answers = materialize(
        read_cache_entries(spark, cache_location).select("entry_id", "feature_value")
    )
    decisions_table = open_decisions_table(spark, decisions_location)
    decisions = decisions_table.read()
    key_counts = decisions.groupBy("entry_id").agg(F.count("*").alias("copies"))
    joined = salted_join(
        decisions.withColumnRenamed("feature_value", "old_value"),
        current_answers,
        ["entry_id"],
        sizes=key_counts,
    )
    corrected = _merge_if_not_empty(
        decisions_table, joined.filter(is_changed).select(*decisions.columns)
    )

    status = (
        F.when(F.col("feature_text").isNull(), "no_text")
        .when(is_changed, "corrected")
        .otherwise("confirmed")
    )
    report = old_entries.join(current_answers, "entry_id").join(
        corrected.groupBy("entry_id").count(), "entry_id", "left"
    )
    corrected_count = F.coalesce("count", F.lit(0)).alias("corrected_decisions")
    return report.select(
        "entry_id",
        "flag",
        "old_value",
        "feature_value",
        status.alias("status"),
        corrected_count,
    )


def _merge_if_not_empty(table: UpsertTable, changes: DataFrame) -> DataFrame:
    changes = materialize(changes)
    if not changes.isEmpty():
        table.merge(changes)
    return changes
