"""Plans that run, inspect and maintain the semantic cache using embedded requests and stored entries."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from porchlight.cache import tuning, upkeep
from porchlight.cache.inputs import get_active_entries
from porchlight.cache.lookup import compute_entry_usage, look_up
from porchlight.cache.refresh import refresh_answers, open_decisions_table
from porchlight.cache.store import SemanticCache
from porchlight.models.answerers import OFFLINE_MODEL, Model
from porchlight.models.encoders import OFFLINE_ENCODER, Encoder
from porchlight.operators.tags import compute_hit_statistics
from porchlight.sources.inputs import load_flags, load_history, load_table
from porchlight.sources.workspace import new_temp_path
from porchlight.vectors.options import APPROXIMATE, EXACT, JoinOptions

ANSWER_COLUMNS = (
    "request_id",
    "flag",
    "feature_value",
    "is_cache_hit",
    "similarity_score",
)


def semantic_cache(
    spark: SparkSession, data_dir: str, options: JoinOptions = EXACT
) -> DataFrame:
    """Answer requests in order from the most similar earlier cache miss, falling back to the model.

    The cache starts empty. A miss has a similarity score of 1 and its own id as ``source_request_id``.
    Requests with an unknown flag or an invalid embedding are rejected.
    """
    decisions_df = _create_cache(spark, data_dir, options=options).serve(
        _load_requests(spark, data_dir)
    )
    return decisions_df.select(*ANSWER_COLUMNS, "source_request_id")


def approx_semantic_cache(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run ``semantic_cache`` at scale by searching only nearby cells, at the cost of a few extra model calls."""
    return semantic_cache(spark, data_dir, APPROXIMATE)


def semantic_cache_incremental(spark: SparkSession, data_dir: str) -> DataFrame:
    """Answer requests in monthly batches from a cache seeded with the stored entries.

    The result is the same as a single run over all months. Each answer references its source: either a seed
    entry or a request.
    """
    cache = _create_cache(spark, data_dir)
    cache.import_entries(get_active_entries(_entries(spark, data_dir), cache.flags))
    decisions_df = cache.serve_by_month(_load_requests(spark, data_dir))
    imported_entry_id = F.when(
        F.col("source_request_id").isNull(), F.col("source_entry_id")
    )
    return decisions_df.select(
        *ANSWER_COLUMNS, imported_entry_id.alias("source_entry_id"), "source_request_id"
    )


def cache_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute cache hits, misses and hit rate per flag for a run over all requests."""
    cache = _create_cache(spark, data_dir)
    return compute_hit_statistics(
        cache.serve(_load_requests(spark, data_dir)), cache.flags
    )


def cache_second_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the requests against the warm cache and report which answers change because of a closer entry."""
    cache = _create_cache(spark, data_dir)
    requests_df = _load_requests(spark, data_dir)
    first_run_df = cache.serve(requests_df).select(
        "request_id", "flag", F.col("feature_value").alias("first_value")
    )
    second_run_df = look_up(
        requests_df, cache.entries(), cache.flags, carried=["source_request_id"]
    ).select(
        "request_id",
        F.col("source_request_id").alias("second_source_id"),
        F.col("feature_value").alias("second_value"),
        F.col("similarity_score").alias("second_score"),
    )
    return first_run_df.join(second_run_df, "request_id").withColumn(
        "changed", F.col("first_value") != F.col("second_value")
    )


def cache_threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare model calls and incorrect cache hits across several similarity thresholds.

    A lower threshold saves model calls but returns more cached answers that differ from the model's.
    """
    return tuning.sweep_thresholds(
        _load_requests(spark, data_dir), load_flags(spark, data_dir)
    )


def similarity_lookup(
    spark: SparkSession, data_dir: str, options: JoinOptions = EXACT
) -> DataFrame:
    """Find each request's nearest cache entry that meets its flag's similarity threshold.

    The lookup is read-only, so it shows how well the existing cache would serve the requests.
    """
    lookup_df = look_up(
        _load_requests(spark, data_dir),
        _entries(spark, data_dir),
        load_flags(spark, data_dir),
        options,
    )
    return lookup_df.select(
        "request_id", "flag", "outcome", "entry_id", "feature_value", "similarity_score"
    )


def approx_similarity_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run ``similarity_lookup`` with approximate search for very large caches, at slightly lower recall."""
    return similarity_lookup(spark, data_dir, APPROXIMATE)


def cache_entry_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the requests served by each cache entry.

    Review the most-used entries, since errors there affect the most requests. Unused entries can be evicted.
    """
    entries_df = _entries(spark, data_dir)
    return compute_entry_usage(
        look_up(
            _load_requests(spark, data_dir), entries_df, load_flags(spark, data_dir)
        ),
        entries_df,
    )


def cache_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find cache entries that are similar to an entry with the opposite answer.

    For requests near such a pair, a small change in wording can flip the cached answer.
    """
    return upkeep.conflicts(_entries(spark, data_dir), load_flags(spark, data_dir))


def cache_compaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which entries are redundant and write the rest to a new cache, leaving the original unchanged."""
    compacted_cache = _create_cache(spark, data_dir)
    redundancy_df = upkeep.redundancy(_entries(spark, data_dir), compacted_cache.flags)
    compacted_cache.import_entries(
        redundancy_df.filter("is_kept").drop("is_kept", "covered_by")
    )
    return redundancy_df.select("entry_id", "flag", "is_kept", "covered_by")


def cache_reencode(
    spark: SparkSession, data_dir: str, encoder: Encoder = OFFLINE_ENCODER
) -> DataFrame:
    """Re-embed the stored entries into a new cache with another encoder, without calling the model."""
    cache = _create_cache(spark, data_dir, encoder=encoder)
    cache.import_entries(
        upkeep.reencoded(_entries(spark, data_dir), cache.flags, encoder)
    )
    return cache.entries().select(
        "flag",
        "feature_text",
        "entry_id",
        "feature_value",
        "merged_entries",
        "embedding",
    )


def cache_answer_refresh(
    spark: SparkSession, data_dir: str, model: Model = OFFLINE_MODEL
) -> DataFrame:
    """Revalidate each cached answer against a new model and count the served decisions corrected as a result."""
    flags = load_flags(spark, data_dir)
    base_path = new_temp_path(spark, "refresh")
    cache = SemanticCache(spark, f"{base_path}/cache", flags)
    cache.import_entries(get_active_entries(_entries(spark, data_dir), flags))
    hits_df = look_up(_load_requests(spark, data_dir), cache.entries(), flags).filter(
        F.col("outcome") == "hit"
    )
    open_decisions_table(spark, f"{base_path}/served").merge(
        hits_df.select("request_id", "flag", "entry_id", "feature_value")
    )
    return refresh_answers(spark, model, f"{base_path}/cache", f"{base_path}/served")


def threshold_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest a similarity threshold per flag based on the agreement rate of similar cache entries.

    The suggestion is the lowest threshold, from 0.50 in steps of 0.01, for which at least 85% of the pairs
    scoring at or above it have the same answer. It is null if no threshold qualifies.
    """
    return tuning.calibrate_thresholds(
        _entries(spark, data_dir), load_flags(spark, data_dir)
    )


def approx_model_call_budget(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the maximum number of model calls needed to tag the full history, per feed and flag."""
    return tuning.call_budget(
        load_history(spark, data_dir), load_flags(spark, data_dir)
    )


def _load_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_table(spark, data_dir, "flag_requests")


def _entries(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_table(spark, data_dir, "cache_entries")


def _create_cache(spark: SparkSession, data_dir: str, **choices) -> SemanticCache:
    return SemanticCache(
        spark, new_temp_path(spark, "cache"), load_flags(spark, data_dir), **choices
    )
