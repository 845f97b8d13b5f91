"""Aggregate per-listing flag answers into tag arrays and reports."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from porchlight.columns import (
    EVENT_ID,
    EVENT_TIME,
    FEED,
    TAGS,
    VERSION_KEY,
    VERSION_ORDER,
)
from porchlight.flags import Flag, flag_names, build_flag_table
from porchlight.functions.keywords import keyword_answer
from porchlight.functions.text import render_template
from porchlight.operators.history import is_matchable
from porchlight.operators.sequences import find_value_runs


def collect_flags_where(condition: Column, flags: Sequence[Flag]) -> Column:
    """Aggregate the flags of rows matching ``condition`` into an array, in declaration order."""
    return F.array_intersect(
        flag_names(flags), F.collect_set(F.when(condition, F.col("flag")))
    )


def collect_tags(flags: Sequence[Flag]) -> Column:
    """Aggregate the flags with a true answer into an array, in declaration order, or null if there are none."""
    return _null_if_empty(collect_flags_where(F.col("feature_value"), flags)).alias(
        TAGS
    )


def asked_flags(flags: Sequence[Flag]) -> Column:
    """Aggregate the flags that missed the cache and were sent to the model."""
    return collect_flags_where(~F.col("is_cache_hit"), flags).alias("asked_flags")


def collect_answers(flags: Sequence[Flag]) -> Column:
    """Aggregate the answered flags into an array of ``(flag, feature_value)`` structs, in declaration order."""
    answer = F.struct("flag", "feature_value")
    ranked_answer = F.struct(
        F.array_position(flag_names(flags), F.col("flag")).alias("rank"),
        answer.alias("answer"),
    )
    return F.sort_array(F.collect_set(ranked_answer))["answer"]


def attach_tags(
    listings: DataFrame, answers: DataFrame, flags: Sequence[Flag]
) -> DataFrame:
    """Left join each listing to the tag array aggregated from its rows in ``answers``."""
    return listings.join(
        answers.groupBy(EVENT_ID).agg(collect_tags(flags)), EVENT_ID, "left"
    )


def hit_rate() -> Column:
    """Return ``hits / (hits + misses)``, or 0 if both are zero."""
    return F.coalesce(
        F.try_divide("hits", F.col("hits") + F.col("misses")), F.lit(0.0)
    ).alias("hit_rate")


def hit_counts() -> list[Column]:
    """Return aggregate expressions that count cache ``hits`` and ``misses``."""
    return [
        F.count_if("is_cache_hit").alias("hits"),
        F.count_if(~F.col("is_cache_hit")).alias("misses"),
    ]


def compute_hit_statistics(decisions: DataFrame, flags: Sequence[Flag]) -> DataFrame:
    """Compute cache hits, misses and hit rate per flag, including flags with no requests."""
    counts_df = decisions.groupBy("flag").agg(*hit_counts())
    return (
        build_flag_table(decisions.sparkSession, flags)
        .join(counts_df, "flag", "left")
        .fillna(0)
        .select("*", hit_rate())
    )


def compute_tag_coverage(decisions: DataFrame, direct_answers: DataFrame) -> DataFrame:
    """Count listings tagged via the cache, and mismatches with direct model answers, per feed and flag."""
    direct_df = direct_answers.select(
        EVENT_ID, "flag", F.col("feature_value").alias("direct")
    )
    cached_value = F.col("feature_value")
    return (
        decisions.join(direct_df, [EVENT_ID, "flag"])
        .groupBy(FEED, "flag")
        .agg(
            F.count("*").alias("listings"),
            F.count_if(cached_value).alias("tagged"),
            F.count_if(~F.col("is_cache_hit")).alias("model_calls"),
            F.count_if(cached_value & ~F.col("direct")).alias("added_by_cache"),
            F.count_if(~cached_value & F.col("direct")).alias("lost_by_cache"),
        )
        .withColumn("tagged_share", F.col("tagged") / F.col("listings"))
    )


def keyword_tags(flags: Sequence[Flag], schema: StructType) -> Column:
    """Build a listing's tag array from the keyword rules, which are cheap and need no cache or shuffle."""
    nullable_tags = F.zip_with(
        flag_names(flags),
        _keyword_answers(flags, schema),
        lambda name, answer: F.when(answer, name),
    )
    return _null_if_empty(F.array_compact(nullable_tags)).alias(TAGS)


def compute_tag_periods(history: DataFrame, flags: Sequence[Flag]) -> DataFrame:
    """Compute validity intervals for each listing's keyword tags, with one row per run of identical answers."""
    # Evaluate the rules at the scan so that each version shuffles a few booleans instead of its text columns.
    versions_df = (
        history.filter(is_matchable())
        .select(
            *VERSION_KEY,
            *VERSION_ORDER,
            _keyword_answers(flags, history.schema).alias("answers"),
        )
        .distinct()
        .withColumn("answers", F.map_from_arrays(flag_names(flags), "answers"))
    )
    return find_value_runs(versions_df, VERSION_KEY, VERSION_ORDER, "answers").select(
        *VERSION_KEY,
        F.col("series").alias("flag"),
        F.col("start")[EVENT_ID].alias("first_event_id"),
        F.col("value").alias("feature_value"),
        F.col("start")[EVENT_TIME].alias("valid_from"),
        F.col("next_start")[EVENT_TIME].alias("valid_to"),
        F.col("length").alias("versions"),
    )


def _keyword_answers(flags: Sequence[Flag], schema: StructType) -> Column:
    return F.array(
        *[keyword_answer(render_template(flag.template, schema)) for flag in flags]
    ).cast("array<boolean>")


def _null_if_empty(tags: Column) -> Column:
    return F.when(F.size(tags) > 0, tags)
