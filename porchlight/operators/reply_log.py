"""Extract answers from the log of calls to a hosted model."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from porchlight.columns import EVENT_ID, PLATFORM_ID
from porchlight.flags import Flag, is_configured
from porchlight.functions.replies import (
    NO,
    REPLY_CLASSES,
    YES,
    parse_logged_answer,
    classify_reply,
    is_successful_call,
)


def with_answers(replies_df: DataFrame) -> DataFrame:
    """Add ``feature_value`` by strictly parsing each reply. It is null for failed calls."""
    return replies_df.withColumn(
        "feature_value", parse_logged_answer(F.col("reply"), F.col("http_status"))
    )


def get_latest_listing_answers(
    replies_df: DataFrame, flags: Sequence[Flag]
) -> DataFrame:
    """Return the latest answer per listing and configured flag, across all versions."""
    is_valid = (
        is_successful_call(F.col("http_status"))
        & F.col(PLATFORM_ID).isNotNull()
        & is_configured(flags)
    )
    answers_df = with_answers(replies_df.filter(is_valid))
    return answers_df.groupBy(PLATFORM_ID, "flag").agg(
        _latest_answer().alias("feature_value")
    )


def get_latest_version_answers(replies_df: DataFrame) -> DataFrame:
    """Return the latest answer (null if every call failed) and the ``failed_calls`` count per version and flag."""
    calls_df = (
        with_answers(replies_df)
        .select(EVENT_ID, "flag", "replied_at", "reply_id", "feature_value")
        .distinct()
    )
    return calls_df.groupBy(EVENT_ID, "flag").agg(
        _latest_answer().alias("feature_value"),
        F.count_if(F.col("feature_value").isNull()).alias("failed_calls"),
    )


def build_version_labels(replies_df: DataFrame) -> DataFrame:
    """Build a training ``label`` per version and flag from the latest reply that is exactly ``YES`` or ``NO``."""
    valid_df = with_answers(
        replies_df.filter(
            is_successful_call(F.col("http_status")) & F.col("reply").isin(YES, NO)
        )
    )
    return valid_df.groupBy(EVENT_ID, "flag").agg(_latest_answer().alias("label"))


def audit_replies(replies_df: DataFrame) -> DataFrame:
    """Count calls per flag and month by reply class. ``loose_true`` counts the tags missed by strict parsing."""
    calls_df = replies_df.select(
        "reply_id",
        "flag",
        F.trunc(F.col("replied_at").cast("date"), "month").alias("reply_month"),
        classify_reply(F.col("reply"), F.col("http_status")).alias("kind"),
    ).distinct()
    return calls_df.groupBy("flag", "reply_month").agg(
        F.count("*").alias("calls"),
        *[F.count_if(F.col("kind") == kind).alias(kind) for kind in REPLY_CLASSES]
    )


def _latest_answer() -> Column:
    sort_key = F.when(
        F.col("feature_value").isNotNull(), F.struct("replied_at", "reply_id")
    )
    return F.max_by("feature_value", sort_key)
