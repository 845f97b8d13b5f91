"""Plans that call a model or read its logged replies."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from porchlight.columns import EVENT_ID, PLATFORM_ID
from porchlight.flags import fan_out
from porchlight.jobs.answers import backfill_answers
from porchlight.models.answerers import ChatModel, KeywordClient, Model
from porchlight.operators import reply_log
from porchlight.operators.snapshot import get_current_listings
from porchlight.operators.tags import collect_answers, collect_tags
from porchlight.plans.common import create_reply_store
from porchlight.sources.inputs import load_flags, load_history, load_table
from porchlight.sources.workspace import materialize

OFFLINE_CHAT = ChatModel(KeywordClient)


def model_classify(
    spark: SparkSession, data_dir: str, model: Model = OFFLINE_CHAT
) -> DataFrame:
    """Send each distinct prompt for the current listings to a chat model and return the stored replies."""
    questions_df = fan_out(
        get_current_listings(load_history(spark, data_dir)), load_flags(spark, data_dir)
    )
    prompts_df = materialize(
        questions_df.groupBy("flag", "prompt").agg(F.count("*").alias("listings"))
    )
    return create_reply_store(spark, model).answer(prompts_df)


def resume_model_calls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Answer every flag for every current listing, reusing logged replies where possible.

    This resumes an interrupted run of paid calls: only pairs without a successful reply are sent to the model.
    """
    listings_df = get_current_listings(load_history(spark, data_dir))
    return backfill_answers(
        listings_df,
        load_flags(spark, data_dir),
        _replies(spark, data_dir),
        create_reply_store(spark),
    )


def response_to_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each logged reply with its strictly parsed boolean value."""
    answers_df = reply_log.with_answers(_replies(spark, data_dir))
    return answers_df.select(
        "reply_id", EVENT_ID, "flag", "reply", "feature_value"
    ).distinct()


def tag_arrays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each listing's tag array from its latest logged answers."""
    flags = load_flags(spark, data_dir)
    return (
        reply_log.get_latest_listing_answers(_replies(spark, data_dir), flags)
        .groupBy(PLATFORM_ID)
        .agg(collect_tags(flags))
    )


def flag_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collect each listing's latest logged answer for every answered flag."""
    flags = load_flags(spark, data_dir)
    answers_df = reply_log.get_latest_listing_answers(_replies(spark, data_dir), flags)
    return answers_df.groupBy(PLATFORM_ID).agg(collect_answers(flags).alias("flags"))


def model_reply_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count failed, exact-match and loosely formatted replies per flag and month.

    ``loose_true`` counts affirmative replies that strict parsing treats as false, resulting in missing tags.
    """
    return reply_log.audit_replies(_replies(spark, data_dir))


def _replies(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_table(spark, data_dir, "model_replies")
