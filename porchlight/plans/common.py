"""Shared defaults and helpers for plans."""

import logging
from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from porchlight.columns import FEED, REQUIRED_AMENITIES, VERSION_COLUMNS
from porchlight.flags import Flag, get_input_columns
from porchlight.jobs.answers import AnswerBook
from porchlight.jobs.collection import get_latest_writes
from porchlight.jobs.tagging import taggable_listings
from porchlight.models.answerers import (
    OFFLINE_MODEL,
    ChatModel,
    HostedChatClient,
    KeywordClient,
    Model,
)
from porchlight.models.encoders import OFFLINE_ENCODER, Encoder, SentenceEncoder
from porchlight.sources.inputs import load_history, load_table
from porchlight.sources.tables import Table
from porchlight.sources.workspace import new_temp_path, generate_unique_name

logger = logging.getLogger(__name__)

MAIN_FEED = "feed-alder"
SNAPSHOT_COLUMNS = (*VERSION_COLUMNS, *REQUIRED_AMENITIES)
SENTENCE_MODEL_CONF_KEY = "spark.porchlight.sentenceModel"
CHAT_MODEL_CONF_KEY = "spark.porchlight.chatModel"


def create_temp_table(
    spark: SparkSession, prefix: str, partition_by: Sequence[str] = (FEED,)
) -> Table:
    """Return a table definition with a unique name and path in the shared directory."""
    return Table(
        generate_unique_name(prefix), new_temp_path(spark, prefix), tuple(partition_by)
    )


def create_reply_store(spark: SparkSession, model: Model = OFFLINE_MODEL) -> AnswerBook:
    """Create an empty store for model replies in the shared directory."""
    return AnswerBook(spark, new_temp_path(spark, "answers"), model)


def load_history_for_flags(
    spark: SparkSession, data_dir: str, flags: Sequence[Flag]
) -> DataFrame:
    """Load the history, pruned to the columns needed to select listings and evaluate the flags."""
    history_df = load_history(spark, data_dir)
    return history_df.drop(
        *set(history_df.columns) - {*SNAPSHOT_COLUMNS, *get_input_columns(flags)}
    )


def load_listings_for_flags(
    spark: SparkSession, data_dir: str, flags: Sequence[Flag]
) -> DataFrame:
    """Load and materialize the current listings with only the snapshot and flag input columns."""
    return taggable_listings(load_history_for_flags(spark, data_dir, flags), flags)


def load_collection_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the collection's entries after all vector writes are applied."""
    return get_latest_writes(load_table(spark, data_dir, "listing_vectors"))


def get_configured_encoder(spark: SparkSession) -> Encoder:
    """Return the sentence encoder set in the Spark config, or warn and fall back to the offline encoder."""
    if model_name := spark.conf.get(SENTENCE_MODEL_CONF_KEY, None):
        return SentenceEncoder(model_name)
    logger.warning(
        "%s is not set; encoding by word counts instead", SENTENCE_MODEL_CONF_KEY
    )
    return OFFLINE_ENCODER


def get_configured_model(spark: SparkSession) -> tuple[str, Model]:
    """Return ``(name, model)`` for the configured hosted chat model, or warn and fall back to the keyword client."""
    if model_name := spark.conf.get(CHAT_MODEL_CONF_KEY, None):
        return model_name, ChatModel(partial(HostedChatClient, model_name))
    logger.warning(
        "%s is not set; answering by keyword rules instead", CHAT_MODEL_CONF_KEY
    )
    return "keyword-rules", ChatModel(KeywordClient)
