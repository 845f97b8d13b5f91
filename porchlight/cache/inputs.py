"""Validate the cache's two inputs: encoded requests and entries from earlier runs."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from porchlight.flags import Flag, is_configured
from porchlight.functions.embeddings import (
    embedding_validation_error,
    is_valid_embedding,
)
from porchlight.functions.ordering import epoch_key, number_key, time_key


def is_comparable(flags: Sequence[Flag]) -> Column:
    """Return whether a request or entry has a configured flag and a valid embedding."""
    return is_configured(flags) & is_valid_embedding(F.col("embedding"))


def get_accepted_requests(requests: DataFrame, flags: Sequence[Flag]) -> DataFrame:
    """Return valid requests, adding a ``position`` sort key (time, then id) and using their text as the ``prompt``."""
    position = F.concat(
        time_key(F.col("requested_at")), number_key(F.col("request_id"))
    )
    return requests.filter(is_comparable(flags)).withColumns(
        {"position": position, "prompt": F.col("feature_text")}
    )


def get_rejected_requests(requests: DataFrame, flags: Sequence[Flag]) -> DataFrame:
    """Return invalid requests with their rejection ``reason``."""
    reason = F.when(
        is_configured(flags), embedding_validation_error(F.col("embedding"))
    ).otherwise("unknown_flag")
    return requests.filter(~is_comparable(flags)).withColumn("reason", reason)


def entry_age_sort_key() -> Column:
    """Return a sort key that orders entries oldest first, with unknown times last and ties broken by id."""
    return F.concat(epoch_key(F.col("written_epoch")), F.col("entry_id"))


def get_active_entries(entries: DataFrame, flags: Sequence[Flag]) -> DataFrame:
    """Return entries that can serve a request, deriving ``position`` from their age if the column is missing."""
    active = entries.filter(is_comparable(flags) & F.col("feature_value").isNotNull())
    return (
        active
        if "position" in entries.columns
        else active.withColumn("position", entry_age_sort_key())
    )
