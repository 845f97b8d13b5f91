"""Helpers for materializing reused intermediate results and joining to them."""

from collections.abc import Sequence
from contextlib import AbstractContextManager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from porchlight.operators.keyed import salted_join
from porchlight.session import session_settings
from porchlight.sources.workspace import as_written_table

MAX_BROADCAST_BYTES = 16 << 20


def shuffle_cleanup(spark: SparkSession) -> AbstractContextManager[None]:
    """Return a context manager in which shuffle files are deleted as soon as each write completes."""
    return session_settings(
        spark, {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"}
    )


def stored(df: DataFrame) -> DataFrame:
    """Materialize the DataFrame as a table in shared storage, so that it survives executor loss."""
    with shuffle_cleanup(df.sparkSession):
        return as_written_table(df)


def join_lookup(df: DataFrame, lookup_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Left-join a materialized lookup table that has one row per key, with that key's row count in ``copies``.

    The lookup is broadcast if its measured size allows. Otherwise this uses a shuffle join and salts the hot keys.
    """
    size_bytes = (
        lookup_df.agg(F.sum(F.octet_length(F.to_json(F.struct("*"))))).first()[0] or 0
    )
    if size_bytes <= MAX_BROADCAST_BYTES:
        return df.join(F.broadcast(lookup_df), list(keys), "left")
    return salted_join(df, lookup_df, keys, "left", sizes=lookup_df)
