"""Skew-resistant per-key reductions and joins that never shuffle all of a hot key's rows to one task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from porchlight.sources.workspace import materialize

ROWS_PER_SHARD = 100_000
MAX_HOT_KEYS = 10_000
MAX_BROADCAST_KEYS = 1_000_000


def first_per_key(
    rows: DataFrame,
    keys: Sequence[Column | str],
    order: Sequence[Column | str],
    count: int,
    rank: str,
) -> DataFrame:
    """Return the first ``count`` rows per key, with a 1-based row number in the column named by ``rank``.

    For counts up to 1,000, Spark also applies the limit before the shuffle (a partial
    ``WindowGroupLimit``), so a hot key shuffles at most ``count`` rows per input partition.
    """
    window = Window.partitionBy(*keys).orderBy(*order)
    return rows.withColumn(rank, F.row_number().over(window)).filter(
        F.col(rank) <= count
    )


def keep_last(rows: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """Return the last row per key by ascending ``order``, with nulls sorted last. Null is a valid key value."""
    descending_order = [F.desc_nulls_first(name) for name in order]
    return first_per_key(rows, keys, descending_order, 1, "_rank").drop("_rank")


def deduplicate_by_key(
    stored: DataFrame, keys: Sequence[str], max_broadcast_keys: int = MAX_BROADCAST_KEYS
) -> DataFrame:
    """Deduplicate like ``dropDuplicates``, optimized for wide rows that are cheap to rescan.

    Duplicate keys are found by reading only the key columns. If there are few enough to broadcast, only their
    rows are sorted and shuffled. Null is a valid key value.
    """
    key = F.struct(*keys)
    duplicate_keys_df = materialize(
        stored.groupBy(*keys)
        .agg(F.count("*").alias("_rows"))
        .filter(F.col("_rows") > 1)
    )
    if duplicate_keys_df.count() > max_broadcast_keys:
        return stored.dropDuplicates(list(keys))
    lookup_df = F.broadcast(duplicate_keys_df.select(key.alias("_repeated")))
    is_duplicate = key == F.col("_repeated")
    deduplicated_df = stored.join(lookup_df, is_duplicate, "left_semi").dropDuplicates(
        list(keys)
    )
    return stored.join(lookup_df, is_duplicate, "left_anti").union(deduplicated_df)


def salted_join(
    rows: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    *,
    sizes: DataFrame | None = None,
    weight: str = "copies",
    rows_per_shard: int = ROWS_PER_SHARD,
) -> DataFrame:
    """Join ``rows`` to ``lookup_df``, which has one row per key. ``how`` is ``inner``, ``left`` or ``left_semi``.

    The ``weight`` column of ``sizes`` (default: ``lookup_df``) holds the row count per key. Only hot keys are
    salted: their lookup row is replicated once per shard, and their rows are assigned to shards by input
    partition ID, which also spreads out identical rows. Shard counts are broadcast for the ``MAX_HOT_KEYS``
    largest keys; any other key is too small a share of the data to cause skew and is joined unsalted.
    """
    keys = list(keys)
    if sizes is None:
        lookup_df = sizes = materialize(lookup_df)
    shard_counts_df = (
        sizes.filter(F.col(weight) > rows_per_shard)
        .select(
            *keys, F.ceil(F.col(weight) / rows_per_shard).cast("int").alias("_shards")
        )
        .orderBy(F.desc("_shards"))
        .limit(MAX_HOT_KEYS)
    )
    hot_keys = shard_counts_df.toArrow()
    if not len(hot_keys):
        return rows.join(lookup_df, keys, how)
    hot_keys_df = F.broadcast(
        rows.sparkSession.createDataFrame(hot_keys, shard_counts_df.schema)
    )
    num_shards = F.coalesce("_shards", F.lit(1))
    salted_df = rows.join(hot_keys_df, keys, "left").withColumn(
        "_salt", F.spark_partition_id() % num_shards
    )
    replicated_df = lookup_df.join(hot_keys_df, keys, "left").withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), num_shards - 1))
    )
    return (
        salted_df.drop("_shards")
        .join(replicated_df.drop("_shards"), [*keys, "_salt"], how)
        .drop("_salt")
    )


def broadcast_if_small(rows: DataFrame) -> DataFrame:
    """Materialize a narrow DataFrame and add a broadcast hint if it has at most ``MAX_BROADCAST_KEYS`` rows.

    Adaptive query execution would switch to a broadcast join only after shuffling the large side.
    """
    rows = materialize(rows)
    return F.broadcast(rows) if rows.count() <= MAX_BROADCAST_KEYS else rows


def filter_by_keys(
    rows: DataFrame,
    keys_df: DataFrame,
    keys: Sequence[str],
    max_broadcast_keys: int = MAX_BROADCAST_KEYS,
) -> DataFrame:
    """Return the rows whose key is in ``keys_df``, using a broadcast semi join for few keys and a salted one otherwise."""
    keys = list(keys)
    keys_df = materialize(keys_df.select(*keys).distinct())
    if keys_df.count() <= max_broadcast_keys:
        return rows.join(F.broadcast(keys_df), keys, "left_semi")
    sizes = (
        rows.groupBy(*keys)
        .agg(F.count("*").alias("copies"))
        .join(keys_df, keys, "left_semi")
    )
    return salted_join(rows, sizes, keys, "left_semi")


def repeat_rows(rows: DataFrame, count_column: str, chunk: int = 10_000) -> DataFrame:
    """Repeat each row by the value in ``count_column``, generating the copies in chunks distributed across tasks."""
    count = F.col(count_column)
    chunk_starts = F.explode(F.sequence(F.lit(0), count - 1, F.lit(chunk)))
    copy_index = F.explode(
        F.sequence(F.lit(1), F.least(count - F.col("_start"), F.lit(chunk)))
    )
    # A chunk is far smaller than its exploded output, so the partition count must not be derived from input size.
    num_partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    chunks_df = (
        rows.filter(count > 0)
        .withColumn("_start", chunk_starts)
        .repartition(num_partitions)
    )
    return chunks_df.withColumn("_copy", copy_index).drop("_start", "_copy")
