"""Table maintenance: incremental upserts and file compaction."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from porchlight.columns import CURRENT_KEY
from porchlight.operators.history import version_sort_key
from porchlight.operators.keyed import broadcast_if_small
from porchlight.operators.sequences import with_exclusive_prefix_sum
from porchlight.sources.batches import MergeOnReadTable
from porchlight.sources.tables import Table, open_table, replace_partitions
from porchlight.sources.workspace import materialize


class LatestListingTable:
    """The latest row for each listing, stored at ``location`` and updated from load batches."""

    def __init__(self, spark: SparkSession, location: str):
        self._table = MergeOnReadTable(spark, location, _get_latest_with_first_batch)

    def merge(self, versions: DataFrame, batch_number: int) -> None:
        """Upsert a batch idempotently. An incoming row replaces the stored row only if it is later in version order."""
        batch_df = versions.withColumns(
            dict.fromkeys(("first_batch", "last_batch"), F.lit(batch_number))
        )
        self._table.merge(_get_latest_with_first_batch(batch_df), str(batch_number))

    def read(self) -> DataFrame:
        """Return the latest rows, with the listing's ``first_batch`` and the ``last_batch`` that supplied the row."""
        return self._table.read()


def compute_file_statistics(df: DataFrame, partition_by: Sequence[str]) -> DataFrame:
    """Return row, file and byte counts and the maximum rows per file, by ``partition`` (a struct of partition values)."""
    return _aggregate_by_partition(_get_data_file_stats(df, partition_by))


def compact_table(spark: SparkSession, table: Table) -> DataFrame:
    """Rewrite partitions with too many or oversized files into the fewest files that ``max_file_rows`` allows.

    Returns each partition's row count, and its file and byte counts before and after. A partition is swapped
    only after its new files are fully written. Concurrent writes to the table are not supported.
    """
    if not table.partition_by:
        raise ValueError(f"{table.name} has no partitions to compact")
    open_table(spark, table)
    file_stats = materialize(
        _get_data_file_stats(spark.table(table.name), table.partition_by)
    )
    before = _aggregate_by_partition(file_stats)
    min_files = F.ceil(F.col("row_count") / table.max_file_rows)
    to_compact = before.filter(
        (F.col("file_count") > min_files)
        | (F.col("max_file_rows") > table.max_file_rows)
    )
    if not to_compact.isEmpty():
        offsets = with_exclusive_prefix_sum(
            file_stats.join(to_compact, "partition", "left_semi"),
            ["partition"],
            ["_file"],
            "_rows",
            "_offset",
        )
        repartitioned = _repartition_by_output_file(
            spark.table(table.name),
            broadcast_if_small(offsets.select("_file", "_offset")),
            table,
        )
        replace_partitions(repartitioned, table)
    before = before.select(
        "partition",
        F.col("file_count").alias("files_before"),
        F.col("bytes").alias("bytes_before"),
    )
    after = compute_file_statistics(spark.table(table.name), table.partition_by)
    after = after.withColumnsRenamed(
        {"file_count": "files_after", "bytes": "bytes_after"}
    )
    return materialize(before.join(after, "partition"))


def _repartition_by_output_file(
    rows: DataFrame, offsets: DataFrame, table: Table
) -> DataFrame:
    """Repartition rows by output file. Numbering rows by file offset plus row index avoids a sort."""
    indexed = rows.withColumns(
        {"_file": F.col("_metadata.file_path"), "_row": F.col("_metadata.row_index")}
    )
    output_file_index = F.floor(
        (F.col("_offset") + F.col("_row")) / table.max_file_rows
    )
    return (
        indexed.join(offsets, "_file")
        .repartition(*table.partition_by, output_file_index)
        .drop("_file", "_row", "_offset")
    )


def _get_data_file_stats(df: DataFrame, partition_by: Sequence[str]) -> DataFrame:
    file_metadata = df.select(
        F.struct(*partition_by).alias("partition"),
        F.col("_metadata.file_path").alias("_file"),
        F.col("_metadata.file_size").alias("_bytes"),
    )
    return file_metadata.groupBy(*file_metadata.columns).agg(
        F.count("*").alias("_rows")
    )


def _aggregate_by_partition(file_stats: DataFrame) -> DataFrame:
    return file_stats.groupBy("partition").agg(
        F.sum("_rows").alias("row_count"),
        F.count("*").alias("file_count"),
        F.sum("_bytes").alias("bytes"),
        F.max("_rows").alias("max_file_rows"),
    )


def _get_latest_with_first_batch(rows: DataFrame) -> DataFrame:
    payload = F.struct(
        *[name for name in rows.columns if name not in (*CURRENT_KEY, "first_batch")]
    )
    # Break ties in favor of the earlier batch, so a redelivered row does not overwrite the original.
    precedence = F.struct(version_sort_key(), -F.col("last_batch"))
    return (
        rows.groupBy(*CURRENT_KEY)
        .agg(
            F.max_by(payload, precedence).alias("held"),
            F.min("first_batch").alias("first_batch"),
        )
        .select(*CURRENT_KEY, "first_batch", "held.*")
        .select(*rows.columns)
    )
