"""Job state stored as append-only Parquet datasets with atomic batch commits.

Each write goes to a new subdirectory and becomes visible once its commit marker exists. An interrupted
job therefore leaves the previous state readable, and writes of named batches are idempotent. Nothing is
deleted. Each dataset supports one writer at a time.
"""

import re
import uuid
from collections.abc import Callable, Sequence
from dataclasses import asdict, dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from porchlight.operators.keyed import keep_last, filter_by_keys
from porchlight.sources.files import (
    create_json,
    record_or_validate_settings,
    find_paths,
    read_json,
)

MAX_UNCOMPACTED_BATCHES = 32
NUM_BUCKETS = 16
_COMMIT_MARKER = "_schema.json"
_BATCH_NAME_PATTERN = re.compile(r"[\w.-]+")
_COMMIT_MARKER_PATTERN = re.compile(
    rf"(?P<path>.*/_batch=(?P<number>\d+)-(?P<name>{_BATCH_NAME_PATTERN.pattern})-\w+)/{_COMMIT_MARKER}"
)


@dataclass(frozen=True)
class Batch:
    """A committed write. Batches are numbered in write order, starting at 1."""

    number: int
    name: str
    path: str


@dataclass(frozen=True)
class BatchDataset:
    """An append-only Parquet dataset at ``location``."""

    spark: SparkSession
    location: str
    partition_by: Sequence[str] = ()

    def batches(self) -> list[Batch]:
        """List the committed batches, oldest first."""
        return _list_batches(self.spark, self.location)

    def find(self, name: str | None) -> Batch | None:
        """Return the committed batch with the given name, or None."""
        return next((batch for batch in self.batches() if batch.name == name), None)

    def add(
        self, df: DataFrame, name: str | None = None, **write_options: str | int
    ) -> Batch:
        """Append ``df`` as the next batch. If ``name`` is already committed, ``df`` is not evaluated."""
        name = _resolve_batch_name(name)
        return self.find(name) or self._write(
            df, self.location, next_number(self.batches()), name, write_options
        )

    def store(self, df: DataFrame, name: str | None = None) -> DataFrame:
        """Append ``df`` with ``add`` and read that batch back."""
        return self.read([self.add(df, name)])

    def read(self, batches: Sequence[Batch] | None = None) -> DataFrame:
        """Read the given batches, or all batches by default.

        Uses the last batch's stored schema, because schema inference would turn a partition
        value such as ``0042`` into a number.
        """
        batches = self.batches() if batches is None else batches
        if not batches:
            raise FileNotFoundError(f"nothing has been written to {self.location}")
        schema = self.schema(batches[-1])
        reader = self.spark.read.schema(schema).option("basePath", self.location)
        return reader.parquet(*[batch.path for batch in batches]).to(schema)

    def schema(self, batch: Batch) -> StructType:
        """Return the schema a batch was written with, with all fields nullable."""
        return StructType.fromJson(
            read_json(self.spark, f"{batch.path}/{_COMMIT_MARKER}")
        ).toNullable()

    def _write(
        self, df: DataFrame, folder: str, number: int, name: str, options: dict
    ) -> Batch:
        # The random suffix avoids colliding with partial output from a failed attempt.
        path = f"{folder}/_batch={number:010d}-{name}-{uuid.uuid4().hex[:8]}"
        df.write.partitionBy(*self.partition_by).options(**options).parquet(path)
        create_json(self.spark, f"{path}/{_COMMIT_MARKER}", df.schema.jsonValue())
        return Batch(number, name, path)


@dataclass(frozen=True)
class CompactingDataset(BatchDataset):
    """An append-only dataset that compacts its batches to keep listing and reading cheap as it grows.

    Batches are grouped into *generations* of ``max_batches``. Each new generation starts with a compacted batch that
    supersedes earlier ones. Compacted batches merge like carries in a binary counter, so after ``g`` generations a
    reader needs at most ``log2(g) + 1`` of them, and each row has been rewritten at most that many times.
    ``combine`` reduces the rows during compaction.
    """

    max_batches: int = MAX_UNCOMPACTED_BATCHES
    combine: Callable[[DataFrame], DataFrame] | None = None

    def batches(self) -> list[Batch]:
        """List the active compacted and uncompacted batches. A compacted batch has the number of its last input."""
        generation = self._newest_generation()
        active_batches = self._batches_of(generation)
        while generation := generation & generation - 1:
            active_batches.insert(0, self._batches_of(generation)[0])
        return active_batches

    def find(self, name: str | None) -> Batch | None:
        """Return the original committed batch with the given name, even if it has since been compacted."""
        batch_metadata = name and read_json(self.spark, self._receipt(name))
        return Batch(**batch_metadata) if batch_metadata else super().find(name)

    def add(
        self, df: DataFrame, name: str | None = None, **write_options: str | int
    ) -> Batch:
        """Append ``df`` as the next batch. If ``name`` is already committed, ``df`` is not evaluated."""
        if name and (existing_batch := self.find(_resolve_batch_name(name))):
            return existing_batch
        generation = self._newest_generation()
        batches = self._batches_of(generation)
        batches.append(
            self._write(
                df,
                self._folder(generation),
                next_number(batches),
                _resolve_batch_name(name),
                write_options,
            )
        )
        if (
            len(uncompacted := batches[1:] if generation else batches)
            >= self.max_batches
        ):
            self._fold(generation + 1, uncompacted)
        return batches[-1]

    def _fold(self, generation: int, uncompacted: Sequence[Batch]) -> None:
        for batch in uncompacted:
            if read_json(self.spark, self._receipt(batch.name)) is None:
                create_json(self.spark, self._receipt(batch.name), asdict(batch))
        df = self.read(self.batches()[generation.bit_count() - 1 :])
        df = (self.combine(df) if self.combine else df).hint(
            "rebalance", *self.partition_by
        )
        self._write(
            df,
            self._folder(generation),
            uncompacted[-1].number,
            f"fold.{generation}",
            {},
        )

    def _newest_generation(self) -> int:
        """Find the latest generation by exponential search, to avoid listing every generation."""
        low, high = 0, 1
        while self._batches_of(high):
            low, high = high, 2 * high
        while (mid := (low + high) // 2) > low:
            low, high = (mid, high) if self._batches_of(mid) else (low, mid)
        return low

    def _batches_of(self, generation: int) -> list[Batch]:
        return _list_batches(self.spark, self._folder(generation))

    def _folder(self, generation: int) -> str:
        return f"{self.location}/_generation={generation}"

    def _receipt(self, name: str) -> str:
        return f"{self.location}/_folded/batch-{name}.json"


def next_number(committed_batches: Sequence[Batch]) -> int:
    """Return the sequence number for the next batch."""
    return committed_batches[-1].number + 1 if committed_batches else 1


class MergeOnReadTable:
    """A table that appends updates and merges them at read time instead of rewriting its data.

    Reads apply ``combine`` to all batches. ``combine`` reduces rows per key, for example to the latest
    row or to sums, and must be safe to reapply to its own output. An update writes only its own batch, and
    batches are compacted as they accumulate to keep reads fast.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        combine: Callable[[DataFrame], DataFrame],
        max_batches: int = MAX_UNCOMPACTED_BATCHES,
        partition_by: Sequence[str] = (),
    ):
        self._folder = CompactingDataset(
            spark, location, partition_by, max_batches, combine
        )

    def exists(self) -> bool:
        """Return whether any batch has been merged."""
        return bool(self._folder.batches())

    def has(self, name: str) -> bool:
        """Return whether the named batch has been merged."""
        return self._folder.find(name) is not None

    def next_number(self) -> int:
        """Return a sequence number greater than that of any previous merge."""
        return next_number(self._folder.batches())

    def merge(self, df: DataFrame, name: str | None = None) -> None:
        """Merge a batch unless ``name`` was merged before. ``df`` must already be reduced per key."""
        self._folder.add(df, name)

    def read(self) -> DataFrame:
        """Return the current contents of the table."""
        active_batches = self._folder.batches()
        df = self._folder.read(active_batches)
        return df if len(active_batches) == 1 else self._folder.combine(df)

    def read_uncombined(self) -> DataFrame:
        """Return the stored rows without applying ``combine``, so callers can filter them first."""
        return self._folder.read()


class UpsertTable(MergeOnReadTable):
    """A merge-on-read table that upserts rows by ``keys``, keeping the most recently merged row."""

    def __init__(self, spark: SparkSession, location: str, keys: Sequence[str]):
        super().__init__(spark, location, lambda df: keep_last(df, keys, ["_merge"]))

    def merge(self, df: DataFrame, name: str | None = None) -> None:
        super().merge(df.withColumn("_merge", F.lit(self.next_number())), name)

    def read(self) -> DataFrame:
        return super().read().drop("_merge")


class BucketedTable(MergeOnReadTable):
    """A merge-on-read table hash-partitioned by ``keys``, so lookups scan only the matching buckets."""

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        keys: Sequence[str],
        combine: Callable[[DataFrame], DataFrame],
        buckets: int = NUM_BUCKETS,
    ):
        super().__init__(spark, location, combine, partition_by=["_bucket"])
        record_or_validate_settings(
            spark, location, {"keys": list(keys), "buckets": buckets}
        )
        self._keys, self._buckets = keys, buckets

    def merge(self, df: DataFrame, name: str | None = None) -> None:
        super().merge(
            df.withColumn("_bucket", self._bucket()).hint("rebalance", "_bucket"), name
        )

    def look_up(self, keys_df: DataFrame) -> DataFrame:
        """Return the uncombined rows whose key appears in ``keys_df``, which should be materialized."""
        bucket_ids = [
            row[0] for row in keys_df.select(self._bucket()).distinct().collect()
        ]
        pruned_df = (
            self.read_uncombined()
            .filter(F.col("_bucket").isin(bucket_ids))
            .drop("_bucket")
        )
        return filter_by_keys(pruned_df, keys_df, self._keys)

    def _bucket(self) -> Column:
        return F.pmod(F.hash(*self._keys), self._buckets)


def _list_batches(spark: SparkSession, folder: str) -> list[Batch]:
    marker_matches = map(
        _COMMIT_MARKER_PATTERN.fullmatch,
        find_paths(spark, folder, f"*/{_COMMIT_MARKER}"),
    )
    return [
        Batch(int(match["number"]), match["name"], match["path"])
        for match in marker_matches
        if match
    ]


def _resolve_batch_name(name: str | None) -> str:
    """Validate and return the batch name, or generate a random one if none is given."""
    if name and not _BATCH_NAME_PATTERN.fullmatch(name):
        raise ValueError(
            f"a batch name holds only letters, digits, '_', '.' and '-': {name!r}"
        )
    return name or uuid.uuid4().hex[:12]
