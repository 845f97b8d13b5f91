"""Skew-aware exact deduplication that keeps the most frequent texts out of the shuffle.

Texts are compared after collapsing each run of ASCII whitespace to a single space; null is treated as empty.
Misra-Gries summaries find candidate heavy hitters, an exact count verifies them, and their canonical rows are
broadcast so that their duplicates are resolved map-side. Only the remaining digests are shuffled.
"""

from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from porchlight.llm.staging import stored
from porchlight.llm.texts import null_to_empty
from porchlight.operators.keyed import first_per_key

NUM_COUNTERS = 4096

# Matches any whitespace run except a single space, which is already normalized.
_IRREGULAR_SPACE = r"\s(?:\s+|(?<! ))"


def find_duplicate_groups(docs: DataFrame, counters: int = NUM_COUNTERS) -> DataFrame:
    """Return ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256`` for every input row.

    Exactly one row per group is kept: the one with the smallest id, with nulls last. Identical rows all count toward
    ``group_size``, but only one of them is kept. Empty input yields empty output. ``counters`` limits the size of the
    summaries and the broadcast, and does not affect the result.
    """
    digests = _compute_digests(docs)
    heavy_hitters = F.broadcast(find_heavy_hitters(digests, counters))
    remaining = digests.join(heavy_hitters, "digest", "left_anti")
    resolved = digests.join(heavy_hitters, "digest").unionByName(
        remaining.join(_select_canonical_rows(remaining), "digest")
    )
    return resolved.select(
        "doc_id",
        F.col("winner.doc_id").alias("keep_id"),
        "group_size",
        (F.col("serial") == F.col("winner.serial")).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"),
    )


def drop_exact_duplicates(docs: DataFrame, counters: int = NUM_COUNTERS) -> DataFrame:
    """Return the rows that ``find_duplicate_groups`` marks as kept, with all columns unchanged."""
    heavy_hitters = F.broadcast(find_heavy_hitters(_compute_digests(docs), counters))
    rows = docs.select(
        F.struct("*").alias("row"), "doc_id", text_digest("text").alias("digest")
    )
    is_candidate = F.col("winner").isNull() | F.col("doc_id").eqNullSafe(
        F.col("winner.doc_id")
    )
    candidates = rows.join(heavy_hitters, "digest", "left").filter(is_candidate)
    return first_per_key(
        candidates, ["digest"], [F.asc_nulls_last("doc_id")], 1, "place"
    ).select("row.*")


def text_digest(text: Column | str) -> Column:
    """Return the 32-byte SHA-256 digest of the whitespace-normalized text."""
    return F.unhex(
        F.sha2(F.regexp_replace(null_to_empty(text), _IRREGULAR_SPACE, " "), 256)
    )


def find_heavy_hitters(digests: DataFrame, counters: int) -> DataFrame:
    """Return ``winner`` and the exact ``group_size`` for duplicated digests in over ``1 / (counters + 1)`` of the rows.

    Summaries are merged by summing weights and keeping the largest counters (Agarwal et al., "Mergeable Summaries",
    2012), so there are at most ``counters`` candidates and no false negatives.
    """
    summaries = digests.select("digest").mapInArrow(
        partial(misra_gries, counters), "digest binary, weight long"
    )
    merged = summaries.groupBy("digest").agg(F.sum("weight").alias("weight"))
    candidates = merged.orderBy(F.desc("weight"), "digest").limit(counters)
    verified = _select_canonical_rows(
        digests.join(F.broadcast(candidates), "digest", "left_semi")
    )
    return stored(
        verified.filter(F.col("group_size") > max(1, digests.count() // (counters + 1)))
    )


def misra_gries(
    counters: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield a summary of up to ``counters`` digests, whose weights undercount by at most ``rows / (counters + 1)``."""
    summary = pa.schema({"digest": pa.binary(), "weight": pa.int64()}).empty_table()
    for batch in batches:
        new_rows = pa.table(
            [batch["digest"], np.ones(len(batch), np.int64)], schema=summary.schema
        )
        totals = pa.concat_tables([summary, new_rows]).group_by(
            "digest", use_threads=False
        )
        totals = totals.aggregate([("weight", "sum")])
        weights = totals["weight_sum"].to_numpy()
        if len(weights) > counters:
            weights = weights - np.partition(weights, -counters - 1)[-counters - 1]
        summary = pa.table([totals["digest"], weights], schema=summary.schema).filter(
            weights > 0
        )
    yield from summary.to_batches()


def _compute_digests(docs: DataFrame) -> DataFrame:
    """Return each row's digest and a ``serial`` that distinguishes identical rows, materialized to keep it stable."""
    row_id = F.monotonically_increasing_id()
    return stored(
        docs.select(
            "doc_id", text_digest("text").alias("digest"), row_id.alias("serial")
        )
    )


def _select_canonical_rows(digests: DataFrame) -> DataFrame:
    sort_key = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "serial")
    return digests.groupBy("digest").agg(
        F.min(sort_key).alias("winner"), F.count("*").alias("group_size")
    )
