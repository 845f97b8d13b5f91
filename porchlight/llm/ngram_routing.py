"""Shuffle compressed blocks of n-grams from text chunks to shards, and per-text sums back to the chunks.

With millions of shards, one block per chunk and shard would hold a single n-gram. Large models therefore group
adjacent shards into *lanes*. A chunk sends one block per lane, and a relay task combines the blocks of many chunks
into a *bundle* before splitting them by shard. Shards process a bundle the same way as a chunk, and the bundle's
*manifest* maps the responses back to their source chunks and texts.
"""

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import count, groupby
from operator import itemgetter
from typing import Any, NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

from porchlight.llm.ngram_counts import (
    group_by_shard,
    pack_matrix,
    sum_ngram_counts,
    unpack_matrix,
)
from porchlight.llm.texts import iter_chunks

FAN_OUT = 8192

COUNTS_SCHEMA = pa.schema(
    {"shard": pa.int64(), "salt": pa.int64(), "block": pa.binary()}
)
# Messages with a negative shard are passed through unchanged. Responses have a null shard.
MESSAGE_SCHEMA = pa.schema(
    {
        "shard": pa.int64(),
        "chunk": pa.int64(),
        "block": pa.binary(),
        "doc_ids": pa.list_(pa.int64()),
    }
)

_BUNDLE_TOKENS = 500_000
_FIRST_BUNDLE_ID = 1 << 62

type Message = dict[str, Any]
type Bundle = list[tuple[int | None, np.ndarray]]


class Sums(NamedTuple):
    """Per-text token count, known-token count, unigram log probability and model score in quantization steps."""

    tokens: np.ndarray
    known: np.ndarray
    base: np.ndarray
    steps: np.ndarray

    @classmethod
    def of_blocks(cls, blocks: pa.ChunkedArray, num_texts: int) -> "Sums":
        """Aggregate blocks of partial sums in sorted order, so the result does not depend on arrival order."""
        integer_sums = np.zeros((3, num_texts), np.int64)
        base_scores = np.zeros(num_texts)
        for block in sorted(blocks.to_pylist()):
            matrix = unpack_matrix(block, 5)
            text_indices = np.cumsum(matrix[0])
            integer_sums[:, text_indices] += matrix[1:4]
            base_scores[text_indices] += matrix[4].view(float)
        return cls(integer_sums[0], integer_sums[1], base_scores, integer_sums[2])

    def to_block(self, text_indices: np.ndarray) -> bytes:
        """Serialize the sums as a block keyed by ``text_indices``, which must be ascending."""
        integer_rows = [
            np.diff(text_indices, prepend=0),
            self.tokens,
            self.known.astype(np.int64),
            self.steps.astype(np.int64),
        ]
        return pack_matrix(np.stack([*integer_rows, self.base.view(np.int64)]))


@dataclass(frozen=True)
class Lanes:
    """Groups of ``width`` adjacent shards whose blocks have ``height`` rows. A width of 1 skips the relay shuffle."""

    width: int
    height: int

    @classmethod
    def of(cls, num_shards: int, order: int, fan_out: int) -> "Lanes":
        """Use one lane per shard for up to ``fan_out`` shards, and about ``sqrt(num_shards)`` lanes beyond that."""
        return cls(
            1 if num_shards <= fan_out else math.isqrt(num_shards - 1) + 1, order + 1
        )

    def cut(
        self, shards: np.ndarray
    ) -> Iterator[tuple[int, np.ndarray, list[np.ndarray]]]:
        """Yield each distinct lane, its indices in ``shards``, and any routing rows to prepend for the relay."""
        for lane, indices in group_by_shard(shards // self.width):
            yield lane, indices, (
                [shards[indices] % self.width] if self.width > 1 else []
            )

    def relay_counts(self, blocks_df: DataFrame, salts: dict[int, int]) -> DataFrame:
        """Regroup n-gram count blocks from lanes to shards."""
        if self.width == 1:
            return blocks_df
        rebalanced_df = blocks_df.hint("rebalance", "shard").sortWithinPartitions(
            "shard"
        )
        return rebalanced_df.mapInArrow(
            partial(self._split_counts, salts), blocks_df.schema
        )

    def relay_questions(self, requests_df: DataFrame) -> DataFrame:
        """Regroup lookup requests from (chunk, lane) to (bundle, shard), adding a manifest for each bundle."""
        if self.width == 1:
            return requests_df
        # Sort by chunk so that a retried task builds the same bundles and its manifests match existing responses.
        rebalanced_df = requests_df.hint("rebalance", "shard").sortWithinPartitions(
            "shard", "chunk"
        )
        return rebalanced_df.mapInArrow(self._split_questions, requests_df.schema)

    def relay_answers(self, responses_df: DataFrame) -> DataFrame:
        """Regroup lookup responses from bundles to their source chunks."""
        return (
            responses_df
            if self.width == 1
            else responses_df.groupBy("chunk").applyInArrow(
                _split_results_by_chunk, responses_df.schema
            )
        )

    def _split_counts(
        self, salts: dict[int, int], batches: Iterable[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        for lane, messages in group_by_address(batches):
            for bundle in bundle_messages(messages, self.height + 1):
                matrix = np.hstack([block for _, block in bundle])
                shard_groups = group_by_shard(lane * self.width + matrix[0])
                blocks = [
                    counted(shard, matrix[1:].take(indices, axis=1), salts)
                    for shard, indices in shard_groups
                ]
                yield pa.RecordBatch.from_pylist(blocks, COUNTS_SCHEMA)

    def _split_questions(
        self, batches: Iterable[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        bundle_ids = count(_FIRST_BUNDLE_ID + (TaskContext.get().partitionId() << 32))
        for lane, messages in group_by_address(batches):
            if lane < 0:
                yield pa.RecordBatch.from_pylist(list(messages), MESSAGE_SCHEMA)
                continue
            for bundle in bundle_messages(messages, self.height + 1):
                yield pa.RecordBatch.from_pylist(
                    list(self._bundle_messages(lane, next(bundle_ids), bundle)),
                    MESSAGE_SCHEMA,
                )

    def _bundle_messages(
        self, lane: int, bundle_id: int, bundle: Bundle
    ) -> Iterator[Message]:
        matrix = np.hstack([block for _, block in bundle])
        source_keys = np.hstack(
            [
                [np.full(block.shape[1], chunk_id), np.cumsum(block[-1])]
                for chunk_id, block in bundle
            ]
        )
        is_new_text = np.diff(source_keys, prepend=-1).any(axis=0)
        manifest = np.diff(source_keys.compress(is_new_text, axis=1), prepend=0)
        text_indices = np.cumsum(is_new_text) - 1
        yield {"shard": ~bundle_id, "chunk": bundle_id, "block": pack_matrix(manifest)}
        for shard, indices in group_by_shard(lane * self.width + matrix[0]):
            block = np.vstack(
                [
                    matrix[1:-1].take(indices, axis=1),
                    np.diff(text_indices[indices], prepend=0),
                ]
            )
            yield {"shard": shard, "chunk": bundle_id, "block": pack_matrix(block)}


def counted(shard: int, ngram_counts: np.ndarray, salts: dict[int, int]) -> Message:
    """Pre-aggregate n-gram counts into one message. ``salts`` maps each hot shard to its number of salt buckets."""
    return {
        "shard": shard,
        "salt": TaskContext.get().partitionId() % salts.get(shard, 1),
        "block": pack_matrix(sum_ngram_counts(ngram_counts)),
    }


def group_by_address(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[int, Iterator[Message]]]:
    """Group messages by destination shard or lane. The input must be sorted by the ``shard`` column."""
    return groupby(
        (row for chunk in iter_chunks(batches, "block") for row in chunk.to_pylist()),
        itemgetter("shard"),
    )


def bundle_messages(messages: Iterable[Message], num_rows: int) -> Iterator[Bundle]:
    """Batch messages into bounded-size bundles of (chunk id or None, unpacked block) pairs."""
    bundle, num_tokens = [], 0
    for message in messages:
        bundle.append((message.get("chunk"), unpack_matrix(message["block"], num_rows)))
        num_tokens += bundle[-1][1].shape[1]
        if num_tokens >= _BUNDLE_TOKENS:
            yield bundle
            bundle, num_tokens = [], 0
    if bundle:
        yield bundle


def _split_results_by_chunk(parts: pa.Table) -> pa.Table:
    """Aggregate one bundle's sums and split them by source chunk. A chunk's own message is passed through."""
    if parts["chunk"][0].as_py() < _FIRST_BUNDLE_ID:
        return parts
    (manifest,) = parts["block"].filter(parts["shard"].is_valid()).to_pylist()
    chunk_ids, text_indices = np.cumsum(unpack_matrix(manifest, 2), axis=1)
    sums = Sums.of_blocks(
        parts["block"].filter(parts["shard"].is_null()), len(text_indices)
    )
    messages = [
        {
            "chunk": chunk_id,
            "block": Sums(*(column[indices] for column in sums)).to_block(
                text_indices[indices]
            ),
        }
        for chunk_id, indices in group_by_shard(chunk_ids)
    ]
    return pa.Table.from_pylist(messages, MESSAGE_SCHEMA)
