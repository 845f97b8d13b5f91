"""Score texts with an unpruned n-gram language model.

The model is a directory of bounded-size tries. N-grams are sharded by their last two words, or by the last word
alone if it is rare. A token's probability therefore needs only one shard, and a frequent word is spread across all
shards. Only a bounded lexicon of frequent words is sent to every task. N-grams are shuffled to their shards in
compressed blocks, and per-text sums are shuffled back; see :mod:`porchlight.llm.ngram_routing`.
"""

import math
from collections.abc import Iterable, Iterator
from dataclasses import asdict, dataclass
from functools import cached_property, partial
from urllib.parse import urlsplit

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from porchlight.llm.ngram_counts import (
    END,
    END_KEY,
    Lexicon,
    Smoothing,
    mixed,
    ngrams_at,
    pack_matrix,
    sum_ngram_counts,
    tokenize,
    unpack_matrix,
)
from porchlight.llm.ngram_routing import (
    COUNTS_SCHEMA,
    FAN_OUT,
    MESSAGE_SCHEMA,
    Bundle,
    Lanes,
    Sums,
    bundle_messages,
    group_by_address,
    counted,
)
from porchlight.llm.ngram_trie import NgramTrie, build_trie
from porchlight.llm.staging import shuffle_cleanup
from porchlight.llm.texts import iter_chunks, select_id_and_text, offsets_to_segment_ids
from porchlight.sources.buckets import open_store
from porchlight.sources.files import create_json, qualify_location, read_json

TOKENS_PER_SHARD = 1_000_000
CHUNK_BYTES = 12 << 20

_SCORES_SCHEMA = (
    "doc_id long, n_tokens long, n_known long, base_score double, score double"
)
_PAIRS_PER_CHUNK = 1000


@dataclass(frozen=True)
class NgramModel:
    """A trained model: the location of its shards and the metadata sent to every task."""

    folder: str
    shards: int
    smoothing: Smoothing
    lexicon: Lexicon

    def route(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Tokenize texts and return each token's id, each token's shard and the token offsets of each text."""
        keys, codes, offsets = tokenize(texts)
        ids = self.lexicon.ids(keys)[codes]
        keys = keys[codes]
        shards = (
            mixed(keys, np.roll(keys, 1) * (ids < len(self.lexicon.keys))) % self.shards
        )
        return ids, shards.astype(np.min_scalar_type(self.shards)), offsets

    def open_shard(self, shard: int) -> NgramTrie:
        """Memory-map a local shard, or read a remote one into memory without decoding it."""
        if urlsplit(self.folder).scheme == "file":
            mapped = np.memmap(
                f"{self.folder.removeprefix('file:')}/{_shard_name(shard)}",
                np.uint64,
                "r",
            )
            return NgramTrie.from_words(np.asarray(mapped))
        with open_store(self.folder).read(_shard_name(shard)) as stream:
            return NgramTrie.from_words(np.frombuffer(stream.read(), np.uint64))

    def write_shard(self, shard: int, ngram_counts: np.ndarray) -> None:
        """Build a shard's trie from n-gram counts and write it. The write is atomic, so task retries are safe."""

        def build_root_states(rare_counts: np.ndarray) -> np.ndarray:
            return np.hstack(
                [
                    self._listed_states,
                    self.smoothing.unigram_states(self.lexicon, rare_counts),
                ]
            )

        extend = partial(self.smoothing.extend, self.lexicon)
        trie = build_trie(
            ngram_counts[:-1],
            ngram_counts[-1],
            len(self.lexicon.keys),
            build_root_states,
            extend,
        )
        with open_store(self.folder).write(_shard_name(shard), None) as stream:
            stream.write(trie.to_words())

    def unigram_values(self, counts: np.ndarray) -> np.ndarray:
        """Return the quantized unigram values of rare words (those outside the lexicon), given their counts."""
        return self.smoothing.quantize(
            self.smoothing.unigram_states(self.lexicon, counts)
        )

    @cached_property
    def listed_values(self) -> np.ndarray:
        """The quantized unigram values of the words in the lexicon."""
        return self.smoothing.quantize(self._listed_states)

    @cached_property
    def _listed_states(self) -> np.ndarray:
        counts = self.lexicon.counts
        return self.smoothing.unigram_states(
            self.lexicon, counts, np.arange(len(counts)) == END
        )


def train_model(
    docs: DataFrame,
    model_dir: str,
    smoothing: Smoothing = Smoothing(),
    *,
    tokens_per_shard: int = TOKENS_PER_SHARD,
    chunk_bytes: int = CHUNK_BYTES,
    fan_out: int = FAN_OUT,
) -> NgramModel:
    """Count all n-grams in the corpus and write the model to a new directory accessible to all executors.

    Texts are split on ASCII whitespace, A to Z are lowercased, and one end token is appended per row. Null texts are
    treated as empty, and rows are not deduplicated. Words are identified by 63-bit hashes. ``tokens_per_shard`` and
    ``chunk_bytes`` control task memory and do not affect scores; raise both on large executors for fewer, larger
    blocks. With more shards than ``fan_out``, blocks are relayed through an extra shuffle, which does not affect
    the counts.
    """
    if smoothing.order < 2:
        raise ValueError("the order must be at least 2")
    spark = docs.sparkSession
    texts_df = select_id_and_text(docs).select("text")
    model_dir = qualify_location(spark, model_dir)
    partial_counts_df = texts_df.mapInArrow(
        partial(_count_tokens_and_pairs, chunk_bytes),
        "is_pair boolean, key long, count long",
    )
    with shuffle_cleanup(spark):
        partial_counts_df.groupBy("is_pair", "key").agg(
            F.sum("count").alias("count")
        ).write.parquet(f"{model_dir}/counts")
    counts_df = spark.read.schema(partial_counts_df.schema).parquet(
        f"{model_dir}/counts"
    )
    lexicon = _build_lexicon(counts_df, smoothing)
    model = NgramModel(
        model_dir,
        max(1, math.ceil(lexicon.tokens / tokens_per_shard)),
        smoothing,
        lexicon,
    )

    # Salt shards skewed by a hot bigram so several tasks pre-aggregate them. There are fewer hot bigrams than shards.
    hot_pairs_df = counts_df.where(
        F.col("is_pair") & (F.col("count") > tokens_per_shard)
    )
    hot_shards_df = hot_pairs_df.groupBy(F.col("key") % model.shards).agg(
        F.ceil(F.sum("count") / tokens_per_shard)
    )
    salts = dict(hot_shards_df.collect())
    schema = from_arrow_schema(COUNTS_SCHEMA)
    lanes = Lanes.of(model.shards, smoothing.order, fan_out)
    lane_blocks_df = texts_df.mapInArrow(
        partial(_build_training_blocks, model, lanes, salts, chunk_bytes), schema
    )
    shard_blocks_df = lanes.relay_counts(lane_blocks_df, salts)
    all_shards_df = spark.range(model.shards).select(
        F.col("id").alias("shard"), F.lit(0).cast("long").alias("salt")
    )
    partitioned_df = shard_blocks_df.unionByName(
        all_shards_df, allowMissingColumns=True
    ).repartition("shard", "salt")
    pending_df = partitioned_df.sortWithinPartitions("shard").mapInArrow(
        partial(_merge_blocks, model, set(salts)), schema
    )
    if salts:
        unsalted_df = pending_df.repartition("shard").sortWithinPartitions("shard")
        pending_df = unsalted_df.mapInArrow(
            partial(_merge_blocks, model, set()), schema
        )
    with shuffle_cleanup(spark):
        pending_df.write.format("noop").mode("append").save()
    create_json(
        spark,
        f"{model_dir}/model.json",
        {"shards": model.shards, "smoothing": asdict(smoothing)},
    )
    return model


def load_model(spark: SparkSession, model_dir: str) -> NgramModel:
    """Load a model written by ``train_model``."""
    metadata = read_json(spark, f"{model_dir}/model.json")
    if metadata is None:
        raise FileNotFoundError(f"{model_dir} holds no finished model")
    smoothing = Smoothing(**metadata["smoothing"])
    lexicon = _build_lexicon(spark.read.parquet(f"{model_dir}/counts"), smoothing)
    return NgramModel(
        qualify_location(spark, model_dir), metadata["shards"], smoothing, lexicon
    )


def score_texts(
    docs: DataFrame,
    model: NgramModel,
    *,
    chunk_bytes: int = CHUNK_BYTES,
    fan_out: int = FAN_OUT,
) -> DataFrame:
    """Return ``doc_id``, ``n_tokens``, ``n_known`` and the log10 probability ``score`` for every row.

    ``base_score`` is the log10 probability under the unigram model. A null or empty text is scored as a single end
    token. Duplicate rows and rows with a null id are scored normally. A model trained on an empty corpus scores
    every text as 0.
    """
    schema = from_arrow_schema(MESSAGE_SCHEMA)
    lanes = Lanes.of(model.shards, model.smoothing.order, fan_out)
    # Sort so that a retried task produces the same chunks regardless of input row order.
    texts_df = select_id_and_text(docs).sortWithinPartitions("doc_id", "text")
    requests_df = lanes.relay_questions(
        texts_df.mapInArrow(
            partial(_build_lookup_requests, model, lanes, chunk_bytes), schema
        )
    )
    # Any task can open any shard, so Spark is free to split a skewed shard's blocks across partitions.
    rebalanced_df = requests_df.hint("rebalance", "shard").sortWithinPartitions("shard")
    responses_df = lanes.relay_answers(
        rebalanced_df.mapInArrow(partial(_process_lookup_requests, model), schema)
    )
    step = model.smoothing.step
    return responses_df.groupBy("chunk").applyInArrow(
        lambda responses: _aggregate_scores(responses, step), _SCORES_SCHEMA
    )


def _shard_name(shard: int) -> str:
    return f"shards/{shard // 1000}/{shard}.trie"


def _build_lexicon(counts_df: DataFrame, smoothing: Smoothing) -> Lexicon:
    """Build a lexicon of the end token and the most frequent words.

    The count cutoff is the lowest one that admits at most ``1 / min_frequency`` words.
    """
    unigrams_df = counts_df.where(~F.col("is_pair")).select("key", "count")
    # The histogram is safe to collect: N tokens have fewer than sqrt(2 N) distinct counts.
    histogram = (
        unigrams_df.groupBy("count")
        .agg(F.count("*").alias("words"))
        .toArrow()
        .sort_by([("count", "descending")])
    )
    counts = histogram["count"].to_numpy()
    words_per_count = histogram["words"].to_numpy()
    count_cutoff = int(
        counts[np.cumsum(words_per_count) > 1 / smoothing.min_frequency].max(initial=0)
    )
    frequent_words = unigrams_df.where(
        (F.col("count") > count_cutoff) | (F.col("key") == END_KEY)
    ).toArrow()
    keys, totals = (
        (frequent_words[name].to_numpy() for name in ("key", "count"))
        if len(frequent_words)
        else np.array([[END_KEY], [0]])
    )
    sort_order = np.lexsort((keys, -totals, keys != END_KEY))
    return Lexicon(
        keys[sort_order],
        totals[sort_order],
        int(counts @ words_per_count),
        int(words_per_count.sum()),
    )


def _count_tokens_and_pairs(
    chunk_bytes: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield per-chunk counts of all tokens and of the bigrams that are frequent in that chunk."""
    for chunk in iter_chunks(batches, "text", chunk_bytes):
        keys, codes, _ = tokenize(chunk["text"])
        yield pa.record_batch(
            {
                "is_pair": np.zeros(len(keys), bool),
                "key": keys,
                "count": np.bincount(codes),
            }
        )
        pairs, counts = np.unique(
            mixed(keys[codes], keys[np.roll(codes, 1)]), return_counts=True
        )
        is_frequent = counts > len(codes) // _PAIRS_PER_CHUNK
        yield pa.record_batch(
            {
                "is_pair": is_frequent[is_frequent],
                "key": pairs[is_frequent],
                "count": counts[is_frequent],
            }
        )


def _build_training_blocks(
    model: NgramModel,
    lanes: Lanes,
    salts: dict[int, int],
    chunk_bytes: int,
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for chunk in iter_chunks(batches, "text", chunk_bytes):
        ids, shards, _ = model.route(chunk["text"])
        blocks = []
        for lane, positions, routing_rows in lanes.cut(shards):
            ngram_counts = np.vstack(
                [
                    *routing_rows,
                    ngrams_at(ids, positions, model.smoothing.order),
                    np.ones_like(positions),
                ]
            )
            blocks.append(counted(lane, ngram_counts, salts))
        yield pa.RecordBatch.from_pylist(blocks, COUNTS_SCHEMA)


def _merge_blocks(
    model: NgramModel, salted: set[int], batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Merge each shard's blocks, writing unsalted shards and yielding partial counts for the ``salted`` ones."""
    num_rows = model.smoothing.order + 1
    for shard, messages in group_by_address(batches):
        ngram_counts = [np.empty((num_rows, 0), np.int64)]
        num_unmerged = 0
        for message in messages:
            if message["block"] is not None:
                ngram_counts.append(unpack_matrix(message["block"], num_rows))
                num_unmerged += ngram_counts[-1].shape[1]
            if num_unmerged > max(2 * TOKENS_PER_SHARD, ngram_counts[0].shape[1]):
                ngram_counts = [sum_ngram_counts(np.hstack(ngram_counts))]
                num_unmerged = 0
        ngram_counts = np.hstack(ngram_counts)
        if shard not in salted:
            model.write_shard(shard, ngram_counts)
        elif ngram_counts.size:
            yield pa.RecordBatch.from_pylist(
                [
                    {
                        "shard": shard,
                        "block": pack_matrix(sum_ngram_counts(ngram_counts)),
                    }
                ],
                COUNTS_SCHEMA,
            )


def _build_lookup_requests(
    model: NgramModel, lanes: Lanes, chunk_bytes: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield each chunk's n-gram lookup requests, one per lane.

    Each chunk also emits a pass-through message with its doc ids and the partial sums computed from the lexicon alone.
    """
    for chunk_id, chunk in enumerate(
        iter_chunks(batches, "text", chunk_bytes), TaskContext.get().partitionId() << 32
    ):
        ids, shards, offsets = model.route(chunk["text"])
        text_indices = offsets_to_segment_ids(offsets)
        in_lexicon = ids < len(model.lexicon.keys)
        lexicon_ids = ids[in_lexicon]
        sum_per_text = partial(
            np.bincount, text_indices[in_lexicon], minlength=len(chunk)
        )
        log_probabilities = np.log10(model.lexicon.probabilities(model.lexicon.counts))
        is_known = model.lexicon.counts > 0
        sums = (
            sum_per_text(column.take(lexicon_ids))
            for column in (is_known, log_probabilities, model.listed_values)
        )
        lexicon_block = Sums(np.diff(offsets), *sums).to_block(np.arange(len(chunk)))
        messages = [
            {
                "shard": ~chunk_id,
                "chunk": chunk_id,
                "block": lexicon_block,
                "doc_ids": chunk["doc_id"].to_pylist(),
            }
        ]
        for lane, positions, routing_rows in lanes.cut(shards):
            ngrams = ngrams_at(ids, positions, model.smoothing.order)
            matrix = np.vstack(
                [*routing_rows, ngrams, np.diff(text_indices[positions], prepend=0)]
            )
            messages.append(
                {"shard": lane, "chunk": chunk_id, "block": pack_matrix(matrix)}
            )
        yield pa.RecordBatch.from_pylist(messages, MESSAGE_SCHEMA)


def _process_lookup_requests(
    model: NgramModel, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for shard, messages in group_by_address(batches):
        if shard < 0:
            yield pa.RecordBatch.from_pylist(list(messages), MESSAGE_SCHEMA)
            continue
        trie = model.open_shard(shard)
        yield from map(
            partial(_score_bundle, model, trie),
            bundle_messages(messages, model.smoothing.order + 1),
        )


def _score_bundle(model: NgramModel, trie: NgramTrie, bundle: Bundle) -> pa.RecordBatch:
    """Compute one shard's per-text partial sums: rare-word unigram scores plus adjustments for longer matches."""
    ids = np.hstack([matrix[:-1] for _, matrix in bundle])
    ngrams = trie.positions(ids)
    rare_indices = np.flatnonzero(ids[0] >= trie.listed)
    counts = trie.rare_counts[np.maximum(ngrams[0][rare_indices] - trie.listed, 0)] * (
        ngrams[0][rare_indices] >= 0
    )
    is_known, base_scores, quantized_scores = columns = np.zeros((3, ids.shape[1]))
    is_known[rare_indices], base_scores[rare_indices] = counts > 0, np.log10(
        model.lexicon.probabilities(counts)
    )
    quantized_scores[rare_indices] = model.unigram_values(counts)
    matched_indices, values = trie.longest_matches(ngrams)
    words = ngrams[0][matched_indices]
    quantized_scores[matched_indices] = values - model.listed_values.take(
        words, mode="clip"
    ) * (words < trie.listed)
    messages, start = [], 0
    for chunk_id, matrix in bundle:
        text_indices, stop = np.cumsum(matrix[-1]), start + matrix.shape[1]
        unique_text_indices = np.flatnonzero(np.bincount(text_indices))
        sums = (
            np.bincount(text_indices, column[start:stop])[unique_text_indices]
            for column in columns
        )
        messages.append(
            {
                "chunk": chunk_id,
                "block": Sums(np.zeros_like(unique_text_indices), *sums).to_block(
                    unique_text_indices
                ),
            }
        )
        start = stop
    return pa.RecordBatch.from_pylist(messages, MESSAGE_SCHEMA)


def _aggregate_scores(responses: pa.Table, step: float) -> pa.Table:
    doc_ids = responses["doc_ids"].drop_null()[0].values
    n_tokens, n_known, base_scores, quantized_scores = Sums.of_blocks(
        responses["block"], len(doc_ids)
    )
    scores = quantized_scores * step
    return pa.table(
        {
            "doc_id": doc_ids,
            "n_tokens": n_tokens,
            "n_known": n_known,
            "base_score": base_scores,
            "score": scores,
        }
    )
