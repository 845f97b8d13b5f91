"""Text encoders and the Arrow UDF that runs them on the executors."""

import hashlib
import re
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import lru_cache
from itertools import chain
from typing import Protocol

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from porchlight.functions.embeddings import DIMENSIONS
from porchlight.functions.ids import fingerprint
from porchlight.operators.keyed import salted_join
from porchlight.sources.workspace import materialize
from porchlight.vectors.scoring import to_column

EncodeFn = Callable[[list[str]], Sequence[Sequence[float]]]
WORD_PATTERN = "[a-z0-9]+"
_ENCODE_BATCH_SIZE = 1_024


class Encoder(Protocol):
    """Text encoder interface. Instances are serialized to the executors, so do expensive setup in ``load``.

    ``name`` is stored with the vectors to distinguish the output of different encoders.
    """

    name: str
    dimensions: int

    def load(self) -> EncodeFn:
        """Return a function that encodes each text as one vector. Called once per task."""


@dataclass(frozen=True)
class WordCountEncoder:
    """Bag-of-words encoder using feature hashing. It needs no model and measures word overlap, not semantics."""

    dimensions: int = DIMENSIONS
    word_pattern: str = WORD_PATTERN

    @property
    def name(self) -> str:
        return f"word-counts:{self.word_pattern}"

    def load(self) -> EncodeFn:
        tokenize = re.compile(self.word_pattern).findall

        @lru_cache(maxsize=100_000)
        def hash_to_bucket(word: str) -> int:
            return (
                int(
                    hashlib.md5(word.encode(), usedforsecurity=False).hexdigest()[:8],
                    16,
                )
                % self.dimensions
            )

        def encode(texts: list[str]) -> np.ndarray:
            counts = np.zeros((len(texts), self.dimensions), np.float32)
            for row, text in zip(counts, texts):
                buckets = np.fromiter(
                    map(hash_to_bucket, tokenize(text.lower())), np.intp
                )
                row += np.bincount(buckets, minlength=self.dimensions)
            return counts

        return encode


@dataclass(frozen=True)
class SentenceEncoder:
    """Pretrained sentence embedding model. Executors need ``sentence-transformers`` and the model weights.

    The model truncates long inputs, so long texts are split into chunks and the chunk embeddings are averaged.
    """

    name: str = "all-MiniLM-L6-v2"
    dimensions: int = DIMENSIONS
    batch_size: int = 32

    def load(self) -> EncodeFn:
        try:
            from sentence_transformers import SentenceTransformer
        except ImportError as error:
            raise ImportError(
                "SentenceEncoder needs sentence-transformers on every executor"
            ) from error
        model = SentenceTransformer(self.name)
        max_tokens = model.max_seq_length - model.tokenizer.num_special_tokens_to_add()

        def chunk_text(text: str) -> list[str]:
            if len(model.tokenizer.tokenize(text)) <= max_tokens:
                return [text]
            midpoint = len(text) // 2
            split_index = text.rfind(" ", midpoint // 2, midpoint) + 1 or midpoint
            return chunk_text(text[:split_index]) + chunk_text(text[split_index:])

        def encode(texts: list[str]) -> list[np.ndarray]:
            chunks = [chunk_text(text) for text in texts]
            vectors = iter(
                model.encode(
                    list(chain(*chunks)),
                    batch_size=self.batch_size,
                    show_progress_bar=False,
                )
            )
            return [
                np.mean([next(vectors) for _ in text_chunks], axis=0)
                for text_chunks in chunks
            ]

        return encode


OFFLINE_ENCODER = WordCountEncoder()


def embed(text: Column, encoder: Encoder = OFFLINE_ENCODER) -> Column:
    """The text's vector as ``array<float>``; null counts as empty text. A vector of the wrong size fails the job."""

    @F.arrow_udf("array<float>")
    def encode_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encode = encoder.load()
        for texts in chain.from_iterable(map(_split_encode_batches, batches)):
            vectors = encode(texts.fill_null("").to_pylist())
            if len(vectors) != len(texts) or any(
                len(vector) != encoder.dimensions for vector in vectors
            ):
                raise ValueError(
                    f"encoder {encoder.name} must return {encoder.dimensions} values for each text"
                )
            yield to_column(np.asarray(vectors, np.float32))

    # Prevent the optimizer from duplicating the UDF call in filters, which would encode each text again.
    return encode_batches.asNondeterministic()(text)


def _split_encode_batches(texts: pa.Array) -> Iterator[pa.Array]:
    """Split an Arrow batch into smaller batches for encoding.

    Vectors are far larger than most texts, so even a small input batch can produce a large output.
    """
    return (
        texts[start : start + _ENCODE_BATCH_SIZE]
        for start in range(0, len(texts), _ENCODE_BATCH_SIZE)
    )


def with_embeddings(
    df: DataFrame, text: str, encoder: Encoder = OFFLINE_ENCODER
) -> DataFrame:
    """Add an ``embedding`` column for the column named by ``text``, encoding each distinct value once."""
    keyed_df = df.withColumn("_key", fingerprint(text))
    texts = keyed_df.groupBy("_key", text).agg(F.count("*").alias("_copies"))
    vectors_df = materialize(
        texts.select("_key", "_copies", embed(F.col(text), encoder).alias("embedding"))
    )
    # Force a sort-merge join: Spark estimates an array's size as one element and would broadcast far too much data.
    lookup_df = vectors_df.drop("_copies").hint("merge")
    return salted_join(
        keyed_df, lookup_df, ["_key"], sizes=vectors_df, weight="_copies"
    ).drop("_key")
