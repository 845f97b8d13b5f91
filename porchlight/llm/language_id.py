"""Language identification with a byte-level convolutional network trained on the corpus's own labels."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from porchlight.llm.byte_network import (
    PADDING,
    WINDOW_SIZE,
    ByteNetwork,
    TrainingConfig,
    split_into_windows,
    train_network,
)
from porchlight.llm.staging import stored, join_lookup
from porchlight.llm.texts import raw_bytes, apply_text_udf

UNDETERMINED = "und"
# Low enough to keep a text that is split evenly between two languages.
MIN_SCORE = 0.4

_LETTER = r"\p{L}"
_CHUNK_BYTES = 1 << 20
_MAY_BE_LETTER = np.array(
    [
        0x80 <= symbol < PADDING or 0x61 <= symbol <= 0x7A
        for symbol in range(PADDING + 1)
    ]
)


@dataclass(frozen=True)
class LanguageIdentifier:
    """A trained network and the language label of each output class."""

    languages: tuple[str, ...]
    network: ByteNetwork | None

    def predict(self, text: Column | str) -> Column:
        """Return a struct of ``lang_pred`` and its probability ``score``, predicted from the text alone.

        The whole text is split into windows, whose probabilities are averaged, weighted by letter count. Ties go
        to the language that sorts first. Null texts and texts without letters get ``und`` with score 0, as do
        all texts if the model was trained on no languages.
        """
        if self.network is None:
            return F.struct(
                F.lit(UNDETERMINED).alias("lang_pred"), F.lit(0.0).alias("score")
            )
        return apply_text_udf(
            self._predict, "lang_pred string, score double", text, _CHUNK_BYTES
        )

    def _predict(self, texts: pa.Array) -> pa.Array:
        windows, text_indices = split_into_windows(*raw_bytes(pc.ascii_lower(texts)))
        letter_counts = _MAY_BE_LETTER.take(windows[:, :WINDOW_SIZE]).sum(axis=1)
        votes = np.zeros((len(texts), len(self.languages)))
        np.add.at(
            votes,
            text_indices,
            self.network.probabilities(windows) * letter_counts[:, None],
        )
        has_letter = pc.match_substring_regex(texts, _LETTER)
        predictions = pc.if_else(
            has_letter,
            pa.array(self.languages).take(votes.argmax(axis=1)),
            UNDETERMINED,
        )
        scores = pc.if_else(
            has_letter, votes.max(axis=1) / np.maximum(votes.sum(axis=1), 1e-9), 0.0
        )
        return pa.StructArray.from_arrays([predictions, scores], ["lang_pred", "score"])


def train_identifier(
    docs: DataFrame,
    *,
    texts_per_language: int = 1000,
    max_texts: int = 50_000,
    excerpt_chars: int = 1000,
    schedule: TrainingConfig = TrainingConfig(),
) -> LanguageIdentifier:
    """Train a language identifier on ``text`` and ``lang``, skipping rows with a null language or no letters.

    The network is fitted on a bounded sample of about ``texts_per_language`` distinct texts per language, capped at
    ``max_texts`` in total. Each text contributes one excerpt of ``excerpt_chars`` from a pseudorandom offset.
    Sampling is based on text hashes, so ids, duplicates and row order do not affect the model.
    """
    text_hash = F.xxhash64("text")
    start = 1 + F.pmod(
        text_hash, F.greatest(F.length("text") - excerpt_chars + 1, F.lit(1))
    ).cast("int")
    labelled_df = docs.filter(
        F.col("lang").isNotNull() & F.col("text").rlike(_LETTER)
    ).select(
        "lang",
        text_hash.alias("draw"),
        F.substring("text", start, excerpt_chars).alias("excerpt"),
    )
    hashes_df = stored(labelled_df.select("lang", "draw").distinct())
    language_counts_df = stored(
        hashes_df.groupBy("lang").agg(F.count("*").alias("copies"))
    )
    # Hashes are uniform, so this approximates a text's rank within its language without moving the whole
    # language to one partition.
    approx_rank = (F.col("draw") / float(2**64) + 0.5) * F.col("copies")
    candidates_df = join_lookup(hashes_df, language_counts_df, ["lang"]).filter(
        approx_rank <= texts_per_language
    )
    sample_keys_df = F.broadcast(
        candidates_df.orderBy(approx_rank, "lang").limit(max_texts)
    )
    sample = (
        labelled_df.join(sample_keys_df, ["lang", "draw"], "left_semi")
        .distinct()
        .toArrow()
    )
    if not len(sample):
        return LanguageIdentifier((), None)
    sample = sample.sort_by([("lang", "ascending"), ("draw", "ascending")])
    languages = sample["lang"].combine_chunks().dictionary_encode()
    data, offsets = raw_bytes(pc.ascii_lower(sample["excerpt"].combine_chunks()))
    network = train_network(data, offsets, languages.indices.to_numpy(), schedule)
    return LanguageIdentifier(tuple(languages.dictionary.to_pylist()), network)


def identify_languages(docs: DataFrame, identifier: LanguageIdentifier) -> DataFrame:
    """Return ``doc_id``, ``lang_pred`` and ``score`` for every row, including duplicates and rows with a null id."""
    return docs.select("doc_id", identifier.predict("text").alias("found")).select(
        "doc_id", "found.*"
    )


def filter_by_language(
    docs: DataFrame,
    identifier: LanguageIdentifier,
    allowed_languages: list[str] | None = None,
    min_score: float = MIN_SCORE,
) -> DataFrame:
    """Keep the rows whose predicted language is in ``allowed_languages`` and scores at least ``min_score``.

    By default, all languages seen in training are allowed. Matching rows are returned unchanged.
    """
    predicted_df = docs.select(
        F.struct("*").alias("row"), identifier.predict("text").alias("found")
    )
    languages = [
        lang
        for lang in (
            identifier.languages if allowed_languages is None else allowed_languages
        )
        if lang != UNDETERMINED
    ]
    return predicted_df.filter(
        F.col("found.lang_pred").isin(languages) & (F.col("found.score") >= min_score)
    ).select("row.*")
