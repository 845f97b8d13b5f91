"""Score toxicity with a k-nearest-neighbors classifier, returning the neighbors as evidence.

Texts are compared by exact TF-IDF cosine similarity over all their terms. Plain TF-IDF would mostly match on topic and
language, so terms are also weighted by their association with the labels; no weight is zero. Neighbor votes are
calibrated to probabilities by a logistic curve fitted on out-of-fold votes, where each example is held out of both the
term weights and the index used to score it.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from porchlight.llm.block_max import BlockMaxIndex, count_occurrences
from porchlight.llm.staging import stored
from porchlight.llm.texts import (
    sizes_to_offsets,
    iter_chunks,
    select_id_and_text,
    offsets_to_segment_ids,
    release_memory,
    expand_word_values,
    dictionary_encode_words,
    apply_text_udf,
)
from porchlight.operators.keyed import first_per_key

THRESHOLD = 0.3

_NUM_FOLDS = 5
_CHUNK_BYTES = 8 << 20
_TERM_SEPARATOR = r"[^\p{L}\p{M}\p{N}]+"
_SHINGLE_WORDS = 5
# Many terms correlate weakly with the labels by chance, so weak associations are steeply down-weighted.
_ASSOCIATION_POWER = 4
# L2 norm of the wording component of a text's vector, as a fraction of the maximum IDF.
_WORDING_WEIGHT = 0.5
# Vectors are float32, so a cosine within this tolerance of 1 is treated as an exact match.
_ROUNDING_TOLERANCE = 1e-6
_PRIOR_SLOPE = 6.0
_L2_PENALTY = 0.05
_SCORE_SCHEMA = "score double, terms array<string>, evidence array<struct<doc_id: long, toxic: boolean, cosine: double>>"


class ScorerConfig(NamedTuple):
    """Training sample size, thresholds at which a term gets full weight, and number of neighbors."""

    max_examples: int = 50_000
    # Critical value of the likelihood-ratio statistic at p = 0.0001.
    full_significance: float = 15.1
    full_odds_ratio: float = 10.0
    neighbors: int = 15


class Counts(NamedTuple):
    """Sparse term counts in CSR format. The entries of text ``i`` span ``bounds[i]`` to ``bounds[i + 1]``."""

    terms: np.ndarray
    counts: np.ndarray
    bounds: np.ndarray

    def only(self, text_mask: np.ndarray) -> "Counts":
        """Keep the entries of the texts selected by ``text_mask``. All other texts become empty rows."""
        sizes = np.diff(self.bounds)
        selection = slice(None) if text_mask.all() else np.repeat(text_mask, sizes)
        return Counts(
            self.terms[selection],
            self.counts[selection],
            sizes_to_offsets(sizes * text_mask),
        )

    def frequencies(self, text_mask: np.ndarray, term_count: int) -> np.ndarray:
        """Return each term's document frequency among the texts selected by ``text_mask``."""
        return count_occurrences(
            self.terms[np.repeat(text_mask, np.diff(self.bounds))], term_count
        )


class KnnClassifier:
    """A k-nearest-neighbors classifier over the TF-IDF vectors of labelled examples.

    Each term has an ``idf``, an association with toxicity from 0 to 1, and an uncertainty about that association.
    The last entry of each array applies to all out-of-vocabulary terms.
    """

    def __init__(
        self,
        examples: Counts,
        toxic: np.ndarray,
        idf: np.ndarray,
        associations: np.ndarray,
        uncertainties: np.ndarray,
        neighbors: int,
    ):
        self.toxic = toxic
        self.telling = associations == 1
        self._neighbors = neighbors
        self._known = len(idf) - 1
        self._term_weights = np.stack(
            [idf * associations, idf * uncertainties], axis=1, dtype=np.float32
        )
        self._wording = _WORDING_WEIGHT * idf.max()
        weight_fn = partial(self._unit_vector, examples)
        self._index = BlockMaxIndex.weighed_singly(
            np.diff(examples.bounds), examples.terms, weight_fn, self._known
        )

    def weights(self, text_counts: Counts) -> np.ndarray:
        """Compute the entries of each text's L2-normalized vector, based on ``(1 + ln tf) * idf``.

        The vector is the sum of an association-weighted component and an uncertainty-weighted *wording* component.
        The wording component has the same norm in every text, so adding benign words cannot dilute a toxic term away.
        """
        weights = np.empty(len(text_counts.terms), np.float32)
        for start, stop in pairwise(np.unique(text_counts.bounds).tolist()):
            weights[start:stop] = self._unit_vector(text_counts, slice(start, stop))
        return weights

    def _unit_vector(self, text_counts: Counts, span: slice) -> np.ndarray:
        sublinear_tf = 1 + np.log(text_counts.counts[span], dtype=np.float64)
        association_vec, wording_vec = (
            sublinear_tf
            * self._term_weights.take(text_counts.terms[span], axis=0, mode="clip").T
        )
        vector = association_vec + wording_vec * (
            self._wording / np.sqrt(wording_vec @ wording_vec)
        )
        return (vector / np.sqrt(vector @ vector)).astype(np.float32)

    def vote(
        self, text_counts: Counts
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Return each text's weighted vote, the flat neighbor indices, their cosines and per-text offsets into both.

        A neighbor with cosine ``c`` has weight ``c ** 2 / (1 - c ** 2)``, so an exact match dominates the vote. One
        extra unit of weight always counts as non-toxic, so a few distant neighbors cannot flag a text.
        """
        weights = self.weights(text_counts)
        neighbor_counts = np.zeros(len(text_counts.bounds) - 1, np.int64)
        matches = [(np.empty(0, np.int64), np.empty(0))]
        for text_index, (start, stop) in enumerate(
            pairwise(text_counts.bounds.tolist())
        ):
            if start < stop:
                in_vocab = slice(
                    start,
                    start + text_counts.terms[start:stop].searchsorted(self._known),
                )
                matches.append(
                    self._index.nearest(
                        text_counts.terms[in_vocab], weights[in_vocab], self._neighbors
                    )
                )
                neighbor_counts[text_index] = len(matches[-1][0])
        (neighbors, cosines), offsets = map(
            np.concatenate, zip(*matches)
        ), sizes_to_offsets(neighbor_counts)
        cosines[cosines > 1 - _ROUNDING_TOLERANCE] = 1
        vote_weights = cosines**2 / (1 - cosines**2 + _ROUNDING_TOLERANCE)
        sum_per_text = partial(
            np.bincount, offsets_to_segment_ids(offsets), minlength=len(neighbor_counts)
        )
        return (
            sum_per_text(vote_weights * self.toxic[neighbors])
            / (1 + sum_per_text(vote_weights)),
            neighbors,
            cosines,
            offsets,
        )


@dataclass(frozen=True)
class ToxicityScorer:
    """A trained scorer: vocabulary, k-NN classifier (``jury``), example ids, and calibration intercept and slope."""

    vocabulary: Broadcast[pa.Array]
    jury: Broadcast[KnnClassifier]
    example_ids: np.ndarray
    calibration: tuple[float, float]

    def assess(self, text: Column | str) -> Column:
        """Return a struct of the full text's ``score``, its toxic ``terms`` and its nearest examples as ``evidence``.

        All terms contribute to the score; ``terms`` lists only those with the maximum association with toxicity. A
        duplicate of a toxic example scores 1. A text that shares no term with any example, including a null or empty
        text, has no evidence and gets the minimum score. Ties between neighbors are broken by text hash. If there were
        no toxic training examples, every score is 0.
        """
        return apply_text_udf(self._assess, _SCORE_SCHEMA, text, _CHUNK_BYTES)

    def _assess(self, texts: pa.Array) -> pa.Array:
        (vocabulary, counts), classifier = (
            count_terms(texts, self.vocabulary.value),
            self.jury.value,
        )
        votes, neighbors, cosines, offsets = classifier.vote(counts)
        scores = _sigmoid(self.calibration[0] + self.calibration[1] * votes)
        # Override exact toxic matches: the curve is fitted on held-out texts and stays low if toxicity is very rare.
        scores[
            offsets_to_segment_ids(offsets)[
                (cosines == 1) & classifier.toxic[neighbors]
            ]
        ] = 1
        is_toxic_term = classifier.telling.take(counts.terms, mode="clip")
        evidence = pa.StructArray.from_arrays(
            [self.example_ids[neighbors], classifier.toxic[neighbors], cosines],
            ["doc_id", "toxic", "cosine"],
        )
        columns = [
            scores,
            pa.ListArray.from_arrays(
                sizes_to_offsets(is_toxic_term)[counts.bounds],
                vocabulary.take(counts.terms[is_toxic_term]),
            ),
            pa.ListArray.from_arrays(offsets, evidence),
        ]
        return pa.StructArray.from_arrays(columns, ["score", "terms", "evidence"])


def train_scorer(
    docs: DataFrame, labels: DataFrame, settings: ScorerConfig = ScorerConfig()
) -> ToxicityScorer:
    """Train a scorer on the documents listed in ``labels``, which has ``doc_id`` and ``toxic`` columns.

    Training uses a deduplicated sample of at most ``settings.max_examples`` documents and indexes all their terms.
    Null ids and null labels are ignored, and conflicting labels resolve to toxic.
    """
    examples = _sample_examples(docs, labels, settings.max_examples)
    sc = docs.sparkSession.sparkContext
    terms = (
        examples.mapInArrow(_extract_distinct_terms, "term string")
        .distinct()
        .toArrow()["term"]
        .combine_chunks()
        .sort()
    )
    vocabulary = sc.broadcast(terms)
    table, entries = _collect_counts(examples, vocabulary)
    release_memory()
    toxic = table["toxic"].to_numpy()
    counted = table["counted"].to_numpy()
    folds = table["draw"].to_numpy() % _NUM_FOLDS
    build_classifier = partial(
        _build_knn_classifier, entries, toxic, counted, len(terms), settings
    )
    training_broadcast = sc.broadcast((build_classifier, entries))
    folds_df = docs.sparkSession.range(_NUM_FOLDS, numPartitions=_NUM_FOLDS)
    fold_votes = folds_df.mapInArrow(
        partial(_compute_out_of_fold_votes, training_broadcast, folds, counted),
        "votes array<double>",
    ).toArrow()
    votes = (
        pc.list_flatten(fold_votes["votes"])
        .to_numpy()
        .reshape(_NUM_FOLDS, len(table))
        .sum(axis=0)
    )
    training_broadcast.destroy(blocking=True)
    classifier = sc.broadcast(build_classifier(np.ones(len(table), bool)))
    return ToxicityScorer(
        vocabulary,
        classifier,
        table["doc_id"].to_numpy(),
        _calibrate(votes[counted], toxic[counted]),
    )


def score_toxicity(docs: DataFrame, scorer: ToxicityScorer) -> DataFrame:
    """Return ``doc_id``, ``score``, ``terms`` and ``evidence`` for every row, including duplicates and null ids."""
    return docs.select("doc_id", scorer.assess("text").alias("found")).select(
        "doc_id", "found.*"
    )


def drop_toxic(
    docs: DataFrame, scorer: ToxicityScorer, threshold: float = THRESHOLD
) -> DataFrame:
    """Keep the rows that score below ``threshold``, leaving all columns unchanged."""
    return docs.filter(scorer.assess("text")["score"] < threshold)


def count_terms(
    texts: pa.Array, known_terms: pa.Array | None = None
) -> tuple[pa.Array, Counts]:
    """Count lowercased alphanumeric terms. Return the vocabulary, which starts with ``known_terms``, and the counts."""
    words = dictionary_encode_words(texts)
    term_lists = _split_words_into_terms(words.distinct.cast(pa.string()))
    known_terms = pa.array([], pa.string()) if known_terms is None else known_terms
    encoded = term_lists.flatten().dictionary_encode()
    positions = pc.index_in(known_terms, encoded.dictionary).fill_null(-1).to_numpy()
    term_ids = np.full(len(encoded.dictionary), -1, np.int32)
    term_ids[positions[positions >= 0]] = np.flatnonzero(positions >= 0)
    is_new = (term_ids < 0) & (pc.binary_length(encoded.dictionary).to_numpy() > 0)
    term_ids[is_new] = len(known_terms) + np.arange(is_new.sum())
    vocabulary = pa.concat_arrays(
        [known_terms.cast(pa.string()), encoded.dictionary.filter(is_new)]
    )
    codes = term_ids[encoded.indices.to_numpy()]
    terms, word_offsets = expand_word_values(
        words, codes[codes >= 0], sizes_to_offsets(codes >= 0)[term_lists.offsets]
    )
    keys, counts = np.unique(
        offsets_to_segment_ids(word_offsets[words.bounds]) << 32 | terms,
        return_counts=True,
    )
    return vocabulary, Counts(
        keys & 0xFFFFFFFF,
        counts,
        np.searchsorted(keys >> 32, np.arange(len(texts) + 1)),
    )


def _split_words_into_terms(words: pa.Array) -> pa.Array:
    """Lowercase words and split them into terms. Most words are purely alphanumeric and skip the slower regex."""
    words = pc.utf8_lower(words)
    needs_split = pc.invert(pc.utf8_is_alnum(words))
    space_separated = pc.replace_substring_regex(
        words.filter(needs_split), _TERM_SEPARATOR, " "
    )
    return pc.split_pattern(
        pc.replace_with_mask(words, needs_split, space_separated), " "
    )


def _sample_examples(
    docs: DataFrame, labels: DataFrame, max_examples: int
) -> DataFrame:
    """Sample distinct labelled texts. One per near-duplicate group is flagged ``counted`` for use in the statistics."""
    texts = select_id_and_text(docs)
    doc_labels = (
        labels.groupBy("doc_id")
        .agg(F.max(F.col("toxic").cast("boolean")).alias("toxic"))
        .dropna()
    )
    sampled_labels = (
        doc_labels.join(texts, "doc_id", "left_semi")
        .orderBy(F.xxhash64("doc_id"))
        .limit(max_examples)
    )
    unique_docs = first_per_key(
        texts.join(F.broadcast(sampled_labels), "doc_id"),
        ["doc_id"],
        ["text"],
        1,
        "place",
    ).drop("place")
    # Duplicates and most near-duplicates share a MinHash. Counting them separately would make all their words look toxic.
    shingle_starts = F.sequence(
        F.lit(1), F.greatest(F.size("words") - _SHINGLE_WORDS + 1, F.lit(1))
    )
    min_hash = F.array_min(
        F.transform(
            shingle_starts,
            lambda start: F.xxhash64(F.slice("words", start, _SHINGLE_WORDS)),
        )
    )
    examples = stored(
        unique_docs.withColumn("words", F.split("text", r"\s+"))
        .withColumn("draw", min_hash)
        .drop("words")
    )
    keys = stored(
        examples.select("doc_id", "draw", "toxic", F.xxhash64("text").alias("digest"))
    )
    deduplicated = (
        keys.groupBy("digest", "toxic")
        .agg(F.min("doc_id").alias("doc_id"))
        .drop("toxic")
    )
    representatives = first_per_key(
        keys, ["draw", "toxic"], ["digest", "doc_id"], 1, "place"
    ).select("doc_id", "place")
    example_flags = deduplicated.join(representatives, "doc_id", "left").select(
        "doc_id", "digest", F.isnotnull("place").alias("counted")
    )
    return examples.join(F.broadcast(stored(example_flags)), "doc_id")


def _extract_distinct_terms(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for chunk in iter_chunks(batches, "text", _CHUNK_BYTES):
        yield pa.record_batch({"term": count_terms(chunk["text"])[0]})


def _collect_counts(
    examples: DataFrame, vocabulary: Broadcast[pa.Array]
) -> tuple[pa.Table, Counts]:
    """Collect example metadata and term counts to the driver, in an order independent of the query plan."""
    schema = f"{examples.drop('text').schema.toNullable().toDDL()}, terms binary, counts binary"
    table = examples.mapInArrow(
        partial(_count_example_terms, vocabulary), schema
    ).toArrow()
    order = pc.sort_indices(
        table, [(name, "ascending") for name in ("draw", "toxic", "digest")]
    ).to_numpy()
    offsets = sizes_to_offsets(pc.binary_length(table["terms"]).to_numpy()[order] // 4)
    terms, counts = (
        [value.as_buffer() for value in table[name]] for name in ("terms", "counts")
    )
    nonempty_rows = order[np.diff(offsets) > 0]
    counts = [
        np.frombuffer(counts[row], f"u{4 * counts[row].size // terms[row].size}")
        for row in nonempty_rows
    ]
    terms = [np.frombuffer(terms[row], np.int32) for row in nonempty_rows]
    entries = Counts(
        *(
            np.concatenate([np.empty(0, np.uint8), *arrays])
            for arrays in (terms, counts)
        ),
        offsets,
    )
    return table.drop_columns(["terms", "counts"]).take(order), entries


def _count_example_terms(
    vocabulary: Broadcast[pa.Array], batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Replace each example's text with int32 term ids and their counts, packed in the smallest dtype that fits."""
    for chunk in iter_chunks(batches, "text", _CHUNK_BYTES):
        *columns, offsets = count_terms(chunk["text"], vocabulary.value)[1]
        terms, counts = (np.split(column, offsets[1:-1]) for column in columns)
        terms = pa.array([row.astype(np.int32).tobytes() for row in terms])
        counts = pa.array(
            [
                row.astype(np.min_scalar_type(row.max(initial=0))).tobytes()
                for row in counts
            ]
        )
        yield chunk.drop_columns("text").append_column("terms", terms).append_column(
            "counts", counts
        )


def _compute_out_of_fold_votes(
    shared: Broadcast,
    folds: np.ndarray,
    counted: np.ndarray,
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """For each fold ``id``, train on the other folds and yield votes for its ``counted`` examples, with 0 elsewhere."""
    build_classifier, entries = shared.value
    for batch in batches:
        for fold in batch["id"].to_pylist():
            votes = build_classifier(folds != fold).vote(
                entries.only(counted & (folds == fold))
            )[0]
            yield pa.record_batch({"votes": pa.array([votes], pa.list_(pa.float64()))})


def _odds_ratio(
    toxic: np.ndarray, clean: np.ndarray, toxic_total: int, clean_total: int
) -> np.ndarray:
    """Compute each term's smoothed odds ratio for the toxic label from its per-class document frequencies."""
    return (
        (toxic + 0.5)
        * (clean_total - clean + 0.5)
        / ((clean + 0.5) * (toxic_total - toxic + 0.5))
    )


def _build_knn_classifier(
    entries: Counts,
    toxic: np.ndarray,
    counted: np.ndarray,
    term_count: int,
    settings: ScorerConfig,
    seated: np.ndarray,
) -> KnnClassifier:
    """Build a classifier from the examples selected by the ``seated`` training mask, indexing all their terms."""
    statistics = _compute_term_statistics(
        entries, toxic, seated & counted, term_count, settings
    )
    _trim_heap()
    classifier = KnnClassifier(
        entries.only(seated), toxic, *statistics, settings.neighbors
    )
    _trim_heap()
    return classifier


def _trim_heap() -> None:
    """Release freed memory retained by the C allocator, since the much larger index arrays cannot reuse it."""
    pa.system_memory_pool().release_unused()


def _compute_term_statistics(
    entries: Counts,
    toxic: np.ndarray,
    counted: np.ndarray,
    term_count: int,
    settings: ScorerConfig,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Compute each term's IDF, association with toxicity and uncertainty over the ``counted`` examples.

    Like a standard error, the uncertainty shrinks with the square root of the term's document frequency.
    """
    class_masks = [counted & mask for mask in (toxic, ~toxic)]
    doc_freqs = np.stack(
        [entries.frequencies(mask, term_count + 1) for mask in class_masks]
    )
    totals = np.array([[mask.sum()] for mask in class_masks])
    smoothed_freqs = 1 + doc_freqs.sum(axis=0)
    significance = 2 * (
        _log_likelihood(doc_freqs)
        + _log_likelihood(totals - doc_freqs)
        - _log_likelihood(totals)
    )
    association = np.clip(significance / settings.full_significance, 0, 1)
    association *= np.minimum(
        _odds_ratio(*doc_freqs, *totals.ravel()) / settings.full_odds_ratio, 1
    )
    idf = 1 + np.log((1 + totals.sum()) / smoothed_freqs)
    return idf, association**_ASSOCIATION_POWER, 1 / np.sqrt(smoothed_freqs)


def _log_likelihood(label_counts: np.ndarray) -> np.ndarray:
    proportions = np.maximum(label_counts, 1) / np.maximum(label_counts.sum(axis=0), 1)
    return (label_counts * np.log(proportions)).sum(axis=0)


def _calibrate(votes: np.ndarray, toxic: np.ndarray) -> tuple[float, float]:
    """Fit the intercept and slope for Platt scaling. A weak prior keeps the slope positive on small samples."""
    if not toxic.any():
        return -np.inf, 0.0
    targets = np.where(toxic, 1 - 1 / (toxic.sum() + 2), 1 / ((~toxic).sum() + 2))
    features = np.stack([np.ones_like(votes), votes])
    prior = np.array([-_PRIOR_SLOPE / 2, _PRIOR_SLOPE])
    coefs = np.zeros(2)
    for _ in range(30):
        probs = _sigmoid(coefs @ features)
        hessian = (features * probs * (1 - probs)) @ features.T + _L2_PENALTY * np.eye(
            2
        )
        coefs -= np.linalg.solve(
            hessian, features @ (probs - targets) + _L2_PENALTY * (coefs - prior)
        )
    return float(coefs[0]), max(float(coefs[1]), 0.0)


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(values / 2)
