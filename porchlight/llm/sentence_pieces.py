"""Encode texts into their n-best SentencePiece segmentations, and decode ids back into text.

Pieces never cross word boundaries, so a text's lattice is a chain of word lattices. Each distinct word gets one
forward Viterbi pass. Only the ``n - 1`` words with the smallest margin to their second-best path can differ among the
n best paths, so backward A* search runs only on those, and the other paths are stored as edits to the best one.
"""

from collections.abc import Sequence
from functools import cache, cached_property, partial
from itertools import pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type
from sentencepiece import SentencePieceProcessor

from porchlight.llm.piece_lattice import Lattice
from porchlight.llm.texts import (
    EncodedWords,
    sizes_to_offsets,
    to_binary_array,
    raw_bytes,
    slice_by_budget,
    expand_word_values,
    apply_text_udf,
)

N_BEST = 4

_SPACE_MARK = "▁"
_UNKNOWN_SURFACE = " ⁇ ".encode()
_UNITS_PER_NAT = 2**20
_FALLBACK_PENALTY = 10
_CHUNK_BYTES = 8 << 20
_IDS_PER_STEP = 1 << 19
_EDIT_TYPE = pa.struct(
    {"start": pa.int32(), "length": pa.int32(), "ids": pa.list_(pa.int32())}
)
_ALTERNATIVES_TYPE = pa.list_(
    pa.struct({"score": pa.float64(), "edits": pa.list_(_EDIT_TYPE)})
)
_ENCODING_TYPE = pa.struct(
    {
        "ids": pa.list_(pa.int32()),
        "score": pa.float64(),
        "alternatives": _ALTERNATIVES_TYPE,
        "round_trip": pa.bool_(),
    }
)


class PieceModel:
    """Encoder and decoder for a SentencePiece model with byte fallback and no text normalization.

    ``log_probabilities`` gives the score of each id and defaults to the model's own scores. BPE models store only merge
    ranks, which are converted to probabilities using Zipf's law. Fallback bytes score lower than any regular piece.
    """

    def __init__(
        self, model_file: str, log_probabilities: Sequence[float] | None = None
    ):
        model = SentencePieceProcessor(model_file=model_file)
        ids = list(range(model.get_piece_size()))
        pieces = model.id_to_piece(ids)
        is_byte = np.array(model.is_byte(ids))
        is_special = np.array(
            [model.is_control(ids), model.is_unknown(ids), model.is_unused(ids)]
        ).any(axis=0)
        self._unknown = model.unk_id()
        self.surfaces = [piece.replace(_SPACE_MARK, " ").encode() for piece in pieces]
        for piece_id in np.flatnonzero(is_byte):
            self.surfaces[piece_id] = bytes.fromhex(pieces[piece_id][3:5])
        for piece_id in np.flatnonzero(is_special):
            self.surfaces[piece_id] = (
                _UNKNOWN_SURFACE if piece_id == self._unknown else b""
            )
        regular_ids = np.flatnonzero(~is_byte & ~is_special)
        crosses_words = any(
            b" " in self.surfaces[piece_id].lstrip(b" ") for piece_id in regular_ids
        )
        if (
            is_byte.sum() != 256
            or crosses_words
            or model.normalize("ﬁ  A") != " ﬁ  A".replace(" ", _SPACE_MARK)
        ):
            raise ValueError(
                f"{model_file} must have byte fallback, split at spaces and not normalize texts"
            )

        scores = np.array(
            model.get_score(ids) if log_probabilities is None else log_probabilities,
            float,
        )
        if log_probabilities is None and (scores == scores.round()).all():
            zipf = 1 / np.arange(1, len(regular_ids) + 1)
            scores[regular_ids] = np.log(zipf / zipf.sum())
        scores[is_byte] = scores[regular_ids].min() - _FALLBACK_PENALTY
        self.costs = np.rint(-scores * _UNITS_PER_NAT).astype(np.int64)
        usable_ids = [*np.flatnonzero(is_byte).tolist(), *regular_ids.tolist()]
        self.lattice = Lattice(
            {
                self.surfaces[piece_id]: (piece_id, int(self.costs[piece_id]))
                for piece_id in usable_ids
            }
        )

    def encode(self, text: Column | str, n_best: int = N_BEST) -> Column:
        """Return a struct of the best ``ids``, their log probability ``score``, ``alternatives`` and ``round_trip``.

        ``alternatives`` holds up to ``n_best - 1`` further segmentations of the whole text, by descending score; use
        ``apply_alternative`` to expand one into ids. Tie-breaking depends only on the text. ``round_trip`` is true if
        decoding the ids reproduces the text. Null or empty text has no ids and a score of 0.
        """
        if n_best < 1:
            raise ValueError("at least one segmentation must be asked for")
        return apply_text_udf(
            partial(self._encode, n_best),
            from_arrow_type(_ENCODING_TYPE).simpleString(),
            text,
            _CHUNK_BYTES,
        )

    def decode(self, ids: Column | str) -> Column:
        """Decode an array of ids into text. A null array decodes to an empty string.

        Control ids are skipped, null and unknown ids become ``⁇``, and invalid UTF-8 bytes become U+FFFD.
        """

        @F.arrow_udf("string")
        def decode_ids(id_lists: pa.Array) -> pa.Array:
            return pa.array(
                [
                    text.decode(errors="replace")
                    for text in self._decode(id_lists).to_pylist()
                ],
                pa.string(),
            )

        return decode_ids(ids)

    @cached_property
    def _surface_array(self) -> pa.Array:
        return pa.array(self.surfaces, pa.large_binary())

    def _decode(self, id_lists: pa.Array) -> pa.Array:
        sizes = pc.list_value_length(id_lists).fill_null(0).to_numpy()
        texts = [pa.array([], pa.large_binary())]
        for chunk in slice_by_budget(sizes, _IDS_PER_STEP):
            ids = id_lists[chunk].flatten().fill_null(self._unknown).to_numpy()
            ids = np.where((ids >= 0) & (ids < len(self.surfaces)), ids, self._unknown)
            data, piece_offsets = raw_bytes(self._surface_array.take(ids))
            joined = to_binary_array(
                data, piece_offsets[sizes_to_offsets(sizes[chunk])]
            )
            unprefixed = pc.binary_replace_slice(joined, 0, 1, "")
            texts.append(pc.if_else(pc.starts_with(joined, " "), unprefixed, joined))
        return pa.concat_arrays(texts)

    def _encode(self, n_best: int, texts: pa.Array) -> pa.Array:
        words = _split_with_leading_spaces(texts)
        best_ids, best_offsets, margins = self.lattice.viterbi(words.distinct)
        ids, word_offsets = expand_word_values(words, best_ids, best_offsets)
        word_costs = np.diff(sizes_to_offsets(self.costs[best_ids])[best_offsets])
        costs = np.diff(sizes_to_offsets(word_costs[words.codes])[words.bounds])
        margin_keys = np.minimum(margins, 2**31 - 1)[words.codes] << 32 | np.arange(
            len(words.codes)
        )

        @cache
        def get_word_alternatives(code: int) -> list[tuple[int, int, list[int]]]:
            """Return the extra cost, replaced length and ids of each alternative segmentation of a word."""
            best_path = best_ids[best_offsets[code] : best_offsets[code + 1]].tolist()
            paths = self.lattice.cheapest_paths(words.distinct[code].as_py(), n_best)
            return [
                (cost - paths[0][0], len(best_path), path)
                for cost, path in paths
                if path != best_path
            ]

        alternatives = []
        for cost, (start, stop) in zip(costs.tolist(), pairwise(words.bounds.tolist())):
            candidate_keys = margin_keys[start:stop]
            if len(candidate_keys) >= n_best:
                candidate_keys = np.partition(candidate_keys, n_best - 1)[: n_best - 1]
            paths = [(cost, [])]
            for word_index in sorted((candidate_keys & 0xFFFFFFFF).tolist()):
                edit_start, options = int(
                    word_offsets[word_index] - word_offsets[start]
                ), get_word_alternatives(int(words.codes[word_index]))
                paths += [
                    (total + extra, [*edits, (edit_start, *edit)])
                    for total, edits in paths
                    for extra, *edit in options
                ]
                paths = sorted(paths, key=itemgetter(0))[:n_best]
            alternatives.append(
                [(-total / _UNITS_PER_NAT, edits) for total, edits in paths[1:]]
            )

        id_lists = pa.ListArray.from_arrays(word_offsets[words.bounds], ids)
        round_trip = pc.equal(self._decode(id_lists), texts.cast(pa.large_binary()))
        columns = [
            id_lists,
            -costs / _UNITS_PER_NAT,
            pa.array(alternatives, _ALTERNATIVES_TYPE),
            round_trip,
        ]
        return pa.StructArray.from_arrays(columns, fields=list(_ENCODING_TYPE))


def encode_texts(
    docs_df: DataFrame, model: PieceModel, n_best: int = N_BEST
) -> DataFrame:
    """Return ``doc_id`` and the ``PieceModel.encode`` fields for every row, including duplicates and null ids."""
    return docs_df.select("doc_id", model.encode("text", n_best).alias("found")).select(
        "doc_id", "found.*"
    )


def apply_alternative(ids: Column, alternative: Column) -> Column:
    """Reconstruct the ids of one of a text's ``alternatives`` by applying its edits to the best ``ids``."""

    def apply_edit(acc: Column, edit: Column) -> Column:
        suffix = F.slice(acc, edit["start"] + edit["length"] + 1, F.size(acc))
        return F.concat(F.slice(acc, F.lit(1), edit["start"]), edit["ids"], suffix)

    return F.aggregate(F.reverse(alternative["edits"]), ids, apply_edit)


def _split_with_leading_spaces(texts: pa.Array) -> EncodedWords:
    """Split into words that keep their leading spaces. Non-empty texts get one space prepended, as the model expects."""
    data, offsets = raw_bytes(texts)
    non_empty = np.diff(offsets) > 0
    data = np.insert(data, offsets[:-1][non_empty], ord(" "))
    offsets = offsets + sizes_to_offsets(non_empty)
    is_word_start = np.append(data == ord(" "), True)
    is_word_start[1:] &= ~is_word_start[:-1]
    is_word_start[offsets] = True
    starts = np.flatnonzero(is_word_start)
    encoded = to_binary_array(data, starts).dictionary_encode()
    return EncodedWords(
        encoded.dictionary, encoded.indices.to_numpy(), np.searchsorted(starts, offsets)
    )
