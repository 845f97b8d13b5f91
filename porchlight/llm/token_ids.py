"""The ids that a ``tokenizers`` file gives whole texts, without running it twice on the same word."""

import json
import os
import re
import string
from collections.abc import Callable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from porchlight.llm.texts import (
    sizes_to_offsets,
    to_binary_array,
    raw_bytes,
    slice_by_budget,
    expand_word_values,
    dictionary_encode_words,
)

# The text handling of a lower-casing word tokenizer. It drops white space, and parts letters from all that follows.
_WORD_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]
_WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_WORD_PRE_TOKENIZERS = [
    {
        "type": "Split",
        "pattern": {"Regex": _WORD_PATTERN},
        "behavior": "Removed",
        "invert": True,
    },
    {
        "type": "ByteLevel",
        "add_prefix_space": False,
        "trim_offsets": True,
        "use_regex": False,
    },
]
_LATIN_LETTERS = string.ascii_letters + "".join(
    filter(str.isalpha, map(chr, range(0xC0, 0x100)))
)
_BYTES_PER_CALL = 16 << 10
_BYTES_PER_PART = 2 << 20


class TokenEncoder:
    """A tokenizer for use inside a task. No special tokens are added, and nothing is padded or truncated."""

    def __init__(self, definition: str):
        # A task has one core, on which the tokenizer's own threads would only compete.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._by_word = _is_word_tokenizer(json.loads(definition))

    def encode(self, texts: pa.Array) -> Iterator[tuple[slice, np.ndarray, np.ndarray]]:
        """Consecutive parts of the texts, each with its ids end to end and the bounds of each text's ids."""
        parts = slice_by_budget(pc.binary_length(texts).to_numpy(), _BYTES_PER_PART)
        if not self._by_word:
            yield from (
                (part, *_unpack_ids(_encode_distinct(self._text_ids, texts[part])))
                for part in parts
            )
            return
        words = dictionary_encode_words(texts)
        spellings = _unpack_ids(self._word_ids(words.distinct))
        for part in parts:
            bounds = words.bounds[part.start : part.stop + 1]
            ids, word_bounds = expand_word_values(
                words._replace(codes=words.codes[bounds[0] : bounds[-1]]), *spellings
            )
            yield part, ids, word_bounds[bounds - bounds[0]]

    def _word_ids(self, words: pa.Array) -> pa.Array:
        """Most words are Latin letters and perhaps punctuation. Their letters need only the tokenizer's model."""
        stems = pc.utf8_rtrim(words, string.punctuation)
        is_plain = pc.equal(pc.utf8_ltrim(stems, _LATIN_LETTERS), "")
        heads = _encode_distinct(
            self._stem_ids, pc.if_else(is_plain, pc.utf8_lower(stems), "")
        )
        tails = _encode_distinct(
            self._text_ids,
            pc.if_else(is_plain, pc.utf8_ltrim(words, _LATIN_LETTERS), words),
        )
        return pc.binary_join_element_wise(heads, tails, pa.scalar(b"", heads.type))

    def _text_ids(self, texts: list[str]) -> list[list[int]]:
        return [
            encoding.ids
            for encoding in self._tokenizer.encode_batch_fast(
                texts, add_special_tokens=False
            )
        ]

    def _stem_ids(self, stems: list[str]) -> list[list[int]]:
        tokenize = self._tokenizer.model.tokenize
        split = self._tokenizer.pre_tokenizer.pre_tokenize_str
        joined = " ".join(stems)
        spelled = joined.translate(
            {ord(letter): split(letter)[0][0] for letter in set(joined) - {" "}}
        )
        return [[token.id for token in tokenize(stem)] for stem in spelled.split(" ")]


def _is_word_tokenizer(definition: dict) -> bool:
    return (
        (definition["normalizer"] or {}).get("normalizers") == _WORD_NORMALIZERS
        and (definition["pre_tokenizer"] or {}).get("pretokenizers")
        == _WORD_PRE_TOKENIZERS
        and all(
            re.fullmatch(r"<\|[a-z]+\|>", token["content"])
            for token in definition["added_tokens"]
        )
    )


def _encode_distinct(
    encode: Callable[[list[str]], list[list[int]]], texts: pa.Array
) -> pa.Array:
    """Each text's ids as one binary value, encoding equal texts once."""
    encoded = texts.dictionary_encode()
    ids = [np.empty(0, "<u4")]
    sizes = [np.empty(0, np.int64)]
    for part in slice_by_budget(
        pc.binary_length(encoded.dictionary).to_numpy(), _BYTES_PER_CALL
    ):
        lists = encode(encoded.dictionary[part].to_numpy(zero_copy_only=False).tolist())
        ids.append(np.fromiter(chain.from_iterable(lists), "<u4"))
        sizes.append(np.fromiter(map(len, lists), np.int64))
    return to_binary_array(
        np.concatenate(ids), sizes_to_offsets(np.concatenate(sizes))
    ).take(encoded.indices)


def _unpack_ids(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    data, bounds = raw_bytes(values)
    return data.view("<u4"), bounds // 4
