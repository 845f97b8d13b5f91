import math
import zlib
from collections import Counter, defaultdict
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from porchlight.llm import plans
from porchlight.llm.packing import (
    split_into_pieces,
    pack_bins_offline,
    assemble_sequences,
    pack_pieces,
    pack_sum_of_squares,
)
from porchlight.llm.token_ids import TokenEncoder
from tests.helpers import assert_same_rows
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    random_text,
    with_clashing_columns,
)

ROWS = [
    *EDGE_CASE_ROWS,
    (30, "It's <|endoftext|> or <|ENDOFTEXT|>, 12 ΟΔΟΣ e ́x\x1cy\x85z"),
    (31, "a " * 63),
]


def expected_pieces(rows, tokenizer_name, max_length):
    tokenizer = Tokenizer.from_file(plans.resolve_tokenizer_path(tokenizer_name))
    encodings = tokenizer.encode_batch(
        [text or "" for _, text in rows], add_special_tokens=False
    )
    for (doc_id, _), encoding in zip(rows, encodings):
        ids = np.array([*encoding.ids, 0], "<u4")
        for piece_index, start in enumerate(range(0, len(ids), max_length)):
            yield doc_id, piece_index, start, len(ids[start : start + max_length]), ids[
                start : start + max_length
            ].tobytes()


def sequence_lengths(pieces):
    lengths = defaultdict(int)
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert piece.offset == lengths[piece.sequence_id]
        lengths[piece.sequence_id] += piece.length
    return list(lengths.values())


@pytest.mark.parametrize("free_bins", [math.inf, 5, 0])
@settings(deadline=None, max_examples=100)
@given(st.lists(st.integers(1, 12), max_size=40))
def test_each_placement_minimizes_sum_of_squares(free_bins, sizes):
    gaps = {}
    for size, chosen_bin, offset in zip(
        sizes, *pack_sum_of_squares(sizes, 12, free_bins)
    ):
        costs = {}
        for bin_id, gap in {**gaps, len(gaps): 12}.items():
            if gap >= size:
                gap_counts = Counter(
                    remaining
                    for remaining in {**gaps, bin_id: gap - size}.values()
                    if remaining
                )
                costs[bin_id] = sum(count**2 for count in gap_counts.values()), gap
        if len(gaps) >= free_bins and len(costs) > 1:
            del costs[len(gaps)]
        assert costs[chosen_bin] == min(costs.values())
        assert offset == 12 - gaps.get(chosen_bin, 12)
        gaps[chosen_bin] = 12 - offset - size


@pytest.mark.parametrize(
    "sizes, needed", [([100] * 4000, 200), ([700] * 600 + [300] * 600, 300), ([], 0)]
)
def test_repeated_sizes_use_minimum_number_of_bins(sizes, needed):
    assert len(set(pack_bins_offline(sizes, 2048)[0])) == needed


def test_rejects_oversized_piece():
    with pytest.raises(ValueError, match="13 tokens"):
        pack_sum_of_squares([13], 12)


@pytest.mark.parametrize("name", [plans.WORD_TOKENIZER, "byte_bpe_50k.json"])
def test_pieces_match_full_text_tokenization(spark, name):
    docs = with_clashing_columns(documents(spark, ROWS))
    pieces = split_into_pieces(docs, plans.resolve_tokenizer_path(name), length=64)
    assert_same_rows(pieces.collect(), expected_pieces(ROWS, name, 64))


@pytest.fixture(scope="module")
def word_encoders():
    tokenizer_json = Path(plans.resolve_tokenizer_path(plans.WORD_TOKENIZER)).read_text(
        encoding="utf-8"
    )
    return TokenEncoder(tokenizer_json), Tokenizer.from_str(tokenizer_json)


@settings(deadline=None, max_examples=300)
@given(
    st.lists(
        st.text(st.characters(max_codepoint=0x3FF) | st.sampled_from("aSt'.É ")),
        min_size=1,
        max_size=5,
    )
)
def test_per_word_encoding_matches_tokenizer(word_encoders, texts):
    encoder, tokenizer = word_encoders
    ((_, ids, offsets),) = encoder.encode(pa.array(texts))
    expected = [tokenizer.encode(text, add_special_tokens=False).ids for text in texts]
    assert [text_ids.tolist() for text_ids in np.split(ids, offsets[1:-1])] == expected


def test_groups_stay_balanced_when_all_rows_share_an_id(spark):
    rows = [(None, random_text(n, 1 + n % 20)) for n in range(400)]
    pieces = split_into_pieces(
        documents(spark, rows),
        plans.resolve_tokenizer_path(plans.WORD_TOKENIZER),
        length=64,
    )
    packed_df = pack_pieces(
        pieces.selectExpr("*", "-1 AS offset", "5 AS `group`"),
        length=64,
        pieces_per_group=100,
    )
    packed_pieces = packed_df.collect()
    assert max(sequence_lengths(packed_pieces)) <= 64
    assert {piece.group for piece in packed_pieces} == {5}
    assert (
        max(Counter(piece.sequence_id >> 32 for piece in packed_pieces).values()) < 150
    )
    sequences = {
        row.sequence_id: row for row in assemble_sequences(packed_df).collect()
    }
    for piece in packed_pieces:
        assert (
            sequences[piece.sequence_id].ids[4 * piece.offset :].startswith(piece.ids)
        )
        assert piece.offset in sequences[piece.sequence_id].offsets


def test_plan_packs_with_low_padding_overhead(spark, data_dir, duck):
    packed_pieces = plans.packed_sequences(spark, data_dir).collect()
    expected = expected_pieces(
        duck.sql("SELECT doc_id, text FROM documents").fetchall(),
        plans.WORD_TOKENIZER,
        2048,
    )
    assert_same_rows(
        [piece[:5] for piece in packed_pieces],
        [(*piece[:4], zlib.crc32(piece[4])) for piece in expected],
    )
    lengths = sequence_lengths(packed_pieces)
    assert max(lengths) <= 2048
    assert len(lengths) <= 1.01 * sum(lengths) / 2048


@pytest.mark.parametrize("rows", [[], [(1, None)]])
def test_empty_input_and_null_text(spark, rows):
    assert [
        piece.length
        for piece in plans.sequence_layout(documents(spark, rows)).collect()
    ] == [1] * len(rows)
