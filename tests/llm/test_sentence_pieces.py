import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from porchlight.llm import plans
from porchlight.llm.sentence_pieces import PieceModel, encode_texts, apply_alternative
from tests.helpers import assert_same_rows
from tests.llm.corpus import EDGE_CASE_ROWS, documents, with_clashing_columns


@pytest.fixture(scope="module")
def model():
    return PieceModel(plans.resolve_tokenizer_path(plans.PIECE_MODEL))


@pytest.fixture(scope="module")
def all_costs(model):
    """Return a function that lists the cost of every segmentation of a byte string, in ascending order."""
    piece_costs = dict(zip(model.surfaces, model.costs.tolist()))

    def enumerate_costs(data):
        prefix_lengths = [
            size for size in range(1, len(data) + 1) if data[:size] in piece_costs
        ]
        return (
            sorted(
                piece_costs[data[:size]] + suffix_cost
                for size in prefix_lengths
                for suffix_cost in enumerate_costs(data[size:])
            )
            if data
            else [0]
        )

    return enumerate_costs


@settings(deadline=None, max_examples=60)
@given(
    st.lists(st.text("ethinsé漢🙂\n", min_size=1, max_size=7), min_size=1, max_size=4)
)
def test_viterbi_and_n_best_search_match_brute_force(model, all_costs, texts):
    words = [f" {text}".encode() for text in texts]
    ids, offsets, margins = model.lattice.viterbi(pa.array(words))
    for i, word in enumerate(words):
        expected, paths = all_costs(word), model.lattice.cheapest_paths(word, 6)
        assert (
            [cost for cost, _ in paths]
            == [model.costs[path].sum() for _, path in paths]
            == expected[:6]
        )
        assert len({tuple(path) for _, path in paths}) == len(paths)
        assert model.costs[ids[offsets[i] : offsets[i + 1]]].sum() == expected[0]
        assert (
            margins[i] == expected[1] - expected[0]
            if expected[1:]
            else margins[i] > 2**31
        )


@pytest.mark.parametrize("best", [1, 3, 9])
def test_encoding_returns_n_best_segmentations(spark, model, all_costs, best):
    texts = ["to be or not to", "it it it it it", "  a  rose ", "é", "\n"]
    encoded_df = encode_texts(documents(spark, list(enumerate(texts))), model, best)
    alternative_ids = F.transform(
        "alternatives", lambda alternative: apply_alternative(F.col("ids"), alternative)
    )
    reference = SentencePieceProcessor(
        model_file=plans.resolve_tokenizer_path(plans.PIECE_MODEL)
    )
    for row in encoded_df.withColumn("others", alternative_ids).collect():
        paths, scores = [row.ids, *row.others], [
            row.score,
            *(alternative.score for alternative in row.alternatives),
        ]
        expected = all_costs(f" {texts[row.doc_id]}".encode())[:best]
        assert (
            [model.costs[path].sum() for path in paths]
            == [-score * 2**20 for score in scores]
            == expected
        )
        assert len(set(map(tuple, paths))) == len(paths)
        assert set(reference.decode(paths)) == {texts[row.doc_id]}


def test_edge_case_rows_round_trip(spark, model):
    rows = [*EDGE_CASE_ROWS, (30, "the mark ▁ and <s> are plain text"), (31, " " * 300)]
    encoded_df = encode_texts(with_clashing_columns(documents(spark, rows)), model)
    actual = encoded_df.select("doc_id", model.decode("ids"), "round_trip").collect()
    assert_same_rows(actual, [(doc_id, text or "", True) for doc_id, text in rows])


def test_decoding_handles_null_special_and_invalid_ids(spark, model):
    rows = [(None,), ([],), ([1, 261, 2],), ([261, None, -5, 10**6],), ([258],)]
    decoded_df = (
        spark.createDataFrame(rows, "ids array<int>")
        .coalesce(1)
        .select(model.decode("ids"))
    )
    assert [row[0] for row in decoded_df.collect()] == ["", "", "t", "t ⁇  ⁇  ⁇ ", "�"]


def test_plan_piece_count_is_close_to_sentencepiece(spark, data_dir, duck):
    texts = [
        text or "" for (text,) in duck.sql("SELECT text FROM documents").fetchall()
    ]
    reference = SentencePieceProcessor(
        model_file=plans.resolve_tokenizer_path(plans.PIECE_MODEL)
    )
    round_trip_count, piece_count = (
        plans.piece_segmentations(spark, data_dir)
        .agg(F.count_if("round_trip"), F.sum("n_pieces"))
        .first()
    )
    assert round_trip_count == len(texts)
    assert piece_count == pytest.approx(
        sum(map(len, reference.encode(texts))), rel=0.05
    )


def test_empty_input_and_null_text(spark, model):
    assert encode_texts(documents(spark, []), model).collect() == []
    assert encode_texts(documents(spark, [(1, None)]), model).collect() == [
        (1, [], 0.0, [], True)
    ]
