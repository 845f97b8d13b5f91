import math
import re
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from porchlight.llm import plans, plans_sql
from porchlight.llm.elias_fano import EliasFano, PackedIntegers
from porchlight.llm.language_model import load_model, score_texts, train_model
from porchlight.llm.ngram_counts import Smoothing, pack_matrix, unpack_matrix
from porchlight.llm.ngram_routing import FAN_OUT, Lanes
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    random_text,
    with_clashing_columns,
)

TRAINING_ROWS = [*EDGE_CASE_ROWS, *((100 + n, random_text(n, 150)) for n in range(20))]
TRAINING_ROWS += [(200, " ".join(f"w{n % 900} hot pair" for n in range(12_000)))]
SCORING_ROWS = [
    *TRAINING_ROWS,
    (300, random_text(77, 200)),
    (301, "never seen"),
    (302, "HOT Pair unseen hot"),
]


def tokens(text):
    return [*re.findall(rb"[^\x20\x09-\x0d]+", (text or "").encode().lower()), None]


def iter_ngram_contexts(text, order):
    padded = [None] * (order - 1) + tokens(text)
    for position in range(order - 1, len(padded)):
        yield padded[position], [
            tuple(padded[position - size : position]) for size in range(1, order)
        ]


class ReferenceModel:
    """Dictionary-based reference implementation of the smoothing formula, without quantization."""

    def __init__(self, texts, smoothing):
        self.smoothing = smoothing
        self.words = Counter(token for text in texts for token in tokens(text))
        self.total = self.words.total()
        ngrams = [
            (context, word)
            for text in texts
            for word, contexts in iter_ngram_contexts(text, smoothing.order)
            for context in contexts
        ]
        self.contexts = Counter(context for context, _ in ngrams)
        self.ngrams = Counter(ngrams)

    def probability(self, word, contexts):
        numerator = (self.words[word] + 0.1) / (
            self.total + 0.1 * (len(self.words) + 1)
        )
        denominator = 1
        for context in contexts:
            context_tokens = context[max(0, context.count(None) - 1) :]
            frequency = math.prod(
                max(self.words[token] / self.total, self.smoothing.min_frequency)
                for token in context_tokens
            )
            weight = (
                1 + self.total * frequency
            ) ** -self.smoothing.growth / self.smoothing.strength
            numerator = numerator + weight * self.ngrams[context, word]
            denominator = denominator + weight * self.contexts[context]
        return numerator / denominator


@settings(deadline=None, max_examples=100)
@given(
    st.lists(st.integers(0, 50) | st.integers(0, 2**45), max_size=200),
    st.lists(st.integers(0, 2**46), max_size=20),
)
def test_elias_fano_indexing_and_search_match_sorted_array(values, extra_targets):
    values = np.sort(np.array(values, np.int64))
    sequence = EliasFano.of(values)
    targets = np.concatenate([values, values + 1, np.array(extra_targets, np.int64)])
    assert sequence[np.arange(len(sequence))].tolist() == values.tolist()
    positions, is_match = sequence.successor(targets)
    assert positions.tolist() == np.searchsorted(values, targets).tolist()
    assert is_match.tolist() == np.isin(targets, values).tolist()


def test_elias_fano_is_compact():
    values = np.sort(np.random.default_rng(0).integers(0, 2**24, 2**14))
    assert (
        8 * sum(array.nbytes for array in EliasFano.of(values).arrays) / len(values)
        < 12.1
    )


@settings(deadline=None, max_examples=50)
@given(
    st.lists(
        st.sampled_from([0, -(2**31), 2**31]) | st.integers(-(2**61), 2**61),
        min_size=1,
        max_size=50,
    )
)
def test_integer_packing_round_trips(values):
    values = np.array(values)
    assert PackedIntegers.of(values)[np.arange(len(values))].tolist() == values.tolist()
    assert unpack_matrix(pack_matrix(np.stack([values, -values])), 2).tolist() == [
        values.tolist(),
        (-values).tolist(),
    ]


def test_reference_probabilities_sum_to_one():
    model = ReferenceModel([random_text(n, 50) for n in range(5)], Smoothing())
    for _, contexts in list(iter_ngram_contexts(random_text(0, 50), 3))[:6]:
        assert sum(
            model.probability(word, contexts) for word in [*model.words, b"unseen"]
        ) == pytest.approx(1)


@pytest.mark.parametrize("fan_out", [FAN_OUT, 2], ids=["direct", "relayed"])
@pytest.mark.parametrize(
    "smoothing",
    [Smoothing(step=1e-9), Smoothing(order=4, min_frequency=0.01, step=1e-9)],
)
def test_sharded_tries_match_reference_model_on_edge_case_rows(
    spark, tmp_path, smoothing, fan_out
):
    train_options = {"tokens_per_shard": 5000, "chunk_bytes": 3000, "fan_out": fan_out}
    train_model(
        documents(spark, TRAINING_ROWS), str(tmp_path), smoothing, **train_options
    )
    docs = with_clashing_columns(documents(spark, SCORING_ROWS))
    actual = score_texts(
        docs, load_model(spark, str(tmp_path)), chunk_bytes=5000, fan_out=fan_out
    ).collect()
    reference = ReferenceModel([text for _, text in TRAINING_ROWS], smoothing)
    expected = []
    for doc_id, text in SCORING_ROWS:
        events = list(iter_ngram_contexts(text, smoothing.order))
        base_score = sum(
            math.log10(reference.probability(word, [])) for word, _ in events
        )
        score = sum(math.log10(reference.probability(*event)) for event in events)
        expected.append(
            (
                doc_id,
                len(events),
                sum(word in reference.words for word, _ in events),
                base_score,
                score,
            )
        )
    for row, expected_row in zip(
        *(sorted(map(tuple, rows), key=repr) for rows in (actual, expected)),
        strict=True,
    ):
        assert row == pytest.approx(expected_row, abs=1e-4)


def test_scores_are_independent_of_shard_size(spark, tmp_path):
    scores = []
    for shard_size in (3000, 10**6):
        model = train_model(
            documents(spark, TRAINING_ROWS),
            f"{tmp_path}/{shard_size}",
            tokens_per_shard=shard_size,
        )
        scores.append(
            sorted(
                row.score
                for row in score_texts(documents(spark, SCORING_ROWS), model).collect()
            )
        )
    assert scores[0] == scores[1]
    assert not model.open_shard(0).levels[1].values.words.flags.writeable


@pytest.mark.parametrize("shards", [FAN_OUT, FAN_OUT + 1, 20_000_000])
def test_blocks_per_routing_step_do_not_exceed_fan_out(shards):
    lanes = Lanes.of(shards, 3, FAN_OUT)
    target_shards = (
        np.random.default_rng(0)
        .integers(0, shards, 200_000)
        .astype(np.min_scalar_type(shards))
    )
    blocks = list(lanes.cut(target_shards))
    assert max(len(blocks), lanes.width) <= FAN_OUT
    assert sum(len(indices) for _, indices, _ in blocks) == len(target_shards)
    assert all(
        (lane * lanes.width + sum(address) == target_shards[indices]).all()
        for lane, indices, address in blocks
    )


def test_plan_matches_sql_and_beats_unigram_baseline(spark, data_dir, duck):
    actual = sorted(plans.language_model_scores(spark, data_dir).collect())
    folds = [
        {"doc_id": row.doc_id, "held_out": zlib.crc32(b"%d" % row.doc_id) % 10 == 0}
        for row in actual
    ]
    duck.register("folds", pa.Table.from_pylist(folds))
    for row, expected_row in zip(
        actual, sorted(duck.sql(plans_sql.UNIGRAM_SCORES).fetchall()), strict=True
    ):
        assert row[:6] == pytest.approx(expected_row, rel=1e-10)
    assert sum(row.score - row.base_score for row in actual if row.held_out) > 0


def test_empty_training_set_and_empty_input(spark, tmp_path):
    model = train_model(documents(spark, []), str(tmp_path))
    assert score_texts(documents(spark, [(1, "two words")]), model).collect() == [
        (1, 3, 0, 0.0, 0.0)
    ]
    assert score_texts(documents(spark, []), model).collect() == []


def test_empty_input_with_relayed_routing(spark, tmp_path):
    model = train_model(
        documents(spark, [(1, "a b c")]), str(tmp_path), tokens_per_shard=1, fan_out=2
    )
    assert score_texts(documents(spark, []), model, fan_out=2).collect() == []
