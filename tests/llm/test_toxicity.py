import tracemalloc
from unittest.mock import patch

import numpy as np
import pyarrow as pa
import pytest

import corpus_pipeline
from porchlight.llm import plans
from porchlight.llm.block_max import BLOCK_SIZE, BlockMaxIndex
from porchlight.llm.toxicity import (
    Counts,
    KnnClassifier,
    ScorerConfig,
    count_terms,
    drop_toxic,
    score_toxicity,
    train_scorer,
)
from tests.helpers import assert_same_rows
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    random_text,
    with_clashing_columns,
)

LABEL_SCHEMA = "doc_id long, toxic int"
# Nonsense words that stand in for real insults.
INSULTS = ("grox", "blarg", "snerk")
EXAMPLES = [
    (100 + n, f"{random_text(n, 40)} {INSULTS[n % 3] if n < 30 else ''}")
    for n in range(120)
]
LABEL_ROWS = [(100 + n, int(n < 30)) for n in range(120)]
LABEL_ROWS += [(1, 0), (6, 0), (6, None), (7, 0), (None, 1), (100, 0), (999, 1)]


@pytest.fixture(scope="module")
def scorer(spark):
    docs = with_clashing_columns(
        documents(spark, EXAMPLES + EDGE_CASE_ROWS)
    ).selectExpr("*", "1 AS toxic")
    return train_scorer(
        docs,
        spark.createDataFrame(LABEL_ROWS, LABEL_SCHEMA).selectExpr(
            "*", "'mine' AS text"
        ),
    )


def test_index_matches_brute_force_and_skips_blocks():
    rng = np.random.default_rng(3)
    vectors = rng.integers(1, 3, (4000, 30)) * (rng.random((4000, 30)) < 0.08)
    vectors = vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1)
    index = BlockMaxIndex(*np.nonzero(vectors), vectors[vectors > 0], 30)
    with patch.object(
        index, "score_blocks", wraps=index.score_blocks
    ) as score_blocks_spy:
        for query in vectors[:100]:
            cosines = (vectors @ query).round(9)
            expected = np.argsort(-cosines, kind="stable")[
                : min(7, np.count_nonzero(cosines))
            ]
            neighbors, scores = index.nearest(
                np.flatnonzero(query), query[query > 0], 7
            )
            assert (neighbors.tolist(), scores.tolist()) == (
                expected.tolist(),
                cosines[expected].tolist(),
            )
    assert (
        sum(len(call.args[2]) for call in score_blocks_spy.call_args_list)
        < 0.6 * 100 * 4000 / BLOCK_SIZE
    )


def test_index_matches_brute_force_with_rare_and_common_terms():
    rng = np.random.default_rng(4)
    vectors = rng.random((3000, 900)) * (
        rng.random((3000, 900)) < 1 / np.arange(1, 901)
    )
    index = BlockMaxIndex(*np.nonzero(vectors), vectors[vectors > 0], 900)
    for query in vectors[:100]:
        dot_products = (vectors @ query).round(9)
        expected = np.argsort(-dot_products, kind="stable")[:7]
        neighbors, scores = index.nearest(np.flatnonzero(query), query[query > 0], 7)
        assert (neighbors.tolist(), scores.tolist()) == (
            expected.tolist(),
            dot_products[expected].tolist(),
        )


def test_indexing_peak_memory_is_close_to_index_size():
    terms = np.tile(np.arange(500, dtype=np.int32), 5000)
    examples = Counts(terms, np.ones(len(terms), np.uint8), np.arange(5001) * 500)
    tracemalloc.start()
    classifier = KnnClassifier(
        examples, np.zeros(5000, bool), *np.ones((3, 501)), neighbors=3
    )
    retained_bytes, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert peak_bytes < 1.4 * retained_bytes
    assert classifier.vote(examples.only(np.arange(5000) == 9))[1].tolist() == [0, 1, 2]


def test_terms_ignore_case_and_punctuation():
    vocabulary, counts = count_terms(
        pa.array(["GROX!! (Grox) élan-ÉLAN", "", "?", "élan"])
    )
    assert vocabulary.take(counts.terms).to_pylist() == ["grox", "élan", "élan"]
    assert (counts.counts.tolist(), counts.bounds.tolist()) == (
        [2, 2, 1],
        [0, 2, 2, 2, 3],
    )


def test_plan_is_accurate_and_calibrated_on_held_out_documents(spark, large_data_dir):
    labels = spark.read.parquet(f"{large_data_dir}/labels.parquet")
    predictions = (
        plans.toxicity_scores(spark, large_data_dir).join(labels, "doc_id").collect()
    )
    held_out = [row for row in predictions if row.held_out]
    assert np.mean([row.predicted for row in held_out if row.toxic]) > 0.9
    assert np.mean([row.predicted for row in held_out if not row.toxic]) < 0.01
    assert np.mean([row.score - row.toxic for row in held_out]) == pytest.approx(
        0, abs=0.01
    )
    assert not {row.doc_id for row in held_out} & {
        example.doc_id for row in predictions for example in row.evidence
    }


def test_detects_insult_at_end_of_long_text_with_evidence(spark, scorer):
    (prediction,) = score_toxicity(
        documents(spark, [(1, f"{'so on and on ' * 50_000}SNERK!")]), scorer
    ).collect()
    assert prediction.score > 0.9 and prediction.terms == ["snerk"]
    assert {example.doc_id for example in prediction.evidence[:10]} == set(
        range(102, 130, 3)
    )
    # Documents 6 and 7 share only the word "and" with the scored text.
    assert {example.doc_id for example in prediction.evidence[10:]} == {6, 7}


def test_removes_labelled_toxic_texts_and_near_duplicates_in_every_language(
    spark, data_dir, duck
):
    query = "SELECT lang, text, max(toxic) FROM documents JOIN labels USING (doc_id) GROUP BY ALL"
    labelled = duck.sql(query).fetchall()
    rows = [
        (lang, variant, toxic)
        for lang, text, toxic in labelled
        for variant in (text, f" {text}\n", f"{text} fin")
    ]
    docs = spark.createDataFrame(rows, "lang string, text string, toxic int").coalesce(
        2
    )
    remaining = corpus_pipeline.remove_toxic(spark, docs, data_dir).collect()
    for lang in ("en", "de", "fr", "es"):
        labels = [toxic for language, _, toxic in rows if language == lang]
        assert any(labels) and [row.toxic for row in remaining if row.lang == lang] == [
            0
        ] * labels.count(0), lang


def test_out_of_vocabulary_terms_lower_cosine_similarity(spark, scorer):
    doc_id, text = EXAMPLES[50]
    docs = documents(
        spark, [(1, text), (2, f"{text} unheard"), (3, f"{text} unheard unseen")]
    )
    nearest = [
        row.evidence[0] for row in sorted(score_toxicity(docs, scorer).collect())
    ]
    assert [example.doc_id for example in nearest] == [doc_id] * 3
    assert 1 == nearest[0].cosine > nearest[1].cosine > nearest[2].cosine


def test_single_toxic_example_flags_its_exact_match(spark):
    docs = documents(spark, [(n, random_text(n, 12)) for n in range(4000)])
    single_positive_scorer = train_scorer(
        docs, docs.selectExpr("doc_id", "doc_id = 7 AS toxic")
    )
    assert [
        row.doc_id
        for row in score_toxicity(docs, single_positive_scorer)
        .filter("score >= 0.3")
        .collect()
    ] == [7]


def test_edge_case_rows_are_non_toxic_and_pass_through_unchanged(spark, scorer):
    docs = with_clashing_columns(
        documents(
            spark, [*EDGE_CASE_ROWS, (None, "grox"), (50, "blarg"), (50, "blarg")]
        )
    )
    predictions = score_toxicity(docs, scorer).collect()
    assert (
        sorted(row.score > 0.3 for row in predictions)
        == [False] * len(EDGE_CASE_ROWS) + [True] * 3
    )
    assert_same_rows(
        drop_toxic(docs, scorer).collect(), docs.collect()[: len(EDGE_CASE_ROWS)]
    )


def test_training_sample_is_capped_at_max_examples(spark):
    capped_scorer = train_scorer(
        documents(spark, EXAMPLES),
        spark.createDataFrame(LABEL_ROWS, LABEL_SCHEMA),
        ScorerConfig(max_examples=50),
    )
    assert len(capped_scorer.example_ids) == 50


def test_empty_training_set_and_empty_input(spark, scorer):
    untrained = train_scorer(
        documents(spark, []), spark.createDataFrame([], LABEL_SCHEMA)
    )
    assert score_toxicity(documents(spark, [(1, "grox")]), untrained).collect() == [
        (1, 0.0, [], [])
    ]
    assert score_toxicity(documents(spark, []), scorer).collect() == []
