import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from porchlight.llm.fingerprints import (
    NUM_SAMPLES,
    compute_fingerprints,
    estimate_similarity,
)
from tests.helpers import assert_same_rows
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    random_text,
    with_clashing_columns,
)

PAIRS = [
    ("a", "a a a"),
    ("a " * 30 + "b", "a " + "b " * 30),
    ("a " * 100 + "b " * 20, "a " * 80 + "b " * 25 + "c"),
    (random_text(1, 300), f"{random_text(1, 150)} {random_text(2, 150)}"),
    (random_text(3, 200), f"{random_text(3, 200)} {random_text(3, 200)}"),
    ("a b", "c d"),
]


def test_collision_rate_matches_generalized_jaccard_similarity(spark):
    num_trials = 100
    rows = [
        (pair, trial, side, " ".join(f"{word}{trial}" for word in text.split()))
        for pair, texts in enumerate(PAIRS)
        for side, text in enumerate(texts)
        for trial in range(num_trials)
    ]
    docs = spark.createDataFrame(
        rows, "pair int, trial int, side int, text string"
    ).coalesce(2)
    grouped = compute_fingerprints(docs, ["pair", "trial", "side"]).groupBy(
        "pair", "trial"
    )
    pairs_df = grouped.agg(
        F.min("fingerprint").alias("one"), F.max("fingerprint").alias("other")
    )
    actual = pairs_df.select(
        "pair", estimate_similarity(F.col("one"), F.col("other")).alias("rate")
    ).collect()
    for pair, texts in enumerate(PAIRS):
        left, right = (Counter(text.split()) for text in texts)
        similarity = (left & right).total() / (left | right).total()
        expected_std = np.sqrt(similarity * (1 - similarity) / NUM_SAMPLES)
        rates = [row.rate for row in actual if row.pair == pair]
        assert np.mean(rates) == pytest.approx(
            similarity, abs=4 * expected_std / np.sqrt(num_trials) + 0.001
        )
        assert np.std(rates) == pytest.approx(expected_std, rel=0.3, abs=0.002)


def test_edge_case_rows(spark):
    rows = [*EDGE_CASE_ROWS, (20, "Ünï b a"), (21, "a\tb  ünï\n")]
    result_df = compute_fingerprints(
        with_clashing_columns(documents(spark, rows)), samples=8
    )
    actual = result_df.collect()
    assert_same_rows(
        [[row.doc_id] for row in actual], [[doc_id] for doc_id, _ in set(rows)]
    )
    assert all(re.fullmatch("[0-9a-f]{32}", row.fingerprint) for row in actual)
    by_id = dict(actual)
    assert by_id[1] == by_id[2] == by_id[3] != by_id[20] == by_id[21]
    assert not re.search(
        "Arrow|Pandas|EvalPython",
        result_df._jdf.queryExecution().executedPlan().toString(),
    )


def test_preserves_existing_partitioning_by_key(spark):
    docs = documents(spark, [(n, random_text(n, 5)) for n in range(20)]).repartition(
        3, "doc_id"
    )
    before, after = (
        df.select("doc_id", F.spark_partition_id())
        for df in (docs, compute_fingerprints(docs, samples=2))
    )
    assert_same_rows(after.collect(), before.collect())


def test_empty_input(spark):
    assert compute_fingerprints(documents(spark, []), samples=2).collect() == []
