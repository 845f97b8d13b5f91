import hashlib
import re
from collections import Counter

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from porchlight.llm import plans, plans_sql
from porchlight.llm.exact_dedup import (
    drop_exact_duplicates,
    find_duplicate_groups,
    find_heavy_hitters,
    misra_gries,
)
from tests.helpers import assert_matches_sql, assert_same_rows
from tests.llm.corpus import EDGE_CASE_ROWS, documents, with_clashing_columns

ROWS = [
    *EDGE_CASE_ROWS,
    (20, "a  b"),
    (21, "a\tb"),
    (22, "a \r\n b"),
    (23, "a b "),
    (None, "a b"),
    (24, "A b"),
]
ROWS += [(100 + n, "the hot text") for n in range(30)]


def digest(text):
    return hashlib.sha256(
        re.sub(r"[\x20\x09-\x0d]+", " ", text or "").encode()
    ).hexdigest()


def min_id_by_digest(rows):
    sorted_rows = sorted(
        rows, key=lambda row: (row[0] is None, row[0] or 0), reverse=True
    )
    return {digest(text): doc_id for doc_id, text in sorted_rows}


def test_plan_matches_sql(spark, data_dir, duck):
    assert_matches_sql(
        plans.exact_duplicates(spark, data_dir), duck, plans_sql.DUPLICATE_GROUPS
    )


@pytest.mark.parametrize("counters", [2, 4096])
def test_keeps_one_row_per_group_on_broadcast_and_shuffle_paths(spark, counters):
    groups = find_duplicate_groups(
        with_clashing_columns(documents(spark, ROWS)), counters
    ).collect()
    keep_ids = min_id_by_digest(ROWS)
    group_sizes = Counter(digest(text) for _, text in ROWS)
    expected = [
        (doc_id, keep_ids[digest(text)], group_sizes[digest(text)], digest(text))
        for doc_id, text in ROWS
    ]
    assert_same_rows(
        [(row.doc_id, row.keep_id, row.group_size, row.text_sha256) for row in groups],
        expected,
    )
    assert_same_rows(
        [(row.text_sha256, row.doc_id) for row in groups if row.kept], keep_ids.items()
    )


def test_drop_exact_duplicates_preserves_schema_and_values(spark):
    docs_df = with_clashing_columns(documents(spark, ROWS))
    deduplicated_df = drop_exact_duplicates(docs_df, counters=2)
    assert deduplicated_df.dtypes == docs_df.dtypes
    expected = [
        (*digest_and_id, "mine") for digest_and_id in min_id_by_digest(ROWS).items()
    ]
    assert_same_rows(
        [
            (digest(row.text), row.doc_id, row.digest)
            for row in deduplicated_df.collect()
        ],
        expected,
    )


def test_only_verified_heavy_hitters_are_broadcast(spark):
    digests_df = spark.range(0, 900, 1, 3).selectExpr(
        "id AS doc_id",
        "id AS serial",
        "CAST(CAST(IF(id % 3 = 1, -1, id) AS string) AS binary) AS digest",
    )
    heavy_hitters = find_heavy_hitters(digests_df, counters=8).collect()
    assert [
        (row.digest, row.winner.doc_id, row.group_size) for row in heavy_hitters
    ] == [(b"-1", 1, 300)]


@settings(deadline=None, max_examples=50)
@given(
    st.lists(st.lists(st.integers(0, 12), min_size=1, max_size=30), max_size=6),
    st.integers(1, 5),
)
def test_misra_gries_satisfies_error_bound(batches, counters):
    record_batches = [
        pa.record_batch({"digest": [bytes([value]) for value in batch]})
        for batch in batches
    ]
    summary = {
        row["digest"][0]: row["weight"]
        for part in misra_gries(counters, record_batches)
        for row in part.to_pylist()
    }
    counts = Counter(value for batch in batches for value in batch)
    assert len(summary) <= counters
    assert all(
        0 <= count - summary.get(value, 0) <= counts.total() / (counters + 1)
        for value, count in counts.items()
    )


def test_empty_input(spark):
    assert find_duplicate_groups(documents(spark, [])).collect() == []
