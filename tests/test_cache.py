from dataclasses import replace

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from porchlight.cache.inputs import get_accepted_requests, get_active_entries
from porchlight.cache.lookup import look_up
from porchlight.cache.refresh import refresh_answers, open_decisions_table
from porchlight.cache.store import SemanticCache
from porchlight.models.encoders import OFFLINE_ENCODER, WordCountEncoder
from porchlight.operators.tags import compute_hit_statistics
from porchlight.sources.inputs import load_flags, load_table
from porchlight.vectors.options import APPROXIMATE, EXACT, JoinOptions
from tests import brute_force
from tests.builders import (
    DOORMAN_FLAG,
    ENTRY_SCHEMA,
    PETS_FLAG,
    RecordingClient,
    vector_at_angle,
    clustered_vectors,
    make_df,
    make_request,
)
from tests.helpers import column, stopping_at

YES, NO = "24/7 doorman", "part-time doorman"
parametrize_join_strategies = pytest.mark.parametrize(
    "options",
    [
        EXACT,
        JoinOptions(broadcast_rows=10, tile_rows=60),
        JoinOptions(broadcast_rows=10, tile_rows=15),
    ],
    ids=["broadcast", "tiles", "many tiles"],
)


@pytest.fixture
def six_requests(spark):
    angles_and_texts = [(0, YES), (15, NO), (25, NO), (15, NO), (0, YES), (90, NO)]
    rows = [
        make_request(i, vector_at_angle(angle), text)
        for i, (angle, text) in enumerate(angles_and_texts, 1)
    ]
    return make_df(spark, "flag_requests", [*reversed(rows), rows[0]])


@pytest.fixture(scope="module")
def entry_rows():
    is_correct = np.random.default_rng(0).random(240) < 0.97
    vectors = clustered_vectors(8, 240)
    return [
        (f"e{i:03d}", DOORMAN_FLAG.name, "", bool(is_correct[i] == (v[0] > 0)), 1.0, v)
        for i, v in enumerate(vectors)
    ]


def collect_outcomes(decisions):
    columns = (
        "is_cache_hit",
        "source_request_id",
        F.round("similarity_score", 6),
        "feature_value",
    )
    return [
        tuple(row) for row in decisions.orderBy("request_id").select(*columns).collect()
    ]


def test_only_misses_call_the_model_and_are_cached(spark, tmp_path, six_requests):
    client = RecordingClient(tmp_path)
    cache = SemanticCache(
        spark, str(tmp_path / "cache"), [DOORMAN_FLAG, PETS_FLAG], model=client.model()
    )
    decisions = cache.serve(six_requests)
    assert collect_outcomes(decisions) == [
        (False, 1, 1.0, True),
        (True, 1, 0.965926, True),
        (False, 3, 1.0, False),
        (True, 3, 0.984808, False),
        (True, 1, 1.0, True),
        (False, 6, 1.0, False),
    ]
    assert sorted(compute_hit_statistics(decisions, cache.flags).collect()) == [
        (DOORMAN_FLAG.name, 3, 3, 0.5),
        (PETS_FLAG.name, 0, 0, 0),
    ]
    assert column(cache.entries(), "source_request_id") == [1, 3, 6]
    assert client.calls() == [YES, NO, NO]

    assert column(cache.serve(six_requests), "answer_source") == ["stored"] * 6
    assert cache.entries().count() == len(client.calls()) == 3


@pytest.mark.parametrize("options", [EXACT, APPROXIMATE], ids=["exact", "approximate"])
def test_interrupted_run_resumes_without_new_model_calls(
    spark, tmp_path, six_requests, options
):
    client = RecordingClient(tmp_path)
    cache = SemanticCache(
        spark,
        str(tmp_path / "cache"),
        [DOORMAN_FLAG],
        model=client.model(),
        options=options,
    )
    with stopping_at("decisions"):
        cache.serve(six_requests, "april")
    for _ in range(2):
        hits = [hit for hit, *_ in collect_outcomes(cache.serve(six_requests, "april"))]
        assert hits == [False, True, False, True, True, False]
    assert (
        len(client.calls()),
        cache.entries().count(),
        cache.decisions().count(),
    ) == (3, 3, 6)


def test_approximate_run_reuses_stored_entries(spark, tmp_path, six_requests):
    cache = SemanticCache(spark, str(tmp_path), [DOORMAN_FLAG], options=APPROXIMATE)
    cache.serve(six_requests.filter("request_id = 1"))
    decisions = cache.serve(six_requests).orderBy("request_id").collect()
    assert [row.answer_source for row in decisions] == [
        "stored",
        "stored",
        "model",
        "run",
        "stored",
        "model",
    ]
    assert [row.source_request_id for row in decisions] == [1, 1, 3, 3, 1, 6]


def test_failed_model_call_is_not_cached_as_false(spark, tmp_path, six_requests):
    failing_model = RecordingClient(tmp_path, fails_on=YES).model()
    with pytest.raises(Exception, match="unreachable"):
        SemanticCache(
            spark, str(tmp_path / "cache"), [DOORMAN_FLAG], model=failing_model
        ).serve(six_requests, "april")
    decisions = SemanticCache(spark, str(tmp_path / "cache"), [DOORMAN_FLAG]).serve(
        six_requests, "april"
    )
    assert collect_outcomes(decisions)[0] == (False, 1, 1.0, True)


def test_invalid_requests_are_recorded_as_rejected_once(spark, tmp_path):
    rows = [
        make_request(1, None),
        make_request(1, None),
        make_request(2, vector_at_angle(0), flag="retired"),
        make_request(3, [1.0]),
    ]
    cache = SemanticCache(spark, str(tmp_path), [DOORMAN_FLAG])
    for _ in range(2):
        assert cache.serve_by_month(make_df(spark, "flag_requests", rows)).isEmpty()
    assert column(cache.rejected(), "reason") == [
        "missing",
        "unknown_flag",
        "wrong_size",
    ]


def test_late_arriving_requests_for_processed_month_are_served(
    spark, tmp_path, six_requests
):
    cache = SemanticCache(spark, str(tmp_path), [DOORMAN_FLAG])
    cache.serve_by_month(six_requests.filter("request_id <= 3"))
    assert column(cache.serve_by_month(six_requests), "request_id") == [
        1,
        2,
        3,
        4,
        5,
        6,
    ]
    assert column(cache.entries(), "source_request_id") == [1, 3, 6]


def test_incremental_runs_within_month_match_single_batch(
    spark, tmp_path, large_data_dir
):
    flags = load_flags(spark, large_data_dir)
    march_requests = load_table(spark, large_data_dir, "flag_requests").filter(
        F.month("requested_at") == 3
    )
    incremental_cache, batch_cache = (
        SemanticCache(spark, str(tmp_path / name), flags)
        for name in ("in_parts", "at_once")
    )
    first_half_count = incremental_cache.serve_by_month(
        march_requests.filter(F.dayofmonth("requested_at") <= 15)
    ).count()
    decisions = incremental_cache.serve_by_month(march_requests)
    assert (
        0
        < first_half_count
        < decisions.count()
        == get_accepted_requests(march_requests, flags)
        .select("request_id")
        .distinct()
        .count()
    )
    assert collect_outcomes(decisions) == collect_outcomes(
        batch_cache.serve(march_requests)
    )


def test_monthly_runs_on_seeded_cache_match_sequential_replay(spark, tmp_path):
    vectors = clustered_vectors(7, 260)
    num_stored = 20
    entries = [
        (
            f"e{i:03d}",
            DOORMAN_FLAG.name,
            None,
            True,
            None if i > 15 else i // 2,
            vectors[i],
        )
        for i in range(num_stored)
    ]
    requests = [
        make_request(i, vectors[i], day=i // 3) for i in range(num_stored, len(vectors))
    ]
    cache = SemanticCache(spark, str(tmp_path), [DOORMAN_FLAG])
    cache.import_entries(
        get_active_entries(make_df(spark, ENTRY_SCHEMA, entries), cache.flags)
    )
    decisions = (
        cache.serve_by_month(make_df(spark, "flag_requests", requests))
        .orderBy("request_id")
        .collect()
    )
    actual = [
        (row.source_request_id or int(row.source_entry_id[1:]), row.similarity_score)
        for row in decisions
    ]
    assert actual == brute_force.replay_sequentially(
        vectors, DOORMAN_FLAG.threshold, num_stored
    )


@settings(max_examples=4, deadline=None, database=None)
@given(st.lists(st.integers(0, 12), min_size=15, max_size=30), st.integers(0, 30))
def test_two_batches_match_sequential_replay_at_any_split(
    spark, tmp_path_factory, angle_steps, split_index
):
    vectors = [vector_at_angle(10 * step) for step in angle_steps]
    rows = [make_request(i, vector) for i, vector in enumerate(vectors)]
    cache = SemanticCache(spark, str(tmp_path_factory.mktemp("cache")), [DOORMAN_FLAG])
    for batch in rows[:split_index], rows[split_index:]:
        cache.serve(make_df(spark, "flag_requests", batch))
    actual = (
        cache.decisions()
        .orderBy("request_id")
        .select("source_request_id", "similarity_score")
    )
    assert actual.collect() == brute_force.replay_sequentially(
        vectors, DOORMAN_FLAG.threshold
    )


def test_approximate_run_is_valid_with_at_most_five_percent_more_misses(
    spark, tmp_path
):
    flag = replace(DOORMAN_FLAG, threshold=0.99)
    vectors = clustered_vectors(9, 2_400)
    rows = [
        make_request(i, vector, YES if i % 2 else NO)
        for i, vector in enumerate(vectors)
    ]
    cache = SemanticCache(
        spark, str(tmp_path), [flag], options=replace(APPROXIMATE, head_rows=150)
    )
    decisions = cache.serve(make_df(spark, "flag_requests", rows)).collect()
    requests = {
        row["request_id"]: {**row, "answer": row["feature_text"] == YES} for row in rows
    }
    brute_force.assert_valid_decisions(decisions, requests, {flag.name: flag.threshold})
    assert all(row.source_request_id <= row.request_id for row in decisions)
    exact_misses = len(
        {
            source
            for source, _ in brute_force.replay_sequentially(vectors, flag.threshold)
        }
    )
    assert sum(not row.is_cache_hit for row in decisions) <= exact_misses * 1.05


@pytest.mark.parametrize(
    "text, threshold",
    [("?!", 0.9), ("doorman", 1.5)],
    ids=["no words", "unreachable threshold"],
)
def test_unmatchable_requests_always_miss(spark, tmp_path, text, threshold):
    rows = [(i, DOORMAN_FLAG.name, str(i), text, YES) for i in (1, 2, 2)]
    rows += [(i, PETS_FLAG.name, str(i), "cat", "") for i in (1, 2)]
    requests = make_df(
        spark,
        "request_id long, flag string, position string, feature_text string, prompt string",
        rows,
    )
    cache = SemanticCache(
        spark,
        str(tmp_path),
        [replace(DOORMAN_FLAG, threshold=threshold), PETS_FLAG],
        encoder=OFFLINE_ENCODER,
    )
    decisions = (
        cache.decide(requests)
        .orderBy("flag", "request_id")
        .select("answer_source", "feature_value")
    )
    assert decisions.collect() == [
        ("model", True),
        ("model", True),
        ("model", False),
        ("run", False),
    ]


def test_refresh_with_new_model_corrects_entries_and_served_decisions(spark, tmp_path):
    texts = {"a": YES, "b": YES, "c": NO, "d": None}
    entries = [
        (
            entry_id,
            DOORMAN_FLAG.name,
            texts[entry_id],
            False,
            1.0,
            vector_at_angle(40 * i),
        )
        for i, entry_id in enumerate(texts)
    ]
    paths = (str(tmp_path / "cache"), str(tmp_path / "served"))
    client = RecordingClient(tmp_path)
    cache = SemanticCache(spark, paths[0], [DOORMAN_FLAG])
    decisions_table = open_decisions_table(spark, paths[1])
    cache.import_entries(
        get_active_entries(make_df(spark, ENTRY_SCHEMA, entries), cache.flags)
    )
    decisions_table.merge(
        make_df(
            spark,
            "request_id long, entry_id string, feature_value boolean",
            [(1, "a", False)],
        )
    )
    with pytest.raises(Exception, match="unreachable"):
        refresh_answers(
            spark, RecordingClient(tmp_path, fails_on="doorman").model(), *paths
        )
    report = (
        refresh_answers(spark, client.model(), *paths)
        .orderBy("entry_id")
        .select("status", "corrected_decisions")
    )
    assert report.collect() == [
        ("corrected", 1),
        ("corrected", 0),
        ("confirmed", 0),
        ("no_text", 0),
    ]
    assert client.calls() == [YES, NO] and decisions_table.read().collect() == [
        (1, "a", True)
    ]
    files_before = sorted(tmp_path.rglob("*.parquet"))
    assert "corrected" not in column(
        refresh_answers(spark, client.model(), *paths), "status"
    )
    assert sorted(tmp_path.rglob("*.parquet")) == files_before
    assert column(
        cache.serve(
            make_df(spark, "flag_requests", [make_request(2, vector_at_angle(1))])
        ),
        "feature_value",
    ) == [True]


def test_cache_rejects_mismatched_encoder(spark, tmp_path):
    SemanticCache(spark, str(tmp_path), [DOORMAN_FLAG], encoder=OFFLINE_ENCODER)
    with pytest.raises(ValueError, match="was created with"):
        SemanticCache(
            spark,
            str(tmp_path),
            [DOORMAN_FLAG],
            encoder=WordCountEncoder(word_pattern=r"\w+"),
        )


def test_lookup_picks_most_similar_active_entry_with_ties_to_oldest(spark):
    entries = [
        ("undated", DOORMAN_FLAG.name, None, False, None, vector_at_angle(5)),
        ("b", DOORMAN_FLAG.name, None, False, 7.5, vector_at_angle(5, length=2)),
        ("a", DOORMAN_FLAG.name, None, True, 7.5, vector_at_angle(5)),
        ("farther", DOORMAN_FLAG.name, None, False, 1.0, vector_at_angle(9)),
        ("unanswered", DOORMAN_FLAG.name, None, None, 1.0, vector_at_angle(0)),
        ("other flag", PETS_FLAG.name, None, False, 1.0, vector_at_angle(0)),
    ]
    requests = [
        make_request(1, vector_at_angle(0)),
        make_request(1, vector_at_angle(0)),
        make_request(2, vector_at_angle(60)),
        make_request(3, None),
    ]
    actual = look_up(
        make_df(spark, "flag_requests", requests),
        make_df(spark, ENTRY_SCHEMA, entries),
        [DOORMAN_FLAG, PETS_FLAG],
    )
    expected = [(1, "hit", "a"), (2, "miss", None), (3, "rejected", None)]
    assert (
        sorted(actual.select("request_id", "outcome", "entry_id").collect()) == expected
    )
