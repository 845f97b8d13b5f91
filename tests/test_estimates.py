"""Tests that approximate and model-based results stay within error bounds of the exact results."""

import numpy as np
import pytest

from porchlight.learning.classifiers import classify_entries, classify_texts
from porchlight.learning.clusters import cluster_entries
from porchlight.plans import (
    caching,
    caching_sql,
    inventory,
    inventory_sql,
    learning,
    learning_sql,
    search,
    search_sql,
)
from porchlight.plans.common import load_collection_entries
from porchlight.sources.inputs import load_table
from porchlight.vectors.index import SearchIndex
from tests import brute_force
from tests.builders import (
    DOORMAN_FLAG,
    ENTRY_SCHEMA,
    PETS_FLAG,
    vector_at_angle,
    make_df,
)
from tests.helpers import assert_matches_sql, column, open_tables


def folder_and_query_runner(request):
    folder = request.getfixturevalue(request.param)
    connection = open_tables(folder)
    return folder, lambda sql: connection.sql(sql).to_arrow_table().to_pylist()


@pytest.fixture(scope="module", params=["data_dir", "large_data_dir"])
def tables(request):
    return folder_and_query_runner(request)


@pytest.fixture(scope="module", params=["small_data_dir", "data_dir", "large_data_dir"])
def every_size(request):
    return folder_and_query_runner(request)


def assert_high_recall(results, probes, entries, exclude_self):
    """Assert five ranked (probe, rank, entry, score) rows per probe, with exact scores and recall@5 of at least 0.9."""
    probe_index, entry_index = (
        {key: i for i, key in enumerate(side)} for side in (probes, entries)
    )
    exact_scores = brute_force.cosine_scores(
        list(probes.values()), list(entries.values())
    )
    if exclude_self:
        np.fill_diagonal(exact_scores, -2)
    fifth_best = np.sort(exact_scores, axis=1)[:, -5]
    results = sorted(results, key=lambda row: (row[0], -row[3], row[2]))
    assert [row[:2] for row in results] == [
        (key, rank) for key in sorted(probes) for rank in range(1, 6)
    ]
    assert len({(key, entry) for key, _, entry, _ in results}) == len(results)
    assert all(
        score == exact_scores[probe_index[key], entry_index[entry]]
        for key, _, entry, score in results
    )
    assert (
        np.mean([score >= fifth_best[probe_index[key]] for key, _, _, score in results])
        >= 0.9
    )


def count_model_and_baseline_errors(predictions, label_col):
    """Yield each flag's test error counts for the model and for a baseline predicting the majority training class."""
    for _, rows in predictions.groupby("flag"):
        train, test = (rows[rows.data_split == split] for split in ("train", "test"))
        yield (test.predicted != test[label_col]).sum(), (
            test[label_col] != (train[label_col].mean() >= 0.5)
        ).sum()


def converged_k_means_cost(points, num_clusters):
    centers = points[
        np.random.default_rng(0).choice(len(points), num_clusters, replace=False)
    ]
    for _ in range(200):
        assignments = ((centers**2).sum(axis=1) - 2 * points @ centers.T).argmin(axis=1)
        centers = np.array(
            [points[assignments == i].mean(axis=0) for i in range(num_clusters)]
        )
    return ((points - centers[assignments]) ** 2).sum()


def test_approximate_lookup_has_no_false_hits_and_high_recall(spark, every_size):
    folder, run_query = every_size
    exact = {row["request_id"]: row for row in run_query(caching_sql.LOOKUP_OUTCOMES)}
    vectors = {
        row["request_id"]: row["embedding"] for row in run_query("FROM flag_requests")
    }
    entries = {row["entry_id"]: row for row in run_query(caching_sql.LIVE_ENTRIES)}
    actual = caching.approx_similarity_lookup(spark, folder).collect()
    assert sorted(row.request_id for row in actual) == sorted(exact)
    assert all(
        (row.outcome == "rejected") == (exact[row.request_id]["outcome"] == "rejected")
        for row in actual
    )
    hits = [row for row in actual if row.outcome == "hit"]
    for row in hits:
        entry = entries[row.entry_id]
        score = brute_force.cosine_scores(
            [vectors[row.request_id]], [entry["embedding"]]
        )[0, 0]
        assert (row.flag, row.feature_value) == (entry["flag"], entry["feature_value"])
        assert row.similarity_score == score >= entry["similarity_threshold"]
    assert len(hits) >= 0.95 * sum(row["outcome"] == "hit" for row in exact.values())


def test_approximate_cache_is_valid_with_at_most_ten_percent_more_misses(
    spark, every_size
):
    folder, run_query = every_size
    requests = {
        row["request_id"]: row for row in run_query(caching_sql.HANDLED_REQUESTS)
    }
    thresholds = {row["flag"]: row["similarity_threshold"] for row in requests.values()}
    decisions = caching.approx_semantic_cache(spark, folder).collect()
    brute_force.assert_valid_decisions(decisions, requests, thresholds)
    assert all(
        requests[row.source_request_id]["turn"] <= requests[row.request_id]["turn"]
        for row in decisions
    )
    for flag, threshold in thresholds.items():
        flag_requests = sorted(
            (row for row in requests.values() if row["flag"] == flag),
            key=lambda row: row["turn"],
        )
        exact_misses = {
            source
            for source, _ in brute_force.replay_sequentially(
                [row["embedding"] for row in flag_requests], threshold
            )
        }
        assert sum(
            row.flag == flag and not row.is_cache_hit for row in decisions
        ) <= 1.1 * len(exact_misses)


def test_indexed_search_has_high_recall(spark, every_size):
    folder, run_query = every_size
    valid_queries = run_query(
        f"FROM search_queries WHERE {caching_sql.IS_VALID_EMBEDDING}"
    )
    query_vectors = {row["query_id"]: row["embedding"] for row in valid_queries}
    entries = {
        row["lp_listing_id"]: row["embedding"]
        for row in run_query(search_sql.COLLECTION)
    }
    assert_high_recall(
        search.approx_semantic_search(spark, folder).collect(),
        query_vectors,
        entries,
        False,
    )


def test_index_scores_far_fewer_pairs_than_full_scan(spark, large_data_dir, tmp_path):
    entries = load_collection_entries(spark, large_data_dir)
    index = SearchIndex(spark, str(tmp_path))
    index.build(entries)
    probes, targets = index.candidates(
        load_table(spark, large_data_dir, "search_queries")
    )
    assert (
        probes.join(targets, "space").count()
        < probes.select("key").distinct().count() * entries.count() / 3
    )


def test_approximate_neighbors_have_high_recall(spark, every_size):
    folder, run_query = every_size
    entries = {
        row["lp_listing_id"]: row["embedding"]
        for row in run_query(search_sql.COLLECTION)
    }
    assert_high_recall(
        search.approx_similar_listings(spark, folder).collect(), entries, entries, True
    )


def test_call_budget_is_within_five_percent(spark, tables):
    folder, run_query = tables
    exact = map(dict.values, run_query(caching_sql.EXACT_CALL_BUDGET))
    estimates = {
        row[:4]: row.distinct_texts
        for row in caching.approx_model_call_budget(spark, folder).collect()
    }
    assert estimates == {
        tuple(group_key): pytest.approx(distinct_texts, rel=0.05)
        for *group_key, distinct_texts in exact
    }


def test_size_quantiles_are_within_one_percent_rank_error(spark, tables):
    folder, run_query = tables
    exact = run_query(inventory_sql.FILE_SIZES)
    estimates = {
        row[:2]: row[2:]
        for row in inventory.approx_file_size_quantiles(spark, folder).collect()
    }
    assert len(estimates) == len(exact)
    for database, table, sizes in map(dict.values, exact):
        count, *quantiles = estimates[database, table]
        assert count == len(sizes)
        for probability, size in zip((0.1, 0.5, 0.9, 0.99), quantiles):
            assert size in sizes
            assert np.less(sizes, size).sum() - 1 <= (probability + 0.01) * count
            assert np.less_equal(sizes, size).sum() + 1 >= (probability - 0.01) * count


def test_clusters_have_low_cost_and_correct_centroid_distances(spark, tables):
    folder, run_query = tables
    vectors = {
        row["lp_listing_id"]: row["embedding"]
        for row in run_query(search_sql.COLLECTION)
    }
    members = learning.listing_vector_clusters(spark, folder).toPandas()
    assert (
        sorted(members.lp_listing_id) == sorted(vectors)
        and members.cluster_id.between(0, 15).all()
    )
    points = np.array([vectors[listing_id] for listing_id in members.lp_listing_id])
    points /= np.linalg.norm(points, axis=1, keepdims=True)
    _, assignments, sizes = np.unique(
        members.cluster_id, return_inverse=True, return_counts=True
    )
    distances = np.stack(
        [
            ((points - points[assignments == i].mean(axis=0)) ** 2).sum(axis=1)
            for i in range(len(sizes))
        ],
        1,
    )
    assert np.allclose(
        members.squared_distance,
        distances[np.arange(len(assignments)), assignments],
        rtol=0,
        atol=1e-12,
    )
    assert (members.cluster_size == sizes[assignments]).all() and (
        distances.argmin(axis=1) == assignments
    ).mean() >= 0.9
    assert members.squared_distance.sum() <= 1.1 * converged_k_means_cost(points, 16)


def test_text_classifiers_beat_majority_baseline_on_held_out_versions(
    spark, large_data_dir
):
    predictions = (
        learning.distilled_text_classifier(spark, large_data_dir).toArrow().to_pandas()
    )
    errors, baseline_errors = np.sum(
        list(count_model_and_baseline_errors(predictions, "label")), axis=0
    )
    assert errors <= 0.6 * baseline_errors
    assert (
        not predictions.duplicated(["event_id", "flag"]).any()
        and predictions.probability.between(0, 1).all()
    )


def test_text_classifiers_use_latest_unambiguous_reply_as_label(spark, data_dir, duck):
    predictions = learning.distilled_text_classifier(spark, data_dir)
    assert_matches_sql(
        predictions.drop("probability", "predicted"), duck, learning_sql.VERSION_LABELS
    )


def test_vector_classifiers_score_every_active_entry(spark, data_dir, duck):
    predictions = learning.cache_vector_classifier(spark, data_dir)
    assert_matches_sql(
        predictions.drop("probability", "predicted", "is_suspect"),
        duck,
        learning_sql.ENTRY_SPLITS,
    )


def test_vector_classifiers_beat_majority_baseline_on_held_out_entries(
    spark, large_data_dir
):
    predictions = learning.cache_vector_classifier(spark, large_data_dir).toPandas()
    assert all(
        errors <= baseline_errors / 2
        for errors, baseline_errors in count_model_and_baseline_errors(
            predictions, "feature_value"
        )
    )


def test_encoder_fine_tuning_reduces_wrong_hits_on_held_out_versions(
    spark, large_data_dir
):
    metrics = learning.domain_encoder_training(spark, large_data_dir).toPandas()
    by_flag = metrics.pivot(index="flag", columns="encoder", values="wrong_hits")
    assert (by_flag.tuned < by_flag.base).all(), by_flag
    totals = metrics.groupby("encoder").sum()
    assert totals.wrong_hits["tuned"] <= 0.75 * totals.wrong_hits["base"]
    assert totals.hits["tuned"] >= 0.95 * totals.hits["base"]


def test_text_classifiers_fit_on_training_split_only(spark, tmp_path):
    rows = [
        (1, "always/no", "gate", False, "train"),
        (2, "always/no", "gate", True, "test"),
        (3, "always/no", "", None, "unlabeled"),
        (4, "mixed", "pets", True, "train"),
        (5, "mixed", "no pets", False, "train"),
        (6, "mixed", "pets", False, "test"),
        (7, "untrained", "pool", True, "test"),
    ]
    labeled_df = make_df(
        spark,
        "event_id long, flag string, feature_text string, label boolean, data_split string",
        rows,
    )
    predicted = dict(
        classify_texts(labeled_df, str(tmp_path))
        .select("event_id", "predicted")
        .collect()
    )
    assert predicted == {1: False, 2: False, 3: False, 4: True, 5: False, 6: True}


def test_only_flags_with_training_entries_are_classified(spark):
    entries = [
        ("a", DOORMAN_FLAG.name, None, True, None, vector_at_angle(0)),
        ("0", DOORMAN_FLAG.name, None, False, None, vector_at_angle(0)),
    ]
    entries += [("1", PETS_FLAG.name, None, True, None, vector_at_angle(0))]
    predictions = classify_entries(
        make_df(spark, ENTRY_SCHEMA, entries), [DOORMAN_FLAG, PETS_FLAG]
    )
    assert sorted(predictions.select("entry_id", "is_suspect").collect()) == [
        ("0", True),
        ("a", False),
    ]


@pytest.mark.parametrize("size", [0, 1, 3])
def test_fewer_entries_than_clusters(spark, tmp_path, size):
    entries = make_df(
        spark,
        "id int, embedding array<float>",
        [(i, vector_at_angle(40 * i, 2)) for i in range(size)],
    )
    assert (
        column(cluster_entries(entries, str(tmp_path)), "squared_distance")
        == [0] * size
    )
