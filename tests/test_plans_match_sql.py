"""Compare every plan that can be expressed in SQL with its DuckDB reference query."""

from collections import Counter

import pytest

from porchlight.models.answerers import HostedChatClient
from porchlight.models.encoders import SentenceEncoder
from porchlight.plans import (
    answers,
    answers_sql,
    caching,
    caching_sql,
    common,
    history,
    history_sql,
    inventory,
    inventory_sql,
    search,
    search_sql,
    tables,
    tables_sql,
    texts,
    texts_sql,
)
from porchlight.session import session_settings
from tests.helpers import assert_matches_sql

SQL_BY_PLAN = {
    history.active_snapshot: history_sql.ACTIVE_SNAPSHOT,
    history.listing_lookup: history_sql.REQUESTED_HISTORIES,
    history.sql_scan: history_sql.FEED_ACTIVITY,
    history.schema_projection: history_sql.PROJECTED_HISTORY,
    history.latest_event_times: history_sql.LATEST_EVENT_TIMES,
    history.latest_version_join: history_sql.LATEST_VERSIONS,
    history.feed_status_filter: history_sql.ACTIVE_LATEST_ROWS,
    history.rows_with_amenities: history_sql.ROWS_WITH_AMENITIES,
    history.version_rejoin: history_sql.REJOINED_VERSIONS,
    history.dedup_keep_last: history_sql.LAST_ROWS,
    history.ordered_pages: history_sql.PAGES,
    history.ordered_page: history_sql.FIRST_PAGE,
    history.snapshot_funnel: history_sql.FUNNEL,
    history.snapshot_backfill: history_sql.MONTHLY_SNAPSHOTS,
    history.listing_identity_groups: history_sql.IDENTITY_GROUPS,
    texts.feature_text: texts_sql.FEATURE_TEXTS,
    texts.prompt_render: texts_sql.PROMPTS,
    texts.flag_fanout: texts_sql.CURRENT_FLAG_INPUTS,
    texts.keyword_classify: texts_sql.KEYWORD_ANSWERS,
    texts.listing_text: texts_sql.SEARCH_TEXTS,
    texts.stable_ids: texts_sql.LISTING_IDS,
    texts.embed_text: texts_sql.TEXT_VECTORS,
    answers.model_classify: answers_sql.DISTINCT_PROMPT_REPLIES,
    answers.resume_model_calls: answers_sql.RESUMED_ANSWERS,
    answers.response_to_flag: answers_sql.REPLY_VALUES,
    answers.tag_arrays: answers_sql.LOGGED_TAGS,
    answers.flag_map: answers_sql.LOGGED_FLAG_VALUES,
    answers.model_reply_audit: answers_sql.REPLY_AUDIT,
    caching.semantic_cache: caching_sql.CACHE_DECISIONS,
    caching.semantic_cache_incremental: caching_sql.DECISIONS_AFTER_STORED_ENTRIES,
    caching.cache_stats: caching_sql.CACHE_STATISTICS,
    caching.cache_second_run: caching_sql.SECOND_RUN,
    caching.cache_threshold_sweep: caching_sql.THRESHOLD_SWEEP,
    caching.similarity_lookup: caching_sql.LOOKUP_OUTCOMES,
    caching.cache_entry_usage: caching_sql.ENTRY_USAGE,
    caching.cache_conflicts: caching_sql.CONFLICTS,
    caching.cache_compaction: caching_sql.REDUNDANT_ENTRIES,
    caching.cache_answer_refresh: caching_sql.REFRESHED_ANSWERS,
    caching.threshold_calibration: caching_sql.SUGGESTED_THRESHOLDS,
    search.index_listings: search_sql.INDEXED_LISTINGS,
    search.index_and_search: search_sql.TEXT_SEARCH_RESULTS,
    search.search_collection_sync: search_sql.COLLECTION_CHANGES,
    search.vector_upsert: search_sql.COLLECTION,
    search.vector_validation: search_sql.INVALID_VECTORS,
    search.semantic_search: search_sql.SEARCH_RESULTS,
    search.tag_filtered_search: search_sql.FILTERED_SEARCH_RESULTS,
    search.similar_listings: search_sql.SIMILAR_LISTINGS,
    tables.schema_evolving_append: tables_sql.EVOLVED_TABLE,
    tables.table_overwrite: tables_sql.REPLACED_TABLE,
    tables.partition_overwrite: tables_sql.TABLE_WITH_REFRESHED_FEED,
    tables.current_listings_merge: tables_sql.MERGED_LATEST_ROWS,
    inventory.object_uri_split: inventory_sql.SPLIT_MANIFEST,
    inventory.object_exists_join: inventory_sql.OBJECT_EXISTENCE,
    inventory.partition_sizes: inventory_sql.RANKED_DIRECTORIES,
    inventory.table_storage_report: inventory_sql.STORAGE_REPORT,
    inventory.table_size_totals: inventory_sql.TABLE_TOTALS,
    inventory.unowned_storage: inventory_sql.UNOWNED_FOLDERS,
    inventory.media_reconciliation: inventory_sql.MEDIA_PROBLEMS,
}


@pytest.mark.parametrize("plan", SQL_BY_PLAN, ids=lambda plan: plan.__name__)
def test_plan_matches_sql(spark, data_dir, duck, plan):
    assert_matches_sql(plan(spark, data_dir), duck, SQL_BY_PLAN[plan])


def test_session_config_overrides_offline_models(spark):
    with session_settings(
        spark,
        {
            common.SENTENCE_MODEL_CONF_KEY: "an-encoder",
            common.CHAT_MODEL_CONF_KEY: "a-model",
        },
    ):
        encoder, (name, model) = common.get_configured_encoder(
            spark
        ), common.get_configured_model(spark)
    assert encoder == SentenceEncoder("an-encoder")
    assert (model.connect.func, model.connect.args) == (
        HostedChatClient,
        (name,),
    ) and name == "a-model"


def test_appended_dataset_contains_full_history(spark, data_dir, duck):
    feeds_df = tables.parquet_dataset_write(spark, data_dir)
    assert_matches_sql(
        feeds_df.drop("file_count", "max_file_rows"), duck, tables_sql.DATASET_CONTENTS
    )
    assert all(
        feed.max_file_rows <= feed.row_count <= feed.file_count * feed.max_file_rows
        for feed in feeds_df.collect()
    )


def test_relocated_dataset_is_consistent_across_three_read_methods(
    spark, data_dir, duck
):
    stats_df = tables.dataset_relocation(spark, data_dir)
    assert_matches_sql(
        stats_df.drop("file_count", "total_size_bytes"),
        duck,
        tables_sql.RELOCATED_CONTENTS,
    )
    stats_counts = Counter(
        row[1:] for row in stats_df.filter("file_count = 1").collect()
    )
    assert set(stats_counts.values()) == {3} and stats_counts.total() == len(
        duck.sql(tables_sql.RELOCATED_CONTENTS)
    )


def test_reencoded_cache_keeps_oldest_answer_per_text(spark, data_dir, duck):
    entries_df = caching.cache_reencode(spark, data_dir)
    assert_matches_sql(entries_df.drop("entry_id"), duck, caching_sql.REENCODED_ENTRIES)
    id_rows = sorted(entries_df.select("entry_id", "flag", "feature_text").collect())
    assert len({row.entry_id for row in id_rows}) == len(id_rows)
    assert id_rows == sorted(
        caching.cache_reencode(spark, data_dir)
        .select("entry_id", "flag", "feature_text")
        .collect()
    )
