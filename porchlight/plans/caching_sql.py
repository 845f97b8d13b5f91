"""DuckDB SQL equivalents of :mod:`porchlight.plans.caching`, run against views named after the input tables."""

from porchlight.plans.texts_sql import FEATURE_TEXTS, KEYWORD_ANSWER, WORD_COUNTS

IS_VALID_EMBEDDING = """
(len(embedding) = 384 AND len(list_filter(embedding, lambda x: isfinite(x))) = 384
 AND len(list_filter(embedding, lambda x: x <> 0)) > 0)
"""
SCORE = "round(list_cosine_similarity(a.embedding::DOUBLE[], b.embedding::DOUBLE[]), 9)"

# Replays the cache sequentially with a recursive CTE. Expects an `items` relation with columns space, step,
# similarity_threshold, embedding and is_stored (true for seed entries). Defines a `decisions` relation
# containing each non-seed item with is_cache_hit, similarity_score and its source item.
SEQUENTIAL_REPLAY_CTES = f"""
close AS MATERIALIZED (
    SELECT a.space, a.step, b.step AS earlier, {SCORE} AS score
    FROM items a JOIN items b ON a.space = b.space AND b.step < a.step
    WHERE NOT a.is_stored AND score >= a.similarity_threshold
), candidates AS MATERIALIZED (
    SELECT space, step, list(earlier) AS steps FROM items LEFT JOIN close USING (space, step) GROUP BY ALL
), walk(space, step, entries) AS (
    SELECT DISTINCT space, 0::BIGINT, []::BIGINT[] FROM items
    UNION ALL
    SELECT c.space, c.step, if(list_has_any(entries, steps), entries, list_append(entries, c.step))
    FROM walk JOIN candidates c ON c.space = walk.space AND c.step = walk.step + 1
), best AS (
    FROM close SEMI JOIN (SELECT space, entries[-1] AS earlier FROM walk) USING (space, earlier)
    QUALIFY row_number() OVER (PARTITION BY space, step ORDER BY score DESC, earlier) = 1
), decisions AS (
    SELECT items.*, earlier IS NOT NULL AS is_cache_hit, coalesce(score, 1.0) AS similarity_score, source
    FROM items LEFT JOIN best USING (space, step)
    JOIN items source ON source.space = items.space AND source.step = coalesce(earlier, items.step)
    WHERE NOT items.is_stored
)
"""

HANDLED_REQUESTS = f"""
SELECT *, {KEYWORD_ANSWER} AS answer, row_number() OVER (PARTITION BY flag ORDER BY requested_at, request_id) AS turn
FROM (SELECT DISTINCT *, feature_text AS prompt FROM flag_requests WHERE {IS_VALID_EMBEDDING}) JOIN flag_configs USING (flag)
"""

LIVE_ENTRIES = f"""
SELECT *, row_number() OVER (ORDER BY written_epoch NULLS LAST, entry_id) AS age
FROM cache_entries JOIN flag_configs USING (flag) WHERE {IS_VALID_EMBEDDING} AND feature_value IS NOT NULL
"""

CACHE_DECISIONS = f"""
WITH RECURSIVE items AS (
    SELECT *, flag AS space, turn AS step, false AS is_stored FROM ({HANDLED_REQUESTS})
), {SEQUENTIAL_REPLAY_CTES}
SELECT request_id, flag, source.answer AS feature_value, is_cache_hit, similarity_score,
       source.request_id AS source_request_id
FROM decisions
"""

DECISIONS_AFTER_STORED_ENTRIES = f"""
WITH RECURSIVE items AS (
    SELECT *, flag AS space, age IS NOT NULL AS is_stored,
           row_number() OVER (PARTITION BY flag ORDER BY age NULLS LAST, turn) AS step
    FROM (SELECT *, feature_value AS answer FROM ({LIVE_ENTRIES}) UNION ALL BY NAME {HANDLED_REQUESTS})
), {SEQUENTIAL_REPLAY_CTES}
SELECT request_id, flag, source.answer AS feature_value, is_cache_hit, similarity_score,
       source.entry_id AS source_entry_id, source.request_id AS source_request_id
FROM decisions
"""

CACHE_STATISTICS = f"""
SELECT flag, count(*) FILTER (is_cache_hit) AS hits, count(*) FILTER (NOT is_cache_hit) AS misses,
       coalesce(hits / nullif(hits + misses, 0), 0) AS hit_rate
FROM flag_configs LEFT JOIN ({CACHE_DECISIONS}) USING (flag) GROUP BY flag
"""

SECOND_RUN = f"""
WITH first_run AS (
    FROM ({CACHE_DECISIONS}) JOIN ({HANDLED_REQUESTS}) USING (request_id, flag)
), scored AS MATERIALIZED (
    SELECT a.request_id, a.flag, a.feature_value AS first_value, b.request_id AS second_source_id,
           b.feature_value AS second_value, {SCORE} AS second_score, b.turn
    FROM first_run a JOIN first_run b ON a.flag = b.flag AND NOT b.is_cache_hit
)
SELECT * EXCLUDE (turn), first_value <> second_value AS changed
FROM scored QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY second_score DESC, turn) = 1
"""

THRESHOLD_SWEEP = f"""
WITH RECURSIVE trials AS (
    SELECT flag, unnest([0.80, 0.85, 0.90, 0.95, 0.99]::DOUBLE[]) AS similarity_threshold FROM flag_configs
), items AS (
    SELECT trials.*, trials AS space, turn AS step, embedding, answer, false AS is_stored
    FROM trials JOIN ({HANDLED_REQUESTS}) USING (flag)
), {SEQUENTIAL_REPLAY_CTES}
SELECT flag, similarity_threshold AS threshold,
       count(*) FILTER (is_cache_hit) AS hits, count(*) FILTER (NOT is_cache_hit) AS misses,
       count(*) FILTER (source.answer <> answer) AS wrong_hits, coalesce(hits / nullif(hits + misses, 0), 0) AS hit_rate
FROM trials LEFT JOIN decisions USING (flag, similarity_threshold) GROUP BY flag, similarity_threshold
"""

BEST_MATCHING_ENTRIES = f"""
SELECT request_id, a.feature_text, requested_at, entry_id, feature_value, {SCORE} AS similarity_score
FROM ({HANDLED_REQUESTS}) a JOIN ({LIVE_ENTRIES}) b USING (flag)
WHERE similarity_score >= a.similarity_threshold
QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY similarity_score DESC, age) = 1
"""

LOOKUP_OUTCOMES = f"""
SELECT request_id, flag,
       CASE WHEN turn IS NULL THEN 'rejected' WHEN entry_id IS NULL THEN 'miss' ELSE 'hit' END AS outcome,
       entry_id, feature_value, similarity_score
FROM (SELECT DISTINCT request_id, flag FROM flag_requests)
LEFT JOIN ({HANDLED_REQUESTS}) USING (request_id, flag) LEFT JOIN ({BEST_MATCHING_ENTRIES}) USING (request_id)
"""

ENTRY_USAGE = f"""
SELECT entry_id, flag, count(request_id) AS hits, count(DISTINCT hit.feature_text) AS distinct_texts,
       min(similarity_score) AS lowest_score, max(requested_at) AS last_hit_at
FROM cache_entries LEFT JOIN ({BEST_MATCHING_ENTRIES}) hit USING (entry_id) GROUP BY ALL
"""

ENTRY_PAIRS = f"""
SELECT a.*, b.entry_id AS other_id, b.age AS other_age, a.feature_value = b.feature_value AS agrees, {SCORE} AS score
FROM ({LIVE_ENTRIES}) a JOIN ({LIVE_ENTRIES}) b USING (flag)
"""

CONFLICTS = f"""
SELECT entry_id, flag, feature_value, count(*) AS rivals,
       first(other_id ORDER BY score DESC, other_age) AS closest_rival_id, max(score) AS similarity_score
FROM ({ENTRY_PAIRS}) WHERE NOT agrees AND score >= similarity_threshold GROUP BY ALL
"""

REDUNDANT_ENTRIES = f"""
WITH RECURSIVE items AS (
    SELECT *, struct_pack(flag, feature_value) AS space, false AS is_stored,
           row_number() OVER (PARTITION BY flag, feature_value ORDER BY age) AS step
    FROM ({LIVE_ENTRIES})
), {SEQUENTIAL_REPLAY_CTES}
SELECT entry_id, flag, NOT is_cache_hit AS is_kept, if(is_cache_hit, source.entry_id, NULL) AS covered_by
FROM decisions
"""

SUGGESTED_THRESHOLDS = f"""
WITH passing AS (
    SELECT flag, level / 100 AS suggested_threshold, count(*) AS pairs, count(*) FILTER (agrees) AS agreeing_pairs
    FROM ({ENTRY_PAIRS}) JOIN range(50, 100) levels(level) ON score >= level / 100
    WHERE age < other_age GROUP BY flag, level HAVING agreeing_pairs * 100 >= pairs * 85
    QUALIFY row_number() OVER (PARTITION BY flag ORDER BY level) = 1
)
SELECT flag, similarity_threshold AS current_threshold, suggested_threshold, pairs, agreeing_pairs
FROM flag_configs LEFT JOIN passing USING (flag)
"""

STORED_ANSWERS = """
SELECT flag, feature_text, is_enabled, count(*) AS merged_entries,
       first(feature_value ORDER BY written_epoch NULLS LAST, entry_id) AS stored_answer
FROM cache_entries JOIN flag_configs USING (flag)
WHERE feature_text IS NOT NULL AND feature_value IS NOT NULL GROUP BY ALL
"""

REENCODED_ENTRIES = f"""
SELECT flag, feature_text, stored_answer AS feature_value, merged_entries, {WORD_COUNTS} AS embedding
FROM (SELECT *, feature_text AS text FROM ({STORED_ANSWERS}))
"""

EXACT_CALL_BUDGET = f"""
SELECT flag, grouping(lp_provider_id) = 1 AS all_feeds, lp_provider_id, count(*) AS row_count,
       count(DISTINCT feature_text) AS distinct_texts
FROM listing_versions JOIN ({FEATURE_TEXTS}) USING (event_id) GROUP BY flag, ROLLUP (lp_provider_id)
"""

REFRESHED_ANSWERS = f"""
SELECT entry_id, flag, old_value, feature_value,
       CASE WHEN prompt IS NULL THEN 'no_text' WHEN old_value = feature_value THEN 'confirmed'
            ELSE 'corrected' END AS status,
       if(old_value = feature_value, 0, hits) AS corrected_decisions
FROM (
    SELECT *, if(prompt IS NULL, old_value, {KEYWORD_ANSWER}) AS feature_value
    FROM (SELECT entry_id, flag, feature_value AS old_value, feature_text AS prompt FROM ({LIVE_ENTRIES}))
) JOIN ({ENTRY_USAGE}) USING (entry_id, flag)
"""
