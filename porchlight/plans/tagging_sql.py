"""DuckDB SQL equivalents of :mod:`porchlight.plans.tagging`, run against views named after the input tables."""

from porchlight.plans.caching_sql import (
    IS_VALID_EMBEDDING,
    SEQUENTIAL_REPLAY_CTES,
    STORED_ANSWERS,
)
from porchlight.plans.history_sql import (
    AS_LOADED_BEFORE_OCTOBER,
    ID_COLUMNS_SQL,
    IS_LATEST_VERSION,
    NUMBERED_LISTINGS,
    OLDEST_FIRST,
    REQUESTED_ROWS,
    VERSION_WITH_AMENITIES_COLUMNS_SQL,
)
from porchlight.plans.texts_sql import (
    CURRENT_QUESTIONS,
    LISTING_QUESTIONS,
    VERSION_QUESTIONS,
    WORD_COUNTS,
)

_TAGS = "list(flag ORDER BY flag_order) FILTER (source.keyword_answer) AS lp_custom_filter_tags"
_ASKED_FLAGS = "coalesce(list(flag ORDER BY flag_order) FILTER (NOT is_cache_hit), []) AS asked_flags"


def _build_decisions_cte(questions_sql: str, order: str = OLDEST_FIRST) -> str:
    """Build a WITH clause that computes the cache hit or miss decision for each question.

    Rows with a null ``event_id`` are treated as existing cache entries.
    """
    return f"""
    WITH RECURSIVE items AS MATERIALIZED (
        SELECT *, flag AS space, event_id IS NULL AS is_stored,
               row_number() OVER (PARTITION BY flag ORDER BY {order}) AS step
        FROM (SELECT *, {WORD_COUNTS} AS embedding FROM (SELECT *, feature_text AS text FROM ({questions_sql})))
        WHERE {IS_VALID_EMBEDDING}
    ), {SEQUENTIAL_REPLAY_CTES}
    """


TAGGED_FEED = f"""
{_build_decisions_cte(f"FROM ({CURRENT_QUESTIONS}) WHERE is_enabled AND lp_provider_id = 'feed-alder'")}
SELECT {VERSION_WITH_AMENITIES_COLUMNS_SQL}, {_TAGS}, {_ASKED_FLAGS} FROM decisions GROUP BY ALL
"""

TAGGED_TABLE = f"""
{_build_decisions_cte(f"FROM ({CURRENT_QUESTIONS}) WHERE is_enabled")}
SELECT event_id, lp_listing_id, listing_id, lp_listing_status, event_modification_timestamp, lp_processed_timestamp,
       list_price, bedrooms_total, city, public_remarks, security_features, building_features, interior_features,
       exterior_features, lot_features, pool_features, pet_policy, rules_and_regulations, kitchen_features,
       {_TAGS}, lp_provider_id
FROM decisions GROUP BY ALL
"""

ALL_FEEDS_TAGGED = f"{_build_decisions_cte(CURRENT_QUESTIONS)} SELECT {ID_COLUMNS_SQL}, {_TAGS}, {_ASKED_FLAGS} FROM decisions GROUP BY ALL"

_STORED_THEN_CURRENT = f"FROM ({STORED_ANSWERS} UNION ALL BY NAME FROM ({CURRENT_QUESTIONS})) WHERE is_enabled"

DECISIONS_WITH_STORED_CACHE = f"""
{_build_decisions_cte(_STORED_THEN_CURRENT, f"event_id IS NOT NULL, {OLDEST_FIRST}, feature_text")}
SELECT event_id, flag, coalesce(source.stored_answer, source.keyword_answer) AS feature_value,
       is_cache_hit, similarity_score,
       CASE WHEN source.is_stored THEN 'stored' WHEN is_cache_hit THEN 'run' ELSE 'model' END AS answer_source
FROM decisions
"""

_PAGED_QUESTIONS = f"""
WITH listings AS (SELECT *, row_offset // 10000 AS page_number FROM ({NUMBERED_LISTINGS}))
{LISTING_QUESTIONS} WHERE is_enabled
"""

TAGGED_PAGES = f"""
{_build_decisions_cte(_PAGED_QUESTIONS, f"lp_provider_id, page_number, {OLDEST_FIRST}")}
SELECT {ID_COLUMNS_SQL}, page_number, {_TAGS}, (count(*) FILTER (NOT is_cache_hit))::INT AS misses FROM decisions GROUP BY ALL
"""

_SELECTED_QUESTIONS = f"""
WITH listings AS (FROM ({REQUESTED_ROWS}) QUALIFY {IS_LATEST_VERSION}) {LISTING_QUESTIONS} WHERE is_enabled
"""

SELECTED_DECISIONS = f"""
{_build_decisions_cte(_SELECTED_QUESTIONS)}
SELECT {ID_COLUMNS_SQL}, lp_listing_status, flag, source.keyword_answer AS feature_value, is_cache_hit, similarity_score
FROM decisions
"""

DIRECT_TAGS_WITH_PROMPTS = f"""
SELECT {ID_COLUMNS_SQL}, list(flag ORDER BY flag_order) FILTER (keyword_answer) AS lp_custom_filter_tags,
       list(prompt ORDER BY flag_order) AS prompts
FROM ({CURRENT_QUESTIONS}) GROUP BY ALL
"""

DIRECT_TAGS = f"SELECT * EXCLUDE (prompts) FROM ({DIRECT_TAGS_WITH_PROMPTS})"

TAG_COVERAGE = f"""
{_build_decisions_cte(CURRENT_QUESTIONS)}
SELECT lp_provider_id, flag, count(*) AS listings, count(*) FILTER (source.keyword_answer) AS tagged,
       count(*) FILTER (NOT is_cache_hit) AS model_calls,
       count(*) FILTER (source.keyword_answer AND NOT keyword_answer) AS added_by_cache,
       count(*) FILTER (keyword_answer AND NOT source.keyword_answer) AS lost_by_cache,
       tagged / listings AS tagged_share
FROM decisions GROUP BY lp_provider_id, flag
"""

TAG_CHANGES = f"""
SELECT coalesce(a.lp_provider_id, b.lp_provider_id) AS lp_provider_id,
       coalesce(a.listing_id, b.listing_id) AS listing_id,
       CASE WHEN a.event_id IS NULL THEN 'added' WHEN b.event_id IS NULL THEN 'removed'
            WHEN a.prompts <> b.prompts THEN 'retagged' ELSE 'kept' END AS change_kind,
       b.event_id, a.lp_custom_filter_tags AS old_tags, b.lp_custom_filter_tags
FROM ({AS_LOADED_BEFORE_OCTOBER} {DIRECT_TAGS_WITH_PROMPTS}) a
FULL JOIN ({DIRECT_TAGS_WITH_PROMPTS}) b
    ON a.lp_provider_id = b.lp_provider_id AND a.listing_id IS NOT DISTINCT FROM b.listing_id
"""

TAG_PERIODS = f"""
WITH numbered AS (
    SELECT *, row_number() OVER (PARTITION BY lp_provider_id, lp_listing_id, flag ORDER BY {OLDEST_FIRST}) AS turn,
           row_number() OVER (
               PARTITION BY lp_provider_id, lp_listing_id, flag, keyword_answer ORDER BY {OLDEST_FIRST}
           ) AS turn_of_answer
    FROM ({VERSION_QUESTIONS})
    WHERE lp_provider_id IS NOT NULL AND lp_listing_id IS NOT NULL AND event_modification_timestamp IS NOT NULL
)
SELECT lp_provider_id, lp_listing_id, flag, arg_min(event_id, turn) AS first_event_id, keyword_answer AS feature_value,
       min(event_modification_timestamp) AS valid_from,
       lead(valid_from) OVER (PARTITION BY lp_provider_id, lp_listing_id, flag ORDER BY min(turn)) AS valid_to,
       count(*) AS versions
FROM numbered GROUP BY lp_provider_id, lp_listing_id, flag, keyword_answer, turn - turn_of_answer
"""
