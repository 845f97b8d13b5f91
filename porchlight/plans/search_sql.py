"""DuckDB SQL equivalents of :mod:`porchlight.plans.search`, run against views named after the input tables."""

from porchlight.plans.caching_sql import IS_VALID_EMBEDDING, SCORE
from porchlight.plans.history_sql import (
    AS_LOADED_BEFORE_OCTOBER,
    CURRENT_LISTINGS,
    NEWEST_FIRST,
)
from porchlight.plans.tagging_sql import DIRECT_TAGS
from porchlight.plans.texts_sql import (
    LISTING_IDS,
    SEARCH_TEXTS,
    STABLE_IDS,
    WORD_COUNTS,
)

INDEXED_LISTINGS = f"""
SELECT id, lp_listing_id, text, {WORD_COUNTS} AS embedding
FROM (FROM ({CURRENT_LISTINGS}) QUALIFY row_number() OVER (PARTITION BY lp_listing_id ORDER BY {NEWEST_FIRST}) = 1)
JOIN ({SEARCH_TEXTS}) USING (event_id, lp_listing_id) JOIN ({LISTING_IDS}) USING (lp_listing_id)
"""

TEXT_SEARCH_RESULTS = f"""
WITH searches AS (
    SELECT text AS query_text, {WORD_COUNTS} AS embedding
    FROM (SELECT query_text AS text FROM search_queries UNION SELECT 'Listings with in-ground pool')
)
SELECT query_text, row_number() OVER (PARTITION BY query_text ORDER BY {SCORE} DESC, id)::INT AS result_rank,
       id, text, {SCORE} AS score
FROM (FROM searches WHERE {IS_VALID_EMBEDDING}) a, ({INDEXED_LISTINGS}) b QUALIFY result_rank <= 5
"""

COLLECTION = f"""
SELECT id, lp_listing_id, write_id, written_at, embedding
FROM listing_vectors JOIN (WITH listing_ids AS (FROM listing_vectors) {STABLE_IDS}) USING (lp_listing_id)
WHERE {IS_VALID_EMBEDDING} QUALIFY row_number() OVER (PARTITION BY id ORDER BY written_at DESC, write_id DESC) = 1
"""

INVALID_VECTORS = """
SELECT DISTINCT source_table, row_id,
       CASE WHEN embedding IS NULL THEN 'missing'
            WHEN len(embedding) <> 384 THEN 'wrong_size'
            WHEN list_count(embedding) < 384 THEN 'null_value'
            WHEN len(list_filter(embedding, lambda x: isfinite(x))) < 384 THEN 'not_finite'
            WHEN len(list_filter(embedding, lambda x: x = 0)) = 384 THEN 'all_zero' END AS reason,
       len(embedding)::INT AS dimensions
FROM (
    SELECT 'flag_requests' AS source_table, request_id::VARCHAR AS row_id, embedding FROM flag_requests
    UNION ALL SELECT 'cache_entries', entry_id, embedding FROM cache_entries
    UNION ALL SELECT 'listing_vectors', write_id::VARCHAR, embedding FROM listing_vectors
    UNION ALL SELECT 'search_queries', query_id::VARCHAR, embedding FROM search_queries
)
WHERE reason IS NOT NULL
"""

_RANKED_FOR_SEARCHES = f"""
SELECT query_id, row_number() OVER (PARTITION BY query_id ORDER BY {SCORE} DESC, lp_listing_id)::INT AS result_rank,
       lp_listing_id, {SCORE} AS score
FROM (FROM search_queries WHERE {IS_VALID_EMBEDDING}) a, ({COLLECTION}) b
"""

SEARCH_RESULTS = f"{_RANKED_FOR_SEARCHES} QUALIFY result_rank <= 5"

FILTERED_SEARCH_RESULTS = f"""
{_RANKED_FOR_SEARCHES}
WHERE EXISTS (
    FROM ({DIRECT_TAGS}) tagged
    WHERE tagged.lp_listing_id = b.lp_listing_id
      AND (a.lp_provider_id IS NULL OR a.lp_provider_id = tagged.lp_provider_id)
      AND (a.required_tag IS NULL OR list_contains(lp_custom_filter_tags, a.required_tag))
)
QUALIFY result_rank <= 5
"""

SIMILAR_LISTINGS = f"""
WITH scored AS MATERIALIZED (
    SELECT a.lp_listing_id, b.lp_listing_id AS neighbor_id, {SCORE} AS score
    FROM ({COLLECTION}) a JOIN ({COLLECTION}) b ON a.id <> b.id
)
SELECT lp_listing_id,
       row_number() OVER (PARTITION BY lp_listing_id ORDER BY score DESC, neighbor_id)::INT AS result_rank,
       neighbor_id, score
FROM scored QUALIFY result_rank <= 5
"""

COLLECTION_CHANGES = f"""
SELECT id, lp_listing_id,
       CASE WHEN earlier.text IS NULL THEN 'added' WHEN later.text IS NULL THEN 'removed'
            WHEN earlier.text = later.text THEN 'kept' ELSE 'reencoded' END AS change_kind,
       later.text, later.embedding
FROM ({AS_LOADED_BEFORE_OCTOBER} {INDEXED_LISTINGS}) earlier
FULL JOIN ({INDEXED_LISTINGS}) later USING (id, lp_listing_id)
"""
