"""DuckDB SQL equivalents of :mod:`porchlight.plans.tables`, run against views named after the input tables."""

from porchlight.plans.history_sql import (
    AS_LOADED_BEFORE_OCTOBER,
    CURRENT_LISTINGS,
    IS_LATEST_VERSION,
    VERSION_COLUMNS_SQL,
)

DATASET_CONTENTS = """
SELECT nullif(lp_provider_id, '') AS lp_provider_id, count(*) AS row_count, count(DISTINCT event_id) AS versions,
       coalesce(sum(len(media)), 0)::BIGINT AS media_items, max(event_modification_timestamp) AS latest_event
FROM listing_versions GROUP BY 1
"""

EVOLVED_TABLE = """
SELECT DISTINCT event_id, lp_listing_id,
       if(regexp_full_match(bedrooms_total, ' *[0-9]{1,9} *'), bedrooms_total, NULL)::INT AS bedrooms_total,
       if(lp_processed_timestamp < TIMESTAMP '2024-07-01', NULL, pool_features) AS pool_features
FROM listing_versions
"""

REPLACED_TABLE = f"SELECT {VERSION_COLUMNS_SQL} FROM ({CURRENT_LISTINGS}) WHERE lp_provider_id <> 'feed-birch'"

TABLE_WITH_REFRESHED_FEED = f"""
WITH refreshed AS (SELECT {VERSION_COLUMNS_SQL} FROM ({CURRENT_LISTINGS}) WHERE lp_provider_id = 'feed-alder')
FROM refreshed
UNION ALL
SELECT {VERSION_COLUMNS_SQL} FROM ({AS_LOADED_BEFORE_OCTOBER} {CURRENT_LISTINGS}) ANTI JOIN refreshed USING (lp_provider_id)
"""

MERGED_LATEST_ROWS = f"""
SELECT {VERSION_COLUMNS_SQL}, min(batch) OVER (PARTITION BY lp_provider_id, listing_id) AS first_batch, batch AS last_batch
FROM (
    SELECT *, CASE WHEN lp_processed_timestamp < TIMESTAMP '2024-06-01' THEN 1
                   WHEN lp_processed_timestamp < TIMESTAMP '2024-10-01' THEN 2 ELSE 3 END AS batch
    FROM listing_versions
)
QUALIFY {IS_LATEST_VERSION}
"""

RELOCATED_CONTENTS = f"""
WITH rewritten AS (
    SELECT DISTINCT * FROM listing_versions QUALIFY lp_provider_id IS DISTINCT FROM 'feed-alder' OR {IS_LATEST_VERSION}
)
SELECT unnest(['name', 'path', 'copy']) AS read_from, *
FROM (WITH listing_versions AS (FROM rewritten) {DATASET_CONTENTS})
"""
