"""DuckDB SQL equivalents of :mod:`porchlight.plans.history`, run against views named after the input tables."""

ID_COLUMNS_SQL = "event_id, lp_provider_id, lp_listing_id, listing_id"
VERSION_COLUMNS_SQL = f"{ID_COLUMNS_SQL}, lp_listing_status, event_modification_timestamp, lp_processed_timestamp"
VERSION_WITH_AMENITIES_COLUMNS_SQL = (
    f"{VERSION_COLUMNS_SQL}, security_features, building_features"
)
LISTING_EVENT_KEY_SQL = "lp_provider_id, lp_listing_id, event_modification_timestamp"
OLDEST_FIRST = "event_modification_timestamp NULLS LAST, lp_processed_timestamp NULLS LAST, event_id"
NEWEST_FIRST = "event_modification_timestamp DESC NULLS FIRST, lp_processed_timestamp DESC NULLS FIRST, event_id DESC"
IS_LATEST_VERSION = f"row_number() OVER (PARTITION BY lp_provider_id, listing_id ORDER BY {NEWEST_FIRST}) = 1"
HAS_AMENITIES = "(len(security_features) > 0 OR len(building_features) > 0)"
AFTER_CUTOFF = "event_modification_timestamp > TIMESTAMP '2024-04-10'"

LATEST_EVENT_TIMES = """
SELECT lp_provider_id, lp_listing_id, max(event_modification_timestamp) AS event_modification_timestamp
FROM listing_versions
WHERE lp_provider_id IS NOT NULL AND lp_listing_id IS NOT NULL AND event_modification_timestamp IS NOT NULL
GROUP BY ALL
"""

LATEST_ROWS = f"SELECT * FROM listing_versions JOIN ({LATEST_EVENT_TIMES}) USING ({LISTING_EVENT_KEY_SQL})"

LATEST_VERSIONS = f"SELECT {VERSION_COLUMNS_SQL}, count(*) OVER (PARTITION BY {LISTING_EVENT_KEY_SQL}) AS tied_rows FROM ({LATEST_ROWS})"

ACTIVE_LATEST_ROWS = f"SELECT {VERSION_COLUMNS_SQL} FROM ({LATEST_ROWS}) WHERE {AFTER_CUTOFF} AND lp_listing_status = 'ACTIVE'"

ROWS_WITH_AMENITIES = f"SELECT {VERSION_WITH_AMENITIES_COLUMNS_SQL} FROM listing_versions WHERE {HAS_AMENITIES}"

REJOINED_ROWS = f"""
SELECT listing_versions.* FROM listing_versions JOIN ({ACTIVE_LATEST_ROWS}) USING ({LISTING_EVENT_KEY_SQL}) WHERE {HAS_AMENITIES}
"""

REJOINED_VERSIONS = (
    f"SELECT {VERSION_WITH_AMENITIES_COLUMNS_SQL} FROM ({REJOINED_ROWS})"
)

CURRENT_LISTINGS = f"SELECT * FROM ({REJOINED_ROWS}) QUALIFY {IS_LATEST_VERSION}"

ACTIVE_SNAPSHOT = (
    f"SELECT {VERSION_WITH_AMENITIES_COLUMNS_SQL} FROM ({CURRENT_LISTINGS})"
)

# Prepend this CTE to a query to restrict it to the versions loaded before October.
AS_LOADED_BEFORE_OCTOBER = """
WITH listing_versions AS (FROM main.listing_versions WHERE lp_processed_timestamp < TIMESTAMP '2024-10-01')
"""

REQUESTED_ROWS = "SELECT * FROM listing_versions SEMI JOIN listing_lookups USING (lp_provider_id, listing_id)"

REQUESTED_HISTORIES = f"""
SELECT lp_provider_id, listing_id, lp_listing_id, lp_listing_status, event_modification_timestamp,
       lp_processed_timestamp, interior_features, exterior_features, lot_features, community_features,
       pool_features, security_features, building_features
FROM ({REQUESTED_ROWS})
"""

FEED_ACTIVITY = f"""
SELECT lp_provider_id, lp_listing_status, count(*) AS row_count, count(DISTINCT lp_listing_id) AS listings,
       max(event_modification_timestamp) AS latest_event
FROM listing_versions WHERE {AFTER_CUTOFF} GROUP BY ALL
"""

PROJECTED_HISTORY = """
SELECT * EXCLUDE (event_type, lp_price_sqft, close_date, property_subtype, community_features, media)
FROM listing_versions
"""

LAST_ROWS = (
    f"SELECT {VERSION_COLUMNS_SQL} FROM listing_versions QUALIFY {IS_LATEST_VERSION}"
)

NUMBERED_LISTINGS = f"""
SELECT *, row_number() OVER (PARTITION BY lp_provider_id ORDER BY lp_listing_id, event_id) - 1 AS row_offset
FROM ({CURRENT_LISTINGS})
"""

PAGES = f"SELECT {ID_COLUMNS_SQL}, row_offset, row_offset // 10000 AS page_number FROM ({NUMBERED_LISTINGS})"

FIRST_PAGE = f"""
SELECT {VERSION_WITH_AMENITIES_COLUMNS_SQL}, row_offset FROM ({NUMBERED_LISTINGS})
WHERE lp_provider_id = 'feed-alder' ORDER BY row_offset LIMIT 10000
"""

FUNNEL = f"""
SELECT lp_provider_id, count(*) AS raw_rows, count(DISTINCT event_id) AS versions,
       count(DISTINCT event_id) FILTER (
           lp_provider_id IS NOT NULL AND lp_listing_id IS NOT NULL AND event_modification_timestamp IS NOT NULL
       ) AS keyed,
       count(DISTINCT event_id) FILTER (is_latest) AS latest,
       count(DISTINCT event_id) FILTER (is_latest AND {AFTER_CUTOFF}) AS after_cutoff,
       count(DISTINCT event_id) FILTER (is_active) AS active,
       count(DISTINCT event_id) FILTER (is_active AND {HAS_AMENITIES}) AS with_amenities,
       count(DISTINCT event_id) FILTER (is_kept) AS kept
FROM listing_versions
LEFT JOIN (SELECT *, true AS is_latest FROM ({LATEST_EVENT_TIMES})) USING ({LISTING_EVENT_KEY_SQL})
LEFT JOIN (SELECT DISTINCT {LISTING_EVENT_KEY_SQL}, true AS is_active FROM ({ACTIVE_LATEST_ROWS})) USING ({LISTING_EVENT_KEY_SQL})
LEFT JOIN (SELECT event_id, true AS is_kept FROM ({CURRENT_LISTINGS})) USING (event_id)
GROUP BY lp_provider_id
"""

MONTHLY_SNAPSHOTS = f"""
WITH latest AS (
    SELECT day::DATE AS as_of, listing_versions.*
    FROM generate_series(TIMESTAMP '2024-05-01', TIMESTAMP '2024-11-01', INTERVAL 1 MONTH) days(day)
    JOIN listing_versions ON event_modification_timestamp < day
    WHERE lp_provider_id IS NOT NULL AND lp_listing_id IS NOT NULL
    QUALIFY rank() OVER (PARTITION BY day, lp_provider_id, lp_listing_id ORDER BY event_modification_timestamp DESC) = 1
), active AS (
    FROM latest WHERE {AFTER_CUTOFF} QUALIFY bool_or(lp_listing_status = 'ACTIVE') OVER (PARTITION BY as_of, {LISTING_EVENT_KEY_SQL})
)
SELECT as_of, {VERSION_COLUMNS_SQL} FROM active WHERE {HAS_AMENITIES}
QUALIFY row_number() OVER (PARTITION BY as_of, lp_provider_id, listing_id ORDER BY {NEWEST_FIRST}) = 1
"""

IDENTITY_GROUPS = """
WITH RECURSIVE names AS (
    SELECT DISTINCT lp_provider_id, lp_listing_id, listing_id FROM listing_versions
    WHERE lp_provider_id IS NOT NULL AND lp_listing_id IS NOT NULL
), reached(lp_provider_id, lp_listing_id, other) AS (
    SELECT lp_provider_id, lp_listing_id, lp_listing_id FROM names
    UNION
    SELECT r.lp_provider_id, r.lp_listing_id, b.lp_listing_id
    FROM reached r
    JOIN names a ON a.lp_provider_id = r.lp_provider_id AND a.lp_listing_id = r.other
    JOIN names b ON b.lp_provider_id = a.lp_provider_id AND b.listing_id = a.listing_id
)
SELECT lp_provider_id, lp_listing_id, min(other) AS group_id, count(*) AS group_size FROM reached GROUP BY ALL
"""
