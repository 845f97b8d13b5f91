"""DuckDB SQL equivalents of :mod:`porchlight.plans.objects`, run against views named after the input tables."""

from porchlight.plans.inventory_sql import SPLIT_MANIFEST

VALID_UPLOADS = """
FROM object_uploads
WHERE content_bytes IS NOT NULL AND NOT contains(bucket_name, '/')
  AND NOT list_has_any(string_split(bucket_name || '/' || object_key, '/'), ['', '.', '..'])
"""

STORED_OBJECTS = f"""
SELECT upload_id, bucket_name, object_key, octet_length(content_bytes) AS size_bytes,
       md5(content_bytes) AS content_md5, nullif(content_type, '') AS content_type
FROM ({VALID_UPLOADS}) QUALIFY upload_id = max(upload_id) OVER (PARTITION BY bucket_name, object_key)
"""

UPLOAD_OUTCOMES = f"""
SELECT upload_id, u.bucket_name, u.object_key,
       CASE WHEN size_bytes IS NOT NULL THEN 'stored'
            WHEN upload_id IN (SELECT upload_id {VALID_UPLOADS}) THEN 'replaced' ELSE 'rejected' END AS status,
       size_bytes, content_md5, stored.content_type
FROM object_uploads u LEFT JOIN ({STORED_OBJECTS}) stored USING (upload_id)
"""

LISTED_OBJECTS = f"""
SELECT bucket_name, '' AS prefix, object_key, size_bytes FROM ({STORED_OBJECTS})
UNION ALL
SELECT bucket_name, 'incoming/source-0' AS prefix, object_key, size_bytes FROM ({STORED_OBJECTS})
WHERE bucket_name = 'inbox.example' AND starts_with(object_key, prefix)
"""

ARCHIVE_COPIES = f"""
SELECT DISTINCT source_path,
       CASE WHEN inside IS NOT true THEN 'outside' WHEN size_bytes IS NULL THEN 'missing' ELSE 'copied' END AS status,
       regexp_replace(stored.object_key, '^incoming/', 'archive/') AS target_key, size_bytes, content_md5
FROM (
    SELECT *, bucket_name = 'inbox.example' AND starts_with(object_key, 'incoming/') AS inside FROM ({SPLIT_MANIFEST})
) m
LEFT JOIN ({STORED_OBJECTS}) stored
    ON inside AND stored.bucket_name = m.bucket_name AND stored.object_key = m.object_key
WHERE source_path IS NOT NULL
"""

PROPERTY_COPIES = f"""
WITH screened AS (
    SELECT *, 'by-property/' || property_id || '/' || string_split(object_key, '/')[-1] AS target,
           CASE WHEN object_key IS NULL OR coalesce(property_id, '') IN ('', '.', '..') OR contains(property_id, '/')
                THEN 'invalid'
                WHEN size_bytes IS NULL THEN 'missing' END AS fault
    FROM (SELECT DISTINCT * FROM ({SPLIT_MANIFEST})) LEFT JOIN ({STORED_OBJECTS}) USING (bucket_name, object_key)
), judged AS (
    SELECT *, fault IS NULL AND source_path = max(source_path) OVER (PARTITION BY fault, target) AS wins FROM screened
)
SELECT source_path, property_id, coalesce(fault, if(wins, 'copied', 'superseded')) AS status,
       if(wins, target, NULL) AS target_key, if(wins, size_bytes, NULL) AS size_bytes,
       if(wins, content_md5, NULL) AS content_md5
FROM judged
"""

COPY_TOTALS = f"""
SELECT count(*) AS requests, count(*) FILTER (status = 'invalid') AS invalid,
       count(*) FILTER (status = 'missing') AS missing, count(*) FILTER (status = 'superseded') AS superseded,
       count(target_key) AS copied, coalesce(sum(size_bytes), 0)::BIGINT AS bytes_copied,
       copied AS copied_direct, 0::BIGINT AS pulled_and_pushed
FROM ({PROPERTY_COPIES})
"""
