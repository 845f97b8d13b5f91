"""DuckDB SQL equivalents of :mod:`porchlight.plans.inventory`, run against views named after the input tables."""


def split_address(uri_column: str) -> str:
    """Return SELECT expressions that parse an S3 URI column into ``bucket_name`` and ``object_key``."""
    path_sql = f"regexp_replace({uri_column}, '^s3://', '')"
    key_sql = f"substr({path_sql}, nullif(strpos({path_sql}, '/'), 0) + 1)"
    return f"string_split({path_sql}, '/')[1] AS bucket_name, {key_sql} AS object_key"


SPLIT_MANIFEST = f"SELECT source_path, property_id, {split_address('source_path')} FROM copy_requests"

OBJECT_EXISTENCE = f"""
SELECT DISTINCT source_path, if(object_key IS NULL, NULL, size_bytes IS NOT NULL) AS object_exists, size_bytes
FROM ({SPLIT_MANIFEST}) LEFT JOIN lake_objects USING (bucket_name, object_key) WHERE source_path IS NOT NULL
"""

TABLE_FOLDERS = f"""
SELECT database_name, table_name, bucket_name,
       if(object_key = '' OR ends_with(object_key, '/'), object_key, object_key || '/') AS table_folder,
       if(
           lower(table_type) = 'iceberg' AND NOT ends_with(object_key, '/data/'),
           rtrim(object_key, '/') || '/data/',
           table_folder
       ) AS root
FROM (SELECT *, {split_address("table_location")} FROM lake_tables)
"""

TABLE_FILES = f"""
SELECT *, substr(object_key, length(root) + 1) AS rest, root || string_split(rest, '/')[1] || '/' AS prefix
FROM ({TABLE_FOLDERS}) JOIN lake_objects USING (bucket_name) WHERE starts_with(object_key, root) AND contains(rest, '/')
"""

FILE_SIZES = f"SELECT database_name, table_name, list(size_bytes) AS sizes FROM ({TABLE_FILES}) GROUP BY ALL"

DIRECTORY_USAGE = f"""
SELECT database_name, table_name, prefix, count(*) AS file_count, sum(size_bytes)::BIGINT AS total_size_bytes,
       max(last_modified) AS last_modified
FROM ({TABLE_FILES}) GROUP BY ALL
"""

RANKED_DIRECTORIES = f"""
SELECT * EXCLUDE (last_modified), total_size_bytes / 1048576 AS total_size_mb,
       row_number() OVER (PARTITION BY database_name, table_name ORDER BY total_size_bytes DESC, prefix)::INT
           AS size_rank
FROM ({DIRECTORY_USAGE})
"""

STORAGE_REPORT = f"""
WITH totals AS (
    SELECT database_name, table_name, count(prefix) AS total_directory_count,
           coalesce(sum(file_count), 0)::BIGINT AS total_file_count,
           coalesce(sum(total_size_bytes), 0)::BIGINT AS total_size_bytes,
           coalesce(sum(total_size_bytes), 0) / 1048576 AS total_size_mb,
           coalesce(
               list(struct_pack(prefix, file_count, total_size_bytes) ORDER BY total_size_bytes DESC, prefix)
                   FILTER (prefix IS NOT NULL),
               []
           ) AS directory_info
    FROM ({TABLE_FOLDERS}) LEFT JOIN ({DIRECTORY_USAGE}) USING (database_name, table_name)
    WHERE root IS NOT NULL GROUP BY ALL
)
SELECT database_name, table_name, total_file_count IS NOT NULL AS has_location,
       totals.* EXCLUDE (database_name, table_name)
FROM lake_tables LEFT JOIN totals USING (database_name, table_name)
"""

TABLE_TOTALS = f"SELECT * EXCLUDE (has_location, directory_info) FROM ({STORAGE_REPORT}) WHERE has_location"

UNOWNED_FOLDERS = f"""
WITH located AS (FROM ({TABLE_FOLDERS}) WHERE root IS NOT NULL)
SELECT o.bucket_name, regexp_extract(object_key, '(?s)^.*/') AS folder, count(*) AS file_count,
       sum(size_bytes)::BIGINT AS total_size_bytes, max(last_modified) AS last_modified
FROM lake_objects o
ANTI JOIN located ON located.bucket_name = o.bucket_name AND starts_with(object_key, table_folder)
WHERE o.bucket_name IN (SELECT bucket_name FROM located) GROUP BY ALL
"""

MEDIA_PROBLEMS = f"""
WITH named AS (
    SELECT {split_address("photo.media_url")}, count(DISTINCT lp_listing_id) AS namers
    FROM (SELECT lp_listing_id, unnest(media) AS photo FROM listing_versions)
    WHERE object_key IS NOT NULL GROUP BY ALL
)
SELECT bucket_name, object_key,
       CASE WHEN namers IS NOT NULL AND size_bytes IS NULL THEN 'missing'
            WHEN namers IS NOT NULL AND size_bytes = 0 THEN 'empty'
            WHEN namers IS NULL AND bucket_name = 'media.example' AND starts_with(object_key, 'photos/') THEN 'orphan'
       END AS problem,
       coalesce(namers, 0) AS listings, size_bytes
FROM named FULL JOIN lake_objects USING (bucket_name, object_key) WHERE problem IS NOT NULL
"""
