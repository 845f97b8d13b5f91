"""Parse S3 URIs and object keys. Values are never trimmed, decoded or normalised."""

from pyspark.sql import Column
from pyspark.sql import functions as F

SCHEME = "s3://"


def parse_s3_uri(uri: Column) -> dict[str, Column]:
    """Split ``[s3://]bucket/key`` into ``bucket_name`` and ``object_key``. The key is null if no slash follows the bucket."""
    path = F.when(
        uri.startswith(SCHEME), F.substr(uri, F.lit(len(SCHEME) + 1))
    ).otherwise(uri)
    parts = F.split(path, "/", 2)
    return {"bucket_name": F.get(parts, 0), "object_key": F.get(parts, 1)}


def file_name(key: Column) -> Column:
    """Return the part of the key after its last slash."""
    return F.substring_index(key, "/", -1)


def parent_prefix(key: Column) -> Column:
    """Return the key up to and including its last slash, or an empty string if it has none."""
    return F.left(key, F.length(key) - F.length(file_name(key)))


def ensure_trailing_slash(key: Column) -> Column:
    """Append a trailing slash unless the key is empty or already ends with one."""
    return F.when((key == "") | key.endswith("/"), key).otherwise(
        F.concat(key, F.lit("/"))
    )


def key_depth(key: Column) -> Column:
    """Return the number of slashes in the key."""
    return F.octet_length(key) - F.octet_length(F.replace(key, F.lit("/")))


def prefix_at_depth(key: Column, depth: Column) -> Column:
    """Return the key's first ``depth`` segments with a trailing slash, or an empty string for depth 0."""
    prefix = F.call_function("substring_index", key, F.lit("/"), depth)
    return F.when(depth == 0, "").otherwise(F.concat(prefix, F.lit("/")))


def is_safe_key(key: Column) -> Column:
    """Return whether the key is non-null and none of its segments is empty, ``.`` or ``..``."""
    return F.coalesce(~key.rlike(r"(\A|/)\.{0,2}(/|\z)"), F.lit(False))


def is_safe_segment(segment: Column) -> Column:
    """Return whether the value is safe to use as a single key segment."""
    return is_safe_key(segment) & ~segment.contains("/")
