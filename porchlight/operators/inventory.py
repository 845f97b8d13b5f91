"""Storage reports built from an object inventory.

``objects`` has one row per ``bucket_name`` and ``object_key``, with ``size_bytes`` and
``last_modified``. ``tables`` has ``database_name``, ``table_name``, ``table_location`` and ``table_type``.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from porchlight.columns import PLATFORM_ID
from porchlight.functions.addresses import (
    ensure_trailing_slash,
    key_depth,
    parent_prefix,
    prefix_at_depth,
    parse_s3_uri,
)
from porchlight.operators.keyed import broadcast_if_small
from porchlight.operators.sequences import with_row_number

TABLE_KEY = ("database_name", "table_name")
OBJECT_ADDRESS_COLUMNS = ("bucket_name", "object_key")
BYTES_PER_MB = 1024 * 1024
QUANTILES = {"p10_bytes": 0.1, "p50_bytes": 0.5, "p90_bytes": 0.9, "p99_bytes": 0.99}


def match_files_to_tables(objects: DataFrame, tables: DataFrame) -> DataFrame:
    """Return one row per table and object under one of its first-level directories, with that ``prefix``.

    Iceberg tables are rooted at their ``data/`` directory. Objects are matched to tables by an equi-join on
    their ancestor prefixes, so the cost does not depend on the number of tables.
    """
    key = F.col("object_key")
    needs_suffix = F.col("table_type").rlike(r"(?i)\Aiceberg\z") & ~key.endswith(
        "/data/"
    )
    root = F.when(
        needs_suffix, F.concat(F.rtrim(key, F.lit("/")), F.lit("/data/"))
    ).otherwise(ensure_trailing_slash(key))
    roots_df = broadcast_if_small(
        _parse_table_locations(tables).select(
            *TABLE_KEY, "bucket_name", root.alias("ancestor")
        )
    )
    ancestors_df = _with_ancestors(
        objects.filter(key.contains("/")), key, key_depth(key) - 1
    )
    prefix = prefix_at_depth(key, F.col("depth") + 1)
    return (
        ancestors_df.join(roots_df, ["bucket_name", "ancestor"])
        .withColumn("prefix", prefix)
        .drop("ancestor", "depth")
    )


def compute_directory_usage(objects: DataFrame, tables: DataFrame) -> DataFrame:
    """Return the file count, total size and last modified time per table and first-level directory."""
    return (
        match_files_to_tables(objects, tables)
        .groupBy(*TABLE_KEY, "prefix")
        .agg(*_usage())
    )


def rank_directories_by_size(objects: DataFrame, tables: DataFrame) -> DataFrame:
    """Return each table's directories with their sizes and a 1-based ``size_rank``, largest first."""
    usage_df = (
        compute_directory_usage(objects, tables)
        .drop("last_modified")
        .select("*", _total_size_mb())
    )
    ranked_df = with_row_number(
        usage_df, TABLE_KEY, [F.desc("total_size_bytes"), "prefix"], "size_rank"
    )
    return ranked_df.withColumn("size_rank", (F.col("size_rank") + 1).cast("int"))


def build_table_report(objects: DataFrame, tables: DataFrame) -> DataFrame:
    """Return one row per table with its totals and ``directory_info``, its directories sorted by descending size.

    Metrics are null for tables without a valid location. ``directory_info`` is computed only if it is selected.
    If a table has too many directories to fit in one row, ``rank_directories_by_size`` returns the same data as rows.
    """
    directory = F.struct("prefix", "file_count", "total_size_bytes")
    sort_struct = F.struct(
        (-F.col("total_size_bytes")).alias("rank"), directory.alias("directory")
    )
    totals_df = (
        compute_directory_usage(objects, tables)
        .groupBy(*TABLE_KEY)
        .agg(
            F.count("*").alias("total_directory_count"),
            F.sum("file_count").alias("total_file_count"),
            F.sum("total_size_bytes").alias("total_size_bytes"),
            F.sort_array(F.collect_list(sort_struct))["directory"].alias(
                "directory_info"
            ),
        )
    )
    has_location = parse_s3_uri(F.col("table_location"))["object_key"].isNotNull()
    metric_columns = ("total_directory_count", "total_file_count", "total_size_bytes")
    defaults = {**dict.fromkeys(metric_columns, F.lit(0)), "directory_info": F.array()}
    return (
        tables.join(totals_df, list(TABLE_KEY), "left")
        .withColumns(
            {
                name: F.when(has_location, F.coalesce(name, default))
                for name, default in defaults.items()
            }
        )
        .select(
            *TABLE_KEY,
            has_location.alias("has_location"),
            *metric_columns,
            _total_size_mb(),
            "directory_info"
        )
    )


def estimate_file_size_quantiles(
    objects: DataFrame, tables: DataFrame, rank_error: float = 0.001
) -> DataFrame:
    """Estimate the file size ``QUANTILES`` of each table, using sketches that are merged across tasks."""
    quantiles = F.percentile_approx(
        "size_bytes", list(QUANTILES.values()), round(1 / rank_error)
    )
    estimates = [quantiles[i].alias(name) for i, name in enumerate(QUANTILES)]
    return (
        match_files_to_tables(objects, tables)
        .groupBy(*TABLE_KEY)
        .agg(F.count("*").alias("file_count"), *estimates)
    )


def find_unowned_folders(objects: DataFrame, tables: DataFrame) -> DataFrame:
    """Return the file count, total size and last modified time of folders outside every table location.

    Only buckets that contain a table are checked.
    """
    table_folder = ensure_trailing_slash(F.col("object_key")).alias("ancestor")
    locations_df = broadcast_if_small(
        _parse_table_locations(tables).select("bucket_name", table_folder)
    )
    folders_df = (
        objects.join(locations_df, "bucket_name", "left_semi")
        .groupBy("bucket_name", parent_prefix(F.col("object_key")).alias("folder"))
        .agg(*_usage())
    )
    ancestors_df = _with_ancestors(
        folders_df, F.col("folder"), key_depth(F.col("folder"))
    )
    owned_df = ancestors_df.join(locations_df, ["bucket_name", "ancestor"], "left_semi")
    return folders_df.join(owned_df, ["bucket_name", "folder"], "left_anti")


def check_existence(manifest: DataFrame, objects: DataFrame) -> DataFrame:
    """Check whether each distinct ``source_path`` exists. ``object_exists`` is null for a malformed URI."""
    paths_df = (
        manifest.select("source_path")
        .filter(F.col("source_path").isNotNull())
        .distinct()
    )
    joined_df = paths_df.withColumns(parse_s3_uri(F.col("source_path"))).join(
        objects, list(OBJECT_ADDRESS_COLUMNS), "left"
    )
    exists = F.when(F.col("object_key").isNotNull(), F.col("size_bytes").isNotNull())
    return joined_df.select("source_path", exists.alias("object_exists"), "size_bytes")


def find_media_problems(
    history: DataFrame, objects: DataFrame, photo_bucket: str, photo_prefix: str
) -> DataFrame:
    """Find referenced photos that are ``missing`` or ``empty``, and stored photos no listing references (``orphan``)."""
    referenced_df = (
        history.select(PLATFORM_ID, F.explode("media.media_url").alias("url"))
        .withColumns(parse_s3_uri(F.col("url")))
        .filter(F.col("object_key").isNotNull())
        .groupBy(*OBJECT_ADDRESS_COLUMNS)
        .agg(F.count_distinct(PLATFORM_ID).alias("listings"))
    )
    is_photo = (F.col("bucket_name") == photo_bucket) & F.col("object_key").startswith(
        photo_prefix
    )
    problem = (
        F.when(F.col("listings").isNull(), F.when(is_photo, "orphan"))
        .when(F.col("size_bytes").isNull(), "missing")
        .when(F.col("size_bytes") == 0, "empty")
    )
    return (
        referenced_df.join(objects, list(OBJECT_ADDRESS_COLUMNS), "full")
        .select(
            *OBJECT_ADDRESS_COLUMNS,
            problem.alias("problem"),
            F.coalesce("listings", F.lit(0)).alias("listings"),
            "size_bytes"
        )
        .filter(F.col("problem").isNotNull())
    )


def _parse_table_locations(tables: DataFrame) -> DataFrame:
    return tables.withColumns(parse_s3_uri(F.col("table_location"))).filter(
        F.col("object_key").isNotNull()
    )


def _with_ancestors(df: DataFrame, key: Column, max_depth: Column) -> DataFrame:
    exploded_df = df.withColumn("depth", F.explode(F.sequence(F.lit(0), max_depth)))
    return exploded_df.withColumn("ancestor", prefix_at_depth(key, F.col("depth")))


def _usage() -> list[Column]:
    return [
        F.count("*").alias("file_count"),
        F.sum("size_bytes").alias("total_size_bytes"),
        F.max("last_modified").alias("last_modified"),
    ]


def _total_size_mb() -> Column:
    return (F.col("total_size_bytes") / BYTES_PER_MB).alias("total_size_mb")
