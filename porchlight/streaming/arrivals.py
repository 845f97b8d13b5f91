"""Stream Parquet files as they arrive in a directory."""

from pyspark.sql import DataFrame, SparkSession

SCHEMAS = {
    "listing_versions": """
        event_id bigint, lp_provider_id string, lp_listing_id string, listing_id string,
        lp_listing_status string, event_type string,
        event_modification_timestamp timestamp_ntz, lp_processed_timestamp timestamp_ntz,
        list_price double, lp_price_sqft double, close_date date, property_subtype string,
        bedrooms_total string, city string, public_remarks string,
        security_features array<string>, building_features array<string>, interior_features array<string>,
        exterior_features array<string>, lot_features array<string>, community_features array<string>,
        pool_features array<string>, pet_policy string, rules_and_regulations string, kitchen_features string,
        media array<struct<media_url: string, caption: string>>
    """,
    "flag_requests": """
        request_id bigint, flag string, requested_at timestamp_ntz, feature_text string, embedding array<float>
    """,
    "listing_vectors": "write_id bigint, lp_listing_id string, written_at timestamp_ntz, embedding array<float>",
    "lake_objects": "bucket_name string, object_key string, size_bytes bigint, last_modified timestamp_ntz",
}


def read_file_stream(
    spark: SparkSession,
    input_dir: str,
    table_name: str,
    max_files_per_trigger: int = 1_000,
) -> DataFrame:
    """Stream Parquet files recursively from ``input_dir``, using the declared schema for ``table_name``."""
    reader = spark.readStream.schema(SCHEMAS[table_name]).option(
        "maxFilesPerTrigger", max_files_per_trigger
    )
    return reader.parquet(input_dir, recursiveFileLookup=True)
