"""Column names and constants for the listing data model."""

from datetime import datetime

EVENT_ID = "event_id"
FEED = "lp_provider_id"
PLATFORM_ID = "lp_listing_id"
FEED_ID = "listing_id"
STATUS = "lp_listing_status"
EVENT_TIME = "event_modification_timestamp"
LOAD_TIME = "lp_processed_timestamp"
TAGS = "lp_custom_filter_tags"

# Versions are grouped by the platform's listing id; current rows are unique by the feed's listing id.
VERSION_KEY = (FEED, PLATFORM_ID)
CURRENT_KEY = (FEED, FEED_ID)
# Ascending, with nulls last.
VERSION_ORDER = (EVENT_TIME, LOAD_TIME, EVENT_ID)

ID_COLUMNS = (EVENT_ID, FEED, PLATFORM_ID, FEED_ID)
VERSION_COLUMNS = (*ID_COLUMNS, STATUS, EVENT_TIME, LOAD_TIME)

# A current listing has this status, was modified after the cutoff and has at least one of these amenity lists.
ACTIVE = "ACTIVE"
CUTOFF = datetime(2024, 4, 10)
REQUIRED_AMENITIES = ("security_features", "building_features")

# Amenity columns that make up a listing's search text, mapped to their labels.
SEARCH_LABELS = {
    "building_features": "Building features",
    "lot_features": "Lot features",
    "community_features": "Community features",
    "exterior_features": "Exterior features",
    "interior_features": "Interior features",
    "pool_features": "Pool features",
}

# History columns excluded from tagged tables.
DENIED_COLUMNS = (
    "event_type",
    "lp_price_sqft",
    "close_date",
    "property_subtype",
    "community_features",
    "media",
    "lp_photos",
    "association_amenities",
    "frontage_type",
    "green_energy_generation",
    "land_lease_expiration_date",
    "levels",
    "off_market_date",
    "property_condition",
    "roof",
    "sewer",
    "utilities",
    "water_source",
    "waterfront_features",
    "withdrawn_date",
    "listing_terms",
    "green_building_verification_type",
    "lock_box_type",
    "showing_requirements",
    "current_financing",
    "disclosures",
    "lot_size_square_acres",
    "lp_property_local_timezone_offset",
    "lp_property_local_timezone_abbreviation",
)
