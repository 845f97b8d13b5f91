"""DuckDB SQL equivalents of :mod:`porchlight.plans.texts`, run against views named after the input tables."""

from porchlight.plans.history_sql import CURRENT_LISTINGS, IS_LATEST_VERSION

_ARRAY_COLUMNS = [
    f"{kind}_features"
    for kind in (
        "security",
        "building",
        "interior",
        "exterior",
        "lot",
        "community",
        "pool",
    )
]
_STRING_COLUMNS = [
    "city",
    "public_remarks",
    "pet_policy",
    "rules_and_regulations",
    "kitchen_features",
]
_FORMATTED_COLUMNS = {
    **{
        name: f"if({name} IS NULL, 'None', coalesce(array_to_string({name}, ', '), ''))"
        for name in _ARRAY_COLUMNS
    },
    **{name: f"coalesce({name}, 'None')" for name in _STRING_COLUMNS},
}

# Expressions for the matching keyword rule and its answer. Both expect a `prompt` column.
KEYWORD_BRANCH = """
CASE WHEN regexp_matches(lower(prompt), 'doorman|concierge') THEN 'doorman'
     WHEN contains(lower(prompt), 'pet') THEN 'pet'
     WHEN contains(lower(prompt), 'microwave') THEN 'microwave'
     ELSE 'none' END
"""
KEYWORD_ANSWER = f"""
CASE {KEYWORD_BRANCH}
    WHEN 'doorman' THEN regexp_matches(lower(prompt), '24/7|full-time')
    WHEN 'pet' THEN contains(lower(prompt), 'allowed') AND NOT contains(lower(prompt), 'no pet')
    WHEN 'microwave' THEN true
    ELSE false END
"""

# Hashed word-count vector of the `text` column.
WORD_COUNTS = """
list_transform(
    [list_transform(regexp_extract_all(lower(text), '[a-z0-9]+'), lambda w: ('0x' || md5(w)[:8])::BIGINT % 384)],
    lambda slots: list_transform(range(384), lambda i: len(list_filter(slots, lambda slot: slot = i))::FLOAT)
)[1]
"""

# Expects a preceding `listings` CTE and returns one row per listing row and flag.
LISTING_QUESTIONS = rf"""
SELECT *, {KEYWORD_ANSWER} AS keyword_answer
FROM (
    SELECT *,
        array_to_string(
            list_transform(relevant_fields, lambda name: name || ': ' || coalesce(printed[name], '')), chr(10)
        ) AS feature_text,
        array_to_string(
            list_transform(
                regexp_split_to_array(prompt_template, '\{{[^{{}}]+\}}'),
                lambda piece, i:
                    piece || coalesce(printed[regexp_extract_all(prompt_template, '\{{([^{{}}]+)\}}', 1)[i]], '')
            ),
            ''
        ) AS prompt
    FROM (SELECT *, map({list(_FORMATTED_COLUMNS)}, [{", ".join(_FORMATTED_COLUMNS.values())}]) AS printed FROM listings), flag_configs
)
"""
VERSION_QUESTIONS = (
    f"WITH listings AS (SELECT DISTINCT * FROM listing_versions) {LISTING_QUESTIONS}"
)
CURRENT_QUESTIONS = f"WITH listings AS ({CURRENT_LISTINGS}) {LISTING_QUESTIONS}"

FEATURE_TEXTS = f"SELECT event_id, flag, feature_text, similarity_threshold FROM ({VERSION_QUESTIONS})"

PROMPTS = f"SELECT event_id, flag, prompt FROM ({VERSION_QUESTIONS})"

CURRENT_FLAG_INPUTS = f"SELECT event_id, flag, feature_text, prompt, similarity_threshold FROM ({CURRENT_QUESTIONS})"

KEYWORD_ANSWERS = f"""
SELECT event_id, flag, {KEYWORD_BRANCH} AS branch, keyword_answer AS feature_value FROM ({VERSION_QUESTIONS})
"""

SEARCH_TEXTS = f"""
SELECT DISTINCT event_id, lp_listing_id,
       'Building features: ' || {_FORMATTED_COLUMNS["building_features"]}
       || ';Lot features: ' || {_FORMATTED_COLUMNS["lot_features"]}
       || ';Community features: ' || {_FORMATTED_COLUMNS["community_features"]}
       || ';Exterior features: ' || {_FORMATTED_COLUMNS["exterior_features"]}
       || ';Interior features: ' || {_FORMATTED_COLUMNS["interior_features"]}
       || ';Pool features: ' || {_FORMATTED_COLUMNS["pool_features"]} AS text
FROM listing_versions
"""

STABLE_IDS = """
SELECT lp_listing_id,
       printf(
           '%s-%s-5%s-%x%s-%s',
           digest[:8], digest[9:12], digest[14:16], ('0x' || digest[17])::INT % 4 + 8, digest[18:20], digest[21:32]
       ) AS id
FROM (
    SELECT DISTINCT lp_listing_id, sha1(unhex('6ba7b8109dad11d180b400c04fd430c8') || encode(lp_listing_id)) AS digest
    FROM listing_ids WHERE lp_listing_id IS NOT NULL
)
"""

LISTING_IDS = f"WITH listing_ids AS (FROM listing_versions) {STABLE_IDS}"

TEXT_VECTORS = f"""
SELECT text, list_sum(embedding)::INT AS token_count, embedding
FROM (
    SELECT text, {WORD_COUNTS} AS embedding
    FROM (SELECT feature_text AS text FROM flag_requests UNION SELECT query_text FROM search_queries)
)
"""

LATEST_TEXT_VECTORS = f"""
WITH listings AS (FROM listing_versions QUALIFY {IS_LATEST_VERSION})
SELECT *, {WORD_COUNTS} AS embedding
FROM (
    SELECT event_id, flag, feature_text AS text FROM ({LISTING_QUESTIONS})
    UNION ALL
    SELECT event_id, NULL, text FROM ({SEARCH_TEXTS}) SEMI JOIN listings USING (event_id)
)
"""
