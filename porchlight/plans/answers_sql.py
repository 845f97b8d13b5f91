"""DuckDB SQL equivalents of :mod:`porchlight.plans.answers`, run against views named after the input tables."""

from porchlight.plans.texts_sql import CURRENT_QUESTIONS

_IS_YES = "reply IS NOT DISTINCT FROM 'True'"

DISTINCT_PROMPT_REPLIES = f"""
SELECT flag, prompt, count(*) AS listings, if(keyword_answer, 'True', 'False') AS reply, keyword_answer AS feature_value
FROM ({CURRENT_QUESTIONS}) GROUP BY ALL
"""

RESUMED_ANSWERS = f"""
WITH answered AS (
    SELECT event_id, flag, {_IS_YES} AS logged FROM model_replies WHERE http_status = 200
    QUALIFY row_number() OVER (PARTITION BY event_id, flag ORDER BY replied_at DESC, reply_id DESC) = 1
), failed AS (
    SELECT event_id, flag, count(DISTINCT reply_id) AS calls FROM model_replies
    WHERE http_status IS DISTINCT FROM 200 GROUP BY ALL
)
SELECT event_id, flag, if(logged IS NULL, 'model', 'log') AS answer_source,
       coalesce(logged, keyword_answer) AS feature_value, coalesce(calls, 0) AS failed_calls
FROM ({CURRENT_QUESTIONS}) LEFT JOIN answered USING (event_id, flag) LEFT JOIN failed USING (event_id, flag)
"""

REPLY_VALUES = f"""
SELECT DISTINCT reply_id, event_id, flag, reply, if(http_status = 200, {_IS_YES}, NULL) AS feature_value
FROM model_replies
"""

LATEST_ANSWERS = f"""
SELECT lp_listing_id, flag, flag_order, {_IS_YES} AS feature_value
FROM model_replies JOIN flag_configs USING (flag)
WHERE http_status = 200 AND lp_listing_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY lp_listing_id, flag ORDER BY replied_at DESC, reply_id DESC) = 1
"""

LOGGED_TAGS = f"""
SELECT lp_listing_id, list(flag ORDER BY flag_order) FILTER (feature_value) AS lp_custom_filter_tags
FROM ({LATEST_ANSWERS}) GROUP BY ALL
"""

LOGGED_FLAG_VALUES = f"""
SELECT lp_listing_id, list(struct_pack(flag, feature_value) ORDER BY flag_order) AS flags
FROM ({LATEST_ANSWERS}) GROUP BY ALL
"""

REPLY_AUDIT = """
SELECT flag, date_trunc('month', replied_at)::DATE AS reply_month, count(*) AS calls,
       count(*) FILTER (kind = 'failed') AS failed,
       count(*) FILTER (kind = 'True') AS strict_true, count(*) FILTER (kind = 'False') AS strict_false,
       count(*) FILTER (kind = 'true') AS loose_true, count(*) FILTER (kind = 'false') AS loose_false,
       count(*) FILTER (kind IS NULL) AS unclear
FROM (
    SELECT DISTINCT *, lower(regexp_extract(reply, '[A-Za-z]+')) AS first_word,
           CASE WHEN http_status IS DISTINCT FROM 200 THEN 'failed'
                WHEN reply IN ('True', 'False') THEN reply
                WHEN first_word IN ('true', 'false') THEN first_word END AS kind
    FROM model_replies
)
GROUP BY ALL
"""
