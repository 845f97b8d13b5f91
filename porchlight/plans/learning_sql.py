"""DuckDB SQL for the deterministic columns of :mod:`porchlight.plans.learning`, run against the input table views."""

from porchlight.plans.caching_sql import LIVE_ENTRIES

_FLAG_HAS_TRAINING_ROWS = "bool_or(data_split = 'train') OVER (PARTITION BY flag)"

VERSION_LABELS = f"""
SELECT event_id, flag,
       CASE WHEN label IS NULL THEN 'unlabeled'
            WHEN event_modification_timestamp < TIMESTAMP '2024-09-01' THEN 'train'
            ELSE 'test' END AS data_split,
       label
FROM (SELECT DISTINCT event_id, event_modification_timestamp, flag FROM listing_versions, flag_configs)
LEFT JOIN (
    SELECT event_id, flag, last(reply ORDER BY replied_at, reply_id) = 'True' AS label
    FROM model_replies WHERE http_status = 200 AND reply IN ('True', 'False') GROUP BY ALL
) USING (event_id, flag)
QUALIFY {_FLAG_HAS_TRAINING_ROWS}
"""

ENTRY_SPLITS = f"""
SELECT entry_id, flag, if(regexp_matches(entry_id, '^[0-3]'), 'test', 'train') AS data_split, feature_value
FROM ({LIVE_ENTRIES}) QUALIFY {_FLAG_HAS_TRAINING_ROWS}
"""
