"""DuckDB reference queries for the corpus plans that can be expressed in SQL."""

DUPLICATE_GROUPS = r"""
WITH digests AS (
    SELECT doc_id, sha256(regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]+', ' ', 'g')) AS text_sha256
    FROM documents
)
SELECT doc_id, min(doc_id) OVER copies AS keep_id, count(*) OVER copies AS group_size,
       doc_id = min(doc_id) OVER copies AS kept, text_sha256
FROM digests
WINDOW copies AS (PARTITION BY text_sha256)
"""

ARCHIVED_RECORDS = """
WITH pages_with_original AS (
    SELECT page_id, coalesce(html, '') AS payload, min(page_id) OVER (PARTITION BY coalesce(html, '')) AS original
    FROM pages
)
SELECT page_id, strlen(payload) AS payload_bytes,
       array_to_string(
           [substr('ABCDEFGHIJKLMNOPQRSTUVWXYZ234567',
                   1 + ((('0x' || substr(sha1(payload), 1 + 5 * (i // 4), 5))::INT >> (15 - 5 * (i % 4))) & 31), 1)
            FOR i IN range(32)], '') AS payload_digest,
       if(page_id = original, 'response', 'revisit') AS record_type,
       nullif(original, page_id) AS refers_to, NULL::VARCHAR AS problem
FROM pages_with_original
"""

# DuckDB has no CRC-32, so this query reads ``doc_id`` and ``held_out`` from a precomputed ``folds`` table.
UNIGRAM_SCORES = r"""
WITH tokens AS (
    SELECT doc_id, held_out,
           unnest(regexp_extract_all(translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ',
                                               'abcdefghijklmnopqrstuvwxyz'), '[^\x20\x09-\x0D]+') || [' ']) AS token
    FROM documents JOIN folds USING (doc_id)
),
counts AS (SELECT token, count(*) AS seen FROM tokens WHERE NOT held_out GROUP BY token),
totals AS (SELECT sum(seen)::BIGINT AS train_tokens, count(*) AS words FROM counts)
SELECT doc_id, held_out, count(*) AS n_tokens, count(seen) AS n_known, train_tokens,
       sum(log10((coalesce(seen, 0) + 0.1) / (train_tokens + 0.1 * (words + 1)))) AS base_score
FROM tokens LEFT JOIN counts USING (token), totals
GROUP BY ALL
"""
