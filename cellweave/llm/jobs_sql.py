"""DuckDB reference queries for the corpus jobs that have exact results."""

WARC_ROUND_TRIP_SQL = """
WITH payloads AS (
    SELECT page_id, coalesce(html, '') AS html FROM pages
), held AS (
    SELECT *, if(strlen(html) >= 1000, max(page_id) OVER (PARTITION BY html), NULL) AS holder
    FROM payloads
)
SELECT page_id, strlen(html) AS payload_bytes, sha1(html) AS payload_digest,
    if(nullif(holder, page_id) IS NULL, 'response', 'revisit') AS record_type,
    nullif(holder, page_id) AS refers_to
FROM held
"""

EXACT_COPIES_SQL = """
SELECT doc_id, max(doc_id) OVER same AS keep_id, count(*) OVER same AS group_size,
    doc_id IS NOT DISTINCT FROM max(doc_id) OVER same AS kept,
    sha256(coalesce(text, '')) AS text_sha256
FROM documents
WINDOW same AS (PARTITION BY coalesce(text, ''))
"""
