WITH payloads AS (
    SELECT page_id, strlen(ifnull(html, '')) AS payload_bytes, sha256(ifnull(html, '')) AS payload_digest,
        nullif(min(page_id) FILTER (strlen(html) >= 100) OVER (PARTITION BY html), page_id) AS refers_to
    FROM pages
)
SELECT * EXCLUDE (refers_to), if(refers_to IS NULL, 'response', 'revisit') AS record_type, refers_to
FROM payloads
