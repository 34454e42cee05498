WITH payloads AS (
    SELECT page_id, strlen(coalesce(html, '')) AS payload_bytes,
           sha256(coalesce(html, '')) AS payload_digest,
           min(page_id) OVER (PARTITION BY html) AS earliest
    FROM pages
)
SELECT page_id, payload_bytes, payload_digest,
       if(payload_bytes >= 100 AND earliest < page_id, 'revisit', 'response') AS record_type,
       if(record_type = 'revisit', earliest, NULL) AS refers_to,
       if(record_type = 'revisit', 1, greatest((payload_bytes + 65535) // 65536, 1)) AS n_chunks
FROM payloads
