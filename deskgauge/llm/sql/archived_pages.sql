-- Each page's payload size and base32 SHA-1, and the least page with the same payload.
WITH payloads AS (
    SELECT page_id, coalesce(html, '') AS payload, unhex(sha1(payload))::BIT::VARCHAR AS bits,
           nullif(min(page_id) OVER (PARTITION BY payload), page_id) AS refers_to
    FROM pages
)
SELECT page_id, strlen(payload) AS payload_bytes,
       array_to_string([
           'ABCDEFGHIJKLMNOPQRSTUVWXYZ234567'[('0b' || bits[start:start + 4])::INT + 1]
           FOR start IN range(1, 160, 5)
       ], '') AS payload_digest,
       if(refers_to IS NULL, 'response', 'revisit') AS record_type, refers_to
FROM payloads
