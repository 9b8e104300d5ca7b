-- Of pages with equal payloads, that with the largest id is the response and the others revisit it.
WITH payloads AS (
    SELECT page_id, coalesce(html, '') AS payload, sha1(payload) AS hex,
           max(page_id) OVER (PARTITION BY coalesce(html, '')) AS original
    FROM pages
)
SELECT page_id, strlen(payload) AS payload_bytes,
       -- Five hexadecimal digits make four of base 32.
       array_to_string([
           'ABCDEFGHIJKLMNOPQRSTUVWXYZ234567'[
               (('0x' || substr(hex, n // 4 * 5 + 1, 5))::BIGINT >> (15 - n % 4 * 5)) % 32 + 1]
           FOR n IN range(32)], '') AS payload_digest,
       IF(page_id IS DISTINCT FROM original, 'revisit', 'response') AS record_type,
       IF(page_id IS DISTINCT FROM original, original, NULL) AS refers_to
FROM payloads
