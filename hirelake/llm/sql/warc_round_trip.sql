WITH hashed AS (
    SELECT page_id, url, strlen(coalesce(html, '')) AS payload_bytes,
           unhex(sha1(coalesce(html, '')))::BIT::VARCHAR AS bits,
           max(page_id) OVER (PARTITION BY coalesce(html, '')) AS original
    FROM pages
)
SELECT page_id, payload_bytes,
       array_to_string(list_transform(range(32), lambda place:
           'ABCDEFGHIJKLMNOPQRSTUVWXYZ234567'[('0b' || substr(bits, 5 * place + 1, 5))::INT + 1]), ''
       ) AS payload_digest,
       CASE WHEN page_id IS DISTINCT FROM original THEN 'revisit' ELSE 'response' END AS record_type,
       CASE WHEN page_id IS DISTINCT FROM original THEN original END AS refers_to,
       trim(replace(replace(url, chr(13), '%0D'), chr(10), '%0A'), ' ' || chr(9)) AS url
FROM hashed
