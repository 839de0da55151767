-- Shared: the usable entries of the currency downloads, numbered in order by "turn".
WITH lists AS (
    SELECT response_id, fetched_at,
           json_extract(CASE WHEN json_valid(body) THEN body END, '$.currency[*]') AS items
    FROM rate_pages
), entries AS (
    SELECT response_id, fetched_at, unnest(items) AS item, generate_subscripts(items, 1) AS item_pos
    FROM lists
)
SELECT response_id, fetched_at, item ->> '$.code' AS cur_code,
       TRY_CAST(item ->> '$.rate' AS DOUBLE) AS cur_rate,
       row_number() OVER (ORDER BY fetched_at, response_id, item_pos) AS turn
FROM entries
WHERE json_type(item, '$.code') = 'VARCHAR'
  AND (coalesce(json_type(item, '$.rate'), 'NULL') = 'NULL'
       OR (json_type(item, '$.rate') IN ('BIGINT', 'UBIGINT', 'DOUBLE') AND cur_rate > 0))
