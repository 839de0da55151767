-- Shared: the records of the enclosing query's "triaged" responses. "counted" marks those of a
-- page's first usable response.
SELECT * EXCLUDE (doc, items), unnest(items) AS item, (generate_subscripts(items, 1) - 1)::INT AS item_pos
FROM (
    SELECT *, json_extract(doc, '$.items[*]') AS items,
           response_id = min(response_id) OVER (PARTITION BY request_id, page) AS counted
    FROM triaged WHERE status = 'ok'
)
