-- Shared: every row of the enclosing query's "responses" with its parsed body and status.
SELECT *,
       CASE WHEN doc IS NULL OR json_type(doc) <> 'OBJECT' THEN 'malformed'
            WHEN list_contains(json_keys(doc), 'капч') THEN 'challenge'
            WHEN json_type(doc, '$.items') IS DISTINCT FROM 'ARRAY' THEN 'missing_section'
            ELSE 'ok' END AS status,
       json_array_length(doc, '$.items')::BIGINT AS record_count,
       CASE WHEN json_type(doc, '$.pages') IN ('BIGINT', 'UBIGINT')
            THEN TRY_CAST(json_extract_string(doc, '$.pages') AS BIGINT) END AS pages_announced
FROM (SELECT * EXCLUDE (body), CASE WHEN json_valid(body) THEN body END AS doc FROM responses)
