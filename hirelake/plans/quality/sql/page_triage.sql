WITH bodies AS (
    SELECT 'employers' AS resource, '$.items' AS section, response_id, body FROM employer_pages
    UNION ALL SELECT 'vacancies', '$.items', response_id, body FROM vacancy_pages
    UNION ALL SELECT 'dictionaries', '$.currency', response_id, body FROM rate_pages
)
SELECT resource, response_id,
       CASE WHEN doc IS NULL OR json_type(doc) <> 'OBJECT' THEN 'malformed'
            WHEN list_contains(json_keys(doc), 'капч') THEN 'challenge'
            WHEN json_type(doc, section) IS DISTINCT FROM 'ARRAY' THEN 'missing_section'
            ELSE 'ok' END AS status,
       CASE WHEN status = 'ok' THEN json_array_length(doc, section)::BIGINT END AS record_count
FROM (SELECT *, CASE WHEN json_valid(body) THEN body END AS doc FROM bodies)
