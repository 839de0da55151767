WITH landed AS (
    SELECT 'employers' AS resource, * FROM ({{employer_responses}})
    UNION ALL BY NAME
    SELECT 'vacancies' AS resource, * FROM ({{vacancy_responses}})
), loaded AS (
    SELECT resource, request_id, page FROM landed WHERE status = 'ok'
), due AS (
    SELECT resource, request_id, unnest(range(greatest(1, pages_announced, max(page)))) AS page
    FROM ({{ingest_counts}}) LEFT JOIN loaded USING (resource, request_id)
    GROUP BY resource, request_id, pages_announced
)
SELECT resource, request_id, min(page) AS first_page, max(page) AS last_page
FROM (SELECT *, page - row_number() OVER (PARTITION BY resource, request_id ORDER BY page) AS run
      FROM due ANTI JOIN loaded USING (resource, request_id, page))
GROUP BY resource, request_id, run
