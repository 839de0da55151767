WITH counted AS (
    SELECT * FROM ({{vacancy_responses}}) WHERE status = 'ok'
    QUALIFY row_number() OVER (PARTITION BY request_id, page ORDER BY fetched_at, response_id) = 1
), expected AS (
    SELECT request_id, greatest(pages_announced, 1) AS pages_expected
    FROM counted WHERE page = 0 AND pages_announced IS NOT NULL
)
SELECT request_id, pages_expected, count(page) AS pages_done,
       CASE WHEN count(*) FILTER (page >= 0 AND page < pages_expected) = pages_expected
            THEN max(fetched_at) FILTER (page >= 0 AND page < pages_expected) END AS completed_at
FROM (SELECT DISTINCT request_id FROM vacancy_pages)
LEFT JOIN expected USING (request_id) LEFT JOIN counted USING (request_id)
GROUP BY request_id, pages_expected
