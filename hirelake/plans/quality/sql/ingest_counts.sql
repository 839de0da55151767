WITH landed AS (
    SELECT 'employers' AS resource, * FROM ({{employer_responses}})
    UNION ALL BY NAME
    SELECT 'vacancies' AS resource, * FROM ({{vacancy_responses}})
), marked AS (
    SELECT *, response_id = min(response_id) FILTER (status = 'ok')
                                OVER (PARTITION BY resource, request_id, page) AS counted
    FROM landed
), announced AS (
    SELECT * REPLACE (max(pages_announced) FILTER (counted AND page = 0)
                          OVER (PARTITION BY resource, request_id) AS pages_announced)
    FROM marked
)
SELECT resource, request_id, count(*) AS responses, count(*) FILTER (counted) AS pages_loaded,
       coalesce(sum(record_count) FILTER (counted), 0)::BIGINT AS record_count, pages_announced,
       CASE WHEN pages_announced < 0 THEN 0
            ELSE pages_announced - count(*) FILTER (counted AND page >= 0 AND page < pages_announced)
       END AS pages_missing
FROM announced GROUP BY resource, request_id, pages_announced
