-- Shared: the outcome of asking for the pages of the enclosing query's "recorded" responses.
WITH final AS (
    SELECT * FROM recorded WHERE status IN ('ok', 'missing_section')
    QUALIFY response_id = min(response_id) OVER (PARTITION BY request_id, page)
), asked AS (
    SELECT DISTINCT request_id, 0 AS page FROM recorded
    UNION ALL
    SELECT request_id, unnest(range(1, pages_announced))::INT FROM final WHERE page = 0 AND status = 'ok'
)
SELECT request_id, page, coalesce(final.status, 'exhausted') AS status,
       (SELECT count(*) FROM recorded
        WHERE recorded.request_id = asked.request_id AND recorded.page = asked.page
          AND coalesce(recorded.response_id <= final.response_id, true)) AS attempts,
       response_id, CASE WHEN final.status = 'ok' THEN record_count END AS record_count
FROM asked LEFT JOIN final USING (request_id, page)
