WITH triaged AS (
    SELECT * FROM ({{vacancy_responses}}) WHERE status = 'ok'
    QUALIFY row_number() OVER (PARTITION BY request_id, page ORDER BY fetched_at, response_id) = 1
)
SELECT request_id, page, item_pos, employer_outid,
       CASE WHEN casts THEN TRY_CAST(spelt AS BIGINT) END AS vac_outid,
       CASE WHEN fetched_at < TIMESTAMPTZ '2024-03-28 00:00:00+00' THEN 1 ELSE 2 END AS load_run
FROM triaged JOIN ({{vacancy_values}}) USING (response_id)
WHERE column_name = 'vac_outid'
