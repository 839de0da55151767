WITH latest AS ({{latest_rate_entries}})
SELECT cur_code, cur_rate,
       CASE WHEN cur_code IN (SELECT cur_code FROM exchange_rate) THEN 'updated' ELSE 'added' END AS origin,
       response_id
FROM latest
UNION ALL
SELECT cur_code, cur_rate, 'kept', NULL FROM exchange_rate ANTI JOIN latest USING (cur_code)
