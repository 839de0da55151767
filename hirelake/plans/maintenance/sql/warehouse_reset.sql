SELECT * REPLACE (CASE WHEN table_name = 'exchange_rate' THEN (SELECT count(*) FROM ({{exchange_rate_ingest}}))
                       ELSE 0 END AS rows_after)
FROM ({{truncate_cascade}})
