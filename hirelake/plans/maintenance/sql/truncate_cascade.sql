SELECT 'employers' AS table_name, count(*) AS rows_before, 0::BIGINT AS rows_after, 4 AS column_count FROM employers
UNION ALL SELECT 'vacancies', count(*), 0, 13 FROM vacancies
UNION ALL SELECT 'exchange_rate', count(*), count(*), 2 FROM exchange_rate
