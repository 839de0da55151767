SELECT 'employers' AS resource, response_id, request_id, page, fetched_at FROM employer_pages
UNION ALL SELECT 'vacancies', response_id, request_id, page, fetched_at FROM vacancy_pages
UNION ALL SELECT 'dictionaries', response_id, NULL, NULL, fetched_at FROM rate_pages
