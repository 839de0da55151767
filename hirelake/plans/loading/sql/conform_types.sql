SELECT * EXCLUDE (request_id, employer_outid, page, fetched_at, counted) FROM ({{typed_vacancy_records}})
