SELECT word, count(DISTINCT vac_id) AS vacancy_estimate
FROM (SELECT vac_id, unnest(regexp_extract_all(lower(vac_requirements), '[\p{L}\p{Nd}]+')) AS word FROM vacancies)
GROUP BY word
HAVING 100 * vacancy_estimate >= (SELECT count(vac_requirements) FROM vacancies)
