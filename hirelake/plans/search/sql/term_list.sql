SELECT search_id, term, count(vac_id) AS vacancy_count
FROM ({{keyword_terms}})
LEFT JOIN (SELECT vac_id, lower(vac_name) AS title, lower(vac_requirements) AS needs FROM vacancies)
       ON title LIKE pattern OR needs LIKE pattern
GROUP BY search_id, term
