SELECT min(vac_id) AS first_vac_id, employer_id, title, count(*) AS copies, count(DISTINCT area_name) AS area_count
FROM ({{titled_vacancies}}) WHERE employer_id IS NOT NULL
GROUP BY employer_id, title, vac_requirements HAVING count(*) > 1
