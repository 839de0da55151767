SELECT row_number() OVER (ORDER BY count(*) DESC, empl_name NULLS LAST) AS n, empl_name, count(*) AS vacancy_count
FROM ({{active_vacancies}}) JOIN employers USING (employer_id)
GROUP BY empl_name
