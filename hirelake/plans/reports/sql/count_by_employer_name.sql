SELECT empl_name, count(*) AS vacancy_count
FROM vacancies JOIN employers USING (employer_id)
GROUP BY empl_name
