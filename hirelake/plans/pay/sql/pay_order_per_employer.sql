SELECT employer_id, row_number() OVER (PARTITION BY employer_id ORDER BY income DESC, vac_id) AS n, vac_id, income
FROM ({{priced_vacancies}}) WHERE employer_id IS NOT NULL
