SELECT row_number() OVER (ORDER BY income DESC, vac_id) AS n, vac_id, income FROM ({{priced_vacancies}})
