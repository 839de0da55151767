SELECT area_name, (row_number() OVER (PARTITION BY area_name ORDER BY income DESC, vac_id))::INT AS n, vac_id, income
FROM ({{priced_vacancies}}) WHERE area_name IS NOT NULL QUALIFY n <= 10
